"""Tests for the registry crawl, using stubs instead of network connections. The URL and token are dummy values."""

import io
import json
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from fleetlens.errors import MissingSettingError, RegistryError
from fleetlens.plans.ingest import crawl, loads
from fleetlens.sources import registry_api
from fleetlens.sources.registry_api import (
    LIST_PATHS,
    RegistryResponse,
    HttpRegistry,
    path_of,
)
from tests.support.compare import assert_same_rows
from tests.support.fleets import detail, sensor, thing
from tests.support.registry import stub_registry

URL = "https://registry.invalid"
TOKEN = "made-up-token"
NAMES = ["alpha", "gué ", "a/b?c#d", "😀"]


def healthy_responses() -> dict[str, RegistryResponse]:
    sensors = [sensor(name) for name in [*NAMES, "alpha", None]]
    return {
        LIST_PATHS["things"]: RegistryResponse(
            200, json.dumps([thing("T1")]), "/more-things"
        ),
        "/more-things": RegistryResponse(200, json.dumps([thing("T2")])),
        LIST_PATHS["sensors"]: RegistryResponse(200, json.dumps({"data": sensors})),
        LIST_PATHS["active_sensors"]: RegistryResponse(200, "{}"),
        **{
            path_of("sensor", name): RegistryResponse(
                200, json.dumps(detail(name, "T1"))
            )
            for name in NAMES
        },
    }


def test_crawl_resumes_with_only_the_missing_requests(spark, tmp_path):
    successes = healthy_responses()
    data_dir = str(tmp_path)
    failures = {
        path_of("sensor", NAMES[0]): RegistryResponse(None, None),
        path_of("sensor", NAMES[1]): RegistryResponse(200, '{"sens'),
    }
    crawl.crawl_registry(
        spark,
        data_dir,
        registry=stub_registry(successes | failures),
        tasks=2,
        names_per_wave=2,
    )
    crawl.crawl_registry(
        spark,
        data_dir,
        registry=stub_registry({path: successes[path] for path in failures}),
    )
    responses = (
        crawl.crawl_registry(spark, data_dir, registry=stub_registry({}))
        .orderBy("response_id")
        .collect()
    )
    assert (
        len({row.response_id for row in responses})
        == len(responses)
        == len(successes) + len(failures)
    )
    assert [row.http_status for row in responses if row.human_name == NAMES[0]] == [
        None,
        200,
    ]
    assert_same_rows(
        loads.scan_things(spark, data_dir).select("prod_name"), [("T1",), ("T2",)]
    )
    assert_same_rows(
        loads.scan_sensor_histories(spark, data_dir).select("human_name"),
        [(name,) for name in NAMES],
    )


def test_paginated_list_is_not_stored_if_a_page_fails(spark, tmp_path):
    responses = healthy_responses() | {"/more-things": RegistryResponse(503, "busy")}
    with pytest.raises(RegistryError, match="'things'.*503"):
        crawl.crawl_registry(spark, str(tmp_path), registry=stub_registry(responses))
    crawl.crawl_registry(
        spark, str(tmp_path), registry=stub_registry(healthy_responses())
    )
    assert loads.scan_things(spark, str(tmp_path)).count() == 2


def test_reads_settings_from_environment(monkeypatch):
    monkeypatch.setenv(crawl.URL_VARIABLE, URL)
    monkeypatch.delenv(crawl.TOKEN_VARIABLE, raising=False)
    with pytest.raises(MissingSettingError, match=crawl.TOKEN_VARIABLE):
        crawl.registry_from_environment()
    monkeypatch.setenv(crawl.TOKEN_VARIABLE, TOKEN)
    assert crawl.registry_from_environment() == HttpRegistry(URL, TOKEN)
    assert TOKEN not in repr(crawl.registry_from_environment())


@pytest.fixture
def script(monkeypatch):
    """Return a function that mocks the outcomes of the next HTTP requests and returns the list that records them."""

    def mock_urlopen(*outcomes) -> list:
        requests, remaining = [], iter(outcomes)

        def urlopen(request, timeout):
            requests.append(request)
            outcome = next(remaining)
            if isinstance(outcome, Exception):
                raise outcome
            headers = Message()
            headers["Link"], body = outcome
            return addinfourl(io.BytesIO(body), headers, request.full_url, 200)

        monkeypatch.setattr(registry_api, "urlopen", urlopen)
        return requests

    return mock_urlopen


def refusal(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", Message(), io.BytesIO(b"no"))


def test_retries_transient_failures(script):
    requests = script(
        TimeoutError(),
        refusal(503),
        refusal(429),
        ("", b'{"cut'),
        ('<?page=2>; rel="next"', b"{}"),
    )
    (response,) = HttpRegistry(URL, TOKEN, attempts=5, backoff_seconds=0)(
        [path_of("sensor", "a/b é")]
    )
    assert response == RegistryResponse(
        200, "{}", f"{URL}/api/v1/sensor/a%2Fb%20%C3%A9?page=2"
    )
    assert {request.full_url for request in requests} == {
        f"{URL}/api/v1/sensor/a%2Fb%20%C3%A9?args=all_things"
    }
    assert requests[0].unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}


def test_does_not_retry_permanent_errors(script):
    script(refusal(404))
    assert HttpRegistry(URL, TOKEN)(["/missing"]) == [RegistryResponse(404, "no")]


def test_does_not_send_token_to_another_host(script):
    requests = script()
    with pytest.raises(ValueError, match="Refusing"):
        HttpRegistry(URL, TOKEN)(["https://elsewhere.invalid/page2"])
    assert not requests
