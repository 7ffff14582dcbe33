"""The registry's HTTP interface. Requests are made by executors, a batch of paths at a time."""

import json
import re
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship the client with the job, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The request behind each endpoint of the registry.
LIST_PATHS = {
    "things": "/api/listthing",
    "sensors": "/api/get-sensors?status=all&args=thing,human_name",
    "active_sensors": "/api/activeSensors",
}
DETAIL_PATH = "/api/v1/sensor/{name}?args=all_things"

_NEXT_PAGE = re.compile(r'<([^>]*)>[^,]*;\s*rel="?next\b')


@dataclass(frozen=True)
class RegistryResponse:
    """One response. The status is None after a timeout or a broken connection."""

    status: int | None
    body: str | None
    next_page: str | None = None


Registry = Callable[[Sequence[str]], list[RegistryResponse]]


@dataclass(frozen=True)
class HttpRegistry:
    """Answers paths from the live registry, repeating a request while it fails in a way that may pass."""

    url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    threads: int = 4

    def __call__(self, paths: Sequence[str]) -> list[RegistryResponse]:
        with ThreadPoolExecutor(self.threads) as pool:
            return list(pool.map(self._ask_patiently, paths))

    def _ask_patiently(self, path: str) -> RegistryResponse:
        answer = self._ask(path)
        for retry in range(self.attempts - 1):
            if not _is_retryable(answer):
                break
            time.sleep(self.backoff_seconds * 2**retry)
            answer = self._ask(path)
        return answer

    def _ask(self, path: str) -> RegistryResponse:
        url = urljoin(self.url, path)
        if urlsplit(url)[:2] != urlsplit(self.url)[:2]:
            raise ValueError(f"Refusing to send the registry's token to {url}.")
        request = Request(url)
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            try:
                response = urlopen(request, timeout=self.timeout_seconds)
            except HTTPError as refusal:
                response = refusal
            with response:
                link = _NEXT_PAGE.search(response.headers.get("Link", ""))
                return RegistryResponse(
                    response.status,
                    response.read().decode(errors="replace"),
                    link and urljoin(url, link[1]),
                )
        except (OSError, HTTPException):
            return RegistryResponse(None, None)


def _is_retryable(answer: RegistryResponse) -> bool:
    """Timeouts, overload, server errors and cut-off bodies are worth another try."""
    if answer.status is None or answer.status >= HTTPStatus.INTERNAL_SERVER_ERROR:
        return True
    if answer.status >= HTTPStatus.BAD_REQUEST:
        return answer.status == HTTPStatus.TOO_MANY_REQUESTS
    try:
        json.loads(answer.body)
    except ValueError:
        return True
    return False


def path_of(endpoint: str, human_name: str | None) -> str:
    return (
        DETAIL_PATH.format(name=quote(human_name, safe=""))
        if endpoint == "sensor"
        else LIST_PATHS[endpoint]
    )


def fetch(requests: DataFrame, registry: Registry) -> DataFrame:
    """Answer each request (``endpoint``, ``human_name``) with one row per page. Every action asks again."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = list(map(path_of, batch["endpoint"], batch["human_name"]))
            while paths:
                answers = registry(paths)
                yield batch.assign(
                    fetched_at=datetime.now(timezone.utc).replace(tzinfo=None),
                    http_status=pd.array(
                        [answer.status for answer in answers], dtype="Int32"
                    ),
                    body=[answer.body for answer in answers],
                )
                batch = batch[[answer.next_page is not None for answer in answers]]
                paths = [
                    answer.next_page
                    for answer in answers
                    if answer.next_page is not None
                ]

    schema = "endpoint STRING, human_name STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    return requests.select("endpoint", "human_name").mapInPandas(ask, schema)
