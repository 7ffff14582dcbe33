"""Check that each job's output matches its SQL definition."""

import json

import pytest

from fleetlens.jobs import get_offline_jobs
from fleetlens.sql_definitions import list_definitions
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    query_definition,
    collect_rows,
)
from tests.support.plans import LARGE_DATA_SETTINGS
from tests.support.sweeps import submit_case_checks

JOBS = get_offline_jobs()
# scan_payloads may serialise the modem field as any equivalent JSON, so it is compared by parsed value below.
JOBS_WITH_DEFINITIONS = [
    name for name in list_definitions() if name in JOBS and name != "scan_payloads"
]
CASES = [
    *(
        (fleet, name)
        for fleet in ("sample", "awkward")
        for name in JOBS_WITH_DEFINITIONS
    ),
    *(("empty", name) for name in sorted(JOBS)),
]


@pytest.fixture(scope="module")
def checks(request, spark, sample_fleet, awkward_fleet, empty_fleet):
    """Run the selected cases concurrently, using the large-data code paths for the edge-case fleet.

    Empty input must produce no rows, except for the release gate, which still reports its checks.
    """
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)

    def check_job(fleet: str, name: str) -> None:
        if fleet == "empty" and name == "report_release_gate":
            assert_matches_definition(JOBS[name](spark, empty_fleet), name, empty_fleet)
        elif fleet == "empty":
            assert JOBS[name](spark, empty_fleet).collect() == []
        else:
            session, data_dir = (
                (large_data_session, awkward_fleet)
                if fleet == "awkward"
                else (spark, sample_fleet)
            )
            assert_matches_definition(JOBS[name](session, data_dir), name, data_dir)

    yield from submit_case_checks(request, check_job)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_result(checks, case):
    checks[case].result()


@pytest.mark.parametrize("fleet", ["awkward_fleet", "sample_fleet"])
def test_scan_payloads_matches_definition(spark, request, fleet):
    def parse_modem_field(rows):
        return [(*row[:4], row[4] and json.loads(row[4]), *row[5:]) for row in rows]

    data_dir = request.getfixturevalue(fleet)
    actual = collect_rows(JOBS["scan_payloads"](spark, data_dir))
    assert_same_rows(
        parse_modem_field(actual),
        parse_modem_field(query_definition(data_dir, "scan_payloads")),
    )
