"""Tests for raw export profiling and quarantine replay. The malformed records are synthetic."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

from fleetlens.operators.json_profile import profile_json
from fleetlens.plans.ingest.field_profile import export_field_profile
from fleetlens.plans.ingest.replay import quarantine_replay
from fleetlens.sources.json_files import EPOCH_UNIT_SETTING
from fleetlens.sources.ledger import Quarantine, open_loaded_messages, open_quarantine
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fleets import at, create_df, reply, response, write_tables
from tests.support.plans import get_physical_plan, record_written_plans
from tests.support.stops import stopped_at

EPOCH = datetime(1970, 1, 1)
# Maps each raw JSON timestamp to its expected format and parsed value.
TIMES = {
    "null": ("missing", None),
    "1740960000": ("seconds", at()),
    "1740960000.9999999999999999999999999999999999999": (
        "seconds",
        at(microseconds=999_999),
    ),
    "17.4096E+8": ("seconds", at()),
    "0.0000019": ("seconds", EPOCH.replace(microsecond=1)),
    **dict.fromkeys(["0", "-0.0", "0e99", "1e-400"], ("seconds", EPOCH)),
    "99999999999.99999999999": ("seconds", datetime(5138, 11, 16, 9, 46, 39, 999_999)),
    "100000000000": ("milliseconds", datetime(1973, 3, 3, 9, 46, 40)),
    "1740960000001.0019": ("milliseconds", at(microseconds=1001)),
    "253402300799999": ("milliseconds", datetime.max.replace(microsecond=999_000)),
    '"2025-03-30T02:30:00"': ("iso", at(27, hours=2.5)),
    '"2025-03-03T00:00:00.5Z"': ("iso", at(seconds=0.5)),
    '"2025-03-03T02:00:00.1234569999+02:00"': ("iso", at(microseconds=123_456)),
    '"2025-03-02T23:30:00-00:30"': ("iso", at()),
    '"1969-12-31T06:00:00-18:00"': ("iso", EPOCH),
    '"04/03/2025 23:59"': ("day_first", at(1, hours=23, minutes=59)),
}
INVALID_TIMES = [
    *(
        "-1",
        "-0.0000001",
        "253402300800000",
        "1e400",
        "9" * 1100,
        "true",
        "[1740960000]",
        "{}",
        '""',
        '"1740960000"',
    ),
    *(
        '"2025-02-30T00:00:00"',
        '"2025-03-03T24:00:00"',
        '"2025-03-03T23:59:60Z"',
        '"2025-03-03T00:00:00+18:01"',
    ),
    *(
        '"2025-03-03T00:00:00+0200"',
        '"2025-03-03t00:00:00z"',
        '"2025-03-03 00:00:00"',
        '"2025-03-03T00:00:00."',
    ),
    *(
        '"2025-03-03T00:00:00Z\\n"',
        '" 04/03/2025 23:59"',
        '"4/3/2025 23:59"',
        '"03/13/2025 00:00"',
    ),
    *(
        '"1970-01-01T00:00:00+00:01"',
        '"9999-12-31T23:59:59-00:01"',
        '"31/12/1969 23:59"',
        '"٠4/03/2025 23:59"',
    ),
]
TIMES |= dict.fromkeys(INVALID_TIMES, ("unreadable", None))


def lines_with_timestamps(*timestamps: str, first_seq: int = 0) -> list[dict]:
    fields = f'"id":"T1","human_name":"alpha","battery":3.5,"qnwinfo":{json.dumps(reply("20810"))}'
    texts = (
        f'{{{fields},"time_stamp":{ts}}}' if ts else f"{{{fields}}}"
        for ts in timestamps
    )
    return [
        {"seq": seq, "received_at": at(9), "line": text}
        for seq, text in enumerate(texts, first_seq)
    ]


def test_replay_recovers_all_timestamp_formats_exactly_once_after_interruption(
    spark, tmp_path
):
    extra_lines = lines_with_timestamps(
        "", '"2025-03-03T00:00:00Z"', "cut off", first_seq=-3
    )
    data_dir = write_tables(
        tmp_path, payload_lines=lines_with_timestamps(*TIMES) * 2 + extra_lines
    )
    output_dir = str(tmp_path)
    expected_by_seq = {-3: ("missing", None), **dict(enumerate(TIMES.values()))}
    with stopped_at(Quarantine, "resolve"):
        quarantine_replay(spark, data_dir, output_dir)
    for _ in range(2):
        replayed = quarantine_replay(spark, data_dir, output_dir)
        assert_same_rows(
            replayed,
            [
                (seq, "T1", "alpha", *parsed, "SFR")
                for seq, parsed in expected_by_seq.items()
            ],
        )
        stored = (
            open_loaded_messages(spark, output_dir)
            .records()
            .select("seq", "time_stamp", "received_at", "battery")
        )
        timestamps = {-2: at()} | {
            seq: ts for seq, (_, ts) in expected_by_seq.items() if ts
        }
        assert_same_rows(
            stored, [(seq, ts, at(9), 3.5) for seq, ts in timestamps.items()]
        )
        unresolved = [
            (-1, "bad_json"),
            *((seq, "bad_time") for seq in expected_by_seq if seq not in timestamps),
        ]
        assert_same_rows(
            open_quarantine(spark, output_dir).records().select("record_id", "reason"),
            unresolved,
        )


def test_configured_epoch_unit_applies_to_unresolved_lines_from_earlier_exports(
    spark, tmp_path, configure
):
    first_dir = write_tables(
        tmp_path / "first", payload_lines=lines_with_timestamps("5", "1740960000000000")
    )
    quarantine_replay(spark, first_dir, str(tmp_path))
    configure({EPOCH_UNIT_SETTING: "microseconds"})
    second_dir = write_tables(
        tmp_path / "second", payload_lines=lines_with_timestamps("5", first_seq=2)
    )
    expected = [(0, "seconds", EPOCH.replace(second=5)), (1, "microseconds", at())]
    expected.append((2, "microseconds", EPOCH.replace(microsecond=5)))
    assert_same_rows(
        quarantine_replay(spark, second_dir, str(tmp_path)).select(
            "seq", "form", "time_stamp"
        ),
        expected,
    )
    assert open_loaded_messages(spark, str(tmp_path)).records().count() == 3


def test_field_profile_matches_hand_computed_result(spark, tmp_path):
    texts = [
        '{"a": 1, "a": [1.5, null, "x"], "b.c": true, "b": {"c": "[1]"}}',
        '{"\\u0061": null}',
        '{"a": 1',
        None,
    ]
    lines = [
        {"seq": seq, "received_at": at(), "line": text}
        for seq, text in enumerate(texts)
    ]
    responses = [
        response(0, "things", [{}, {}]),
        response(1, "things", " 7 "),
        response(2, "things", [], status=400),
    ]
    expected = [
        ("payload_lines", "$", "object", 2, 2, False),
        ("payload_lines", "$.a", "array", 1, 1, False),
        ("payload_lines", "$.a", "null", 1, 1, False),
        *(
            ("payload_lines", "$.a[]", json_type, 1, 1, True)
            for json_type in ("number", "null", "string")
        ),
        ("payload_lines", "$.b", "object", 1, 1, False),
        *(
            ("payload_lines", "$.b.c", json_type, 1, 1, True)
            for json_type in ("boolean", "string")
        ),
        *(("things", "$", json_type, 1, 1, True) for json_type in ("array", "number")),
        ("things", "$[]", "object", 2, 1, False),
    ]
    data_dir = write_tables(
        tmp_path, payload_lines=lines * 2, registry_responses=responses
    )
    assert_same_rows(export_field_profile(spark, data_dir), expected)


def random_json(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.25:
        return rng.choice(
            [
                "null",
                "true",
                "false",
                "-1.5e3",
                "9" * 1100,
                '""',
                '"\\": 7"',
                '"{\\\\"',
                '"null"',
            ]
        )
    members = [random_json(rng, depth - 1) for _ in range(rng.randrange(5))]
    keys = rng.choices(
        ['"a"', '"\\u0061"', '"A"', '""', '"a.a"', '"[]"', '" 1:\\""', '"é😀"'],
        k=len(members),
    )
    return rng.choice(
        [
            f"[{' ,'.join(members)}]",
            "{" + ",\n".join(map("{} : {}".format, keys, members)) + "}",
        ]
    )


def reference_profile(texts: list[str]) -> list[tuple]:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(value, path: str):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            yield from (
                field
                for key, member in value.items()
                for field in walk(member, f"{path}.{key}")
            )
        if isinstance(value, list):
            yield from (
                field for member in value for field in walk(member, f"{path}[]")
            )

    fields_per_doc = [list(walk(json.loads(text), "$")) for text in texts]
    doc_counts = Counter(field for fields in fields_per_doc for field in set(fields))
    types_by_path = defaultdict(set)
    for path, json_type in doc_counts:
        types_by_path[path] |= {json_type} - {"null"}
    occurrences = Counter(field for fields in fields_per_doc for field in fields)
    return [
        ("s", *field, count, doc_counts[field], len(types_by_path[field[0]]) > 1)
        for field, count in occurrences.items()
    ]


def test_profile_matches_reference_regardless_of_large_document_threshold(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [*(random_json(rng, 3) for _ in range(300)), '[{"a":' * 7 + "0" + "}]" * 7]
    invalid_texts = [
        "",
        "[1,]",
        "01",
        "1.5.5",
        "tr ue",
        "{} {}",
        '"\\x"',
        '{"a" 1}',
        "NaN",
        "[" * 100_000,
    ]
    rows = [("s", n, text) for n, text in enumerate(texts + invalid_texts)]
    df = create_df(spark, rows, "source STRING, record INT, text STRING")
    plans = record_written_plans(spark, monkeypatch)
    profile = profile_json(df)
    assert_same_rows(profile, reference_profile(texts))
    assert_same_rows(
        profile_json(df.where("record != 300"), large_bytes=4),
        reference_profile(texts[:300]),
    )
    assert not any("Python" in plan for plan in [*plans, get_physical_plan(profile)])
    assert collect_rows(profile_json(df.where("record > 300"))) == []
