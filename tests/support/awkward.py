"""Generate a random fleet dataset with many ties, nulls, duplicates, boundary values and hot keys.

All data is synthetic, including the corrupted text.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.fleets import (
    at,
    detail,
    line_of,
    payload,
    reply,
    response,
    sensor,
    thing,
)

IDS = [
    None,
    "",
    "T1 ",
    "t1",
    "é",
    "\uffff",
    "😀",
    "#7",
    "alpha",
    *(f"T{n}" for n in range(1, 25)),
]
NAMES = [
    *(
        None,
        "",
        "alpha",
        "Alpha",
        "alpha ",
        "gué",
        "gue\u0301",
        'a;"b"',
        "😀",
        "\uffff",
    ),
    *(f"S{n}" for n in range(8)),
]
SERIALS = [
    *(
        None,
        "",
        "  ",
        "other",
        "MUVTX_021_a",
        " muvtx_021_a ",
        "muvtx_021_a",
        'muvtx_030_;"\r\n',
        "muvtx_21_a",
    ),
    *(f"muvtx_{model}_{n}" for model in ("012", "020", "121", "030") for n in range(5)),
]
DATES = [
    None,
    "",
    "2025-02-30",
    "31/01/2025",
    "2025-1-5",
    "2025-01-05",
    "2025-01-20T10:00:00Z",
    "2025-04-01T00:00:00Z",
]
STATUSES = [
    None,
    "out of order",
    "In stock ",
    *["In service", "In stock", "Out of order"] * 3,
]
POSITIONS = [
    *(
        (None, None),
        ("0.0", "-0"),
        ("NaN", ""),
        ("91", "0"),
        ("48,8", "2,3"),
        ("1e1", "2"),
        ("48.8\n", "2.3"),
    ),
    *(
        ("0", "179.9999"),
        ("0.0001", "-180"),
        ("90", "0"),
        ("89.9999", "120"),
        ("-0.25", "-0.25"),
    ),
    *(("48.8", f"2.{n:03d}") for n in range(300, 310)),
]
MODEM_VALUES = [
    *(
        None,
        7,
        [],
        [None],
        "",
        {},
        [reply("20810"), "OK"],
        [[reply("20810")]],
        "+QNWINFO: No Service",
    ),
    *(
        reply("310260"),
        reply("00101", "", ""),
        '+QNWINFO:\t"GSM","20815","GS',
        reply("21901", "GSM"),
        reply("20899"),
    ),
    *(
        f"AT\r\n{reply('208010')};{reply('26201')}",
        [reply("20820")],
        *[reply("20801"), reply("60400")] * 9,
    ),
]
MODEM_FIELDS = [
    None,
    " null ",
    '"cut',
    reply("20801"),
    f"{json.dumps('OK')}]",
    *map(json.dumps, MODEM_VALUES),
]
NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.5,
    0.0,
    1.0,
    1.0,
    2.25,
    3.5,
    65.535,
]
TICK = timedelta(microseconds=1)
DELAYS = [
    *[timedelta(0)] * 14,
    *(
        limit + offset
        for limit in map(timedelta, (-1 / 24, 1, 45))
        for offset in (-TICK, timedelta(0), TICK)
    ),
]
BROKEN_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "<html>",
    '{"id":"T1"',
    '[{"id":"T1"}',
    "{} {}",
    "[]]",
    "{}",
    "[]",
]


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id():
        return "T1" if rng.random() < 0.3 else choice(IDS)

    def random_timestamp() -> datetime:
        # The possible values include a 02:30 that falls in the Europe/Paris DST gap.
        return at(rng.randrange(40), hours=choice([0, 0, 2.5, 12]))

    def make_thing(name) -> dict:
        lat, lon = choice(POSITIONS)
        dates = {"created_at": choice(DATES), "updated_at": choice(DATES)}
        record = thing(
            name, choice(SERIALS), lat=lat, lon=lon, status=choice(STATUSES), **dates
        )
        return (
            record
            if rng.random() < 0.9
            else {**record, "current_value": choice([None, {"reported": None}])}
        )

    def make_sensor() -> dict:
        record = sensor(
            choice(NAMES),
            choice([None, random_id(), random_id()]),
            choice(["active", "active", "Active", None]),
        )
        return record if rng.random() < 0.9 else {**record, "thing_active": None}

    def make_detail(name: str) -> dict:
        record = detail(
            name,
            *(random_id() for _ in range(30 if name == "alpha" else rng.randrange(7))),
        )
        record["sensor"]["all_things"].insert(
            0, choice([None, {"id": None}, {"id": "unknown"}])
        )
        return (
            record
            if rng.random() < 0.9
            else {**record, "sensor": choice([None, {"all_things": None}])}
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + rng.choices(rows, k=len(rows) // 8)
            + [choice(rows)] * (len(rows) // 4)
        )
        return rng.sample(rows, len(rows))

    things = [make_thing(choice(IDS)) for _ in range(60)] + [make_thing(None)]
    sensors = [make_sensor() for _ in range(30)]
    details = [make_detail(name) for name in NAMES[1:-2]]
    assignments = [
        (row["human_name"], (row["thing_active"] or {}).get("id")) for row in sensors
    ] + [
        (row["human_name"], entry and entry["id"])
        for row in details
        for entry in (row["sensor"] or {}).get("all_things") or []
    ]

    def make_message(seq: int) -> dict:
        name, device_id = choice(
            [
                ("alpha", "T1"),
                choice(assignments),
                choice(assignments[::3]),
                (choice(NAMES), choice(IDS)),
            ]
        )
        event_time = random_timestamp()
        return payload(
            seq,
            name,
            device_id,
            choice([None, datetime(2000, 1, 1), *[event_time] * 20]),
            received_at=event_time
            + (choice(DELAYS) if event_time < at(2) else choice(DELAYS[:-3])),
            qnwinfo=choice(MODEM_FIELDS),
            hauteur=choice(NUMBERS),
            temperature=choice(NUMBERS),
            image=choice([None, "", "a.jpg"]),
            battery=choice(
                [
                    *NUMBERS[:3],
                    *[4.0 - (event_time - at()).days / 45 + rng.random() / 10] * 9,
                ]
            ),
        )

    messages = [make_message(seq) for seq in rng.sample(range(-100, 2000), 1200)]
    updates = [
        {"update_id": n, "changed_at": random_timestamp(), **make_thing(random_id())}
        for n in range(300)
    ]
    exported = [
        row | {"hauteur": choice([1.5, "1.5", 2]), "temperature": True, "battery": None}
        for row in messages
    ]
    lines = [
        line_of(row) | ({"line": choice(BROKEN_JSON)} if rng.random() < 0.1 else {})
        for row in exported[900:]
    ]
    response_args = [
        *(
            (
                "things",
                [*rng.sample(things, 12), make_thing(choice(["new", "T2"])), None, 7],
                None,
            )
            for _ in range(5)
        ),
        *(
            (
                "sensors",
                {"data": [*rng.sample(sensors, 9), make_sensor(), "text"]},
                None,
            )
            for _ in range(3)
        ),
        (
            "active_sensors",
            {"data": [*rng.sample(sensors, 9), sensor("only in the feed")]},
            None,
        ),
        *(
            ("sensor", row, row["human_name"])
            for row in [*details, *map(make_detail, rng.sample(NAMES, 4))]
        ),
        *(
            (
                choice(["things", "sensors", "active_sensors", "sensor"]),
                body,
                choice(NAMES),
            )
            for body in BROKEN_JSON * 2
        ),
    ]
    return {
        "things": add_duplicates(things),
        "sensors": add_duplicates(sensors),
        "sensor_details": details,
        "payloads": add_duplicates(messages[:1000]),
        "thing_updates": add_duplicates(updates),
        "payload_lines": add_duplicates(lines),
        "registry_responses": [
            response(n, *args, status=choice([None, 400, 399, *[200] * 20]))
            for n, args in enumerate(rng.sample(response_args, len(response_args)))
        ],
    }
