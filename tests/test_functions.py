"""Edge-case tests for the column expressions. The malformed values are synthetic."""

import json
import random
import re
from datetime import date, datetime

from pyspark.sql.functions import array, col

from fleetlens.functions import hardware, modem, names, times
from tests.support.fleets import create_df, reply


def evaluate(spark, expression, inputs, data_type: str = "STRING") -> dict:
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


def test_version_is_extracted_from_first_model_code(spark):
    expected = {
        "muvtx_012_fr_sys_000123": "1.2",
        "muvtx_021_a": "2.1",
        "muvtx_121_a": "2.1",
        "x-muvtx_100_a": "0.0",
        "muvtx_1_muvtx_030_muvtx_011_": "3.0",
        "x" * 50_000 + "\nmuvtx_020_": "2.0",
        **dict.fromkeys(
            [
                None,
                "",
                "muvtx_21_a",
                "muvtx_0211_a",
                "MUVTX_021_a",
                "muvtx_021",
                "muvtx_٠٢١_",
            ]
        ),
    }
    assert evaluate(spark, hardware.version_of, expected) == expected


def test_temperature_capability_requires_minimum_version(spark):
    def capability_flags(version):
        return array(*hardware.get_capabilities(version).values())

    expected = {
        **dict.fromkeys([None, "", "abc"], [False, False, False]),
        **dict.fromkeys(["0.0", "2.0", "nan"], [True, False, True]),
        **dict.fromkeys(["2.1", "2.10", "10.0"], [True, True, True]),
    }
    assert evaluate(spark, capability_flags, expected) == expected


def test_operator_lookup_handles_each_modem_field_format(spark):
    undecodable = [
        *(
            reply("310260"),
            reply("2080"),
            reply("20801").lower(),
            "+QNWINFO: No Service",
        ),
        *('+QNWINFO: "LTE", "20801","B3",1', '+QNWINFO: "LTE","20801"'),
        *(
            [],
            [reply("20801"), "OK"],
            [1],
            [None],
            [[reply("20801")]],
            20801,
            {"raw": reply("20801")},
            None,
        ),
    ]
    expected = {
        json.dumps(reply("20820")): "Bouygues Telecom",
        json.dumps([reply("20820")], indent=1): "Bouygues Telecom",
        json.dumps(reply("20801").replace(" ", "")): "Orange",
        json.dumps(reply("60400").replace(" ", " \t\x0b\r\n")): "Orange",
        json.dumps(reply("23420")).replace("Q", "\\u0051"): "3",
        json.dumps(
            'AT "x"\r\n' * 30_000 + reply("208010") + reply("26201") + reply("20801")
        ): "T-mobile",
        json.dumps(reply("00999")): "00999",
        **dict.fromkeys([None, reply("20801"), *map(json.dumps, undecodable)]),
    }
    assert (
        evaluate(
            spark,
            lambda field: modem.lookup_operator_name(modem.extract_network_code(field)),
            expected,
        )
        == expected
    )


def test_decoding_matches_json_parser_on_fuzzed_fields(spark):
    def reference_decode(field: str) -> list:
        try:
            value = json.loads(field)
        except ValueError:
            value = None
        text = value[0] if isinstance(value, list) and len(value) == 1 else value
        if not isinstance(text, str):
            return [None, None]
        return [
            text,
            next(
                iter(re.findall(r'(?a)\+QNWINFO:\s*"[^"]*","([0-9]{5})",', text)), None
            ),
        ]

    rng = random.Random(0)
    fields = set()
    for _ in range(3000):
        field = json.dumps(rng.choice([reply("20801"), [reply("20810")]]))
        for _ in range(rng.randrange(1, 3)):
            index = rng.choice(
                [0, len(field) - 1, len(field), rng.randrange(len(field))]
            )
            field = (
                field[:index]
                + rng.choice(["", *'"\\[], \n\x0bé1'])
                + field[index + rng.randrange(2) :]
            )
        fields.add(field)
    decoded = evaluate(
        spark,
        lambda field: array(
            modem.extract_reply(field), modem.extract_network_code(field)
        ),
        fields,
    )
    assert decoded == {field: reference_decode(field) for field in fields}


def test_band_must_be_a_complete_field(spark):
    prefix = '+QNWINFO: "LTE","20801",'
    expected = {
        prefix + '" B3",1': " B3",
        prefix + '""': "",
        prefix + '"B': None,
        prefix + ' "B3"': None,
        "OK": None,
    }
    assert evaluate(spark, modem.band_in_reply, expected) == expected


def test_utc_timestamp_parsing_is_strict(spark):
    invalid = [
        *(
            "2025-02-29T00:00:00Z",
            "2025-01-31T24:00:00Z",
            "2025-01-31T23:59:60Z",
            "2025-01-31 23:59:59Z",
        ),
        *(
            "2025-01-31T23:59:59",
            "2025-01-31T23:59:59.5Z",
            "2025-01-31T23:59:59Z\n",
            "2025-1-31T23:59:59Z",
            "",
            None,
        ),
    ]
    expected = {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, times.utc_moment, expected) == expected


def test_production_day_ignores_trailing_characters(spark):
    expected = {
        "2025-01-31x": date(2025, 1, 31),
        **dict.fromkeys([" 2025-01-31", "2025-02-30", "31/01/2025", "2025"]),
    }
    assert evaluate(spark, times.leading_day, expected) == expected


def test_hour_truncation_preserves_hours_in_session_dst_gap(spark):
    expected = {datetime(2025, 3, 30, 2, 30): datetime(2025, 3, 30, 2)}
    assert evaluate(spark, times.hour_of, expected, "TIMESTAMP_NTZ") == expected


def test_name_and_serial_normalization(spark):
    assert evaluate(spark, names.folded_name, [" GUE\u0301_1\t "]) == {
        " GUE\u0301_1\t ": "gué-1\t"
    }
    assert evaluate(spark, names.folded_serial, [" ÉA_b\t "]) == {" ÉA_b\t ": "Éa_b\t"}
