"""Parse the modem field of a message.

``qnwinfo`` is JSON text. It normally contains the modem's reply to a network query, either as a string or as a
single-element array::

    +QNWINFO: "CAT-M1","20810","LTE BAND 20",6350

The fields are the access technology, the network (PLMN) code, the band and the channel. The source readers convert
the field to JSON text if it is stored in another format.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    replace,
    substring,
    try_element_at,
    try_parse_json,
    when,
)

from fleetlens.functions.columns import complex_literal, regexp_extract_or_null
from fleetlens.functions.json_text import SPACE, STRING

# Operator names by network code, spelt as they appear in published reports.
OPERATOR_NAMES = {
    "20801": "Orange",
    "20810": "SFR",
    "20815": "Free",
    "20820": "Bouygues Telecom",
    "21407": "Movistar",
    "21901": "T-Mobile",
    "21902": "Telemach / Tele2",
    "21910": "A1 / VIP",
    "22210": "Vodafone",
    "22288": "WindTre / WIND",
    "23420": "3",
    "26201": "T-mobile",
    "50501": "Telstra",
    "60400": "Orange",
    "61701": "my.t mobile",
    "61710": "Emtel",
}
NO_SERVICE = "No Service"

_SINGLE_STRING_PATTERN = rf"\A{SPACE}(?:{STRING}|\[{SPACE}{STRING}{SPACE}\]){SPACE}\z"
# Fast path: 90% of messages match this exact format, and skipping the JSON parser for them is three times as fast.
_SIMPLE_REPLY_PATTERN = (
    r'"\+QNWINFO: \\"[ #-Z]*+\\",\\"([0-9]{5})\\",\\"[ #-Z]*+\\",[#-Z]++"'
)
_SIMPLE_FIELD_PATTERNS = (
    rf"\A{_SIMPLE_REPLY_PATTERN}\z",
    rf"\A\[{_SIMPLE_REPLY_PATTERN}\]\z",
)


def _build_reply_pattern(digits: int = 5) -> str:
    """Build a regex that captures the access technology, the network code and the band (including its quotes)."""
    return rf'\+QNWINFO:\s*"([^"]*)","([0-9]{{{digits}}})",("[^"]*")?'


def _parse_json_reply(qnwinfo: Column) -> Column:
    literal = btrim(qnwinfo, lit("[] \t\r\n"))
    return when(
        qnwinfo.rlike(_SINGLE_STRING_PATTERN), try_parse_json(literal).cast("string")
    )


def extract_reply(qnwinfo: Column) -> Column:
    """Extract the reply from a JSON string or single-element string array; return null for any other value."""
    is_simple_string, is_simple_array = map(qnwinfo.rlike, _SIMPLE_FIELD_PATTERNS)
    unescaped = replace(btrim(qnwinfo, lit('[]"')), lit("\\"))
    return when(is_simple_string | is_simple_array, unescaped).otherwise(
        _parse_json_reply(qnwinfo)
    )


def parse_network_code(reply: Column, digits: int = 5) -> Column:
    """Return the first network code with exactly ``digits`` digits, or null."""
    return regexp_extract_or_null(reply, _build_reply_pattern(digits), 2)


def parse_access_technology(reply: Column) -> Column:
    """Return the access technology that precedes the network code, or null."""
    return regexp_extract_or_null(reply, _build_reply_pattern(), 1)


def band_in_reply(reply: Column) -> Column:
    """Return the band (the complete quoted field after the network code), or null."""
    return regexp_extract_or_null(
        regexp_extract_or_null(reply, _build_reply_pattern(), 3), '"([^"]*)"'
    )


def extract_network_code(qnwinfo: Column) -> Column:
    """Compute ``parse_network_code(extract_reply(qnwinfo))``, skipping reply extraction where possible."""
    fast_path_codes = (
        regexp_extract_or_null(qnwinfo, pattern) for pattern in _SIMPLE_FIELD_PATTERNS
    )
    return coalesce(*fast_path_codes, parse_network_code(_parse_json_reply(qnwinfo)))


def lookup_operator_name(
    code: Column, operator_names: Mapping[str, str] = OPERATOR_NAMES
) -> Column:
    """Look up the operator name for a network code, falling back to the code itself."""
    return coalesce(
        try_element_at(
            complex_literal(dict(operator_names), "MAP<STRING, STRING>"), code
        ),
        code,
    )


def extract_country_code(code: Column) -> Column:
    """Return the mobile country code (MCC), the first three digits of a network code."""
    return substring(code, 1, 3)
