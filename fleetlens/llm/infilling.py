"""Rearrange documents so that a model learns to fill in the middle of a text. Everything here is built-in SQL.

After Bavarian et al., "Efficient training of language models to fill in the middle" (2022). A text's units are
counted, two cuts are drawn, and a pattern with those two counts written into it captures prefix, middle and suffix in
one match. Nothing is shuffled, and draws depend only on the seed and the id, so a repeated task gives the same rows.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from fleetlens.functions.columns import evaluated_once
from fleetlens.llm.corpus import select_id_and_text
from fleetlens.llm.markers import validate_markers

# Units that a cut never divides. A unit's pattern has no capturing group, and matches at every code point.
WORD_UNIT_PATTERN = "[A-Za-z]++|[^A-Za-z]"
CHAR_UNIT_PATTERN = "."
LINE_UNIT_PATTERN = r"[^\n]*+\n|[^\n]++"

PLAIN = "plain"
_PARTS = ("prefix", "middle", "suffix")
# The order in which each form writes the parts, every one behind its sentinel.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        validate_markers(list(vars(self).values()))


def _seeded_random_values(seed: int) -> Column:
    """Four unsigned 32-bit numbers per document."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), "text")), 256
    )
    return array(
        *(conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4))
    )


def _select_by_format(form: Column, values: dict[str, Column]) -> Column:
    return coalesce(*(when(form == name, value) for name, value in values.items()))


def _build_replacement(order: tuple[str, ...], sentinels: Sentinels) -> Column:
    """The replacement that writes the captured parts in that order."""
    quoted = {
        part: mark.replace("\\", "\\\\").replace("$", r"\$")
        for part, mark in vars(sentinels).items()
    }
    return lit("".join(f"{quoted[part]}${{{part}}}" for part in order))


def extract_fim_part(
    part: str, output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The ``prefix``, ``middle`` or ``suffix`` in an output of that form; null if it is plain."""
    marks = vars(sentinels)
    onward = substring_index(output, marks[part], -1)

    def up_to_the_next(order: tuple[str, ...]) -> Column:
        later = order[order.index(part) + 1 :]
        return substring_index(onward, marks[later[0]], 1) if later else onward

    return _select_by_format(
        form, {name: up_to_the_next(order) for name, order in FIM_FORMATS.items()}
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The exact text that an output of that form was made from."""
    return when(form == PLAIN, output).otherwise(
        concat(*(extract_fim_part(p, output, form, sentinels) for p in _PARTS))
    )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    unit: str = WORD_UNIT_PATTERN,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Each document's ``doc_id``, its number of units ``n``, its ``form`` and its ``output``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these suffix first and the rest prefix first. Both
    cuts are uniform over the ``n + 1`` places between units, so any part may be empty, and the middle is if they tie.
    The other documents stay ``plain``, as do those that are empty or hold a sentinel, so ``restored`` is always exact.

    Every input row gives one row, and other columns are ignored. A null text is empty. Rows that repeat an id share
    its draws, and a row without id draws by its text. The match never backtracks, so a text of any length takes time
    in proportion to it and no stack.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(
            f"Expected percentages from 0 to 100; got {percent} and {spm_percent}."
        )
    text = col("text")
    draws = col("draws")
    form = col("form")
    is_unfit = reduce(or_, map(text.contains, vars(sentinels).values()), text == "")
    drawn_form = when(is_unfit | (draws[2] % 100 >= percent), PLAIN).when(
        draws[3] % 100 < spm_percent, "spm"
    )
    one_cut, other_cut = (draws[place] % (col("n") + 1) for place in (0, 1))

    def units(name: str, count: Column) -> Column:
        return concat(lit(f"(?<{name}>(?:{unit}){{"), count.cast("string"), lit("}+)"))

    prefix = units("prefix", least(one_cut, other_cut))
    middle = units("middle", F.abs(one_cut - other_cut))
    pattern = concat(lit(r"(?s)\A"), prefix, middle, lit("(?<suffix>.*+)"))
    layout = _select_by_format(
        form,
        {
            name: _build_replacement(order, sentinels)
            for name, order in FIM_FORMATS.items()
        },
    )
    output = when(form == PLAIN, text).otherwise(regexp_replace(text, pattern, layout))
    return (
        select_id_and_text(docs)
        .withColumns(
            {
                "n": regexp_count(text, lit(f"(?s){unit}")).cast("long"),
                "draws": _seeded_random_values(seed),
            }
        )
        .withColumn("form", drawn_form.otherwise("psm"))
        .select("doc_id", "n", "form", evaluated_once(output).alias("output"))
    )
