"""Format conversations for training, with a loss mask over the text that the model should learn.

A *turns* table has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns are numbered with a
range-partitioned window and rendered in *parts* of bounded size, so even a heavily skewed conversation is distributed
across many tasks. A typical conversation fits in a single part, and its text is shuffled once.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    length,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fleetlens.llm.corpus import to_valid_utf8
from fleetlens.llm.markers import validate_markers, unescaped
from fleetlens.llm.template_compiler import ConversationRejectedError, Template
from fleetlens.operators.ordered import count_before, count_in_group, over_groups

DEFAULT_CHAT_TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape ~ text_start }}
    {%- if message.role in learned_roles -%}
        {% generation %}{{ message.content | escape }}{{ turn_end if learn_turn_end }}{% endgeneration %}
        {{- turn_end if not learn_turn_end }}
    {%- else -%}
        {{ message.content | escape ~ turn_end }}
    {%- endif -%}
    {{ "\\n" }}
{%- endfor -%}
{{ turn_start ~ prompt_role | escape ~ text_start if prompt_role }}"""

# Per-turn overhead added to the role and text lengths when sizing a part.
TURN_OVERHEAD_CHARS = 64

_RENDERED_SCHEMA = "STRUCT<text STRING, loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, refusal STRING>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARSED_SCHEMA = (
    "STRUCT<turns ARRAY<STRUCT<role STRING, text STRING>>, loss_text STRING>"
)
_TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class TurnMarkers:
    """Turn delimiters used by ``DEFAULT_CHAT_TEMPLATE``."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self):
        validate_markers(list(vars(self).values()))


def build_chat_template(
    markers: TurnMarkers = TurnMarkers(),
    learned_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    prompt_role: str | None = None,
) -> Template:
    """Build the default chat template, whose output ``parse_formatted_conversations`` can parse.

    If ``prompt_role`` is set, the output ends with a generation prompt for that role.
    """
    options = {
        "learned_roles": learned_roles,
        "learn_turn_end": learn_turn_end,
        "prompt_role": prompt_role,
    }
    return Template(
        DEFAULT_CHAT_TEMPLATE, list(vars(markers).values()), **vars(markers), **options
    )


def _group_turns_into_parts(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Collect the ordered ``messages`` of each part. Sort keys are kept short because they define the range bounds."""
    tiebreakers = {
        "unnumbered": col("turn").isNull(),
        "digest": md5("content"),
        "copy": monotonically_increasing_id(),
    }
    turn_size = length("role") + length("content") + TURN_OVERHEAD_CHARS
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8().alias("content"),
    )
    normalized_df = normalized_df.withColumns(tiebreakers)
    numbered_df = over_groups(
        normalized_df,
        ["conv_id"],
        ["unnumbered", "turn", "role", "digest", "copy"],
        # Materializes rows before they are range-partitioned, so the ids that distinguish duplicates stay stable.
        cuts_from=normalized_df,
        place=count_before(),
        total_turns=count_in_group(),
        chars_before=count_before(turn_size),
    )
    messages = sort_array(
        collect_list(struct("place", struct("role", "content").alias("message")))
    )["message"]
    return numbered_df.groupBy("conv_id", expr(f"chars_before DIV {part_chars}")).agg(
        F.min("place").alias("first_turn"),
        count("*").alias("n_turns"),
        F.max("total_turns").alias("total_turns"),
        messages.alias("messages"),
    )


def format_conversations(
    turns_df: DataFrame, template: Template | None = None, part_chars: int = 1 << 20
) -> DataFrame:
    """Render each conversation with ``template``, which defaults to ``build_chat_template()``.

    Returns one row per conversation part, with ``conv_id``, ``first_turn`` (zero-based index), ``n_turns``,
    ``total_turns``, ``text`` and ``loss_spans`` (end-exclusive code point offsets into ``text``). A new part starts
    after about ``part_chars`` characters; a turn is never split. Concatenating the parts in ``first_turn`` order gives
    the full rendered conversation. If the template rejects a part, ``refusal`` holds the reason and ``text`` is null.

    Each input row is a turn, including duplicates. Turns are ordered by ``turn`` with nulls last, then by role, then
    by the MD5 hash of the text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    template = template or build_chat_template()

    def render_part(messages: pa.ListScalar, first_turn: int, total_turns: int) -> dict:
        try:
            rendered = template.render(messages.as_py(), first_turn, total_turns)
        except ConversationRejectedError as error:
            return {"refusal": str(error)}
        return {"text": rendered.text, "loss_spans": rendered.spans}

    @arrow_udf(_RENDERED_SCHEMA)
    def render_udf(
        messages: pa.Array, first_turns: pa.Array, turn_totals: pa.Array
    ) -> pa.Array:
        parts = map(
            render_part, messages, first_turns.to_pylist(), turn_totals.to_pylist()
        )
        return pa.array(
            parts,
            pa.struct(
                {
                    "text": pa.string(),
                    "loss_spans": _SPANS_ARROW_TYPE,
                    "refusal": pa.string(),
                }
            ),
        )

    rendered_df = _group_turns_into_parts(turns_df, part_chars).withColumn(
        "rendered", render_udf("messages", "first_turn", "total_turns")
    )
    return rendered_df.select(
        "conv_id", "first_turn", "n_turns", "total_turns", "rendered.*"
    )


def parse_formatted_conversations(
    parts_df: DataFrame, markers: TurnMarkers = TurnMarkers()
) -> DataFrame:
    """Add ``turns`` and ``loss_text``, parsed from the ``text`` and ``loss_spans`` of the default chat template.

    Both columns are unescaped, so the original input round-trips exactly, even if it contained turn markers.
    """
    turn_pattern = re.compile(
        "(.*?)".join(map(re.escape, vars(markers).values())), re.DOTALL
    )

    def parse_part(text: pa.StringScalar, spans: pa.ListScalar) -> dict:
        text = text.as_py()
        return {
            "turns": [
                tuple(map(unescaped, groups)) for groups in turn_pattern.findall(text)
            ],
            "loss_text": "".join(
                unescaped(text[span["start"] : span["end"]]) for span in spans.as_py()
            ),
        }

    @arrow_udf(_PARSED_SCHEMA)
    def parse_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_part, texts, spans),
            pa.struct({"turns": _TURNS_ARROW_TYPE, "loss_text": pa.string()}),
        )

    return parts_df.withColumn("_read", parse_udf("text", "loss_spans")).select(
        *parts_df.columns, "_read.*"
    )
