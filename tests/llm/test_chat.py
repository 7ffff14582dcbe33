"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from fleetlens.llm import queries
from fleetlens.llm.chat import (
    TurnMarkers,
    format_conversations,
    build_chat_template,
    parse_formatted_conversations,
)
from fleetlens.llm.markers import make_escaper, unescaped
from fleetlens.llm.template_compiler import Template
from fleetlens.llm.template_syntax import Call, Constant, Name, TemplateError, Output
from tests.llm.corpora import (
    documents,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "turn>",
    "/",
    "\\",
    "\n",
    "ok",
    "😀",
    "{{ 1 }}",
    "### Assistant:",
]
CHAT = [
    {"role": role, "content": text}
    for role, text in [("user", " Hi "), ("assistant", "Hello"), ("user", "?")]
]
DEFAULT_SYSTEM_TEMPLATE = """{{ bos }}{% set end = '<|' ~ "end|>\\n" %}
{%- for m in messages %}{# A comment with {{ tags }} and a lone ' #}
    {%- if loop.first and m['role'] != 'system' %}System: be brief{{ end }}{% endif %}
    {%- if (m.role == 'user') != (loop.index0 % 2 == 0) %}{{ raise_exception('roles must alternate') }}{% endif %}
    {{- m.role | capitalize + ': ' }}
    {%- if m.role == 'assistant' %}{% generation %}{{ m.content + end }}{% endgeneration %}
    {%- elif loop.last %}{{ loop.index }}/{{ loop.length }}{{ end }}
    {%- else %}{{ m.content | trim + end }}{% endif %}
{%- endfor %}{{ 'Assistant: ' if add_generation_prompt else '.' }}"""


def each_message(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "", "a\n<text>\\"]
    rows = [
        (
            rng.choice([None, 1, 1, *range(2, 30)]),
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            None,
            *("".join(rng.choices(FRAGMENTS, k=n % 7)) for n in range(300)),
        ]
    ]
    return [
        *rows,
        *rows[:20],
        *[(1, 3, "assistant", "again")] * 150,
        (99, 0, "assistant", random_text(0, 300_000)),
    ]


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            hashlib.md5((row[3] or "").encode()).hexdigest(),
        )

    conversations = {}
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    return conversations


def reference_format(turns: list[tuple[str, str]]) -> str:
    def escape(text: str) -> str:
        text = text.replace("\\", "\\\\")
        return (
            text.replace("<turn>", "<\\turn>")
            .replace("</turn>", "<\\/turn>")
            .replace("<text>", "<\\text>")
        )

    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in turns
    )


def test_template_renders_text_and_generation_spans():
    template = Template(DEFAULT_SYSTEM_TEMPLATE, bos="<s>", add_generation_prompt=True)
    rendered = template.render(CHAT)
    lines = [
        "<s>System: be brief",
        "User: Hi",
        "Assistant: Hello",
        "User: 3/3",
        "Assistant: ",
    ]
    assert rendered.text == "<|end|>\n".join(lines)
    assert [rendered.text[start:end] for start, end in rendered.spans] == [
        "Hello<|end|>\n"
    ]
    assert (
        "".join(template.render([message], n, 3).text for n, message in enumerate(CHAT))
        == rendered.text
    )


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ 7 - 2 - 1 }}{{ 1 + 7 % 4 }}{{ (1 + 7) % 4 }}", "440"),
        (
            "{{ not 1 == 2 and 'yes' or 'no' }}{{ none }}{{ m.missing or '}}' }}",
            "yes}}",
        ),
        (
            "{{ m.role not in ['a', 'b'] }} {{ [m.content] | tojson }} {{ m.role[0] | upper }}",
            'True [" Hi "] U',
        ),
        ("{% set a = 1 %}{% if m.role %}{% set a = 2 %}{% endif %}{{ a }}", "2"),
        (
            "{% set a = 1 %}{% if not m.role %}{% set a = 2 %}{% set b = 3 %}{% endif %}{{ a }}{{ b }}",
            "1",
        ),
        ("{{ m.role or raise_exception('never reached') }}{{ m.__class__ }}", "user"),
    ],
)
def test_evaluates_expressions(body, expected):
    assert Template(each_message(body)).render(CHAT[:1]).text == expected


def test_assignments_are_scoped_to_one_loop_iteration():
    template = Template(
        "{% set n = 0 %}" + each_message("{% set n = n + 1 %}{{ n }}") + "{{ n }}"
    )
    assert template.render(CHAT).text == "1110"


def test_nested_generation_blocks_merge_and_empty_blocks_yield_no_span():
    inner = "{% generation %}{{ m.content | trim if loop.first }}{% endgeneration %}"
    assert Template(each_message(f"-{inner}")).render(CHAT).spans == [(1, 3)]
    nested = "{% generation %}-" + inner + "{% endgeneration %}"
    assert Template(each_message(nested)).render(CHAT[:1]).spans == [(0, 3)]


def test_folds_constants_and_eliminates_dead_branches():
    body = "{% if loud %}{{ m.content | upper }}{% else %}<{{ (name ~ 1 + 1) if false else name | upper }}{% endif %}"
    tree = Template(
        each_message(body + "{{ '>' ~ m.role ~ 2 }}!") + "{{ 'end' if loud }}",
        loud=False,
        name="x",
    ).tree
    role = Call("[]", [Name("m"), Constant("role")])
    assert repr(tree.body) == repr(
        [Output(Constant("<X>")), Output(role), Output(Constant("2!"))]
    )
    assert tree.head == tree.tail == []


@pytest.mark.parametrize(
    "source",
    [
        *map(
            each_message,
            [
                "{{ __import__('os') }}",
                "{{ ''.__class__ }}",
                "{{ m.role.upper() }}",
                "{{ unknown }}",
            ],
        ),
        *map(
            each_message,
            [
                "{{ 'a' * 9 }}",
                "{{ '%9s' % 1 }}",
                "{{ messages }}",
                "{{ m | trim(1) }}",
                "{{ }}",
            ],
        ),
        *map(
            each_message,
            [
                "{% include 'x' %}",
                "{% if m %}",
                "{{ m",
                "{{ [1 2] }}",
                "{% else %}",
                each_message(""),
            ],
        ),
        *("no loop", each_message("") * 2, "{% for m in [1] %}{% endfor %}"),
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_blocks_python_attribute_access_on_message_fields():
    with pytest.raises(TemplateError):
        Template(each_message("{{ m.role.__class__ }}")).render(CHAT)


@given(st.lists(st.sampled_from([*FRAGMENTS, "#", "##"])).map("".join))
def test_escaping_removes_control_strings_and_round_trips(text):
    control_strings = ["<turn>", "</turn>", "###", "### Assistant:"]
    escaped = make_escaper(control_strings)(text)
    assert unescaped(escaped) == text and not any(
        control in escaped for control in control_strings
    )


def test_chat_template_supports_turn_end_loss_and_generation_prompt():
    template = build_chat_template(
        TurnMarkers("[a]", "[b]", "[c]"), learn_turn_end=True, prompt_role="assistant"
    )
    rendered = template.render([{"role": "assistant", "content": "x[c]"}])
    assert (rendered.text, rendered.spans) == (
        "[a]assistant[b]x[\\c][c]\n[a]assistant[b]",
        [(15, 23)],
    )


def test_formatting_uses_one_shuffle_and_round_trips(spark):
    rows = adversarial_turns()
    parts = format_conversations(
        with_conflicting_columns(documents(spark, rows, SCHEMA)).withColumn(
            "place", lit(0)
        )
    )
    assert get_physical_plan(parts).count("Exchange") == 1
    actual = {
        row.conv_id: (row.text, list(map(tuple, row.turns)), row.loss_text)
        for row in parse_formatted_conversations(parts).collect()
    }
    assert actual == {
        conv_id: (
            reference_format(turns),
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in group_conversations(rows).items()
    }


def test_large_conversation_is_split_across_tasks(spark, as_if_huge, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = adversarial_turns()
    parts = format_conversations(documents(spark, rows, SCHEMA), part_chars=500)
    parts = sorted(
        parts.withColumn("task", spark_partition_id()).collect(),
        key=lambda part: part.first_turn,
    )
    for conv_id, turns in group_conversations(rows).items():
        assert "".join(
            part.text for part in parts if part.conv_id == conv_id
        ) == reference_format(turns)
    assert (
        max(part.n_turns for part in parts) <= 8
        and len({part.task for part in parts if part.conv_id == 1}) > 4
    )


def test_rejected_conversation_does_not_fail_the_job(spark):
    turns = documents(spark, [(1, 0, "user", "a"), (2, 0, "assistant", "b")], SCHEMA)
    parts = format_conversations(
        turns, Template(DEFAULT_SYSTEM_TEMPLATE, bos="", add_generation_prompt=False)
    )
    actual = parts.select("conv_id", col("text").isNull(), "refusal").collect()
    assert sorted_rows(actual) == [(1, False, None), (2, True, "roles must alternate")]


def test_digests_cover_single_and_multi_part_conversations(spark):
    long_turns = [
        (conv_id, n, "assistant", f"{n}\\é" * 100_000)
        for conv_id in (None, 100)
        for n in range(8)
    ]
    rows = [*adversarial_turns(), *long_turns]
    expected = []
    for conv_id, turns in group_conversations(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_hash,
                len(loss_text),
                loss_hash,
                len(reference_format(turns)),
            )
        )
    assert sorted_rows(
        queries.conversation_digests(documents(spark, rows, SCHEMA)).collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert queries.conversation_digests(documents(spark, [], SCHEMA)).collect() == []
