import random
import re
from collections import Counter

from fleetlens.llm import quality, queries
from fleetlens.llm.quality import QualityPolicy, mask_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents_from_texts,
    random_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_metrics(spark, sample_table, tmp_path):
    rng = random.Random(0)
    texts = [row.text for row in sample_table("documents").collect()]
    fragments = ["a", "b ", "B ", "\n", "\r\n", "\u00a0", "\u2028", "😀#", " "]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    documents_from_texts(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and sum(row.kept for row in rows) > 700
    for row in rows:
        assert row[1:6] == measure(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_each_rule_sets_its_failure_bit(spark):
    clean_text = random_text(0, 60) + "."
    lines = [random_text(n, 8) for n in range(10)]
    texts_by_rule = {
        "too_few_words": random_text(0, 49) + ".",
        "repeated_phrases": f"{clean_text} {clean_text}",
        "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh") + ".",
        "long_words": clean_text.replace(" ", "schaften "),
        "symbols": clean_text.replace(" ", "# ", 7),
        "repeated_lines": clean_text + "\nHome." * 3,
        "words_without_letters": " ".join(map(str, range(100, 120))) + f" {clean_text}",
        "capitals": clean_text.upper(),
        "bullet_lines": "".join(f"• {line}.\n" for line in lines),
        "ellipsis_lines": "".join(f"{line}... \n" for line in lines),
        "unfinished_lines": "\n".join(lines),
        "broken_characters": "\ufffd" * 5 + clean_text,
    }
    metrics_df = quality.compute_quality_metrics(
        documents_from_texts(spark, [*texts_by_rule.values(), random_text(0, 50) + "."])
    )
    assert [row.failed_bits for row in metrics_df.collect()] == [
        *map(mask_of, quality.RULES),
        0,
    ]
    assert not re.search(
        "Python|Exchange", metrics_df._jdf.queryExecution().executedPlan().toString()
    )


def test_policies_and_ablation_require_only_precomputed_metrics(spark):
    few_bit, short_bit, symbols_bit = map(
        mask_of, ["too_few_words", "short_words", "symbols"]
    )
    rows = [
        (0, 1),
        (few_bit, 2),
        (few_bit | short_bit, 4),
        (short_bit, 8),
        (short_bit | symbols_bit, 16),
        (few_bit | short_bit | symbols_bit, 32),
    ]
    metrics_df = spark.createDataFrame(rows, "failed_bits BIGINT, n_words BIGINT")
    policy = QualityPolicy(
        7, veto=few_bit, warning=short_bit | symbols_bit, tolerated=1
    )
    assert [
        row.n_words
        for row in quality.apply_policy(metrics_df, policy).where("kept").collect()
    ] == [1, 8]
    assert sorted_rows(quality.run_rule_ablation(metrics_df, [policy]).collect()) == [
        (7, "short_words", 4, 1, 16, [], ["too_few_words", "symbols"]),
        (7, "symbols", 2, 1, 16, ["short_words"], ["too_few_words", "short_words"]),
        (7, "too_few_words", 3, 2, 6, [], ["short_words", "symbols"]),
    ]


def test_edge_case_rows(odd_docs, no_docs):
    rows = (
        quality.compute_quality_metrics(odd_docs)
        .select("doc_id", *METRIC_COLUMNS, "failed_bits")
        .collect()
    )
    assert sorted_rows(row[:-1] for row in rows) == sorted_rows(
        (doc_id, *measure(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert {row.failed_bits for row in rows if not row.n_words} == {
        mask_of("too_few_words")
    }
    assert (
        quality.run_rule_ablation(quality.compute_quality_metrics(no_docs)).collect()
        == []
    )
