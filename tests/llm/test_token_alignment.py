import hashlib
import json
import random
import re
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm import queries, token_alignment
from fleetlens.llm.token_alignment import (
    A_FILE,
    B_FILE,
    align_documents,
    count_pairs,
    decode_groups,
    score_documents,
)
from fleetlens.llm.token_groups import GROUP_DTYPE, TokenAligner
from fleetlens.llm.tokens import default_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    documents_from_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\u00a0",
        "\u0085",
        "\u3000",
        "\u180e",
        "\ufeff",
        "\x1c",
        "\x00",
    ),
    *(
        "the",
        "a",
        "ab",
        "ba",
        "Über",
        "'s",
        "'",
        "12",
        "...",
        "😀",
        "漢字",
        "e\u0301",
        "ﬁ",
    ),
    *("<s>", "<0x41>", "<|endoftext|>"),
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(n).choices(FRAGMENTS, k=n % 14)) for n in range(3000)
]
# The two tokenizers split repeated runs like these at different offsets, producing long alignment groups.
RUNS = [
    "x" + "ab" * 300,
    "a" * 2001,
    "=" * 999,
    "b" + "ha" * 500,
    "under\u2581score",
    "\u2581",
]


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that runs both tokenizers on the full text and groups tokens by shared byte offsets."""
    a_tokenizer = Tokenizer.from_file(default_tokenizer_file(A_FILE))
    b_tokenizer = SentencePieceProcessor(model_file=default_tokenizer_file(B_FILE))
    a_tokenizer.encode_special_tokens = True
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(n): n for n in printable_bytes}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, b_tokenizer.encode(text or "")
        token_bytes = [
            bytes(map(char_to_byte.get, a_tokenizer.id_to_token(n))) for n in ids[0]
        ], [piece_to_bytes(b_tokenizer.id_to_piece(n)) for n in ids[1]]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
        sides = ([[]], [[]])
        for side, side_ids, side_ends in zip(sides, ids, end_offsets):
            for token_id, end in zip(side_ids, side_ends):
                side[-1].append(token_id)
                side += [[]] * (end in shared_offsets)
        return list(zip(*sides))[:-1]

    return align_text


def reference_links(groups: list[tuple]) -> Counter:
    return Counter(pair for a_ids, b_ids in groups for pair in product(a_ids, b_ids))


def reference_scores(aligned_docs: list[tuple]) -> list[tuple]:
    links_per_doc = [reference_links(groups) for _, groups in aligned_docs]
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freqs = Counter()
    for (a_id, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], doc_freq)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(count * doc_freqs[pair] for pair, count in links.items()),
        )
        for (doc_id, groups), links in zip(aligned_docs, links_per_doc)
    ]


def spelt(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def stored(
    spark, groups_per_doc: list[list[tuple]], identity_map: list[int]
) -> token_alignment.TokenAlignment:
    encoded_docs = (
        [n for a_ids, b_ids in groups for n in (*a_ids, *(~b_id for b_id in b_ids))]
        for groups in groups_per_doc
    )
    rows = [
        (n, pa.array(encoded, pa.int32()).to_numpy().astype(GROUP_DTYPE).tobytes(), n)
        for n, encoded in enumerate(encoded_docs)
    ]
    groups_df = documents(spark, rows, "doc_id BIGINT, groups BINARY, row_id BIGINT")
    return token_alignment.TokenAlignment(
        groups_df, pa.array(identity_map, pa.int32()).to_numpy()
    )


@pytest.mark.parametrize(
    "normalizer",
    [None, {"type": "Replace", "pattern": {"String": "absent"}, "content": "x"}],
)
def test_groups_match_full_text_reference_with_and_without_word_cache(
    plain_groups, normalizer
):
    tokenizer_config = json.loads(
        Path(default_tokenizer_file(A_FILE)).read_text(encoding="utf-8")
    )
    b_model = Path(default_tokenizer_file(B_FILE)).read_bytes()
    aligner = TokenAligner(
        json.dumps(tokenizer_config | {"normalizer": normalizer}), b_model
    )
    assert aligner.is_wordwise == (normalizer is None)
    for texts in (
        [*RUNS, *EDGE_CASE_TEXTS[:2000]],
        EDGE_CASE_TEXTS[1000:],
        EDGE_CASE_TEXTS[:50],
        [""],
        ["\u2581"],
    ):
        actual = token_alignment.format_groups(aligner.groups_of(pa.array(texts)))
        assert actual.to_pylist() == [spelt(plain_groups(text)) for text in texts]


def test_query_matches_reference_scores(spark, plain_groups, sample_table, tmp_path):
    sample_rows = [
        tuple(row)
        for row in sample_table("documents").select("doc_id", "text").take(150)
    ]
    rows = [*EDGE_CASE_ROWS, *sample_rows, *enumerate([*RUNS, *EDGE_CASE_TEXTS[:300]])]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    aligned_docs = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    digests = (
        hashlib.sha256(spelt(groups).encode()).hexdigest() if groups else ""
        for _, groups in aligned_docs
    )
    expected = (
        (*scores, digest)
        for scores, digest in zip(reference_scores(aligned_docs), digests)
    )
    assert sorted_rows(
        queries.aligned_tokens(spark, str(tmp_path)).collect()
    ) == sorted_rows(expected)


def test_counts_and_scores_are_independent_of_broadcast_threshold(spark, plain_groups):
    texts = [*EDGE_CASE_TEXTS[:400], *["the same text"] * 200]
    alignment = align_documents(documents_from_texts(spark, texts))
    aligned_docs = list(enumerate(map(plain_groups, texts)))
    assert [
        (row.doc_id, list(map(tuple, row.groups)))
        for row in sorted(decode_groups(alignment).collect())
    ] == aligned_docs
    counts = count_pairs(alignment)
    expected = Counter(
        pair for _, groups in aligned_docs for pair in reference_links(groups)
    )
    assert sorted(map(tuple, counts.table().collect())) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
    assert counts.identity.any()
    assert all(
        counts.identity_map[row.a_id] != row.b_id for row in counts.irregular.collect()
    )
    for max_broadcast in (0, 40):
        scores_df = score_documents(alignment, counts, max_broadcast).drop("row_id")
        assert sorted(map(tuple, scores_df.collect())) == reference_scores(aligned_docs)


def test_identity_pair_counts_once_per_document_and_all_ties_count_as_best(spark):
    groups_per_doc = [[([0], [5]), ([0, 1], [6, 5])], [([0], [6])], []]
    alignment = stored(spark, groups_per_doc, [5, -1])
    counts = count_pairs(alignment)
    assert sorted_rows(counts.table().collect()) == [
        (0, 5, 1),
        (0, 6, 2),
        (1, 5, 1),
        (1, 6, 1),
    ]
    assert sorted_rows(counts.translations().collect()) == [(0, 6, 2), (1, 5, 1)]
    scores = score_documents(alignment, counts).drop("row_id").collect()
    assert sorted_rows(scores) == [
        (0, 3, 3, 2, 5, 3, 6),
        (1, 1, 1, 1, 1, 1, 2),
        (2, 0, 0, 0, 0, 0, 0),
    ]


def test_large_group_links_are_counted_without_materializing_cross_product(spark):
    alignment = stored(
        spark, [[([0] * 300_000 + [1], [5] * 200_000)], [([0] * 9, [5] * 9)]], [5, -1]
    )
    scores = (
        score_documents(alignment, count_pairs(alignment))
        .select("n_links", "n_best", "count_sum")
        .collect()
    )
    assert sorted(map(tuple, scores)) == [
        (81, 81, 162),
        (60_000_200_000, 60_000_200_000, 120_000_200_000),
    ]


def test_empty_input_returns_no_rows(no_docs):
    alignment = align_documents(no_docs)
    counts = count_pairs(alignment)
    assert (
        score_documents(alignment, counts).collect()
        == counts.translations().collect()
        == []
    )
