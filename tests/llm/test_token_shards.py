import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import queries
from fleetlens.llm.grammar import compress
from fleetlens.llm.shard_file import DOCUMENT_DTYPE, ShardReader, write_shard
from fleetlens.llm.token_shards import (
    read_manifest,
    read_token_store,
    write_token_store,
)
from fleetlens.llm.tokens import default_tokenizer_file, load_encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents_from_texts,
    random_text,
)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name, is_wordwise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizers_library(spark, name, is_wordwise):
    path = str(Path(default_tokenizer_file()).with_name(name))
    rng = random.Random(0)
    fragments = [
        *map(chr, range(256)),
        *"İΣ\u030c\u0338\u2003😀漢",
        "<|endoftext|>",
        *["'s", "'T", "Word", ".", "!"] * 20,
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices([*fragments, *" " * 120], k=30)) for _ in range(2000)),
    ]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = load_encoder(spark, 7, path)
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.is_wordwise == is_wordwise
    assert [
        token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])
    ] == [[*encoding.ids, 7] for encoding in encodings]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 60)
        ),
        min_size=1,
    )
)
def test_grammar_compression_round_trips(runs):
    ids = np.concatenate([pattern * repeats for pattern, repeats in runs]).astype(
        np.uint32
    )
    grammar, symbols = compress(ids)
    assert grammar.expand(symbols, 0, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("alphabet", [1, 300, 70_000])
def test_shard_supports_random_access_reads(alphabet):
    rng = np.random.default_rng(0)
    phrases = rng.integers(0, alphabet, (200, 16))
    ids = np.concatenate(
        [np.arange(alphabet), *phrases[rng.integers(0, 200, 20_000)]]
    ).astype(np.uint32)
    sink = pa.BufferOutputStream()
    write_shard(sink, np.array([(1, True, len(ids))], DOCUMENT_DTYPE), ids)
    assert sink.tell() < ids.nbytes / 2
    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    for start, stop in [
        (0, len(ids)),
        (0, 1),
        (len(ids) - 1, len(ids)),
        *np.sort(rng.integers(0, len(ids), (20, 2))),
    ]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])


def test_range_read_returns_overlapping_documents(spark):
    store_dir = write_token_store(
        documents_from_texts(spark, [random_text(n, 50) for n in range(200)]),
        2,
        shard_tokens=1000,
    )
    all_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    range_df = read_token_store(
        spark, store_dir, all_rows[40].start - 1, all_rows[90].start
    )
    assert (
        read_manifest(spark, store_dir).count() > 10
        and range_df.orderBy("start").collect() == all_rows[39:90]
    )


def test_edge_case_rows(spark, odd_docs, no_docs, encode, as_if_huge):
    rows = (
        read_token_store(spark, write_token_store(odd_docs, 2))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -6,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**63 - 1,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = (
        (doc_id, as_bytes([*encode(text), 2])) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sorted_rows((row.doc_id, row.ids) for row in rows) == sorted_rows(expected)
    assert read_token_store(spark, write_token_store(no_docs, 2)).collect() == []


def test_query_returns_expected_offsets_lengths_and_checksums(
    spark, sample_fleet, sample_table, encode, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_by_doc = {
        row.doc_id: [*encode(row.text), 2]
        for row in sample_table("documents").orderBy("doc_id").collect()
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (
            doc_id,
            start,
            len(ids_by_doc[doc_id]),
            zlib.crc32(as_bytes(ids_by_doc[doc_id])),
        )
        for doc_id, start in zip(ids_by_doc, starts)
    ]
    assert sorted(queries.stored_tokens(spark, sample_fleet).collect()) == expected
