"""Align the tokens of two tokenizers and learn a mapping between their token ids from a corpus.

The mapping is needed to distil a model into one with a different vocabulary, or to transfer its embeddings. Most groups
have one token per side, with identical bytes. An *identity map* from A ids to B ids detects these pairs, which are
counted in vocabulary-sized vectors. Only irregular pairs are shuffled, and only after pre-aggregation in each task, so
neither a frequent pair nor a heavily duplicated text creates a hot key. Texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
)

from fleetlens.llm.batches import (
    count_unique,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
    iter_batch_slices,
)
from fleetlens.llm.corpus import select_id_and_text, configure_small_batches
from fleetlens.llm.token_groups import (
    TokenAligner,
    Links,
    flatten_groups,
    extract_links,
)
from fleetlens.llm.tokens import default_tokenizer_file
from fleetlens.operators.joins import balanced_join
from fleetlens.sources.scratch import materialize

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
# The most frequent pairs are broadcast, at 16 bytes each. Counts for the remaining pairs are looked up with a join.
MAX_BROADCAST_PAIRS = 1_000_000

# A row index within a batch slice and a pair of ids pack into 63 bits.
_ID_BITS = 22
_PAIR_BITS = 2 * _ID_BITS
_PAIRS_PER_FLUSH = 500_000
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"pair": pa.int64(), "documents": pa.int64(), "identity": pa.list_(pa.int64())}
)
_SCORES_SCHEMA = """
    row_id BIGINT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT,
    count_sum BIGINT, rare ARRAY<STRUCT<pair BIGINT, times BIGINT, best BIGINT>>"""


@dataclass(frozen=True)
class TokenAlignment:
    """An aligned corpus. The materialized ``table`` has a ``doc_id``, ``groups`` and unique ``row_id`` per document."""

    table: DataFrame
    identity_map: np.ndarray


@dataclass(frozen=True)
class PairCounts:
    """Document frequency of each linked id pair.

    ``identity`` holds the counts of identity-map pairs, indexed by A id. The materialized ``irregular`` has the rest.
    """

    identity_map: np.ndarray
    identity: np.ndarray
    irregular: DataFrame

    def table(self) -> DataFrame:
        """Return every linked (``a_id``, ``b_id``) pair with its document frequency in ``documents``."""
        a_ids = np.flatnonzero(self.identity).astype(np.int32)
        identity_pairs = pa.table(
            {
                "a_id": a_ids,
                "b_id": self.identity_map[a_ids],
                "documents": self.identity[a_ids],
            }
        )
        spark = self.irregular.sparkSession
        return spark.createDataFrame(identity_pairs).unionByName(
            self.irregular.drop("pair")
        )

    def translations(self) -> DataFrame:
        """Return the ``b_id`` linked to each ``a_id`` in the most ``documents``, breaking ties by smallest ``b_id``."""
        best_b_id = min_by("b_id", struct(-col("documents"), "b_id")).alias("b_id")
        return (
            self.table()
            .groupBy("a_id")
            .agg(best_b_id, F.max("documents").alias("documents"))
        )


def _align(
    batches: Iterator[pa.RecordBatch], worker_state: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Align each batch of texts. The aligner is cached in a broadcast value so that later tasks can reuse it."""
    state = worker_state.value
    for batch in iter_batch_slices(batches):
        if "aligner" not in state:
            state["aligner"] = TokenAligner(*state["files"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "groups": state["aligner"].groups_of(batch["text"]),
            }
        )


def align_documents(
    docs: DataFrame, a_file: str | None = None, b_file: str | None = None
) -> TokenAlignment:
    """Encode each full text once with both tokenizers and materialize its groups. The files are read on the driver.

    A encodes the text with a leading space; B adds that space itself. Neither adds special tokens, and special token
    strings are treated as plain text. A text has no tokens if it is null, empty, or does not round-trip through both
    tokenizers. Each input row yields one output row, even with a null or duplicate id; other columns are ignored.
    """
    configure_small_batches(docs.sparkSession)
    a_path = Path(a_file or default_tokenizer_file(A_FILE))
    b_path = Path(b_file or default_tokenizer_file(B_FILE))
    file_contents = a_path.read_text(encoding="utf-8"), b_path.read_bytes()
    align_partition = partial(
        _align,
        worker_state=docs.sparkSession.sparkContext.broadcast({"files": file_contents}),
    )
    aligned_df = select_id_and_text(docs).mapInArrow(
        align_partition, "doc_id BIGINT, groups BINARY"
    )
    materialized_df = materialize(
        aligned_df.withColumn("row_id", monotonically_increasing_id())
    )
    return TokenAlignment(materialized_df, TokenAligner(*file_contents).identity_map())


def _decode_group_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, column="groups"):
        signed_ids, text_offsets = flatten_groups(batch["groups"])
        side_offsets = find_run_boundaries(signed_ids < 0)
        a_ids = to_list_array(
            signed_ids[signed_ids >= 0], lengths_to_offsets(np.diff(side_offsets)[::2])
        )
        b_ids = to_list_array(
            ~signed_ids[signed_ids < 0], lengths_to_offsets(np.diff(side_offsets)[1::2])
        )
        groups = pa.StructArray.from_arrays([a_ids, b_ids], ["a_ids", "b_ids"])
        groups_by_text = to_list_array(
            groups, np.searchsorted(side_offsets, text_offsets) // 2
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "groups": groups_by_text})


def decode_groups(alignment: TokenAlignment) -> DataFrame:
    """Return each document's ``doc_id`` and ``groups``, decoded to an ordered array of ``a_ids``/``b_ids`` structs."""
    schema = "doc_id BIGINT, groups ARRAY<STRUCT<a_ids ARRAY<INT>, b_ids ARRAY<INT>>>"
    return alignment.table.mapInArrow(_decode_group_batches, schema)


def format_groups(groups: pa.Array) -> pa.Array:
    """Format serialized groups as strings: ``5,6|7;8|9`` aligns A ids 5 and 6 with B id 7, then 8 with 9."""
    signed_ids, text_offsets = flatten_groups(groups)
    is_b = signed_ids < 0
    separator_codes = np.where(is_b == np.roll(is_b, -1), 0, 1 + is_b).astype(np.int32)
    separator_codes[text_offsets[1:][np.diff(text_offsets) > 0] - 1] = 3
    tokens = pa.array(
        np.where(is_b, ~signed_ids, signed_ids) << 2 | separator_codes
    ).dictionary_encode()
    distinct = tokens.dictionary.to_numpy()
    id_strings = pa.array(distinct >> 2).cast(pa.string())
    separators = pa.array([",", "|", ";", ""]).take(distinct & 3)
    return pc.binary_join(
        to_list_array(
            pc.binary_join_element_wise(id_strings, separators, "").take(
                tokens.indices
            ),
            text_offsets,
        ),
        "",
    )


def _pack_pair_keys(links: Links) -> np.ndarray:
    return links.a_ids.astype(np.int64) << _ID_BITS | links.b_ids


def _count_document_frequency(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the number of rows that contain each."""
    distinct_keys, _ = count_unique(values.astype(np.int64) << 63 - _PAIR_BITS | rows)
    values = distinct_keys >> 63 - _PAIR_BITS
    run_offsets = find_run_boundaries(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)


def _sum_pair_counts(counts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by("pair", use_threads=False)
        .aggregate([("documents", "sum")])
    )
    for batch in sums.to_batches():
        null_vectors = pa.nulls(
            len(batch), _PARTIAL_COUNTS_SCHEMA.field("identity").type
        )
        yield pa.record_batch(
            [batch["pair"], batch["documents_sum"], null_vectors],
            _PARTIAL_COUNTS_SCHEMA,
        )


def _count(
    batches: Iterator[pa.RecordBatch], identity_map: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts: a row per irregular ``pair`` per flush, and one ``identity`` vector row."""
    identity_counts = np.zeros(len(identity_map), np.int64)
    pending = []
    for batch in iter_batch_slices(batches, column="groups"):
        identity_links, irregular_links = extract_links(
            *flatten_groups(batch["groups"]), identity_map
        )
        a_ids, doc_counts = _count_document_frequency(
            identity_links.a_ids, identity_links.rows
        )
        identity_counts[a_ids] += doc_counts
        pending.append(
            pa.record_batch(
                list(
                    _count_document_frequency(
                        _pack_pair_keys(irregular_links), irregular_links.rows
                    )
                ),
                ["pair", "documents"],
            )
        )
        if sum(map(len, pending)) > _PAIRS_PER_FLUSH:
            yield from _sum_pair_counts(pending)
            pending = []
    if pending:
        yield from _sum_pair_counts(pending)
    if identity_counts.any():
        yield pa.record_batch(
            [[None], [None], to_list_array(identity_counts, [0, len(identity_counts)])],
            _PARTIAL_COUNTS_SCHEMA,
        )


def _collect_counts_by_a_id(counts_df: DataFrame, size: int) -> np.ndarray:
    """Collect ``documents`` into a dense vector. With one row per ``a_id``, the vocabulary size bounds the collect."""
    collected = counts_df.toArrow()
    vector = np.zeros(size, np.int64)
    vector[collected["a_id"].to_numpy()] = collected["documents"].to_numpy()
    return vector


def count_pairs(alignment: TokenAlignment) -> PairCounts:
    """Compute the document frequency of each id pair. Every row counts as a document, including duplicate texts."""
    count_partition = partial(_count, identity_map=alignment.identity_map)
    schema = "pair BIGINT, documents BIGINT, identity ARRAY<BIGINT>"
    partial_counts_df = materialize(
        alignment.table.select("groups").mapInArrow(count_partition, schema)
    )
    total = F.sum("documents").alias("documents")
    pair = col("pair")
    identity_df = partial_counts_df.select(
        posexplode("identity").alias("a_id", "documents")
    ).where("documents > 0")
    id_columns = {
        "a_id": shiftright(pair, _ID_BITS).cast("int"),
        "b_id": (pair % (1 << _ID_BITS)).cast("int"),
    }
    return PairCounts(
        alignment.identity_map,
        _collect_counts_by_a_id(
            identity_df.groupBy("a_id").agg(total), len(alignment.identity_map)
        ),
        materialize(
            partial_counts_df.where(pair.isNotNull())
            .groupBy(pair)
            .agg(total)
            .withColumns(id_columns)
        ),
    )


def _collect_frequent_pairs(irregular_df: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent pairs, sorted by ``pair``.

    The minimum ``documents`` count is the smallest power of two that leaves at most ``limit`` pairs.
    """
    bucket = length(F.bin("documents"))
    histogram = sorted(irregular_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, running_total in zip(
            histogram, np.cumsum([row[1] for row in histogram])
        )
        if running_total <= limit
    ]
    return (
        irregular_df.where(bucket.isin(top_buckets))
        .select("pair", "documents")
        .toArrow()
        .sort_by("pair")
    )


def _sum_per_text(values: np.ndarray, rows: np.ndarray, n_texts: int) -> np.ndarray:
    sums = np.zeros(n_texts, np.int64)
    np.add.at(sums, rows, values)
    return sums


def _aggregate_rare_links(
    rare_links: Links, max_counts: np.ndarray, n_texts: int
) -> pa.Array:
    """Return each text's distinct pairs, with their link count (``times``) and their A id's max count (``best``)."""
    keys, inverse = np.unique(
        rare_links.rows.astype(np.int64) << _PAIR_BITS | _pack_pair_keys(rare_links),
        return_inverse=True,
    )
    pairs = keys % (1 << _PAIR_BITS)
    fields = [
        pairs,
        _sum_per_text(rare_links.times, inverse, len(keys)),
        max_counts[pairs >> _ID_BITS],
    ]
    text_offsets = np.searchsorted(keys >> _PAIR_BITS, np.arange(n_texts + 1))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["pair", "times", "best"]), text_offsets
    )


def _score(
    batches: Iterator[pa.RecordBatch], tables: Broadcast
) -> Iterator[pa.RecordBatch]:
    identity_map, identity_counts, max_counts, frequent_pairs, frequent_counts = (
        tables.value
    )
    for batch in iter_batch_slices(batches, column="groups"):
        signed_ids, text_offsets = flatten_groups(batch["groups"])
        identity_links, irregular_links = extract_links(
            signed_ids, text_offsets, identity_map
        )
        pairs = pa.array(_pack_pair_keys(irregular_links)).dictionary_encode()
        indices = np.searchsorted(frequent_pairs, pairs.dictionary)
        irregular_counts = np.where(
            frequent_pairs[indices] == pairs.dictionary, frequent_counts[indices], 0
        )[pairs.indices]
        sums = np.zeros((3, len(batch)), np.int64)
        for links, counts in (
            (identity_links, identity_counts[identity_links.a_ids]),
            (irregular_links, irregular_counts),
        ):
            for total, weight in zip(
                sums, (1, counts == max_counts[links.a_ids], counts)
            ):
                total += _sum_per_text(links.times * weight, links.rows, len(batch))
        side_offsets = find_run_boundaries(signed_ids < 0)
        group_offsets = np.searchsorted(side_offsets, text_offsets) // 2
        n_a, n_b = (
            np.diff(lengths_to_offsets(np.diff(side_offsets)[side::2])[group_offsets])
            for side in (0, 1)
        )
        rare_pairs = _aggregate_rare_links(
            irregular_links.where(irregular_counts == 0), max_counts, len(batch)
        )
        columns = [
            batch["row_id"],
            batch["doc_id"],
            n_a,
            n_b,
            np.diff(group_offsets),
            *sums,
            rare_pairs,
        ]
        yield pa.record_batch(
            columns,
            "row_id doc_id n_a n_b n_groups n_links n_best count_sum rare".split(),
        )


def score_documents(
    alignment: TokenAlignment,
    counts: PairCounts,
    max_broadcast: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Score how typical each document's alignment is, keyed by ``row_id`` and ``doc_id``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best`` counts the links
    whose pair has the highest count for its A id, including ties, and ``count_sum`` sums the pair counts of all links.
    A document without tokens gets zeros. ``max_broadcast`` affects only the lookup strategy, not the result.
    """
    spark = alignment.table.sparkSession
    max_irregular_df = counts.irregular.groupBy("a_id").agg(
        F.max("documents").alias("documents")
    )
    max_counts = np.maximum(
        counts.identity, _collect_counts_by_a_id(max_irregular_df, len(counts.identity))
    ).clip(min=1)
    frequent_pairs = _collect_frequent_pairs(counts.irregular, max_broadcast)
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    lookup_arrays = np.append(frequent_pairs["pair"], 1 << _PAIR_BITS), np.append(
        frequent_pairs["documents"], 0
    )
    tables = spark.sparkContext.broadcast(
        (counts.identity_map, counts.identity, max_counts, *lookup_arrays)
    )
    scored_df = alignment.table.mapInArrow(
        partial(_score, tables=tables), _SCORES_SCHEMA
    )
    if len(frequent_pairs) == counts.irregular.count():
        return scored_df.drop("rare")

    scored_df = materialize(scored_df)
    link_count = col("times")
    rare_scores_df = (
        balanced_join(
            scored_df.select("row_id", inline("rare")),
            counts.irregular.select("pair", "documents"),
            ["pair"],
        )
        .groupBy("row_id")
        .agg(
            F.sum(when(col("documents") == col("best"), link_count)).alias(
                "more_n_best"
            ),
            F.sum(link_count * col("documents")).alias("more_count_sum"),
        )
    )
    totals = {
        name: col(name) + coalesce(f"more_{name}", lit(0))
        for name in ("n_best", "count_sum")
    }
    base_scores_df = scored_df.drop("rare")
    return (
        base_scores_df.join(rare_scores_df, "row_id", "left")
        .withColumns(totals)
        .select(base_scores_df.columns)
    )
