"""Encode texts with two tokenizers inside a task, and split both outputs into groups that cover the same bytes.

Tokenizer *A* is a byte-level tokenizer from the ``tokenizers`` library, and *B* is a SentencePiece model that prepends
a space to the text. A group ends at every token boundary the two share. A text's ``groups`` are serialized as a flat
``GROUP_DTYPE`` array: each group's A ids, followed by its B ids bitwise inverted, which makes them negative.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

GROUP_DTYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 64
_SPACE_MARK = "\u2581"
_TRAILING_SPACE_PATTERN = rf"[\pZ\pC{_SPACE_MARK}]$"
# If one side (A or B) of a group has more tokens than this, its ids are deduplicated before pairing.
_LONG_SIDE_THRESHOLD = 8


def get_a_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each id. The vocabulary stores visible bytes as is, and others as code points from 256 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, start=256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def get_b_token_bytes(model: SentencePieceProcessor) -> pa.Array:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    return pa.array(map(decode_token, range(model.get_piece_size())), pa.binary())


def flatten_groups(groups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed ids of all texts' ``groups`` as one flat array, along with the offsets of each text."""
    groups = groups.cast(pa.binary())
    offsets = (
        np.frombuffer(groups.buffers()[1], np.int32, len(groups) + 1, 4 * groups.offset)
        // GROUP_DTYPE.itemsize
    )
    return (
        np.frombuffer(groups.buffers()[2] or b"", GROUP_DTYPE, offsets[-1])[
            offsets[0] :
        ],
        offsets - offsets[0],
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split non-empty texts before each inner space not preceded by whitespace. Return words and per-text offsets."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.append(data == 32, True)
    is_boundary[text_offsets[1:] - 1] = False
    boundaries = np.flatnonzero(is_boundary)
    is_boundary[boundaries[1:]] = ~np.asarray(
        pc.match_substring_regex(
            to_binary_array(data, boundaries).view(pa.string()), _TRAILING_SPACE_PATTERN
        )
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, text_offsets)


class TokenAligner:
    """Aligns the output of both tokenizers within a single worker.

    If neither has a token that spans a word boundary, a text's groups are the concatenation of its words' groups.
    Each word is then aligned once and cached, up to ``MAX_CACHE_BYTES``, which gives the same ids several times faster.
    """

    def __init__(self, a_json: str, b_model: bytes):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(a_json)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = get_a_token_bytes(self._a), get_b_token_bytes(self._b)
        self.is_wordwise = self._keeps_words_apart()
        self._known = pa.schema(
            {"word": pa.string(), "groups": pa.binary()}
        ).empty_table()

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer_config = (
            json.loads(self._a.pre_tokenizer.__getstate__())
            if self._a.pre_tokenizer
            else {}
        )
        return (
            self._a.normalizer is None
            and pre_tokenizer_config.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and all(
                token.special for token in self._a.get_added_tokens_decoder().values()
            )
            and not pc.any(
                pc.match_substring_regex(self._spellings[1], "[^ ] ")
            ).as_py()
        )

    def identity_map(self) -> np.ndarray:
        """Map each A id to the B id with the same bytes, or -1. Regular pieces take priority over byte fallbacks."""
        order = np.argsort(
            [self._b.is_byte(token_id) for token_id in range(len(self._spellings[1]))],
            kind="stable",
        )
        indices = pc.index_in(self._spellings[0], self._spellings[1].take(order))
        return pa.array(order, pa.int32()).take(indices).fill_null(-1).to_numpy()

    def _encode(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the A and B ids of the texts that round-trip through both tokenizers, and a mask of those texts."""
        strings = texts.to_pylist()
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(strings, add_special_tokens=False)
        ]
        b_ids = (
            self._b.encode([string[1:] for string in strings], num_threads=1)
            if strings
            else []
        )
        id_arrays, is_lossless = [
            pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids)
        ], np.ones(len(texts), bool)
        for ids, token_bytes in zip(id_arrays, self._spellings):
            decoded = pc.binary_join(
                to_list_array(token_bytes.take(ids.values), ids.offsets), b""
            )
            is_lossless &= np.asarray(pc.equal(decoded, texts.view(pa.binary())))
        return [
            ids.filter(is_lossless).flatten().to_numpy() for ids in id_arrays
        ], is_lossless

    def _align(self, words: pa.Array, chunk_size: int = 1) -> pa.Array:
        """Return the groups of each space-prefixed string, or null if it does not round-trip through a tokenizer."""
        is_chunk_end = np.array(
            pc.match_substring_regex(words, _TRAILING_SPACE_PATTERN)
        )
        is_chunk_end[chunk_size - 1 :: chunk_size] = is_chunk_end[-1:] = True
        chunk_offsets = np.append(0, np.flatnonzero(is_chunk_end) + 1)
        (a_ids, b_ids), is_lossless = self._encode(
            pc.binary_join(to_list_array(words, chunk_offsets), "")
        )
        is_lossless = np.repeat(is_lossless, np.diff(chunk_offsets))
        token_lengths = (
            pc.binary_length(token_bytes).to_numpy()[ids]
            for ids, token_bytes in zip((a_ids, b_ids), self._spellings)
        )
        a_ends, b_ends = (
            np.cumsum(lengths, dtype=np.int64) for lengths in token_lengths
        )
        shared_ends = a_ends[np.isin(a_ends, b_ends, kind="table")]
        group_ends = shared_ends[
            np.searchsorted(shared_ends, np.concatenate([a_ends, b_ends]))
        ]
        order = np.argsort(group_ends, kind="stable")
        word_offsets = np.searchsorted(
            group_ends[order],
            lengths_to_offsets(pc.binary_length(words).to_numpy() * is_lossless),
            "right",
        )
        groups = to_binary_array(
            np.concatenate([a_ids, ~b_ids])[order].astype(GROUP_DTYPE, copy=False),
            word_offsets,
        )
        if chunk_size == 1 or is_lossless.all():
            return pc.if_else(is_lossless, groups, None)
        return pc.replace_with_mask(
            groups, ~is_lossless, self._align(words.filter(~is_lossless))
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            {"word": cache_misses, "groups": self._align(cache_misses, _WORDS_PER_CALL)}
        )
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup_table = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return (
            lookup_table["groups"]
            .take(pc.index_in(words, lookup_table["word"]))
            .combine_chunks()
        )

    def groups_of(self, texts: pa.Array) -> pa.Array:
        """Return the groups of each non-null text, with a space prepended.

        Texts that are empty or do not round-trip through both tokenizers have no groups.
        """
        is_non_empty = np.asarray(pc.not_equal(texts, ""))
        empty_groups = pa.repeat(b"", len(texts))
        if not is_non_empty.any():
            return empty_groups
        prefixed_texts = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).filter(is_non_empty), " "
        )
        if self.is_wordwise:
            words, text_offsets = _split_into_words(prefixed_texts)
            groups = pc.binary_join(
                to_list_array(
                    self._recall(words.dictionary).take(words.indices), text_offsets
                ),
                b"",
            )
        else:
            groups = self._align(prefixed_texts)
        return pc.replace_with_mask(empty_groups, is_non_empty, groups.fill_null(b""))


@dataclass(frozen=True)
class Links:
    """A/B token pairs that share a group. Entry ``i`` records ``times[i]`` links of its id pair in text ``rows[i]``."""

    rows: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    times: np.ndarray

    def where(self, mask: np.ndarray) -> "Links":
        indices = np.flatnonzero(mask)
        return Links(*(values.take(indices) for values in vars(self).values()))

    @staticmethod
    def joined(parts: Sequence["Links"]) -> "Links":
        return Links(
            *map(np.concatenate, zip(*(vars(part).values() for part in parts)))
        )


def _deduplicate_long_sides(
    signed_ids: np.ndarray, side_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the ids within each long side. Return the ids, the new side offsets and each id's occurrence count.

    Tokenizers can stay misaligned over a long run of one character, creating a group with quadratically many links.
    """
    sizes = np.diff(side_offsets)
    occurrences = np.ones(len(signed_ids), np.int64)
    long_sides = np.flatnonzero(sizes > _LONG_SIDE_THRESHOLD)
    indices = concat_ranges(side_offsets[long_sides], sizes[long_sides])
    keys = np.repeat(long_sides, sizes[long_sides]) << 32 | signed_ids[indices].view(
        np.uint32
    )
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    if len(first_indices) == len(indices):
        return signed_ids, side_offsets, occurrences
    occurrences[indices] = 0
    occurrences[indices[first_indices]] = counts
    signed_ids = signed_ids[occurrences > 0]
    return signed_ids, find_run_boundaries(signed_ids < 0), occurrences[occurrences > 0]


def extract_links(
    signed_ids: np.ndarray, text_offsets: np.ndarray, identity_map: np.ndarray
) -> tuple[Links, Links]:
    """Return the links in the output of ``flatten_groups``, split into identity-map links and irregular links.

    A one-to-one group that matches the identity map takes a single lookup. Only other groups need a cross product.
    """
    side_offsets = find_run_boundaries(signed_ids < 0)
    rows = np.repeat(
        np.arange(len(text_offsets) - 1, dtype=np.int32),
        np.diff(np.searchsorted(side_offsets, text_offsets)) // 2,
    )
    signed_ids, side_offsets, occurrences = _deduplicate_long_sides(
        signed_ids, side_offsets
    )
    a_starts = side_offsets[:-1:2]
    b_starts = side_offsets[1::2]
    ends = side_offsets[2::2]
    first_links = Links(
        rows,
        signed_ids[a_starts],
        ~signed_ids[b_starts],
        occurrences[a_starts] * occurrences[b_starts],
    )
    is_identity = (ends - a_starts == 2) & (
        identity_map[first_links.a_ids] == first_links.b_ids
    )

    irregular_groups = np.flatnonzero(~is_identity)
    a_sizes = (b_starts - a_starts)[irregular_groups]
    b_sizes = (ends - b_starts)[irregular_groups]
    fanout = np.repeat(b_sizes, a_sizes)
    a_indices = np.repeat(concat_ranges(a_starts[irregular_groups], a_sizes), fanout)
    b_indices = concat_ranges(np.repeat(b_starts[irregular_groups], a_sizes), fanout)
    link_counts = occurrences[a_indices] * occurrences[b_indices]
    cross_links = Links(
        np.repeat(rows[irregular_groups], a_sizes * b_sizes),
        signed_ids[a_indices],
        ~signed_ids[b_indices],
        link_counts,
    )
    # A larger group can also link two tokens with identical bytes. That is an identity pair and must be counted as one.
    is_mapped = identity_map[cross_links.a_ids] == cross_links.b_ids
    return Links.joined(
        [first_links.where(is_identity), cross_links.where(is_mapped)]
    ), cross_links.where(~is_mapped)
