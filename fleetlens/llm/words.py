"""Split a batch of texts into words without allocating a Python object per word."""

import zlib
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.batches import count_unique

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of ``n_texts`` texts, in order: word ``i`` is ``vocabulary[codes[i]]``, in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @cached_property
    def checksums(self) -> np.ndarray:
        """The CRC-32 of each vocabulary word, matching Spark's ``crc32``."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes))

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))

    def per_word(self, text_weights: np.ndarray | None = None) -> np.ndarray:
        """Count the occurrences of each vocabulary word, optionally weighting each by the text it appears in."""
        if text_weights is None:
            return np.bincount(self.codes, minlength=len(self.vocabulary))
        return np.bincount(
            self.codes, text_weights[self.rows], len(self.vocabulary)
        ).astype(float)

    def distinct(self) -> "Words":
        """Deduplicate the words within each text."""
        pairs, _ = count_unique(self.rows << 32 | self.codes)
        return replace(self, codes=pairs & 0xFFFFFFFF, rows=pairs >> 32)

    def among(self, vocabulary: pa.Array) -> "Words":
        """Keep only the words in the given ``vocabulary``, re-encoded as indices into it."""
        codes = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        return Words(vocabulary, codes[codes >= 0], self.rows[codes >= 0], self.n_texts)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy())
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(encoded.dictionary, codes[is_word], rows[is_word], len(texts))


def folded(texts: pa.Array) -> pa.Array:
    """Lowercase non-null texts and replace non-alphanumeric characters with spaces, preserving code point positions."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
    )
    _, offsets, data = lowercased.buffers()
    normalized_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
    )
    return pa.Array.from_buffers(
        lowercased.type,
        len(lowercased),
        [None, offsets, normalized_data],
        offset=lowercased.offset,
    )


def extract_terms(texts: pa.Array) -> Words:
    """Split non-null texts into *terms*: lowercased runs of letters and digits."""
    return split_words(folded(texts))
