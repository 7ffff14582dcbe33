"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlens.errors import MissingSettingError
from fleetlens.llm.batches import to_binary_array, lengths_to_offsets
from fleetlens.llm.words import split_words

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Binary storage format of token ids.
ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 24 << 20

# Pipeline steps of tokenizers that first lowercase the text and split letters from whitespace and punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'


def default_tokenizer_file(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingSettingError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder with {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_wordwise(definition: dict) -> bool:
    added_tokens = (token["content"] for token in definition["added_tokens"])
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            content.startswith("<") and content.split() == [content]
            for content in added_tokens
        )
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.DictionaryArray:
    """Split words like "Fleet," into "fleet" and ",", leaving others intact. Return all stems, then all suffixes."""
    is_latin_word = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    stems = pc.if_else(
        is_latin_word,
        pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)),
        words,
    )
    suffixes = pc.if_else(is_latin_word, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
    return pa.concat_arrays([stems, suffixes]).dictionary_encode()


class _CachedTokenizer:
    """A tokenizer that caches the token ``ids`` of each ``word`` it encodes. Token ids are returned as packed bytes."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_only = Tokenizer(self._tokenizer.model)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spellings = str.maketrans(
            {letter: to_byte_level(letter)[0][0] for letter in _LATIN_LETTERS}
        )
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for (encoding,) in encodings],
            pa.binary(),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode lowercase Latin words, skipping normalization and pre-tokenization, which dominate the runtime."""
        words, ids = stems.to_numpy(zero_copy_only=False), array("I")
        words = [
            word if word.isascii() else word.translate(self._byte_spellings)
            for word in words
        ]
        for start in range(0, len(words), 256):
            ids.fromlist(
                self._model_only.encode_batch_fast(
                    [words[start : start + 256]], is_pretokenized=True
                )[0].ids
            )
        ids = np.array(ids, np.uint32)
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word.take(ids)) + 1)
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words up to ``MAX_CACHE_BYTES``."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        is_stem = pc.match_substring_regex(
            cache_misses, f"^[{_LATIN_LETTERS.lower()}]+$"
        )
        stems = cache_misses.filter(is_stem)
        other_words = cache_misses.filter(pc.invert(is_stem))
        ids = [self._encode_stems(stems), self.encode_texts(other_words)]
        new_entries = pa.table(
            {
                "word": pa.concat_arrays([stems, other_words]),
                "ids": pa.concat_arrays(ids),
            }
        )
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()


@dataclass(frozen=True)
class Encoder:
    """Tokenizes texts on executors, adding no special tokens other than ``end_id`` after each text.

    If the tokenizer encodes words independently, each worker caches the ids per word in ``worker_state``, a broadcast
    variable that persists across tasks. This produces the same ids several times faster.
    """

    end_id: int
    is_wordwise: bool
    worker_state: Broadcast

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the token count of each text.

        Each call uses about 20 times the input size in memory and scans the word cache once.
        """
        state = self.worker_state.value
        if "worker" not in state:
            state["worker"] = _CachedTokenizer(state["definition"])
        if self.is_wordwise:
            words = split_words(texts)
            parts = _split_trailing_punctuation(words.vocabulary.cast(pa.string()))
            n_words = len(words.vocabulary)
            part_ids = (
                state["worker"].encode_words(parts.dictionary).take(parts.indices)
            )
            ids_by_word = pc.binary_join_element_wise(
                part_ids[:n_words], part_ids[n_words:], b""
            )
            ids, word_offsets = _flatten(ids_by_word.take(words.codes))
            offsets = word_offsets[lengths_to_offsets(words.per_text())]
        else:
            ids, offsets = _flatten(state["worker"].encode_texts(texts))
        return (
            np.insert(ids, offsets[1:], self.end_id).astype(ID_DTYPE, copy=False),
            np.diff(offsets) + 1,
        )


def load_encoder(
    spark: SparkSession, end_id: int, tokenizer_file: str | None = None
) -> Encoder:
    """Read a local tokenizer file and broadcast it, so executors do not need their own copy."""
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    state = spark.sparkContext.broadcast({"definition": definition})
    return Encoder(end_id, _is_wordwise(json.loads(definition)), state)


def _flatten(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(
        pc.binary_length(id_lists).to_numpy() // ID_DTYPE.itemsize
    )
    return np.frombuffer(id_lists.buffers()[2], np.uint32, offsets[-1]), offsets
