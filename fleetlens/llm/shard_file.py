"""Binary file format for a shard of token ids. All numbers are little-endian.

The header holds the magic bytes and six 64-bit integers: the bytes per symbol and the sizes of the sections below.

========= ====================== =====================================================================
Section   Type                   Content
========= ====================== =====================================================================
documents see ``DOCUMENT_DTYPE`` id, id-present flag and token count of each document
alphabet  uint32                 token id of each terminal symbol
rules     symbol, symbol         symbol pair that each nonterminal expands to
lengths   uint32                 number of token ids that each rule expands to
index     uint64                 token offset of every ``SYMBOLS_PER_INDEX_ENTRY``-th symbol
symbols   uint16 or uint32       compressed token ids of all documents, concatenated
========= ====================== =====================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from fleetlens.llm.batches import lengths_to_offsets
from fleetlens.llm.grammar import Grammar, compress

MAGIC = b"REPAIR01"
SYMBOLS_PER_INDEX_ENTRY = 1024
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_HEADER_FORMAT = "<8s6Q"


def write_shard(
    file: pa.NativeFile, documents: np.ndarray, token_ids: np.ndarray
) -> None:
    grammar, symbols = compress(token_ids)
    seek_index = lengths_to_offsets(grammar.lengths.take(symbols))[
        :-1:SYMBOLS_PER_INDEX_ENTRY
    ]
    sizes = map(len, [documents, grammar.alphabet, grammar.rules, seek_index, symbols])
    symbol_dtype = f"<u{symbols.itemsize}"
    file.write(struct.pack(_HEADER_FORMAT, MAGIC, symbols.itemsize, *sizes))
    for section, dtype in [
        (documents, DOCUMENT_DTYPE),
        (grammar.alphabet, "<u4"),
        (grammar.rules, symbol_dtype),
        (grammar.lengths[len(grammar.alphabet) :], "<u4"),
        (seek_index, "<u8"),
        (symbols, symbol_dtype),
    ]:
        file.write(section.astype(dtype).tobytes())


class ShardReader:
    """Loads a shard's ``documents`` and grammar eagerly, and reads symbols lazily for each requested token range."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, symbol_bytes, n_documents, n_terminals, n_rules, index_size, _ = (
            struct.unpack(_HEADER_FORMAT, header)
        )
        if magic != MAGIC:
            raise ValueError("This is not a shard of token ids.")

        def read_section(dtype: str | np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(np.dtype(dtype).itemsize * count), dtype, count
            )

        self._symbol_type = np.dtype(f"<u{symbol_bytes}")
        self.documents = read_section(DOCUMENT_DTYPE, n_documents)
        alphabet = read_section("<u4", n_terminals)
        rules = read_section(self._symbol_type, 2 * n_rules).reshape(-1, 2)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), read_section("<u4", n_rules)]
        )
        self._grammar = Grammar(alphabet, rules, lengths)
        self._marks = read_section("<u8", index_size).astype(np.int64)
        self._file, self._symbols_at = file, file.tell()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, using a single read between the enclosing index entries."""
        first, last = np.searchsorted(self._marks, [start, stop], "right") - [1, 0]
        block_bytes = SYMBOLS_PER_INDEX_ENTRY * self._symbol_type.itemsize
        buffer = self._file.read_at(
            (last - first) * block_bytes, self._symbols_at + first * block_bytes
        )
        symbols = np.frombuffer(buffer, self._symbol_type)
        return self._grammar.expand(
            symbols, start - self._marks[first], stop - self._marks[first]
        )
