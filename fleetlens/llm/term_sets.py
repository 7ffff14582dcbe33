"""Hashed term sets with bounded memory use, so a model can keep every qualifying term without a vocabulary cap."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr

from fleetlens.llm.batches import lengths_to_offsets
from fleetlens.llm.words import Words

# Caps a set at 96 MB. With one million terms, the false positive rate is about 1 in 270.
HASH_BITS = 28


@dataclass(frozen=True)
class TermSet:
    """A sparse bitmap of term checksums that stores only the non-empty 64-bit ``blocks``."""

    blocks: np.ndarray
    masks: np.ndarray
    n_before: np.ndarray

    def __len__(self) -> int:
        return int(self.n_before[-1])

    def members_of(self, terms: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index within the set of every term that is a member."""
        if not len(self):
            return terms.rows[:0], terms.rows[:0]
        hashes = terms.checksums % (1 << HASH_BITS)
        block_indices = np.searchsorted(self.blocks, hashes >> 6).clip(
            max=len(self.blocks) - 1
        )
        masks = self.masks[block_indices]
        bits = np.uint64(1) << (hashes & 63).astype(np.uint64)
        is_member = (self.blocks[block_indices] == hashes >> 6) & (masks & bits != 0)
        ranks = self.n_before[block_indices] + np.bitwise_count(masks & bits - 1)
        matches = np.flatnonzero(is_member[terms.codes])
        return terms.rows[matches], ranks[terms.codes[matches]]


def build_term_set(terms: DataFrame) -> TermSet:
    """Build a set from the ``term`` column. Executors set the bits, so only the bitmap is collected to the driver."""
    bitmap = (
        terms.select((crc32("term") % (1 << HASH_BITS)).alias("code"))
        .groupBy(expr("code DIV 64").alias("block"))
        .agg(expr("bit_or(shiftleft(1L, int(code % 64)))").alias("mask"))
        .toArrow()
        .sort_by("block")
    )
    masks = bitmap["mask"].to_numpy().view(np.uint64)
    return TermSet(
        bitmap["block"].to_numpy(), masks, lengths_to_offsets(np.bitwise_count(masks))
    )
