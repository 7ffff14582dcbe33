"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Symbols below the alphabet size are terminals, which map to token ids. The rest are nonterminals, each expanding to the
pair of symbols in its rule. Storing every symbol's expansion length allows any range of ids to be decoded without
expanding the rest.
"""

from dataclasses import dataclass

import numpy as np

from fleetlens.llm.batches import lengths_to_offsets, find_run_boundaries

# A rule takes as much file space as four symbols, so it only saves space with five or more uses.
MIN_PAIR_COUNT = 5
# The first pass replaces this many of the most frequent pairs; the limit doubles with each pass.
FIRST_PASS_PAIRS = 512
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        offsets = lengths_to_offsets(self.lengths[symbols])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        terminals = np.empty(offsets[last] - offsets[first], symbols.dtype)
        while len(symbols):
            # A nonterminal written here is overwritten by its left child in the next iteration.
            terminals[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - len(self.alphabet), axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.alphabet.take(
            terminals[start - offsets[first] : stop - offsets[first]]
        )


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    frequent_pairs = sorted_pairs[MIN_PAIR_COUNT - 1 :].compress(
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT]
    )
    bounds = find_run_boundaries(frequent_pairs)
    return frequent_pairs[bounds[np.argsort(-np.diff(bounds), kind="stable")[:limit]]]


def _find_non_overlapping_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping candidate pairs. On overlap, the more frequent pair is kept."""

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return (
            values * values.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
            >> bits - _SLOT_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    rank_table = np.full(1 << _SLOT_BITS, len(candidates) - 1, np.int32)
    np.minimum.at(
        rank_table, hash_to_slot(candidates), np.arange(len(candidates), dtype=np.int32)
    )
    ranks = rank_table.take(hash_to_slot(pairs))
    is_candidate = candidates.take(ranks) == pairs
    priority = (len(candidates) - ranks) * is_candidate
    is_selected = is_candidate
    is_selected[1:] &= priority[1:] >= priority[:-1]
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    # Adjacent pairs tie only within a run of one symbol; keep every other position there.
    tied_positions = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_bounds = find_run_boundaries(tied_positions - np.arange(len(tied_positions)))
    is_selected[
        tied_positions[
            (
                np.arange(len(tied_positions))
                - np.repeat(run_bounds[:-1], np.diff(run_bounds))
            )
            % 2
            == 0
        ]
    ] = False
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions)


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence. Symbols are 16-bit unless the alphabet is too large.

    The classic algorithm replaces one pair per step. This vectorized version replaces many pairs per pass.
    """
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype(ids.dtype)
    symbol_type, pair_type = (
        (np.uint16, np.uint32) if len(alphabet) <= 50_000 else (np.uint32, np.uint64)
    )
    symbol_bits = np.iinfo(symbol_type).bits
    symbols = (np.cumsum(is_used) - 1).astype(symbol_type).take(ids)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(alphabet), np.int64)
    limit = FIRST_PASS_PAIRS
    while len(symbols) > MIN_PAIR_COUNT:
        pairs = symbols[:-1].astype(pair_type) << symbol_bits | symbols[1:]
        candidates = _most_frequent_pairs(
            pairs, min(limit, (1 << symbol_bits) - len(lengths))
        )
        if not len(candidates):
            break
        positions, ranks = _find_non_overlapping_occurrences(pairs, candidates)
        is_frequent = np.bincount(ranks, minlength=len(candidates)) >= MIN_PAIR_COUNT
        is_replaced = is_frequent.take(ranks)
        positions = positions.compress(is_replaced)
        ranks = ranks.compress(is_replaced)
        symbols[positions] = (len(lengths) + np.cumsum(is_frequent) - 1).take(ranks)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        new_rules = np.column_stack(
            [candidates[is_frequent] >> symbol_bits, candidates[is_frequent]]
        ).astype(symbol_type)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        limit *= 2
        if len(positions) < MIN_GAIN * len(symbols):
            break
    return Grammar(alphabet, rules, lengths), symbols
