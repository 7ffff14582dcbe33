"""Estimate password guessing cost, based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).

An attacker builds guesses from words, dates, repeats and keyboard walks, and brute-forces the rest. The cost of a
password is that of its minimum-cost segmentation into these patterns. Costs are in bits: log2 of the number of guesses.
A *repeat* continues the preceding text for at least one full period, so "abcabcab" is "abc" plus a repeat of length 5.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise
from math import log2
from string import ascii_lowercase
from typing import NamedTuple

# Top entries from published lists of leaked passwords, most common first.
COMMON_PASSWORDS = """
    123456 password qwerty abc123 admin letmein welcome monkey dragon iloveyou football baseball master sunshine
    princess shadow superman trustno1 login root hunter secret changeme starwars batman freedom whatever computer
    soccer hockey summer winter default guest azerty passwort motdepasse soleil hallo contrasena
""".split()
# The rows of common keyboards. The alphabet is included as a layout, since sequences like "abcd" work like walks.
KEYBOARD_LAYOUTS = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    ("!@#$%^&*()_+", "qwertyuiop{}", 'asdfghjkl:"', "zxcvbnm<>?"),
    ("1234567890", "azertyuiop", "qsdfghjklm", "wxcvbn"),
    ("1234567890", "qwertzuiop", "asdfghjkl", "yxcvbnm"),
    (ascii_lowercase,),
)
# Maps common leetspeak substitutions back to letters.
LEET_TRANSLATION = str.maketrans("4@3105$7", "aaeiosst")

# Added to the cost of every segment, to account for the choice of pattern type.
SEGMENT_PENALTY_BITS = 2.0
MIN_SEGMENT_LENGTH = 3

_PASSWORD_RANKS = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, start=1)}
_KEY_POSITIONS = [
    {key: (y, x) for y, row in enumerate(rows) for x, key in enumerate(row)}
    for rows in KEYBOARD_LAYOUTS
]
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_ALPHABET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_LENGTHS = range(4, 11)
_DATE_GUESSES = {
    "(?:19|20)[0-9]{2}": 200,
    f"{_DAY}[-/.]?{_MONTH}[-/.]?{_YEAR}": 200 * 366,
    f"{_MONTH}[-/.]?{_DAY}[-/.]?{_YEAR}": 200 * 366,
    f"{_YEAR}[-/.]?{_MONTH}[-/.]?{_DAY}": 200 * 366,
}


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, given the character classes present in the value."""
    return log2(
        sum(
            size
            for alphabet, size in _ALPHABET_SIZES.items()
            if re.search(alphabet, value)
        )
        or 1
    )


def _lowercase_chars(value: str) -> str:
    return "".join(character.lower()[0] for character in value)


def _case_bits(token: str) -> float:
    if token == token.lower():
        return 0
    return 1 if token.isupper() or token == token.capitalize() else len(token)


def get_spelling_variants(value: str) -> list[str]:
    """Return the lowercased and leet-decoded forms used for dictionary matching. Character positions are preserved."""
    lowered = _lowercase_chars(value)
    return list(dict.fromkeys([lowered, lowered.translate(LEET_TRANSLATION)]))


def _find_dictionary_matches(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    lowered = _lowercase_chars(value)
    lengths = {len(word) for word in (*word_ranks, *_PASSWORD_RANKS)}
    for variant in get_spelling_variants(value):
        for length in sorted(lengths - set(range(MIN_SEGMENT_LENGTH))):
            for start, end in enumerate(range(length, len(value) + 1)):
                word = variant[start:end]
                if rank := _PASSWORD_RANKS.get(word) or word_ranks.get(word):
                    n_substitutions = sum(map(str.__ne__, word, lowered[start:end]))
                    kind = "password" if word in _PASSWORD_RANKS else "word"
                    yield Segment(
                        kind,
                        start,
                        end,
                        log2(rank) + _case_bits(value[start:end]) + n_substitutions,
                    )


def _find_date_matches(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for start in (match.start() for match in re.finditer(f"(?={pattern})", value)):
            for token in sorted(
                {value[start : start + length] for length in _DATE_LENGTHS}
            ):
                if re.fullmatch(pattern, token):
                    yield Segment(
                        "date",
                        start,
                        start + len(token),
                        log2(guesses) + 2 * (not token.isdigit()),
                    )


@dataclass
class _PatternRun:
    """A run in which every span of at least ``shortest`` characters is a segment of the given ``kind``.

    Such a segment costs ``opening(start) + closing(end) + log2(end - start)``. The logarithm is concave, so once an
    earlier start is cheaper than a later one, the later one can be pruned. Only a few candidate ``starts`` remain.
    """

    kind: str
    start: int
    end: int
    shortest: int
    opening: Callable[[int], float]
    closing: Callable[[int], float]
    starts: list[tuple[float, int]] = field(default_factory=list)

    def best_part(self, prefix_costs: list[float], end: int) -> Segment:
        """Return the segment ending at ``end`` that minimises the total cost. Must be called for each end in order."""
        latest_start = end - self.shortest
        latest_bits = prefix_costs[latest_start] + self.opening(latest_start)
        self.starts = [
            *(entry for entry in self.starts if entry[0] < latest_bits),
            (latest_bits, latest_start),
        ]
        _, start = best = min(
            self.starts, key=lambda entry: entry[0] + log2(end - entry[1])
        )
        del self.starts[self.starts.index(best) + 1 :]
        return Segment(
            self.kind,
            start,
            end,
            self.opening(start) + self.closing(end) + log2(end - start),
        )


def _common_prefix_length(value: str, left: int, right: int) -> int:
    """Return the length of the longest common prefix of ``value[left:]`` and ``value[right:]``."""
    length, step = 0, 1
    while step:
        is_match = value.startswith(
            value[left + length : left + length + step], right + length
        )
        length, step = (length + step, step * 2) if is_match else (length, step // 2)
    return length


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and shortest period of every maximal periodic substring, for any period.

    Each run covers an index that is a multiple of its period, so only those are checked: about ``n log n`` in total.
    """
    reversed_value, runs = value[::-1], []
    for period in range(1, len(value) // 2 + 1):
        runs = [run for run in runs if run[1] - run[0] >= period]
        # Skip known runs whose period divides this one, since scanning them would only find the same run again.
        skip_to = {
            start + -start % period: end - end % period
            for start, end, run_period in runs
            if period % run_period == 0
        }
        position = 0
        while position + period < len(value):
            if skip_to.get(position, 0) > position:
                position = skip_to[position]
                continue
            if value[position] == value[position + period]:
                start = position - _common_prefix_length(
                    reversed_value,
                    len(value) - position - period,
                    len(value) - position,
                )
                end = (
                    position
                    + period
                    + _common_prefix_length(value, position, position + period)
                )
                if end - start >= 2 * period:
                    runs.append((start, end, period))
                    yield runs[-1]
                position = end - period - 1 - (end - 1) % period
            position += period


def _build_repeat_run(start: int, end: int, period: int) -> _PatternRun:
    """Build a repeat run, whose cost covers guessing the period and the length."""
    return _PatternRun(
        "repeat",
        start + period,
        end,
        max(period, MIN_SEGMENT_LENGTH),
        lambda _: log2(period),
        lambda _: 0,
    )


def _find_keyboard_walks(
    value: str, keyboard: Mapping[str, tuple[int, int]]
) -> Iterator[_PatternRun]:
    """Yield runs of adjacent keys. The cost covers the first key, the length, each direction and each shift press."""
    positions = [*map(keyboard.get, _lowercase_chars(value))]
    steps = [
        prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in pairwise(positions)
    ]
    # Prefix sums of direction changes and shift presses, indexed by the end position of a walk.
    turns = [
        0,
        0,
        *accumulate((prev != curr for prev, curr in pairwise(steps)), initial=0),
    ]
    shifts = [
        0,
        *accumulate(
            (prev.isupper() < curr.isupper() for prev, curr in pairwise(value)),
            initial=0,
        ),
    ]
    turn_bits = log2(len(_ADJACENT_KEY_OFFSETS))

    def opening_bits(start: int) -> float:
        return (
            log2(len(keyboard))
            + (1 - turns[start + 2]) * turn_bits
            + value[start].isupper()
            - shifts[start + 1]
        )

    def closing_bits(end: int) -> float:
        return turns[end] * turn_bits + shifts[end]

    for is_walk, indices in groupby(
        range(len(steps)), lambda index: steps[index] in _ADJACENT_KEY_OFFSETS
    ):
        if is_walk:
            indices = list(indices)
            yield _PatternRun(
                "keyboard",
                indices[0],
                indices[-1] + 2,
                MIN_SEGMENT_LENGTH,
                opening_bits,
                closing_bits,
            )


def total_bits(segments: list[Segment]) -> float:
    return sum(segment.bits + SEGMENT_PENALTY_BITS for segment in segments)


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> list[Segment]:
    """Return the segmentation with the lowest ``total_bits``. Ties favour words and dates over runs and brute force."""
    segments_by_end = defaultdict(list)
    runs_by_end = defaultdict(list)
    for segment in (
        *_find_dictionary_matches(value, word_ranks),
        *_find_date_matches(value),
    ):
        segments_by_end[segment.end].append(segment)
    walks = (
        walk
        for keyboard in _KEY_POSITIONS
        for walk in _find_keyboard_walks(value, keyboard)
    )
    for run in (
        *(
            _build_repeat_run(*periodic_run)
            for periodic_run in _find_periodic_runs(value)
        ),
        *walks,
    ):
        for end in range(run.start + run.shortest, run.end + 1):
            runs_by_end[end].append(run)
    char_bits = bits_per_character(value)
    prefix_costs = [0.0]
    last_segments = [None]
    brute_start = 0
    for end in range(1, len(value) + 1):
        brute_force = Segment(
            "brute_force", brute_start, end, (end - brute_start) * char_bits
        )
        run_segments = (
            run.best_part(prefix_costs, end) for run in runs_by_end.pop(end, ())
        )
        best = min(
            [*segments_by_end.pop(end, ()), *run_segments, brute_force],
            key=lambda segment: prefix_costs[segment.start] + segment.bits,
        )
        prefix_costs.append(prefix_costs[best.start] + best.bits + SEGMENT_PENALTY_BITS)
        last_segments.append(best)
        # All brute-force spans grow in cost at the same rate, so only the cheapest start so far can be optimal later.
        if prefix_costs[end] < prefix_costs[brute_start] + brute_force.bits:
            brute_start = end
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end])
        end = segments[-1].start
    return segments[::-1]
