"""Find text spans by regular expression. Offsets are zero-based code point positions, and ends are exclusive."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of ``pattern`` and filters them with ``accept``.

    ``hint`` is a prefilter regex without lookaround that must match every text that ``pattern`` matches. It runs on
    whole Arrow batches, so most texts are never converted to Python strings.
    """

    kind: str
    hint: str
    pattern: str
    accept: Callable[[re.Match], bool] = bool

    def matches(self, text: str) -> Iterator[re.Match]:
        return filter(self.accept, re.finditer(self.pattern, text))


def get_match_span(match: re.Match) -> tuple[int, int]:
    """Return the span of the named group ``value`` if the pattern defines it, otherwise that of the whole match."""
    return match.span(match.re.groupindex.get("value", 0))


def detect(
    texts: pa.Array, detectors: Sequence[Detector]
) -> Iterator[tuple[int, str, re.Match]]:
    """Yield ``(row, kind, match)`` for every match, ordered by detector, then row, then position."""
    for detector in detectors:
        candidate_mask = pc.match_substring_regex(texts, detector.hint).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(candidate_mask).tolist():
            for match in detector.matches(texts[row].as_py()):
                yield row, detector.kind, match
