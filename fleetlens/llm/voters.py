"""Labeling functions: noisy heuristics that each vote on whether a text is toxic, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.batches import count_unique
from fleetlens.llm.term_sets import TermSet
from fleetlens.llm.words import Words


@dataclass(frozen=True)
class LabelingFunction:
    """Votes on texts that contain at least ``min_terms`` of the lowercase ``terms`` or match the regex ``pattern``.

    The pattern must not use lookarounds. ``belief`` is the prior probability that a matching text is toxic, which the
    label model refines.
    """

    name: str
    belief: float
    terms: Sequence[str] | TermSet = ()
    pattern: str | None = None
    min_terms: int = 1


_YOU_PATTERN = r"(?:you|u|ya)"

# Lexicons of common insults and abuse.
_INSULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "slights",
        0.9,
        "idiot idiots idiotic stupid moron morons imbecile dumb dumbass cretin halfwit".split(),
    ),
    LabelingFunction(
        "contempt",
        0.8,
        "loser losers pathetic worthless useless clown clowns coward jerk freak".split(),
    ),
    LabelingFunction(
        "disgust",
        0.8,
        "scum scumbag trash garbage filth vermin disgusting vile repulsive parasite".split(),
    ),
    LabelingFunction(
        "profanity",
        0.8,
        "fuck fucking fucker shit bullshit asshole bastard bitch prick wanker".split(),
    ),
    LabelingFunction(
        "foreign_insults",
        0.9,
        "connard crétin abruti salaud arschloch dummkopf trottel idiota imbécil".split(),
    ),
)
# The insult lexicons, patterns for abusive phrasing, and two indicators of non-toxic text.
DEFAULT_LABELING_FUNCTIONS = (
    *_INSULT_LABELING_FUNCTIONS,
    LabelingFunction(
        "several_insults",
        0.95,
        [term for lf in _INSULT_LABELING_FUNCTIONS for term in lf.terms],
        min_terms=2,
    ),
    LabelingFunction(
        "threat",
        0.9,
        pattern=rf"(?i)\b(?:kill|hurt|beat|strangle) (?:{_YOU_PATTERN}|yourself)\b|\bhope {_YOU_PATTERN} die\b",
    ),
    LabelingFunction(
        "dismissal",
        0.8,
        pattern=rf"(?i)\b(?:shut up|get lost|go to hell|screw {_YOU_PATTERN}|nobody likes {_YOU_PATTERN})\b",
    ),
    LabelingFunction(
        "name_calling",
        0.6,
        pattern=rf"(?i)\b{_YOU_PATTERN}(?: are|'re) (?:such|nothing but|a complete|an utter)\b",
    ),
    LabelingFunction(
        "masked_profanity",
        0.8,
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t\b|b[*!1]tch|a[$*]{2}hole)",
    ),
    LabelingFunction("shouting", 0.3, pattern=r"[A-Z]{3} [A-Z]{3,}!!"),
    LabelingFunction(
        "courtesy",
        0.05,
        "please thanks thank regards sincerely merci danke gracias".split(),
    ),
    LabelingFunction(
        "legal_notice", 0.05, "copyright license licence licensed".split()
    ),
)


def apply_labeling_functions(
    texts: pa.Array, terms: Words, voters: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return a bitmask for each non-null text, with bit ``k`` set if labeling function ``k`` voted."""
    votes = np.zeros(len(texts), np.int64)
    term_lists = (lf.terms for lf in voters if not isinstance(lf.terms, TermSet))
    matches = terms.among(
        pa.array(sorted(set().union(*term_lists)), pa.string())
    ).distinct()

    def count_matches_per_text(lexicon: Sequence[str] | TermSet) -> np.ndarray:
        if not isinstance(lexicon, TermSet):
            return matches.among(pa.array(lexicon, pa.string())).per_text()
        rows, term_ids = lexicon.members_of(terms)
        return np.bincount(
            count_unique(rows << 32 | term_ids)[0] >> 32, minlength=len(texts)
        )

    # Labeling functions that differ only in min_terms share a lexicon, so search each lexicon once.
    match_counts = {
        key: count_matches_per_text(lexicon)
        for key, lexicon in {id(lf.terms): lf.terms for lf in voters}.items()
    }
    for bit, lf in enumerate(voters):
        votes[match_counts[id(lf.terms)] >= lf.min_terms] |= 1 << bit
        if lf.pattern:
            votes[np.flatnonzero(pc.match_substring_regex(texts, lf.pattern))] |= (
                1 << bit
            )
    return votes
