"""Validate the control strings that delimit structured text, and escape them in content."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import permutations, product

ESCAPE = "\\"


def validate_markers(markers: Sequence[str]) -> None:
    """Check that inserting the markers between marker-free texts cannot create a spurious marker match."""
    if not all(markers) or any(
        marker in other for marker, other in permutations(markers, 2)
    ):
        raise ValueError(
            f"No mark may be empty or lie within another; got {list(markers)}."
        )
    for marker, other in product(markers, repeat=2):
        if any(
            marker.endswith(other[:prefix_length])
            for prefix_length in range(1, len(other))
        ):
            raise ValueError(
                f"The end of {marker!r} can be taken for the beginning of {other!r}."
            )


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control string.

    The escaped text contains no control strings, so neither a parser nor a tokenizer can match one in it.
    """
    if any(len(control) < 2 or ESCAPE in control for control in control_strings):
        raise ValueError(
            f"A control string has at least two characters and no backslash; got {list(control_strings)}."
        )
    start_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    return partial(
        re.compile("|".join([re.escape(ESCAPE), *start_patterns])).sub, r"\g<0>\\"
    )


def unescaped(text: str) -> str:
    """Reverse the escaping applied by any function from ``make_escaper``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)
