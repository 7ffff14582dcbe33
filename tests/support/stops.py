"""Simulate a process crash at a chosen step of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *args, **kwargs: True
) -> Iterator[None]:
    """Abort the block just before a call to ``owner.<name>`` whose arguments satisfy ``when``; fail if none occurs."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, crash_on_match)
        yield
