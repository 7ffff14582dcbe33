"""Run the cases of a parametrised test concurrently, because a single small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def submit_case_checks(
    request, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` for the ``case`` of each selected test that uses the calling fixture, and yield the futures."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(check, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
