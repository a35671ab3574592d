"""Run query checks concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def checked_together(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for the query of every selected test that uses the requesting fixture.

    Query planning dominates runtime on small datasets, so several queries can run concurrently.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = (item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)
