"""Run the cases of a parametrized test concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

FUTURE_KEY = pytest.StashKey[Future]()
MAX_WORKERS = 6


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> None:
    """Run ``check`` with the current case's parameters and re-raise any exception.

    Query planning dominates Spark jobs on tiny tables, so the first case to execute runs the check
    for all selected cases of its test in a thread pool. Each case then reports its own result.
    """
    if FUTURE_KEY not in request.node.stash:
        with ThreadPoolExecutor(MAX_WORKERS) as pool:
            for case in request.session.items:
                if case.function is request.function:
                    case.stash[FUTURE_KEY] = pool.submit(check, **case.callspec.params)
    request.node.stash[FUTURE_KEY].result()
