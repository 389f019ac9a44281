"""Running independent writes side by side, and retrying a failed step once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

log = logging.getLogger(__name__)


def run_parallel(tasks: Sequence[Callable[[], T]], parallelism: int = 8) -> list[T]:
    """Run independent Spark actions from a few driver threads.

    Spark schedules jobs of several threads at once, so many small table writes keep the
    cluster busy instead of queueing one after another. The first error is raised.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def with_retry(step: Callable[[], T], name: str, attempts: int = 2) -> T:
    """Run ``step``; on failure run it again, up to ``attempts`` times in all.

    Steps only overwrite whole tables from fixed inputs and a fixed clock, so running
    one again after a failure leaves the same result as one clean run.
    """
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("step %s failed (attempt %d of %d); running it again", name, attempt, attempts,
                        exc_info=True)
    raise AssertionError("unreachable")
