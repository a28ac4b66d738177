"""Python workers that give memory back.

Spark keeps a worker process for later tasks.  What a task has freed stays with
the process's allocators, so idle workers of earlier stages would add up on an
executor.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def _release() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)


def releasing(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``run``, a generator over Arrow data, that returns unused memory to the system when its task ends."""
    def wrapped(*args) -> Iterator:
        try:
            yield from run(*args)
        finally:
            _release()

    return wrapped


def releasing_group(run: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``run``, a function of one group, that returns unused memory to the system after each group."""
    def wrapped(rows: pa.Table) -> pa.Table:
        try:
            return run(rows)
        finally:
            _release()

    return wrapped
