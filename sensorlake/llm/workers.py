"""Caching and memory cleanup for Python workers.

Spark reuses its workers for the lifetime of the application, so anything one job leaves allocated reduces the
executor memory available to all later jobs.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa

_worker_cache: dict[tuple, Any] = {}
_requested_keys: set[tuple] = set()


def kept[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached until a `tidy_task` block exits without having requested it."""
    key = (factory, *args)
    _requested_keys.add(key)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


@contextmanager
def tidy_task() -> Iterator[None]:
    """On exit, evict cache entries that this task did not request via `kept` and release free memory to the OS."""
    try:
        yield
    finally:
        for key in _worker_cache.keys() - _requested_keys:
            del _worker_cache[key]
            gc.collect()
        _requested_keys.clear()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)
