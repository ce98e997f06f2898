"""Tables that operators keep in the memory of a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Tables = TypeVar("Tables")
_kept: dict[Hashable, object] = {}


def kept_tables(key: Hashable, make: Callable[[], Tables]) -> Tables:
    """The tables named ``key``, made on first use.

    A worker serves one stage of a job after another. It keeps only the tables asked for last,
    so that memory does not add up over the stages.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]
