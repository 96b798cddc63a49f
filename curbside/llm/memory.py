"""Release freed memory to the OS so that Python workers don't retain it between stages."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_unused_memory() -> None:
    """Release unused pages held by the Arrow memory pool and the C allocator to the OS."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
