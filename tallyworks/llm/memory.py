"""Memory management for reused Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused allocator memory to the operating system.

    Spark reuses workers across stages, and the Arrow and libc allocators each retain freed memory.
    Without this, a worker's footprint grows to the sum of its stages' peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
