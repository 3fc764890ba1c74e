"""Test that memory freed by a worker is returned to the operating system."""

import os
import sys
from pathlib import Path

import pytest

from tallyworks.llm.memory import release_freed_memory


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


@pytest.mark.skipif(sys.platform != "linux", reason="it reads /proc")
def test_releases_freed_memory_from_fragmented_heap():
    buffers = [bytes([index % 256]) * 2**14 for index in range(2**12)]
    buffers = buffers[::64]
    rss_before = get_rss_bytes()
    release_freed_memory()
    assert rss_before - get_rss_bytes() > 2**25
    assert buffers[1] == bytes([64]) * 2**14
