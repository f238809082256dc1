"""Memory of comparing the largest group of segments in one task."""

import tracemalloc

import numpy as np

from eventfunnel.llm.passages import GROUP_SEGMENTS, matched_windows


def test_the_largest_group_fits_a_task():
    size, length = 570, 400
    data = np.random.default_rng(1).integers(97, 123, GROUP_SEGMENTS * size, dtype=np.uint8).tobytes()
    starts = np.concatenate([np.arange(at, at + size - length + 1) for at in range(0, len(data), size)])
    tracemalloc.start()
    earlier, later = matched_windows(data, starts, length)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not earlier.any() and not later.any()
    assert peak < 200_000_000
