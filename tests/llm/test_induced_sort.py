"""Test the external priority queue and the suffix sorter against an in-memory sort."""

import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.induced_sort import sorted_suffixes
from sensorlake.llm.spill import PriorityQueue, SpillSpace
from tests.llm.corpus import generate_text

# Use a small set of fragments, many of them periodic, to force deep recursion.
PIECES = st.sampled_from(
    [b"a", b"b", b"ab" * 9, b"aab", b"\x00", b"\xff" * 20, b"banana", b"cba"]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def assert_sorted(text, depth, batches):
    actual = [
        pair
        for positions, lcps in batches
        for pair in zip(positions.tolist(), lcps.tolist())
    ]
    assert sorted(position for position, _ in actual) == list(range(len(text)))
    prefixes = [text[position : position + depth] for position, _ in actual]
    assert prefixes == sorted(prefixes, reverse=True)
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [lcp for _, lcp in actual] == expected_lcps


@settings(max_examples=120, deadline=None)
@given(
    st.lists(PIECES | st.binary(max_size=4), max_size=25).map(b"".join),
    st.sampled_from([1, 3, 50, 600]),
    st.sampled_from([64, 2_000, 1 << 20]),
)
def test_suffix_order_and_lcps_match_in_memory_sort(folder, text, depth, memory_budget):
    padded = np.frombuffer(text + bytes(depth), np.uint8)
    assert_sorted(
        text, depth, sorted_suffixes(padded, depth, SpillSpace(folder, memory_budget))
    )


def test_long_single_byte_run_is_sorted_in_few_batches():
    text = b"b" + b"a" * 50_000 + b"c" + b"a" * 50_000
    batches = list(
        sorted_suffixes(
            np.frombuffer(text + bytes(8), np.uint8), 8, SpillSpace(None, 32 << 20)
        )
    )
    assert len(batches) < 2_000
    assert_sorted(text, 8, batches)


def test_peak_memory_does_not_scale_with_text_length(folder):
    def measure_peak_memory(n_words):
        padded = np.frombuffer(
            generate_text(1, n_words).encode() * 2 + bytes(50), np.uint8
        )
        tracemalloc.start()
        n_suffixes = sum(
            len(positions)
            for positions, _ in sorted_suffixes(padded, 50, SpillSpace(folder, 1 << 16))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert n_suffixes == len(padded) - 50
        return peak_bytes

    assert measure_peak_memory(16_000) < 2 * measure_peak_memory(2_000)
    assert not os.listdir(folder)


def test_priority_queue_is_stable_across_spills(folder):
    rng = np.random.default_rng(0)
    queue = PriorityQueue(SpillSpace(folder, 500))
    expected = []
    for step in range(60):
        keys = np.sort(rng.integers(12, size=9))
        values = 9 * step + np.arange(9)
        queue.push(keys, values)
        expected += zip(keys, values)
    popped = []
    while queue:
        keys, values = queue.pop(5)
        queue.restore(keys[4:], values[4:])
        popped += zip(keys[:4], values[:4])
    assert popped == sorted(expected)
