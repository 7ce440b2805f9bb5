"""Test worker-side caching and eviction across tasks."""

import base64
import weakref

from sensorlake.llm import bpe
from sensorlake.llm.workers import tidy_task

# Synthetic vocabulary of single-byte tokens.
RANKS = b"\n".join(
    b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
)


def test_cached_tokenizer_is_evicted_after_a_task_that_does_not_use_it():
    with tidy_task():
        tokenizer_ref = weakref.ref(bpe._get_worker_tokenizer(RANKS, bpe.SPLIT_PATTERN))
    with tidy_task():
        assert bpe._get_worker_tokenizer(RANKS, bpe.SPLIT_PATTERN) is tokenizer_ref()
    with tidy_task():
        assert tokenizer_ref() is not None
    assert tokenizer_ref() is None
