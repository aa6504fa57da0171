"""Fault injection helpers for tests."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.sources import storage


@contextmanager
def crash_after_first_commit(monkeypatch):
    """Fail a micro-batch after its first write, but before Spark commits it to the checkpoint."""
    original_write_text = storage.write_text

    def write_and_crash(*args):
        original_write_text(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(storage, "write_text", write_and_crash)
        yield
