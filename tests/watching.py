"""Test helper for tracking which files a job reads from versioned tables."""

from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from loanloom.sources.versioned import VersionedTable


@contextmanager
def files_opened(monkeypatch):
    """Yield a list that records the set of input files for each versioned table read."""
    files_per_read = []
    original_load = VersionedTable._load

    def load_and_record(*args):
        df = original_load(*args)
        files_per_read.append({Path(urlparse(uri).path) for uri in df.inputFiles()})
        return df

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_load", load_and_record)
        yield files_per_read
