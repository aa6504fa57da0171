"""Compressed serialization of fixed-size record arrays for shuffles and broadcasts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def compressed(records: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress records; bytes at the same offset tend to be similar."""
    transposed = records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()
    return len(transposed).to_bytes(8) + pa.compress(transposed, "zstd", asbytes=True)


def decompress_records(chunks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    buffers = (
        pa.decompress(chunk[8:], int.from_bytes(chunk[:8]), "zstd") for chunk in chunks
    )
    transposed = (
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    )
    return np.frombuffer(b"".join(block.T.tobytes() for block in transposed), dtype)
