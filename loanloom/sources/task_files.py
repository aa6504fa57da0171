"""Small-file I/O for Python tasks, which access file systems through PyArrow, not Hadoop."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType


def is_supported_filesystem(path: str) -> bool:
    """Return whether PyArrow supports the file system of a fully qualified path."""
    try:
        _resolve(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def is_visible(path: str) -> bool:
    """Return whether PyArrow can find a path visible to Hadoop, whose credentials it may lack."""
    try:
        fs, file_path = _resolve(path)
        return fs.get_file_info(file_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def read_file(path: str) -> pa.Buffer:
    fs, file_path = _resolve(path)
    with fs.open_input_file(file_path) as stream:
        return stream.read_buffer()


def write_file(path: str, content: bytes | pa.Buffer) -> None:
    """Create or overwrite a file, truncating any stale Hadoop checksum file."""
    fs, file_path = _resolve(path)
    folder, _, name = file_path.rpartition("/")
    fs.create_dir(folder)
    if fs.get_file_info(checksum_path := f"{folder}/.{name}.crc").type == FileType.File:
        fs.open_output_stream(checksum_path).close()
    with fs.open_output_stream(file_path) as stream:
        stream.write(content)


def create_file_atomically(path: str, content: bytes | pa.Buffer) -> None:
    """Create a file that is visible only once complete, even if several task attempts write it."""
    folder, _, name = path.rpartition("/")
    write_file(temp_path := f"{folder}/.{name}.{uuid.uuid4().hex}", content)
    fs, file_path = _resolve(path)
    fs.move(_resolve(temp_path)[1], file_path)


def _resolve(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.removeprefix("file:"))
