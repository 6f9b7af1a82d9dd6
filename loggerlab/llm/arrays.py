"""Flat binary arrays in the shared work folder, memory-mapped by tasks,
and texts in slices that fit a task's memory.

Every write gets a name of its own, so a task that runs twice (a retry, a
speculative copy, a lost executor) never touches the file of another
attempt. Readers use only the names that the finished job returned.
"""

from __future__ import annotations

import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as pafs


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder or file address, and the path within it."""
    path = re.sub(r"^file:/+", "/", uri)
    if path.startswith("/"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(uri)


def write_array(folder: str, name: str, array: np.ndarray) -> str:
    """Write ``array`` as raw little-endian values; returns the file's address."""
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)
    file = f"{name}-{uuid.uuid4().hex}.bin"
    with fs.open_output_stream(f"{path}/{file}") as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return f"{folder}/{file}"


@functools.lru_cache(maxsize=4096)
def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file's values as a read-only array whose pages load on first use.
    A file on a store that cannot be mapped is first copied to this worker."""
    fs, path = filesystem(uri)
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, fs.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        return np.memmap(copy, dtype, "r")


def pack_sorted(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, the first one ascending, in few bytes:
    bytes of the same place value lie side by side, which compresses well."""
    table = np.array([np.diff(columns[0], prepend=0), *columns[1:]], "<i8")
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack_sorted(packed: bytes, columns: int) -> np.ndarray:
    """What ``pack_sorted`` packed, a row for each column."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    table = np.ascontiguousarray(planes.T).view("<i8").reshape(columns, -1)
    table[0] = np.cumsum(table[0])
    return table


def text_slices(texts: pa.Array, size_limit: int = 8 << 20) -> Iterator[list[bytes]]:
    """The texts as lists of UTF-8 strings of ``size_limit`` bytes or so each, to bound a task's memory."""
    part, size = [], 0
    for t in texts.cast(pa.binary()):
        part.append(t.as_py() or b"")
        size += len(part[-1])
        if size >= size_limit:
            yield part
            part, size = [], 0
    if part:
        yield part
