"""File-backed sorted hash arrays, written one shard at a time by tasks and memory-mapped by workers.

Each shard is an uncompressed Arrow file. Its hashes are sorted, so a small directory indexes their prefixes (top bits)
and only their suffixes (``tails``) are stored. Values are dictionary-encoded: each distinct row is stored once and
entries reference it by index. Counts are so repetitive that an n-gram takes about six bytes.
"""

import uuid
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wattscreen.llm.arrays import (
    MIX_MULTIPLIERS,
    sizes_to_bounds,
    mix64,
    downcast_unsigned,
    run_bounds,
)

DIRECTORY_BITS = 16
_SEARCH_BATCH = 1 << 14


class ShardedHashArray(NamedTuple):
    """Rows of integers keyed by 64-bit hashes and partitioned across ``shards`` files.

    Unless ``whole_hashes`` is set, a shard keeps only 48 bits of each hash. With a million entries per shard, that
    gives one false positive per 3 * 10^8 lookups of missing keys, regardless of the number of shards.
    """

    name: str
    shards: int
    whole_hashes: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each hash."""
        return (hashes & 0xFFFF_FFFF) % self.shards

    def file(self, folder: str, shard_id: int) -> str:
        """Return the file path of a shard."""
        return f"{folder}/{self.name}-{shard_id:06d}.arrow"

    def heads_and_tails(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's directory prefix and stored suffix (the full hash if ``whole_hashes`` is set)."""
        suffixes = (
            hashes
            if self.whole_hashes
            else (hashes >> 32 - DIRECTORY_BITS).astype(np.uint32)
        )
        return (hashes >> 64 - DIRECTORY_BITS).view(np.int64), suffixes

    def write_shard(
        self,
        folder: str,
        shard_id: int,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
        summary: Sequence[int] = (),
    ) -> None:
        """Write sorted, distinct hashes and their values to a shard. The write is atomic and idempotent."""
        prefixes, suffixes = self.heads_and_tails(hashes)
        row_hashes = hash_rows(columns)
        sorted_row_hashes = np.sort(row_hashes)
        unique_row_hashes = sorted_row_hashes[run_bounds(sorted_row_hashes)[:-1]]
        codes = np.searchsorted(unique_row_hashes, row_hashes)
        row_by_code = np.empty(len(unique_row_hashes), np.intp)
        row_by_code[codes] = np.arange(len(codes))
        directory = sizes_to_bounds(
            np.bincount(prefixes, minlength=1 << DIRECTORY_BITS)
        )
        arrays = {
            "summary": np.array(summary, np.int64),
            "directory": downcast_unsigned(directory),
            "tails": suffixes,
        }
        values = np.stack([column[row_by_code] for column in columns], axis=1)
        arrays |= {
            "codes": downcast_unsigned(codes),
            "values": downcast_unsigned(values.ravel()),
            "columns": np.array([len(columns)]),
        }
        table = pa.table(
            {
                name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )

        filesystem, path = _resolve_file_system(self.file(folder, shard_id))
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= MIX_MULTIPLIERS[0]
    return mix64(hashes)


def mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for a URI, or None if it points to remote storage."""
    parsed_uri = urlsplit(uri)
    return parsed_uri.path if parsed_uri.scheme in ("", "file") else None


class Shard:
    """One file of a hash array, memory-mapped from a mounted folder or read into memory from remote storage."""

    def __init__(self, array: ShardedHashArray, folder: str, shard_id: int):
        data = _load_arrays(array.file(folder, shard_id))
        self._array, self._directory, self._tails, self._codes = array, *map(
            data.get, ("directory", "tails", "codes")
        )
        self.values = data["values"].reshape(-1, int(data["columns"][0]))
        self.summary = data["summary"]

    def fill(self, out: np.ndarray, hashes: np.ndarray) -> None:
        """Write each hash's values to its row of the zero-initialised ``out``. Missing hashes get zeros."""
        for start in range(0, len(hashes) if len(self._tails) else 0, _SEARCH_BATCH):
            batch = slice(start, start + _SEARCH_BATCH)
            positions, is_found = _search(
                self._directory,
                self._tails,
                *self._array.heads_and_tails(hashes[batch]),
            )
            out[batch] = self.values.take(self._codes[positions], axis=0)
            out[start + np.flatnonzero(~is_found)] = 0


class MappedHashArray:
    """A read-only hash array. Mapped pages are loaded on demand and shared by workers on the same machine."""

    def __init__(self, array: ShardedHashArray, folder: str):
        self._array = array
        self._shards = [
            Shard(array, folder, shard_id) for shard_id in range(array.shards)
        ]
        self._columns = self._shards[0].values.shape[1]
        self._value_type = np.result_type(
            *{shard.values.dtype for shard in self._shards}
        )
        self.summary = sum(shard.summary for shard in self._shards)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of values for each hash, or zeros if the hash is missing."""
        shard_ids = downcast_unsigned(self._array.shard_of(hashes))
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        values = np.zeros((len(order), self._columns), self._value_type)
        for start, end in pairwise(run_bounds(shard_ids).tolist()):
            self._shards[shard_ids[start]].fill(values[start:end], hashes[start:end])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=0)


def _search(
    directory: np.ndarray,
    suffixes: np.ndarray,
    prefixes: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run a vectorised binary search within each prefix bucket and return candidate positions and a match mask."""
    positions = directory[prefixes].astype(np.intp)
    last_positions = directory[1:][prefixes].astype(np.intp) - 1
    is_nonempty = positions <= last_positions
    np.minimum(positions, last_positions, out=positions)
    for bit in reversed(range(int((last_positions - positions).max()).bit_length())):
        stride = np.minimum(last_positions - positions, 1 << bit)
        stride *= suffixes[positions + stride] <= targets
        positions += stride
    return positions, is_nonempty & (suffixes[positions] == targets)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(uri)
    return (
        (fs.LocalFileSystem(use_mmap=True), path)
        if path
        else fs.FileSystem.from_uri(uri)
    )


def _load_arrays(uri: str) -> dict[str, np.ndarray]:
    filesystem, path = _resolve_file_system(uri)
    with filesystem.open_input_file(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
