"""Fixed-depth suffix sorting within a single task. A *window* is the first ``depth`` bytes of a suffix."""

from typing import NamedTuple

import numpy as np

from wattscreen.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from wattscreen.llm.texts import TextBlock

MIN_DEPTH = 8
_SLICE_WINDOWS = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``recurs`` flags runs that may contain a duplicate window."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def compute_anchor_runs(block: TextBlock, depth: int) -> AnchorRuns:
    """Compute the anchor of every window in each text and group consecutive windows by anchor.

    The anchor is the window's minimizer: its smallest q-gram hash, with q about a third of the window length. Equal
    windows have equal anchors and adjacent windows usually do, so a few dozen windows are shuffled as a single run.
    """
    slices = [
        _anchor_runs_for_slice(block, start, depth)
        for start in range(0, len(block.data) - depth, _SLICE_WINDOWS)
    ]
    if not slices:
        return AnchorRuns(*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    return AnchorRuns(*map(np.concatenate, zip(*slices)))


def _anchor_runs_for_slice(
    block: TextBlock, slice_start: int, depth: int
) -> AnchorRuns:
    octet_hashes = qgram_hashes = mix64(
        block.octets[slice_start : slice_start + _SLICE_WINDOWS + depth - 8]
    )
    qgram_bytes = 8 * max(1, depth // 24)
    for offset in range(8, qgram_bytes, 8):
        qgram_hashes = qgram_hashes[:-8] * GOLDEN_GAMMA + octet_hashes[offset:]
    qgrams_per_window = depth - qgram_bytes + 1
    n_covered = 1
    anchors = qgram_hashes
    while step := min(n_covered, qgrams_per_window - n_covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    text_starts = block.bounds[:-1] - slice_start
    window_ends = block.bounds[1:] - depth - slice_start
    edges = np.union1d(
        run_bounds(anchors), np.append(text_starts, window_ends).clip(0, len(anchors))
    )
    run_counts = -(-np.diff(edges) // qgrams_per_window)
    edges = np.append(
        np.repeat(edges[:-1], run_counts)
        + qgrams_per_window * concat_ranges(0, run_counts),
        len(anchors),
    )
    rows = np.searchsorted(text_starts, edges[:-1], "right") - 1
    within_text = edges[:-1] < window_ends[rows]
    rows = rows[within_text]
    starts = edges[:-1][within_text]
    ends = edges[1:][within_text]
    anchor_positions = np.flatnonzero(anchors == qgram_hashes[: len(anchors)])
    may_repeat = np.searchsorted(anchor_positions, starts) < np.searchsorted(
        anchor_positions, ends - 1
    )
    return AnchorRuns(
        rows,
        starts - text_starts[rows],
        ends - starts,
        anchors[starts].view(np.int64),
        may_repeat,
    )


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the end of each suffix's bucket in the suffix array, by bucket-pointer refinement (Schürmann and Stoye).

    Suffixes are initially bucketed by their leading q-gram. Each iteration sorts the suffixes that still share a bucket
    by the pointers at later offsets. The next iteration reuses the updated pointers, so the sorted depth grows
    geometrically. The pointers and position are packed into one 64-bit sort key. For suffixes of at least ``depth``
    bytes, pointers compare exactly as those bytes do. Other suffixes are excluded as soon as they are too short.
    """
    index_bits = len(data).bit_length()
    if 3 * index_bits > 64:
        raise ValueError(f"{len(data)} bytes are too many to sort at once")
    sorted_depth = min(depth, (64 - index_bits) // 8)
    keys = np.ndarray(len(data), ">u8", data.tobytes() + bytes(8), strides=1) >> (
        64 - 8 * sorted_depth
    )
    suffixes = positions = np.arange(len(data))
    pointers = np.zeros(len(data), np.uint32)
    while True:
        keys <<= index_bits
        keys |= suffixes.view(np.uint64)
        keys.sort()
        suffixes = (keys & ((1 << index_bits) - 1)).view(np.int64)
        bucket_bounds = run_bounds(keys >> index_bits)
        sizes = np.diff(bucket_bounds)
        pointers[suffixes] = np.repeat(positions[bucket_bounds[1:] - 1], sizes)
        if sorted_depth == depth:
            return pointers
        next_depth = min(depth, (64 // index_bits - 1) * sorted_depth)
        tied_indices = np.flatnonzero(
            np.repeat(sizes > 1, sizes) & (suffix_lengths.take(suffixes) >= next_depth)
        )
        suffixes = suffixes[tied_indices]
        positions = positions[tied_indices]
        keys = np.zeros(len(suffixes), np.uint64)
        for offset in range(0, next_depth, sorted_depth):
            keys <<= index_bits
            keys |= pointers[min(offset, next_depth - sorted_depth) :].take(suffixes)
        sorted_depth = next_depth


def find_first_occurrences(
    data: np.ndarray, bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and window count of each run of first-occurrence windows in the segments."""
    segment_indices = parent_indices(bounds)
    suffix_lengths = (bounds[1:][segment_indices] - np.arange(len(data))).astype(
        np.int32
    )
    window_starts = np.flatnonzero(suffix_lengths >= depth)
    buckets = bucket_pointers(data, suffix_lengths, depth)[window_starts].astype(
        np.intp
    )
    min_start_by_bucket = np.full(len(data), len(data))
    np.minimum.at(min_start_by_bucket, buckets, window_starts)
    first_occurrences = window_starts[min_start_by_bucket[buckets] == window_starts]
    runs = run_bounds(first_occurrences - np.arange(len(first_occurrences)))
    starts = first_occurrences[runs[:-1]]
    return (
        segment_indices[starts],
        starts - bounds[segment_indices[starts]],
        np.diff(runs),
    )
