"""Split texts into runs so that identical substrings land in runs with the same anchor.

A window's anchor is its minimizer: the substring starting at the position with the lowest hash
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). It
depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from ledgerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_byte_view,
    changes,
    mix_hashes,
    sliding_minimum,
    find_segment_bounds,
)

# A hash and a position are packed into 32 bits, so a chunk plus a window must stay below 2^16 bytes.
_CHUNK_SIZE = 1 << 15
MAX_WINDOW_BYTES = _CHUNK_SIZE
MIN_ANCHOR_BYTES = 8

# Periodic text has the same anchor throughout, so runs are capped at about this many windows.
_MAX_RUN_WINDOWS = 1 << 12


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray


def find_anchor_runs(
    data: bytes, text_offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign every ``window``-byte substring of each text to exactly one run.

    Text ``i`` is ``data[text_offsets[i]:text_offsets[i + 1]]``. A run spans all bytes of its
    windows, so adjacent runs overlap. ``anchor_recurs`` flags runs whose anchor occurs at multiple
    positions, and which may therefore contain internal repeats.
    """
    words = sliding_byte_view(data, "<u8", padding=window)
    start_limits = np.maximum(text_offsets[1:] - window + 1, text_offsets[:-1])
    boundaries = np.unique(np.concatenate([text_offsets, start_limits]))
    starts, positions = _find_anchor_changes(
        words, len(data), window - anchor_bytes + 1, boundaries
    )
    ends = np.append(starts, len(data))[1:]
    text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
    in_bounds = starts < start_limits[text_idx]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    positions = positions[in_bounds]
    text_idx = text_idx[in_bounds]

    anchor_hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        anchor_hashes = mix_hashes(anchor_hashes, words[positions + offset])

    run_starts, run_ends = find_segment_bounds(
        changes(
            text_idx,
            anchor_hashes,
            (positions - text_offsets[text_idx]) // _MAX_RUN_WINDOWS,
        )
    )
    return AnchorRuns(
        text=text_idx[run_starts],
        offset=starts[run_starts] - text_offsets[text_idx[run_starts]],
        length=ends[run_ends - 1] - starts[run_starts] + window - 1,
        anchor=anchor_hashes[run_starts].view(np.int64),
        anchor_recurs=positions[run_starts] != positions[run_ends - 1],
    )


def _find_anchor_changes(
    words: np.ndarray, length: int, num_candidates: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window start and anchor position at every anchor change and every boundary."""
    starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    local_positions = np.arange(_CHUNK_SIZE + num_candidates, dtype=np.uint32)
    for chunk_start in range(0, length, _CHUNK_SIZE):
        chunk_end = min(chunk_start + _CHUNK_SIZE, length)
        hashes = (
            words[chunk_start : chunk_end + num_candidates - 1] * GOLDEN_RATIO_64
            >> np.uint64(48)
        ).astype(np.uint32)
        minimizers = sliding_minimum(
            hashes << 16 | local_positions[: len(hashes)], num_candidates
        )
        changed = changes(minimizers)
        changed[
            boundaries[slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        change_idx = np.flatnonzero(changed)
        starts.append(chunk_start + change_idx)
        positions.append(
            chunk_start + (minimizers[change_idx] & 0xFFFF).astype(np.int64)
        )
    return np.concatenate(starts), np.concatenate(positions)
