"""Suffix arrays and longest-previous-factor arrays over the rows of a byte matrix."""

from collections.abc import Iterator

import numpy as np


def suffix_arrays(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, last_column: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each column from `last_column` downwards, with its suffix array and LCP array.

    Row ``r`` spans columns ``starts[r]:ends[r]``. ``lcp[i]`` is the length of the longest common
    prefix of the suffixes at ranks ``i`` and ``i - 1``. Only the first suffix array uses a
    comparison sort; each later one is induced from the previous one by a stable sort on one byte.
    """
    suffixes = [row[last_column:end].tobytes() for row, end in zip(rows, ends)]
    order = np.array(sorted(range(len(rows)), key=suffixes.__getitem__))
    sorted_rows = rows[order, last_column:]
    mismatches = np.column_stack(
        [sorted_rows[1:] != sorted_rows[:-1], np.ones(len(rows) - 1, bool)]
    )
    max_lcp = np.minimum(ends[order[1:]], ends[order[:-1]]) - last_column
    lcp = np.append(0, np.minimum(mismatches.argmax(axis=1), max_lcp))
    yield last_column, order, lcp

    columns = np.ascontiguousarray(rows[:, :last_column].T)
    for column in reversed(range(starts.min(), last_column)):
        first_bytes = columns[column][order]
        prev_ranks = np.flatnonzero(starts[order] <= column)
        prev_ranks = prev_ranks[np.argsort(first_bytes[prev_ranks], kind="stable")]
        first_bytes = first_bytes[prev_ranks]
        same_first_byte = first_bytes[1:] == first_bytes[:-1]
        # After an equal first byte, the remaining LCP is a range minimum of the previous LCP array.
        tail_lcp = lcp[prev_ranks[1:]]
        gaps = np.flatnonzero(
            same_first_byte & (prev_ranks[1:] > prev_ranks[:-1] + 1) & (tail_lcp > 0)
        )
        if len(gaps):
            bounds = np.column_stack(
                [prev_ranks[gaps] + 1, prev_ranks[gaps + 1]]
            ).ravel()
            tail_lcp[gaps] = np.minimum(
                tail_lcp[gaps], np.minimum.reduceat(lcp, bounds)[::2]
            )
        order = order[prev_ranks]
        lcp = np.append(0, (tail_lcp + 1) * same_first_byte)
        yield column, order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest match length with any suffix at a smaller position.

    The longest match is with the previous or next smaller position in suffix order (Crochemore and
    Ilie, "Computing Longest Previous Factor in linear time and applications", 2008). Matches
    shorter than `min_length` are reported as 0, which lets most searches terminate immediately.
    """
    previous = _match_with_previous_smaller(positions, lcp, min_length)
    following = _match_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(previous, following[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position, using pointer jumping."""
    match_lengths = lcp * (lcp >= min_length)
    pointers = np.arange(len(lcp)) - 1
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
