"""Linear-time construction of the suffix array and longest common prefix (LCP) array of one shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009). The LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardsight.llm.ragged import lengths_to_offsets, ranges, run_offsets

_MAX_COMPARISON_WIDTH = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``text``, an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        # Inducing from leftmost S-type (LMS) positions in any order sorts the LMS substrings. Recursion breaks ties.
        partially_sorted = _induced_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
        order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
        ranks = _rank_lms_substrings(text, lms_positions, order)
        lms_positions = lms_positions[
            order if ranks.max() == len(lms_positions) - 1 else suffix_array(ranks)
        ]
    return _induced_sort(text, is_s_type, lms_positions)


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in sorted order."""
    size, positions = len(text), np.arange(len(text))
    previous = np.full(size, size)
    previous[suffixes[1:]] = suffixes[:-1]
    # If both suffixes are preceded by the same symbol, the LCP is one less than at the previous text position.
    is_reducible = (
        (np.roll(text, 1) == text[previous - 1])
        & (positions > 0)
        & (previous > 0)
        & (previous < size)
    )
    padded = np.concatenate([text, np.zeros(_MAX_COMPARISON_WIDTH, text.dtype)])
    max_lengths = size - np.maximum(positions, previous)
    lengths = np.zeros(size, np.int64)
    active, width = np.flatnonzero(~is_reducible), 16
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[active + lengths[active]]
            != windows[previous[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(all_equal, width, first_mismatch)
        active = active[all_equal & (lengths[active] < max_lengths[active])]
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return (
        np.maximum.accumulate(np.minimum(lengths, max_lengths) + positions) - positions
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next suffix). End of text sorts before any symbol."""
    run_starts = run_offsets(text)
    symbols = text[run_starts[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(run_starts))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return dense ranks of the substrings from each LMS position to the next, given their sorted ``order``."""
    # Only the last substring reaches the end of the text. Assign it length 0 so that it gets a unique rank.
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    differs = lengths[1:] != lengths[:-1]
    ties = np.flatnonzero(~differs)
    mismatches = (
        text[ranges(starts[ties], lengths[ties])]
        != text[ranges(starts[ties + 1], lengths[ties])]
    )
    differs[ties] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[ties])[:-1]
    )
    ranks = np.empty(len(lms_positions), np.min_scalar_type(differs.sum()))
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the LMS positions, then of S-type suffixes in a reverse pass."""
    max_symbol = int(text.max())
    l_type_asc = _induce_pass(text, max_symbol + 1, ~is_s_type, lms_positions)
    s_type_desc = _induce_pass(
        max_symbol - text, max_symbol + 1, is_s_type, l_type_asc[::-1]
    )
    counts = np.bincount(2 * text.astype(np.int64) + is_s_type)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    suffixes = np.empty(len(text), np.int64)
    suffixes[~is_s_slot], suffixes[is_s_slot] = l_type_asc, s_type_desc[::-1]
    return suffixes


def _induce_pass(
    text: np.ndarray, alphabet_size: int, is_target: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the ``is_target`` suffixes by adding each to its symbol's bucket when the scan reaches its successor.

    The queue holds the empty suffix and then, for each symbol, slots for its target suffixes followed by its seeds.
    The scan processes consecutive filled slots as one batch to minimise the number of array operations.
    """
    target_counts, seed_counts = (
        np.bincount(symbols, minlength=alphabet_size)
        for symbols in (text[is_target], text[seeds])
    )
    bucket_heads = 1 + lengths_to_offsets(target_counts + seed_counts)[:-1]
    target_slots = ranges(bucket_heads, target_counts)
    queue = np.full(1 + len(target_slots) + len(seeds), -1)
    queue[0], queue[ranges(bucket_heads + target_counts, seed_counts)] = (
        len(text),
        seeds,
    )
    follows_target = np.append(False, is_target)
    cursor = batch_size = 0
    while cursor < len(queue):
        lookahead = queue[cursor : cursor + 2 * batch_size + 1024]
        batch_size = (
            int(first_empty)
            if lookahead[first_empty := lookahead.argmin()] < 0
            else len(lookahead)
        )
        batch = lookahead[:batch_size]
        cursor = cursor + batch_size
        induced = batch[follows_target[batch]] - 1
        induced = induced[text[induced].argsort(kind="stable")]
        symbols = text[induced].astype(np.intp)
        insert_slots = (
            bucket_heads[symbols]
            + np.arange(len(symbols))
            - symbols.searchsorted(symbols)
        )
        queue[insert_slots], bucket_heads[symbols] = induced, insert_slots + 1
    return queue[target_slots]
