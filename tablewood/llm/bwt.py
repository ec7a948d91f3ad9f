"""Longest common prefix (LCP) array of a shard, derived from its Burrows-Wheeler transform.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), stopping early at a length threshold.
"""

import numpy as np

from tablewood.llm.batches import ranges, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes; ``symbols`` must end with a unique 0.

    Each pass sorts by a key that packs as many of the previous pass's ranks as fit in one integer.
    """
    rank, span = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = 63 // rank_bits
        key = np.zeros_like(rank)
        for i in range(ranks_per_key):
            shifted_rank = rank[i * span :]
            key <<= rank_bits
            key[: len(shifted_rank)] |= shifted_rank
        order = np.argsort(key)
        is_new_key = run_start_mask(key[order])
        if is_new_key.all():
            return order
        rank[order] = np.cumsum(is_new_key) - 1
        span *= ranks_per_key


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes that start with a given string form an interval of rows. Extending all intervals
    backward by one symbol gives the intervals for strings one symbol longer, and a row boundary
    that first appears at length ``n + 1`` has an LCP of ``n``. Only intervals that produce a new
    boundary are extended further. Boundaries never reached have an LCP of at least ``limit``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.intp)
    last_to_first[symbol_order] = np.arange(size)

    # Traverse intervals by BWT run, so a frequent string costs no more than a rare one.
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts[1:], size) - 1
    is_new_symbol = run_start_mask(bwt[symbol_order])
    prev_occurrence = np.where(is_new_symbol, -1, np.roll(symbol_order, 1))[
        last_to_first[run_starts]
    ]
    next_occurrence = np.roll(np.where(is_new_symbol, size, symbol_order), -1)[
        last_to_first[run_ends]
    ]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    first, last = np.array([0]), np.array([size - 1])
    for length in range(limit):
        first_run = run_ids[first]
        run_counts = run_ids[last] - first_run + 1
        runs = ranges(first_run, run_counts)
        lo = np.repeat(first, run_counts)
        hi = np.repeat(last, run_counts)
        # The new intervals are disjoint, so sorting starts and ends separately keeps them paired.
        first = np.sort(
            last_to_first[np.maximum(run_starts[runs], lo)[prev_occurrence[runs] < lo]]
        )
        last = np.sort(
            last_to_first[np.minimum(run_ends[runs], hi)[next_occurrence[runs] > hi]]
        )
        is_new = lcp[last + 1] == limit
        first, last = first[is_new], last[is_new]
        if not len(first):
            break
        lcp[last + 1] = length
    return lcp[:size]


def find_repeated_windows(
    texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the windows of ``length`` bytes that also occur earlier in ``texts``.

    Returns text indices and start offsets within those texts, in order. Windows never span texts.
    """
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes + 1) - 1
    # Offset byte values by two to reserve 1 for the separator and 0 for the terminator.
    symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.uint16) + 2
    symbols[ends] = 1
    symbols[-1] = 0

    suffix_array = build_suffix_array(symbols)
    is_group_start = compute_bounded_lcp(symbols[suffix_array - 1], length) < length
    first_occurrences = np.minimum.reduceat(
        suffix_array, np.flatnonzero(is_group_start)
    )
    duplicate_starts = np.sort(
        suffix_array[suffix_array != first_occurrences[np.cumsum(is_group_start) - 1]]
    )
    text_idx = np.searchsorted(ends, duplicate_starts)
    is_in_bounds = duplicate_starts + length <= ends[text_idx]
    return (
        text_idx[is_in_bounds],
        (duplicate_starts - (ends - sizes)[text_idx])[is_in_bounds],
    )
