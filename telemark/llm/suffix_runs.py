"""Front coding and LCP-aware loser tree merging for sorted runs of suffixes.

LCP stands for longest common prefix. See Bingmann, Sanders and Schimek, "Communication-Efficient
String Sorting" (IPDPS 2020). All suffixes here are truncated to the same width.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SortedRun = Iterator[tuple[int, bytes]]
"""Sorted suffixes, each paired with the length of its LCP with the previous suffix."""

_EXHAUSTED = (-1, b"")


def front_encode(
    suffixes: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LCP length with the previous row, and all remaining bytes concatenated.

    `suffixes` is a byte matrix of sorted runs, which begin at the row indices in `run_starts`.
    """
    num_suffixes, width = suffixes.shape
    mismatches = np.ones((num_suffixes, width + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[1:, :-1])
    lcp_lengths = mismatches.argmax(axis=1)
    lcp_lengths[run_starts] = 0
    return lcp_lengths, suffixes[np.arange(width) >= lcp_lengths[:, None]]


def decode_run(lcp_lengths: Iterable[int], tails: bytes, width: int) -> SortedRun:
    """Decode one front-coded run."""
    suffix, start = b"", 0
    for lcp in lcp_lengths:
        end = start + width - lcp
        suffix = suffix[:lcp] + tails[start:end]
        start = end
        yield lcp, suffix


def merge_runs(runs: Sequence[SortedRun], width: int) -> tuple[list[int], list[int]]:
    """Merge sorted runs, returning each suffix's run index and LCP length with its predecessor.

    Each tree node stores its loser and the loser's LCP with the suffix that beat it. The next
    suffix from the winning run carries its LCP with that same suffix. The one with the longer LCP
    sorts first, so no bytes need to be read; on a tie, only the bytes after the LCP are compared.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    # Fill the tree with sentinels that win every comparison; the runs replace them one by one.
    losers = [-1] * num_runs
    loser_lcps = [width + 1] * num_runs
    pending_runs = iter(range(num_runs))
    run_indices, lcp_lengths = [], []
    winner = next(pending_runs)
    while True:
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (winner + num_runs) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp and 0 <= lcp < width:
                winner_tail = int.from_bytes(heads[winner][lcp:])
                loser_tail = int.from_bytes(heads[losers[node]][lcp:])
                loser_lcps[node] = (
                    width - ((winner_tail ^ loser_tail).bit_length() + 7) // 8
                )
                if loser_tail < winner_tail:
                    winner, losers[node] = losers[node], winner
            node >>= 1
        if winner < 0:
            winner = next(pending_runs)
        elif lcp < 0:
            return run_indices, lcp_lengths
        else:
            run_indices.append(winner)
            lcp_lengths.append(lcp)
