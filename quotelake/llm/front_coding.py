"""Front coding of sorted string runs, and a k-way merge using a longest-common-prefix (LCP) aware loser tree.

Strings are stored as the rows of a byte matrix. The tree follows Ng and Kakehi (2008), as used for distributed
string sorting by Bingmann, Sanders and Schimek (2020).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class FrontCoded(NamedTuple):
    """Sorted strings, each encoded as its LCP length with the previous string plus the remaining suffix bytes."""

    shared: np.ndarray
    tails: bytes


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, in bytes (0 for the first row)."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype("<u2")


def front_code(rows: np.ndarray) -> FrontCoded:
    lcps = common_prefix_lengths(rows)
    return FrontCoded(
        lcps, rows[np.arange(rows.shape[1], dtype=np.uint16) >= lcps[:, None]].tobytes()
    )


def merge_runs(runs: Sequence[FrontCoded], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the concatenated ``runs``, and the LCP lengths in sorted order.

    Each node stores the loser of its comparison and that loser's LCP length with the winner. Along the path
    of the last emitted string, all LCPs are relative to that string, as is the front coding of its successor.
    The candidate with the longer LCP therefore wins without a string comparison. Ties compare only the bytes
    after the LCP, so known prefixes are never compared again and strings are never decoded.
    """
    num_runs = len(runs)
    readers = [_iter_suffixes(run, width) for run in runs]
    suffix_masks = [(1 << 8 * (width - node_lcp)) - 1 for node_lcp in range(width)]
    # Initialize the tree with sentinels that win every comparison; an exhausted run loses every comparison.
    losers = [0] * num_runs
    node_lcps = [width + 1] * num_runs
    suffixes = [0] * num_runs
    end_sentinel = (-1, 0)
    winners, output_lcps = array("i"), array("i")
    run = 0
    for step in range(
        num_runs - 1 + sum(len(encoded_run.shared) for encoded_run in runs)
    ):
        if step < num_runs:
            run = step
        lcp, suffixes[run] = next(readers[run], end_sentinel)
        node = (num_runs + run) >> 1
        while node:
            node_lcp = node_lcps[node]
            if node_lcp > lcp:
                losers[node], node_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    node_lcp,
                )
            elif node_lcp == lcp and 0 <= lcp < width:
                other_run = losers[node]
                suffix = suffixes[run] & suffix_masks[lcp]
                other_suffix = suffixes[other_run] & suffix_masks[lcp]
                node_lcps[node] = (
                    width - ((suffix ^ other_suffix).bit_length() + 7) // 8
                )
                if other_suffix < suffix:
                    losers[node], run = run, other_run
            node >>= 1
        winners.append(run)
        output_lcps.append(lcp)
    ranks = np.argsort(np.asarray(winners)[num_runs - 1 :], kind="stable")
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    return order, np.asarray(output_lcps)[num_runs - 1 :]


def _iter_suffixes(run: FrontCoded, width: int) -> Iterator[tuple[int, int]]:
    """Yield each string's LCP length and its suffix as a big-endian integer, which compares like the bytes."""
    end = 0
    for lcp in run.shared.tolist():
        start, end = end, end + width - lcp
        yield lcp, int.from_bytes(run.tails[start:end])
