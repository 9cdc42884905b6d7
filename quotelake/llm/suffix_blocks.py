"""Text blocks and minimizer-based selection of the suffixes to sort.

A *window* is a substring of the minimum duplicate length, and a *seed* is a substring about half as long.
Each window is *anchored* at its minimizer, the seed with the smallest hash. The choice depends only on the
window's bytes, so equal windows have their anchors at the same offset, and sorting only the anchored suffixes
still groups all equal windows together. Adjacent windows usually share an anchor, which leaves one suffix per
14 bytes for 50-byte windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An anchor at byte offset ``at`` in its block. Its windows cover the byte range ``[at - left, at + right)``.
ANCHOR = np.dtype([("at", "<i4"), ("left", "<u2"), ("right", "<u2"), ("hash", "<u8")])
SPAN = np.dtype([("start", "<i4"), ("stop", "<i4")])

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows anchored per chunk, small enough for the arrays to fit in the CPU cache.
STRIDE = 2**15
POSITION_MASK = np.uint64(2**20 - 1)


def seed_length(window: int) -> int:
    return (window - 1) // 2


class Block:
    """A batch of whole documents: ``rows`` with a ``doc`` id and binary ``text``, plus their concatenated text."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.text = b"".join(rows["text"].drop_null().to_pylist())
        self.bounds = np.append(0, np.cumsum(_text_byte_lengths(rows)))

    def pack(self) -> bytes:
        output = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            output, self.rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(self.rows)
        return output.getvalue().to_pybytes()

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> Block:
        return cls(pa.ipc.open_stream(packed.as_py()).read_all())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def anchors(self, window: int) -> np.ndarray:
        """Return the anchors of all windows within a document with a non-null id. Each window has exactly one."""
        sizes = np.diff(self.bounds)
        n_windows = (
            np.maximum(sizes - window + 1, 0) * self.rows["doc"].is_valid().to_numpy()
        )
        valid = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([n_windows, sizes - n_windows]).ravel(),
        )
        padded = self.text + bytes(window + 8)
        words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        chunks = [
            _select_anchors(words, i, valid[i : i + STRIDE], window)
            for i in range(0, len(valid), STRIDE)
        ]
        return np.concatenate([np.empty(0, ANCHOR), *chunks])

    def cut(self, spans: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each document's maximal byte ranges covered by ``spans``, and the bytes left after removing them."""
        depth = np.zeros(len(self.text) + 1, np.int32)
        np.add.at(depth, spans["start"], 1)
        np.add.at(depth, spans["stop"], -1)
        is_covered = depth.cumsum(dtype=np.int32, out=depth) > 0
        data = np.frombuffer(self.text, np.uint8)
        removed_spans, kept_bytes = [], []
        for start, stop in pairwise(self.bounds.tolist()):
            edges = np.flatnonzero(
                np.diff(is_covered[start:stop], prepend=False, append=False)
            ).tolist()
            removed_spans.append(list(zip(edges[::2], edges[1::2])))
            kept_bytes.append(data[start:stop][~is_covered[start:stop]].tobytes())
        span_type = pa.struct(dict.fromkeys(SPAN.names, pa.int32()))
        return pa.array(removed_spans, pa.list_(span_type)), pa.array(
            kept_bytes, pa.binary()
        )


def iter_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[Block]:
    """Group the rows of ``batches`` into blocks, each ending with the document that reaches ``block_bytes``."""
    buffered, remaining = [], block_bytes
    for batch in batches:
        sizes = _text_byte_lengths(batch)
        sizes = sizes + (batch.nbytes - sizes.sum()) / max(len(batch), 1)
        while len(batch):
            count = np.searchsorted(np.cumsum(sizes), remaining) + 1
            buffered.append(batch[:count])
            batch, sizes, remaining = (
                batch[count:],
                sizes[count:],
                remaining - sizes[:count].sum(),
            )
            if remaining <= 0:
                yield Block(pa.Table.from_batches(buffered))
                buffered, remaining = [], block_bytes
    if buffered:
        yield Block(pa.Table.from_batches(buffered))


def _text_byte_lengths(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["text"]).fill_null(0).to_numpy()


def _select_anchors(
    words: np.ndarray, start: int, valid: np.ndarray, window: int
) -> np.ndarray:
    """Select anchors for the valid windows from ``start`` on. ``words`` holds the 8-byte word at each offset."""
    seed_len = seed_length(window)
    n_seeds = window - seed_len + 1
    hashes = _seed_hashes(
        words[start : start + len(valid) + window].copy(),
        len(valid) + n_seeds - 1,
        seed_len,
    )
    rolling_min = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < n_seeds:
        step = min(covered, n_seeds - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered += step
    minimizers = np.where(valid, (rolling_min & POSITION_MASK).view(np.int64), -1)
    first = np.flatnonzero(np.r_[True, minimizers[1:] != minimizers[:-1]])
    last = np.append(first[1:], len(minimizers)) - 1
    first, last = first[valid[first]], last[valid[first]]
    pos = minimizers[first]
    return np.rec.fromarrays(
        [start + pos, pos - first, last + window - pos, hashes[pos]], dtype=ANCHOR
    )


def _seed_hashes(words: np.ndarray, count: int, seed_len: int) -> np.ndarray:
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, seed_len, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - seed_len))
        hashes ^= words[offset : offset + count] << excess_bits
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
