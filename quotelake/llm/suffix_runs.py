"""Build sorted runs of a block's anchored suffixes, partition them into segments and merge them to find duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from quotelake.llm.front_coding import (
    FrontCoded,
    as_strings,
    common_prefix_lengths,
    front_code,
    merge_runs,
)
from quotelake.llm.suffix_blocks import HASH_MULTIPLIER, SPAN, Block, seed_length

# A suffix starts at byte offset ``at`` in its block. In periodic text it represents all its overlapping
# occurrences, the last of which starts ``stretch`` bytes later. ``left`` and ``right`` come from its anchor.
SUFFIX_LOCATION = np.dtype(
    [
        ("doc", "<i8"),
        ("at", "<i4"),
        ("stretch", "<i4"),
        ("left", "<u2"),
        ("right", "<u2"),
    ]
)
MAX_SUFFIXES_PER_RUN = 200_000


@dataclass(frozen=True)
class Run:
    """Sorted suffixes truncated to one window, each with its location and left context (preceding bytes, reversed).

    Suffixes that share their first ``decisive`` bytes must go to the same merge. ``settled`` holds the
    duplicate spans already found while sorting the run.
    """

    suffixes: np.ndarray
    before: np.ndarray
    places: np.ndarray
    decisive: int
    settled: np.ndarray

    def segments(
        self, boundaries: np.ndarray, n_lanes: int
    ) -> Iterator[tuple[int, int, bytes]]:
        """Split the run at ``boundaries``, hash-partition each range into lanes and front-code the segments."""
        prefixes = self.suffixes[:, : self.decisive]
        partition_ids = np.searchsorted(boundaries, as_strings(prefixes)) * n_lanes
        if n_lanes > 1:
            hashes = prefixes @ np.cumprod(np.full(self.decisive, HASH_MULTIPLIER))
            partition_ids += (hashes >> np.uint64(32)).astype(np.int64) % n_lanes
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, starts = np.unique(partition_ids[order], return_index=True)
        compressor = zstandard.ZstdCompressor(level=3)
        for partition_id, rows in zip(unique_ids.tolist(), np.split(order, starts[1:])):
            encoded = front_code(self.suffixes[rows])
            fields = [
                encoded.shared,
                *(self.places[name][rows] for name in SUFFIX_LOCATION.names),
                self.before[rows],
            ]
            packed = b"".join(
                [
                    len(rows).to_bytes(4),
                    *(field.tobytes() for field in fields),
                    encoded.tails,
                ]
            )
            yield *divmod(partition_id, n_lanes), compressor.compress(packed)


def _unpack_segment(
    segment: bytes, context_len: int
) -> tuple[FrontCoded, np.ndarray, np.ndarray]:
    packed = zstandard.decompress(segment)
    count = int.from_bytes(packed[:4])
    columns = [
        (name, SUFFIX_LOCATION[name], (count,)) for name in SUFFIX_LOCATION.names
    ]
    layout = np.dtype(
        [("shared", "<u2", (count,)), *columns, ("before", "u1", (count, context_len))]
    )
    fields = np.frombuffer(packed, layout, count=1, offset=4)[0]
    locations = np.rec.fromarrays(
        [fields[name] for name in SUFFIX_LOCATION.names], dtype=SUFFIX_LOCATION
    )
    return (
        FrontCoded(fields["shared"], packed[4 + layout.itemsize :]),
        locations,
        fields["before"].copy(),
    )


class RunBuilder:
    """Sorts selected suffixes of one block into runs of bounded length."""

    def __init__(self, block: Block, window: int) -> None:
        self.window = window
        self.reach = window - seed_length(window)
        self.block = block
        padded = np.frombuffer(bytes(self.reach) + block.text + bytes(window), np.uint8)
        self.surroundings = sliding_window_view(padded, self.reach + window)

    def at_anchors(self, anchors: np.ndarray) -> Iterator[Run]:
        """Yield runs with one suffix per anchor."""
        for chunk in _chunk_slices(len(anchors)):
            yield self._sort(self._places(anchors[chunk]), seed_length(self.window))

    def at_every_window(self, anchors: np.ndarray) -> Iterator[Run]:
        """Yield runs with one suffix per window of each anchor, so a skewed seed can be split across merges."""
        for run in self.at_anchors(anchors):
            yield Run(
                run.suffixes[:0],
                run.before[:0],
                run.places[:0],
                self.window,
                run.settled,
            )
            anchor_rows, offsets = np.nonzero(
                _has_window(run.places[:, None], np.arange(self.reach + 1), self.window)
            )
            for chunk in _chunk_slices(len(anchor_rows)):
                locations = run.places[anchor_rows[chunk]]
                locations["at"] -= offsets[chunk]
                locations["left"], locations["right"] = 0, self.window
                yield self._sort(locations[np.argsort(locations["at"])], self.window)

    def _places(self, anchors: np.ndarray) -> np.ndarray:
        pos = anchors["at"]
        doc_ids = self.block.rows["doc"].fill_null(0).to_numpy()
        fields = [
            doc_ids[self.block.rows_at(pos)],
            pos,
            np.zeros_like(pos),
            anchors["left"],
            anchors["right"],
        ]
        return np.rec.fromarrays(fields, dtype=SUFFIX_LOCATION)

    def _sort(self, locations: np.ndarray, prefix_len: int) -> Run:
        """Build a sorted run from ``locations``, which must be ordered by block offset.

        Among suffixes with identical context, keep those of the smallest document id and mark the rest as duplicates.
        """
        keys = self._sort_keys(locations)
        order = np.argsort(as_strings(keys), kind="stable")
        keys, locations = keys[order], locations[order]
        is_new = common_prefix_lengths(keys) < keys.shape[1]
        is_duplicate = (
            locations["doc"]
            > np.minimum.reduceat(locations["doc"], np.flatnonzero(is_new))[
                np.cumsum(is_new) - 1
            ]
        )
        duplicates = locations[is_duplicate]
        # Identical contexts less than a window apart overlap, so they must be in the same document.
        starts = np.flatnonzero(
            is_new | (np.diff(locations["at"], prepend=0) >= self.window)
        )
        locations["stretch"][starts] = (
            np.maximum.reduceat(locations["at"] + locations["stretch"], starts)
            - locations["at"][starts]
        )
        retained = starts[~is_duplicate[starts]]
        spans = _merge_adjacent_spans(
            _build_spans(duplicates, duplicates["left"], duplicates["right"])
        )
        return Run(
            keys[retained, : self.window],
            keys[retained, self.window : -4],
            locations[retained],
            prefix_len,
            spans,
        )

    def _sort_keys(self, locations: np.ndarray) -> np.ndarray:
        """Build a key from each suffix, its left context and both lengths, zeroing bytes outside its windows."""
        context = self.surroundings[locations["at"]]
        columns = np.arange(self.window, dtype=np.uint16)
        suffixes = context[:, self.reach :] * (columns < locations["right"][:, None])
        left_context = context[:, self.reach - 1 :: -1] * (
            columns[: self.reach] < locations["left"][:, None]
        )
        return np.hstack(
            [
                suffixes,
                left_context,
                np.column_stack([locations["left"], locations["right"]]).view(np.uint8),
            ]
        )


def find_duplicate_spans(segments: Sequence[bytes], window: int) -> list[np.ndarray]:
    """Merge one range's segments and return, per segment, the spans of windows also found in an earlier document."""
    locations, left_context, lcp, segment_ids = _merge_segments(segments, window)
    min_offsets, max_offsets = _find_repeated_offsets(
        locations, left_context, lcp, window
    )
    duplicates = np.flatnonzero(max_offsets >= 0)
    duplicates = duplicates[np.argsort(segment_ids[duplicates])]
    spans = _build_spans(
        locations[duplicates], max_offsets[duplicates], window - min_offsets[duplicates]
    )
    return np.split(
        spans, np.searchsorted(segment_ids[duplicates], np.arange(1, len(segments)))
    )


def _merge_segments(segments: Sequence[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return the location, left context, LCP length and segment id of each suffix that shares a seed, in sort order."""
    seed_len = seed_length(window)
    runs, locations, left_context = zip(
        *(_unpack_segment(segment, window - seed_len) for segment in segments)
    )
    order, lcp = merge_runs(runs, window)
    del runs
    shares_seed = (lcp >= seed_len) | np.roll(lcp >= seed_len, -1)
    order = order[shares_seed]
    segment_ids = np.repeat(
        np.arange(len(segments), dtype=np.int32), list(map(len, locations))
    )
    return (
        np.concatenate(locations)[order],
        np.concatenate(left_context)[order],
        lcp[shares_seed],
        segment_ids[order],
    )


def _find_repeated_offsets(
    locations: np.ndarray, left_context: np.ndarray, lcp: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max backward offset from each suffix to a duplicate window. The max is -1 if there is none.

    Two windows starting ``offset`` bytes before their suffixes are equal if their left contexts match for
    ``offset`` bytes and the suffixes' common prefix, known from the merge, covers the rest of the window.
    """
    context_order = np.argsort(as_strings(left_context))
    context_lcp = common_prefix_lengths(left_context[context_order])
    doc_ids = locations["doc"]
    context_groups = np.empty(len(locations), np.int32)
    min_offsets = np.full(len(locations), window, np.int16)
    max_offsets = np.full(len(locations), -1, np.int16)
    for offset in range(left_context.shape[1] + 1):
        rows = np.flatnonzero(_has_window(locations, offset, window))
        context_groups[context_order] = np.cumsum(context_lcp < offset, dtype=np.int32)
        window_keys = (
            np.cumsum(lcp < window - offset)[rows] << 32 | context_groups[rows]
        )
        window_doc_ids = doc_ids[rows]
        duplicates = rows[window_doc_ids > _min_per_key(window_keys, window_doc_ids)]
        min_offsets[duplicates], max_offsets[duplicates] = (
            np.minimum(min_offsets[duplicates], offset),
            offset,
        )
    return min_offsets, max_offsets


def _chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + MAX_SUFFIXES_PER_RUN)
        for start in range(0, count, MAX_SUFFIXES_PER_RUN)
    )


def _has_window(
    locations: np.ndarray, offset: int | np.ndarray, window: int
) -> np.ndarray:
    return (locations["left"] >= offset) & (locations["right"] >= window - offset)


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key."""
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    group_min = values[first_indices]
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def _build_spans(
    locations: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays(
        [locations["at"] - left, locations["at"] + locations["stretch"] + right],
        dtype=SPAN,
    )


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if they overlap or are adjacent. The covered bytes are unchanged."""
    spans = spans[np.argsort(spans["start"])]
    is_group_start = spans["start"] > np.append(-1, spans["stop"])[:-1]
    merged = spans[is_group_start]
    merged["stop"] = np.maximum.reduceat(spans["stop"], np.flatnonzero(is_group_start))
    return merged
