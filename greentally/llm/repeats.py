"""Exact substring deduplication across documents, using suffix arrays.

The suffix array of a corpus does not fit on one machine, so suffixes are partitioned such that
identical substrings land in the same shard:

1. Each sliding window gets an anchor (a minimizer): the minimum hash of the shorter substrings in
   it. Identical windows share an anchor, and adjacent windows usually do too.
2. Anchors are counted. A window with a unique anchor cannot be a duplicate. The rest are shuffled
   by anchor, as one text segment per run of consecutive windows. Windows with a hot anchor, one too
   frequent for a single shard, are partitioned by their own hash instead.
3. Each shard sorts the suffixes of its distinct segments blockwise using a difference cover.
   Adjacent suffixes that share a prefix of the window length are duplicates, and only the earliest
   document keeps that substring.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from greentally.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from greentally.llm.parcels import (
    MAX_ID,
    Payload,
    Layout,
    apply_by_address,
    cogroup_by_address,
    document_layout,
    map_messages,
    id_column,
    pack_document_blocks,
    assign_shards,
    compute_num_shards,
    store,
    store_by_address,
)
from greentally.llm.routes import FAN_OUT, plan_shuffle_route
from greentally.llm.suffix_sort import SuffixSorter
from greentally.llm.text import (
    byte_lengths,
    concat_text_bytes,
    from_bytes,
    hash_strings,
)
from greentally.storage import Scratch

PASSAGE_BYTES = 50

_CHUNK_WINDOWS = 2**14
# A run adds 1 to its anchor's count, plus 1 for every `_RUN_WINDOWS` windows it contains.
_RUN_WINDOWS = 64
_UNIQUE, _SHARED, _CROWDED = range(3)

_TEXTS_LAYOUT = document_layout(data=np.uint8, lengths=np.int64)
# A block's candidate runs. `piece` is the index of each run's text segment. Distinct segments are
# sorted by `keys`, and `leaders` holds each one's run in the block's earliest document containing it.
_RUNS_LAYOUT = Layout(
    **_TEXTS_LAYOUT.types,
    starts=np.int32,
    windows=np.int32,
    piece=np.int32,
    leaders=np.int32,
    keys=np.uint64,
)
_ANCHORS_LAYOUT = Layout(keys=np.uint64, weights=np.int32)
_ANCHOR_STATUS_LAYOUT = Layout(verdicts=np.uint8)
_SEGMENTS_LAYOUT = Layout(windows=np.int32, doc_ids=np.int64, data=np.uint8)
_REPEAT_FLAGS_LAYOUT = Layout(repeated=bool)

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. These do not affect the results.

    A task processes a block of `block_bytes` of text, `shard_anchors` anchors, or `shard_bytes` of
    text to sort. An anchor with more than `crowded_runs` runs is spread across all shards to avoid
    skew. With more than `fan_out` blocks or shards, shuffles use multiple hops.
    """

    block_bytes: int = 4 * 2**20
    shard_anchors: int = 2**20
    shard_bytes: int = 6 * 2**20
    crowded_runs: int = 20_000
    fan_out: int = FAN_OUT


def deduplicate_substrings(
    docs_df: DataFrame,
    window_size: int = PASSAGE_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every `window_size`-byte substring that also occurs under a lower `doc_id`.

    Returns each row's `doc_id`, its UTF-8 length `n_bytes`, the removed `spans` (`start` inclusive,
    `end` exclusive) and the `kept` bytes. Span boundaries may split a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document or
    between rows with the same ID do not count as duplicates. Null IDs sort last. Each input row
    produces one output row, and other columns are ignored.
    """
    if window_size < 8:
        raise ValueError("Passages must be at least 8 bytes long.")

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, ...]:
        return concat_text_bytes(texts), byte_lengths(texts)

    def deduplicate_block(message: pa.Table, replies: pa.Table) -> pa.Table:
        return _remove_repeated_spans(
            _RUNS_LAYOUT.open(message),
            _REPEAT_FLAGS_LAYOUT.open(replies).repeated,
            window_size,
        )

    result_scratch = Scratch(docs_df.sparkSession)
    with Scratch(docs_df.sparkSession) as scratch:
        blocks_df = store_by_address(
            scratch,
            pack_document_blocks(
                docs_df, _TEXTS_LAYOUT, encode_texts, config.block_bytes
            ),
        )
        runs_df = store_by_address(
            result_scratch, _find_candidate_runs(blocks_df, window_size, config)
        )
    flags_df = store(
        result_scratch, _find_repeated_windows(runs_df, window_size, config)
    )
    return cogroup_by_address(runs_df, flags_df, deduplicate_block, _RESULT_SCHEMA)


def _anchor_bytes(window_size: int) -> int:
    return 8 * max(1, window_size // 16)


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor hash of each sliding window over `data`."""
    word_hashes = mix64(np.ndarray(len(data) - 7, np.uint64, data, strides=1).copy())
    n_hashes = len(data) - _anchor_bytes(window_size) + 1
    hashes = word_hashes[:n_hashes]
    for offset in range(8, _anchor_bytes(window_size), 8):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_hashes]
        )
    n_covered = 1
    hashes_per_window = window_size - _anchor_bytes(window_size) + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _find_anchor_runs(
    block: Payload, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each same-anchor run within a document."""
    boundaries = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(block.data) - window_size + 1, _CHUNK_WINDOWS):
        chunk_anchors = _compute_window_anchors(
            block.data[chunk_start : chunk_start + _CHUNK_WINDOWS + window_size - 1],
            window_size,
        )
        run_starts = run_offsets(chunk_anchors)[:-1]
        boundaries.append(chunk_start + run_starts)
        anchors.append(mix64(chunk_anchors[run_starts]))
    boundaries = np.concatenate([*boundaries, [len(block.data)]])
    anchors = np.concatenate(anchors)

    offsets = lengths_to_offsets(block.lengths)
    has_windows = block.lengths >= window_size
    low = offsets[:-1][has_windows]
    high = offsets[1:][has_windows] - window_size + 1
    first_runs = np.searchsorted(boundaries, low, "right") - 1
    run_counts = np.searchsorted(boundaries, high) - first_runs
    run_ids = concat_ranges(first_runs, run_counts)
    starts = np.maximum(boundaries[run_ids], np.repeat(low, run_counts))
    return (
        starts,
        np.minimum(boundaries[run_ids + 1], np.repeat(high, run_counts)) - starts,
        anchors[run_ids],
    )


def _find_candidate_runs(
    blocks_df: DataFrame, window_size: int, config: PartitionConfig
) -> DataFrame:
    """Count anchors across all blocks and annotate each block with its candidate duplicate runs."""
    bytes_per_anchor = (window_size - _anchor_bytes(window_size) + 2) / 2
    n_shards = compute_num_shards(blocks_df, config.shard_anchors * bytes_per_anchor)
    route = plan_shuffle_route(blocks_df, n_shards, config.fan_out)

    def count_anchors(message: pa.Table) -> pa.Table:
        block = _TEXTS_LAYOUT.open(message)
        _, window_counts, anchors = _find_anchor_runs(block, window_size)
        weighted_anchors = np.repeat(anchors, 1 + window_counts // _RUN_WINDOWS)
        keys, weights = np.unique(weighted_anchors, return_counts=True)
        return route.send(
            _ANCHORS_LAYOUT, block.address, assign_shards(keys, n_shards), keys, weights
        )

    def classify_anchors(messages: pa.Table) -> pa.Table:
        shard = _ANCHORS_LAYOUT.open(messages)
        anchor_ids = np.unique(shard.keys, return_inverse=True)[1]
        statuses = np.digitize(
            np.bincount(anchor_ids, shard.weights), [1, config.crowded_runs], True
        )
        return route.send(
            _ANCHOR_STATUS_LAYOUT, shard.address, shard.senders, statuses[anchor_ids]
        )

    def select_candidates(message: pa.Table, replies: pa.Table) -> pa.Table:
        return _select_runs(
            _TEXTS_LAYOUT.open(message),
            _ANCHOR_STATUS_LAYOUT.open(replies).verdicts,
            window_size,
        )

    statuses_df = apply_by_address(
        route.carry(_ANCHORS_LAYOUT, map_messages(blocks_df, count_anchors)),
        classify_anchors,
    )
    return cogroup_by_address(
        blocks_df, route.carry(_ANCHOR_STATUS_LAYOUT, statuses_df), select_candidates
    )


def _select_runs(block: Payload, statuses: np.ndarray, window_size: int) -> pa.Table:
    """Drop unique runs, split hot-anchor runs into single windows, and deduplicate the segments."""
    starts, window_counts, anchors = _find_anchor_runs(block, window_size)
    statuses = statuses[np.unique(anchors, return_inverse=True)[1]]
    split_counts = np.select(
        [statuses == _UNIQUE, statuses == _SHARED], [0, 1], window_counts
    )
    is_hot = np.repeat(statuses == _CROWDED, split_counts)
    starts = concat_ranges(starts, split_counts)
    anchors = np.repeat(anchors, split_counts)
    window_counts = np.where(is_hot, 1, np.repeat(window_counts, split_counts))

    raw_bytes = block.data.tobytes()
    segment_to_id = {}
    spans = zip(
        memoryview(starts), memoryview(starts + window_counts + window_size - 1)
    )
    id_iter = (
        segment_to_id.setdefault(raw_bytes[start:end], len(segment_to_id))
        for start, end in spans
    )
    segment_ids = np.fromiter(id_iter, np.int64, len(starts))
    run_order = np.lexsort((_doc_ids_at(block, starts), segment_ids))
    earliest_runs = run_order[run_offsets(segment_ids[run_order])[:-1]]

    segments = pa.array(list(segment_to_id), pa.binary())
    keys = anchors[earliest_runs]
    keys[is_hot[earliest_runs]] = hash_strings(segments.filter(is_hot[earliest_runs]))
    key_order = np.argsort(keys)
    text_columns = (block.doc_ids, block.without_id, block.data, block.lengths)
    run_columns = (
        starts,
        window_counts,
        np.argsort(key_order)[segment_ids],
        earliest_runs[key_order],
        keys[key_order],
    )
    return _RUNS_LAYOUT.wrap(
        block.address, byte_lengths(segments).sum(), *text_columns, *run_columns
    )


def _find_repeated_windows(
    runs_df: DataFrame, window_size: int, config: PartitionConfig
) -> DataFrame:
    """Flag segment windows that occur under a lower `doc_id` than the segment's lowest in its block."""
    n_shards = compute_num_shards(runs_df, config.shard_bytes)
    route = plan_shuffle_route(runs_df, n_shards, config.fan_out)

    def send_segments(message: pa.Table) -> pa.Table:
        block = _RUNS_LAYOUT.open(message)
        starts = block.starts[block.leaders]
        window_counts = block.windows[block.leaders]
        segment_lengths = window_counts + window_size - 1
        segments = block.data[concat_ranges(starts, segment_lengths)], segment_lengths
        columns = window_counts, _doc_ids_at(block, starts), segments
        return route.send(
            _SEGMENTS_LAYOUT,
            block.address,
            assign_shards(block.keys, n_shards),
            *columns,
        )

    def flag_duplicates(messages: pa.Table) -> pa.Table:
        shard = _SEGMENTS_LAYOUT.open(messages)
        segments = from_bytes(
            shard.data, shard.windows + window_size - 1
        ).dictionary_encode()
        segment_ids = segments.indices.to_numpy()
        segment_doc_ids = np.full(len(segments.dictionary), MAX_ID)
        np.minimum.at(segment_doc_ids, segment_ids, shard.doc_ids)
        min_doc_ids = _min_doc_id_per_window(
            segments.dictionary, segment_doc_ids, window_size
        )
        starts = concat_ranges(
            lengths_to_offsets(byte_lengths(segments.dictionary))[segment_ids],
            shard.windows,
        )
        is_duplicate = np.repeat(shard.doc_ids, shard.windows) > min_doc_ids[starts]
        return route.send(
            _REPEAT_FLAGS_LAYOUT,
            shard.address,
            shard.senders,
            (is_duplicate, shard.windows),
        )

    flags_df = apply_by_address(
        route.carry(_SEGMENTS_LAYOUT, map_messages(runs_df, send_segments)),
        flag_duplicates,
    )
    return route.carry(_REPEAT_FLAGS_LAYOUT, flags_df)


def _min_doc_id_per_window(
    segments: pa.Array, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the lowest doc ID containing each window, by offset in the concatenated `segments`."""
    text = concat_text_bytes(segments)
    lengths = byte_lengths(segments)
    sorter = SuffixSorter(text)
    min_doc_ids = np.repeat(doc_ids, lengths)
    for suffixes in sorter.buckets(
        concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - window_size + 1)
    ):
        group_offsets = run_offsets(
            lengths_to_offsets(~sorter.agree(suffixes[:-1], suffixes[1:], window_size))
        )
        group_min_ids = np.minimum.reduceat(min_doc_ids[suffixes], group_offsets[:-1])
        min_doc_ids[suffixes] = np.repeat(group_min_ids, np.diff(group_offsets))
    return min_doc_ids


def _doc_ids_at(block: Payload, positions: np.ndarray) -> np.ndarray:
    return block.doc_ids[np.searchsorted(np.cumsum(block.lengths), positions, "right")]


def _remove_repeated_spans(
    block: Payload, is_duplicate: np.ndarray, window_size: int
) -> pa.Table:
    """Merge a block's duplicate windows into spans and remove them from its texts."""
    doc_ids = _doc_ids_at(block, block.starts)
    offsets = lengths_to_offsets(block.lengths)
    is_local_duplicate = np.repeat(
        doc_ids > doc_ids[block.leaders][block.piece], block.windows
    )
    flag_indices = concat_ranges(
        lengths_to_offsets(block.windows[block.leaders])[block.piece], block.windows
    )
    duplicate_starts = concat_ranges(block.starts, block.windows)[
        is_local_duplicate | is_duplicate[flag_indices]
    ]

    row_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
    boundaries = run_offsets(
        row_indices, np.cumsum(np.diff(duplicate_starts, prepend=0) > window_size)
    )
    starts = duplicate_starts[boundaries[:-1]]
    ends = duplicate_starts[boundaries[1:] - 1] + window_size
    row_indices = row_indices[boundaries[:-1]]
    relative_bounds = [starts - offsets[row_indices], ends - offsets[row_indices]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))

    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]]
    )
    retained_bytes = block.data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    retained_lengths = np.diff(
        offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.table(
        {
            "doc_id": id_column(block),
            "n_bytes": block.lengths,
            "spans": to_list_array(span_offsets, spans),
            "kept": from_bytes(retained_bytes, retained_lengths),
        }
    )
