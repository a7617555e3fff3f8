"""Bulk shuffling of NumPy arrays for operators with one entry per token or byte.

One Spark row per entry would make the shuffle many times larger than the corpus. Instead, each task
serializes all its entries for a destination into a single compressed row, called a message. Spark
groups messages by `address`, which identifies a document block or a shard of hash keys. Responses
are returned to the `sender` in request order.

Each block deduplicates its keys before sending them, so hot keys cannot skew a shard.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, count, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greentally.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from greentally.llm.text import block_slices, select_id_and_text
from greentally.session import default_settings
from greentally.storage import Scratch

MAX_ID = 2**63 - 1
# Sentinel sender for a row containing a bundle, where each message records its own sender.
_MULTIPLE_SENDERS = -1
# Values decoded per chunk, sized to fit in the CPU cache.
_CACHED_VALUES = 2**15

MESSAGE_SCHEMA = "address long, sender long, size long, payload binary"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
)
# Payloads are large and already compressed.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 * 2**20,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Lets a write task skip sorting by bucket unless it encounters a second bucket.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Named arrays decoded from all messages for one address, plus the `address` and `senders`.
Payload = SimpleNamespace
# Variable-length entries, stored as (flattened values, length of each entry).
RaggedArray = tuple[np.ndarray, np.ndarray]


class Bundle(NamedTuple):
    """A batch of messages: their `addresses`, `senders`, `sizes` and concatenated `columns`."""

    addresses: np.ndarray
    senders: np.ndarray
    sizes: np.ndarray
    columns: list[RaggedArray]

    @classmethod
    def of(
        cls,
        sender: int,
        addresses: np.ndarray,
        columns: Sequence[np.ndarray | RaggedArray],
    ) -> "Bundle":
        """Build a bundle of the messages that `Layout.deal` would produce."""
        offsets = run_offsets(addresses)
        sizes = np.diff(offsets)

        def group_by_message(column: np.ndarray | RaggedArray) -> RaggedArray:
            if isinstance(column, tuple):
                return column[0], np.diff(lengths_to_offsets(column[1])[offsets])
            return column, sizes

        senders = np.repeat(sender, len(sizes)).astype(np.int64)
        return cls(
            addresses[offsets[:-1]],
            senders,
            sizes,
            list(map(group_by_message, columns)),
        )

    def take(self, indices: np.ndarray) -> "Bundle":
        """Return a bundle with the messages reordered by `indices`."""
        columns = [
            (
                values[
                    concat_ranges(
                        lengths_to_offsets(lengths)[indices], lengths[indices]
                    )
                ],
                lengths[indices],
            )
            for values, lengths in self.columns
        ]
        return Bundle(
            self.addresses[indices], self.senders[indices], self.sizes[indices], columns
        )


class Layout:
    """The payload schema (array names and dtypes) and serializer for one message type."""

    def __init__(self, **types: type):
        self.types = {name: np.dtype(dtype) for name, dtype in types.items()}

    def wrap(self, address: int, size: int, *arrays: np.ndarray) -> pa.Table:
        """Serialize one message for storage, with no sender. `size` is its processing cost."""
        return pa.table(
            [[address], [None], [size], [self._pack(arrays)]],
            schema=_ARROW_MESSAGE_SCHEMA,
        )

    def deal(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray | RaggedArray
    ) -> pa.Table:
        """Partition `columns` into one message per address. `addresses` must be ascending."""
        offsets = run_offsets(addresses)

        def split_by_address(column: np.ndarray | RaggedArray) -> list[np.ndarray]:
            values, bounds = column, offsets
            if isinstance(column, tuple):
                values, lengths = column
                bounds = lengths_to_offsets(
                    np.add.reduceat(lengths, offsets[:-1], dtype=np.int64)
                )
            return [values[start:end] for start, end in pairwise(bounds.tolist())]

        payloads = [
            self._pack(arrays) for arrays in zip(*map(split_by_address, columns))
        ]
        fields = [
            addresses[offsets[:-1]],
            [sender] * len(payloads),
            np.diff(offsets),
            payloads,
        ]
        return pa.table(fields, schema=_ARROW_MESSAGE_SCHEMA)

    def open(self, messages: pa.Table) -> Payload:
        """Deserialize and concatenate one address's messages, bundled or not, in sender order."""
        if not len(messages) or messages["sender"][0].as_py() != _MULTIPLE_SENDERS:
            return self._join(messages)
        bundle = self.open_bundles(messages)
        bundle = bundle.take(np.argsort(bundle.senders))
        return Payload(
            address=messages["address"][0].as_py(),
            senders=np.repeat(bundle.senders, bundle.sizes),
            **{name: values for name, (values, _) in zip(self.types, bundle.columns)},
        )

    def deal_bundles(self, bundle: Bundle, next_hops: np.ndarray) -> pa.Table:
        """Partition the messages in `bundle` by `next_hops`, serializing one row per hop."""
        order = np.argsort(next_hops)
        *headers, columns = bundle.take(order)
        lengths = (lengths for _, lengths in columns)
        return self._bundled.deal(
            _MULTIPLE_SENDERS, next_hops[order], *headers, *lengths, *columns
        )

    def open_bundles(self, bundles: pa.Table) -> Bundle:
        """Deserialize and concatenate the bundles routed to one address."""
        arrays = vars(self._bundled._join(bundles))
        columns = [(arrays[name], arrays[f"n_{name}"]) for name in self.types]
        return Bundle(
            arrays["bound_for"], arrays["sent_from"], arrays["entries"], columns
        )

    @cached_property
    def _bundled(self) -> "Layout":
        header_types = {
            "bound_for": np.int64,
            "sent_from": np.int64,
            "entries": np.int32,
        }
        return Layout(
            **header_types,
            **{f"n_{name}": np.int32 for name in self.types},
            **self.types,
        )

    def _join(self, messages: pa.Table) -> Payload:
        senders = messages["sender"].to_pylist()
        payloads = messages["payload"]
        order = sorted(range(len(senders)), key=senders.__getitem__)
        unpacked = [self._unpack(payloads[row].as_buffer()) for row in order]
        headers = messages.select(["sender", "size"]).drop_null().sort_by("sender")
        return Payload(
            address=messages["address"][order[0]].as_py() if order else None,
            senders=np.repeat(headers["sender"].to_numpy(), headers["size"].to_numpy()),
            **{
                name: _decode_and_concat(
                    [arrays[col_idx] for arrays in unpacked], dtype
                )
                for col_idx, (name, dtype) in enumerate(self.types.items())
            },
        )

    def _pack(self, arrays: tuple[np.ndarray, ...]) -> bytes:
        """Compress `arrays`, delta-encoding hash keys and byte-shuffling integers to reduce size.

        Unused high bytes of 64-bit integers are dropped first to save time. The low 32 bits of
        large deltas are random, so they are stored uncompressed and flagged by a negative width.
        """
        uncompressed, chunks, widths = [], [], []
        for values, dtype in zip(arrays, self.types.values(), strict=True):
            values, start_byte, width = (
                np.ascontiguousarray(values, dtype),
                0,
                dtype.itemsize,
            )
            if dtype == np.uint64:
                values = _delta_encode(values)
                if np.count_nonzero(values >= 2**32) > len(values) / 2:
                    uncompressed.append(values.astype(np.uint32))
                    start_byte = 4
            if dtype in (np.uint64, np.int64):
                width = max(
                    1,
                    (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8,
                )
            raw = values.view(np.uint8).reshape(-1, dtype.itemsize)
            chunks.append(
                (raw if dtype == np.float64 else raw.T[start_byte:width]).ravel()
            )
            widths.append(start_byte - width if start_byte else width)
        shapes = np.array([[len(values) for values in arrays], widths], np.int32)
        return b"".join(
            [shapes, *uncompressed, pa.compress(b"".join(chunks), "zstd", asbytes=True)]
        )

    def _unpack(self, payload: pa.Buffer) -> list[list[np.ndarray]]:
        """Decompress each array into its low-order part, followed by its higher byte planes."""
        shapes = np.frombuffer(payload, np.int32, 2 * len(self.types)).reshape(2, -1).T
        arrays = [[] for _ in self.types]
        offset = shapes.nbytes
        body_size = 0
        for parts, (length, width) in zip(arrays, shapes.tolist()):
            body_size += length * abs(width)
            if width < 0:
                parts.append(np.frombuffer(payload, np.uint32, length, offset))
                offset += parts[0].nbytes
        body = pa.decompress(payload[offset:], body_size, "zstd", asbytes=True)
        offset = 0
        for parts, dtype, (length, width) in zip(
            arrays, self.types.values(), shapes.tolist()
        ):
            raw = np.ndarray((abs(width), length), np.uint8, body, offset)
            parts.extend([raw.ravel().view(dtype)] if dtype == np.float64 else raw)
            offset += raw.size
        return arrays


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    deltas = np.empty_like(keys)
    deltas[:1] = keys[:1]
    np.subtract(keys[1:], keys[:-1], out=deltas[1:])
    return deltas


def _decode_and_concat(arrays: list[list[np.ndarray]], dtype: np.dtype) -> np.ndarray:
    """Decode one column's unpacked `arrays` directly into a single preallocated array."""
    result = np.empty(sum(len(parts[0]) for parts in arrays), dtype)
    offset = 0
    for low_part, *high_planes in arrays:
        values = result[offset : offset + len(low_part)]
        raw = values.view(np.uint8).reshape(-1, dtype.itemsize)
        for start in range(0, len(values), _CACHED_VALUES):
            chunk = slice(start, start + _CACHED_VALUES)
            values[chunk] = low_part[chunk]
            for byte_idx, plane in enumerate(high_planes, low_part.itemsize):
                raw[chunk, byte_idx] = plane[chunk]
        if dtype == np.uint64:
            values.cumsum(out=values)
        offset += len(values)
    return result


def document_layout(**types: type) -> Layout:
    """Return the layout for a document block: document ids, then arrays of the given `types`."""
    return Layout(doc_ids=np.int64, without_id=bool, **types)


def id_column(block: Payload) -> pa.Array:
    """Return a block's `doc_id` column, with nulls for missing ids."""
    return pa.array(block.doc_ids, mask=block.without_id)


def pack_document_blocks(
    docs: DataFrame,
    layout: Layout,
    extract_features: Callable[[pa.Array], tuple[np.ndarray, ...]],
    block_bytes: int,
) -> DataFrame:
    """Create one message per block of `docs` by applying `extract_features` to its texts.

    A block's size is the length of its first feature array plus its document count. Null ids are
    stored as `MAX_ID`. Materialize the result, since block boundaries depend on how `docs` is read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block in block_slices(batch["text"], block_bytes):
                ids = batch["doc_id"][block]
                arrays = extract_features(batch["text"][block])
                filled_ids = ids.fill_null(MAX_ID).to_numpy()
                null_mask = ids.is_null().to_numpy(zero_copy_only=False)
                size = len(arrays[0]) + len(ids)
                yield from layout.wrap(
                    next(addresses), size, filled_ids, null_mask, *arrays
                ).to_batches()

    return select_id_and_text(docs).mapInArrow(pack, MESSAGE_SCHEMA)


def map_messages(
    messages: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `func` to each message individually and return the resulting rows."""

    def apply_per_message(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(pa.table(batch.slice(row, 1))).to_batches()

    return messages.mapInArrow(apply_per_message, schema)


def apply_by_address(
    messages: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group `messages` by address and apply `func` to each group."""
    return messages.groupBy("address").applyInArrow(func, schema)


def cogroup_by_address(
    state: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup stored `state` with incoming `messages` by address and apply `func` to each group."""
    return (
        state.groupBy("address")
        .cogroup(messages.groupBy("address"))
        .applyInArrow(func, schema)
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each hash key's shard. Shards are equal ranges, so sorted keys are in shard order."""
    scaled = keys >> 32
    scaled *= np.uint64(num_shards)
    scaled >>= 32
    return scaled.view(np.int64)


def min_shard_key(shard: int, num_shards: int) -> int:
    """Return the smallest hash key that `assign_shards` maps to `shard`."""
    return -((-shard << 32) // num_shards) << 32


def compute_num_shards(messages: DataFrame, shard_size: float) -> int:
    """Compute how many shards split the total `size` of `messages` into at most `shard_size` each."""
    return 1 + int((messages.agg(F.sum("size")).first()[0] or 0) / shard_size)


def store(scratch: Scratch, *waves: DataFrame) -> DataFrame:
    """Materialize `waves` as one table in shared storage, cleaning up shuffle files after each."""
    paths = [scratch.new_path() for _ in waves]
    with default_settings(scratch.spark, _SHUFFLE_CLEANUP_CONF):
        for df, path in zip(waves, paths):
            df.write.options(**PARQUET_OPTIONS).parquet(path)
    return scratch.spark.read.schema(waves[0].schema).parquet(*paths)


def store_by_address(scratch: Scratch, messages: DataFrame) -> DataFrame:
    """Like `store`, but bucketed by address to avoid another shuffle in `cogroup_by_address`."""
    return store_waves_by_address(scratch, [messages])


def store_bucketed(
    scratch: Scratch, df: DataFrame, key: str, **options: str
) -> DataFrame:
    """Write `df`, already grouped by `key`, as a bucketed table to avoid later shuffles on `key`.

    Use `options` to override the Parquet defaults, which are tuned for message payloads.
    """
    with default_settings(scratch.spark, _CONCURRENT_WRITERS_CONF):
        return store_waves_by_address(scratch, [df], key, **options)


def store_waves_by_address(
    scratch: Scratch,
    waves: Iterable[DataFrame],
    address: str = "address",
    **options: str,
) -> DataFrame:
    """Like `store_by_address` for one or more `waves`, writing each before fetching the next."""
    spark = scratch.spark
    table_name = f"greentally_{uuid.uuid4().hex}"
    path = scratch.new_path()
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        for df in waves:
            writer = df.write.format("parquet").options(path=path, **PARQUET_OPTIONS)
            writer.options(**options).bucketBy(num_buckets, address).saveAsTable(
                table_name, mode="append"
            )
    table = spark.table(table_name)
    # Dropping an external table only removes its catalog entry. The DataFrame keeps its files
    # and bucketing.
    spark.sql(f"DROP TABLE {table_name}")
    return table
