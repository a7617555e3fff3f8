"""Tests for the serialization, array and text helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from greentally.llm import parcels
from greentally.llm.arrays import slice_by_size
from greentally.llm.text import concat_text_bytes, split_words
from greentally.storage import Scratch
from tests.comparing import get_physical_plan
from tests.llm.corpora import documents

LAYOUT = parcels.Layout(keys=np.uint64, weights=np.float64, flags=bool)


def test_partitioned_entries_round_trip_in_sender_order():
    keys = np.array([2**64 - 1, 0, 7], np.uint64)
    weights = np.array([0.1, -2.5, 1e300])
    flags = np.array([True, False, True]), np.array([2, 0, 1])
    messages = pa.concat_tables(
        LAYOUT.deal(sender, np.array([4, 4, 9]), keys, weights * sender, flags)
        for sender in (2, 1)
    )
    decoded = LAYOUT.open(messages.take([0, 2]))
    assert (decoded.address, list(decoded.senders)) == (4, [1, 1, 2, 2])
    assert (
        list(decoded.keys) == [2**64 - 1, 0] * 2
        and list(decoded.flags) == [True, False] * 2
    )
    assert list(decoded.weights) == [0.1, -2.5, 0.2, -5.0]


def test_int64_values_of_every_width_round_trip():
    layout = parcels.Layout(numbers=np.int64)
    boundary_values = [
        0,
        255,
        256,
        2**16 - 1,
        2**16,
        2**32 - 1,
        2**32,
        2**63 - 1,
        -1,
        -(2**63),
    ]
    messages = [
        layout.deal(n, np.array([4, 4]), np.array([1, value]))
        for n, value in enumerate(boundary_values)
    ]
    assert all(layout.open(message).numbers.dtype == np.int64 for message in messages)
    numbers = layout.open(pa.concat_tables(messages)).numbers
    assert numbers.reshape(-1, 2).tolist() == [[1, value] for value in boundary_values]


def test_long_key_sequences_round_trip_for_every_delta_width():
    layout = parcels.Layout(flags=bool, keys=np.uint64)
    rng = np.random.default_rng(1)
    for bits in range(1, 65):
        keys = rng.integers(2**bits, size=70_001, dtype=np.uint64).cumsum()
        decoded = layout.open(layout.wrap(0, len(keys), keys % 2 == 0, keys))
        assert (decoded.keys == keys).all() and (decoded.flags == (keys % 2 == 0)).all()


def test_random_and_unused_key_bytes_are_not_compressed(monkeypatch):
    keys = np.sort(
        np.random.default_rng(1).integers(2**56, size=10_000, dtype=np.uint64)
    )
    original_compress, input_sizes = pa.compress, []

    def compress_spy(data, *args, **kwargs):
        input_sizes.append(len(data))
        return original_compress(data, *args, **kwargs)

    monkeypatch.setattr(pa, "compress", compress_spy)
    message = parcels.Layout(keys=np.uint64).wrap(0, len(keys), keys)
    assert input_sizes == [2 * len(keys)] and message["payload"].nbytes < 6 * len(keys)


def test_empty_input_round_trips():
    messages = LAYOUT.deal(1, np.zeros(0, int), *np.zeros((3, 0)))
    assert len(messages) == 0 and len(LAYOUT.open(messages).keys) == 0


def test_shards_cover_equal_key_ranges():
    keys = np.array([0, 2**62 - 1, 2**62, 2**64 - 1], np.uint64)
    assert list(parcels.assign_shards(keys, 4)) == [0, 0, 1, 3]


def test_table_bucketed_by_address_is_not_reshuffled(spark):
    docs = documents(spark, ["a", "b"])
    layout = parcels.document_layout(data=np.uint8)
    blocks = parcels.pack_document_blocks(
        docs, layout, lambda texts: (concat_text_bytes(texts),), block_bytes=9
    )
    with Scratch(spark) as scratch:
        bucketed_df = parcels.store_by_address(scratch, blocks)
        cogrouped_df = parcels.cogroup_by_address(
            bucketed_df,
            parcels.map_messages(bucketed_df, lambda x: x),
            lambda left, _: left,
        )
        assert (
            get_physical_plan(cogrouped_df).count(") Exchange") == 1
            and cogrouped_df.count() == 2
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@settings(derandomize=True, deadline=None)
@given(st.lists(st.integers(0, 40)), st.integers(1, 60))
def test_slices_cover_every_row_and_exceed_limit_by_at_most_one_row(sizes, limit):
    parts = [sizes[part] for part in slice_by_size(np.array(sizes, int), limit)]
    assert sum(parts, []) == sizes and all(
        part and sum(part[:-1]) <= limit for part in parts
    )


@settings(derandomize=True, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé\0")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["not this one", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    rows = [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert rows == [re.findall(r"[^ \t-\r]+", text) for text in texts]
