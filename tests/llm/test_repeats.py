import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greentally.llm import jobs, repeats
from greentally.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.comparing import sample_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 150))
)


def remove_repeats_brute_force(rows, length):
    """Yield the expected `deduplicate_substrings` result per (id, text) by indexing all windows."""
    texts = [
        (1e30 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, raw in sorted(texts):
        for start in range(len(raw) - length + 1):
            min_rank_by_window.setdefault(raw[start : start + length], rank)
    for (doc_id, _), (rank, raw) in zip(rows, texts):
        spans = []
        for start in range(len(raw) - length + 1):
            if min_rank_by_window[raw[start : start + length]] < rank:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        boundaries = [0, *(offset for span in spans for offset in span), len(raw)]
        deduplicated = b"".join(
            raw[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(raw), tuple(spans), deduplicated


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=80, deadline=None, derandomize=True)
@given(BYTE_RUNS, st.integers(1, 3))
def test_sorts_suffixes_with_long_common_prefixes(runs, stride):
    text = b"".join(pattern * count for pattern, count in runs)
    starts = range(0, len(text), stride)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.array(starts, int), size=40
    )
    actual = [start for bucket in buckets for start in bucket]
    assert actual == sorted(starts, key=lambda start: text[start:])


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, repeats.PartitionConfig()),
        (
            50,
            repeats.PartitionConfig(
                9_000, shard_anchors=2_000, shard_bytes=20_000, crowded_runs=3
            ),
        ),
        (
            50,
            repeats.PartitionConfig(
                9_000, shard_anchors=1_000, shard_bytes=5_000, fan_out=3
            ),
        ),
        (9, repeats.PartitionConfig(block_bytes=30_000, crowded_runs=20)),
    ],
)
def test_duplicate_spans_match_brute_force(spark, length, sizes):
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(1, 15)),
    ]
    texts += [
        apply_random_edits(generate_text(20, 300), seed, seed) for seed in range(12)
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage[:seed]}|{passage[-50:]}"
        for seed in range(45, 56)
    ]
    texts += [passage[:25], passage[25:50], passage[:50], "é" * 40, "xé" + "é" * 30]
    doc_ids = random.Random(1).sample(range(-20, 200), len(texts))
    duplicate = generate_text(99, 40)
    rows = [
        *zip(doc_ids, texts),
        (500, duplicate),
        (500, duplicate),
        (None, duplicate),
        (None, generate_text(98, 40) * 2),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    results = repeats.deduplicate_substrings(
        with_conflicting_columns(docs_df), length, sizes
    ).collect()
    actual = (
        (row[0], row[1], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, length))


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, texts):
    results = sorted(repeats.deduplicate_substrings(documents(spark, texts)).collect())
    assert [(row.spans, row.kept.decode()) for row in results] == [
        ([], text or "") for text in texts
    ]


def test_sample_document_digests_match_brute_force(spark):
    data_dir = sample_data("sf0.001")
    rows = jobs.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in remove_repeats_brute_force(rows, 50)
    ]
    assert sorted(
        map(tuple, jobs.repeated_passages(spark, data_dir).collect())
    ) == sorted(expected)
