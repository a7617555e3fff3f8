import pytest
from pyspark.sql import functions as F

from greentally.llm import fingerprints
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compute_sketch_metrics(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    sketches = pairs_df.select(
        *(fingerprints.sketch(name, k).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches.select(
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        fingerprints.estimate_distinct_shingles(a, k),
    ).collect()


@pytest.mark.parametrize("words, tolerance", [(200, 1e-12), (20_000, 0.1)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, words, tolerance
):
    text = generate_text(1, words)
    extended_text = f"{text} {generate_text(2, words)}"
    others = [
        text.upper(),
        apply_random_edits(text, words // 20, 1),
        extended_text,
        generate_text(3, words),
    ]
    for other, row in zip(
        others, compute_sketch_metrics(spark, [(text, other) for other in others], 512)
    ):
        a, b = shingles(text), shingles(other)
        assert row[0] == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert row[1] == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert row[2] == pytest.approx(len(a), rel=tolerance)


def test_empty_and_short_texts(spark):
    pairs = [(None, " "), ("", "a"), ("a b", "A\n b"), ("a b", "a b c"), ("a", None)]
    actual = list(map(tuple, compute_sketch_metrics(spark, pairs, 8)))
    assert actual == [(1, 1, 0), (0, 1, 0), (1, 1, 1), (0, 0, 1), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(4, 3_000).split()
    rows = [("parts", " ".join(words[n : n + 504])) for n in range(0, 3_000, 500)]
    rows += [("whole", " ".join(words)), rows[0], (None, None)]
    texts_df = with_conflicting_columns(
        spark.createDataFrame(rows, "group string, text string")
    )
    sketches = texts_df.coalesce(2).withColumn("sketch", fingerprints.sketch("text"))
    merged = fingerprints.merge_sketches_by_key(sketches, ["group"])
    assert "WindowGroupLimit" in get_physical_plan(merged)
    actual = dict(merged.collect())
    assert (
        actual["parts"] == actual["whole"]
        and len(actual["whole"]) == 128
        and actual[None] == []
    )

    half_sketches = (
        fingerprints.sketch(F.lit(" ".join(half)))
        for half in (words[:904], words[900:])
    )
    assert (
        spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
        == actual["whole"]
    )


def test_edge_case_fingerprints_are_deterministic_and_round_trip_through_hex(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "sketch", fingerprints.sketch("text")
    )
    round_tripped = fingerprints.from_hex(fingerprints.to_hex(F.col("sketch")))
    rows = collect_by_id(docs.withColumn("again", round_tripped))
    assert [len(rows[n].sketch) for n in range(len(EDGE_CASE_TEXTS))] == [
        0,
        0,
        0,
        1,
        2,
        1,
        1,
    ]
    assert all(
        row.again == rows[n % len(EDGE_CASE_TEXTS)].sketch for n, row in rows.items()
    )
    assert documents(spark, []).select(fingerprints.sketch("text")).collect() == []
