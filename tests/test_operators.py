"""Test DataFrame operators against plain Python results for the same rows."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from greentally.operators import batches, joins, ordered, quality, reshape, selection
from greentally.operators.evaluation import evaluate_classifier
from greentally.operators.graph import find_roots
from greentally.operators.history import versions
from greentally.plans.agencies.analysis import indicator_ytd_reconciliation
from greentally.plans.agencies.sql import INDICATOR_YTD_RECONCILIATION
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_first_row_per_key_returns_entire_row_and_sorts_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, "z"), (1, 5, None), (1, 5, "b"), (None, None, "x")]
    df = spark.createDataFrame(rows, "key int, score int, name string")
    order = selection.descending("score") + selection.ascending("name")
    result = selection.first_row_per_key(df, ["key"], order)
    assert_same_rows(result.collect(), [(1, 5, "b"), (None, None, "x")])


@pytest.mark.parametrize(("n_rows", "truncated"), [(2, False), (3, False), (4, True)])
def test_limit_flags_truncated_results(spark, n_rows, truncated):
    result = selection.limit_with_truncation_flag(
        spark.range(n_rows), selection.ascending("id"), cap=3
    )
    assert_same_rows(
        result.collect(), [(n + 1, n, truncated) for n in range(min(n_rows, 3))]
    )


def test_skew_safe_sort_spreads_equal_keys_across_partitions(spark, many_slices):
    df = spark.range(8000, numPartitions=8).select((F.col("id") % 2).alias("x"))
    sorted_df = selection.sort_skew_safe(df, selection.descending("x"))
    rows = sorted_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.x for row in rows] == [1] * 4000 + [0] * 4000
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_exact_median_across_partitions(spark, many_slices):
    rng = random.Random(1)
    groups = {
        "hot": [float(rng.randrange(300)) for _ in range(2000)],
        "tied": [1.0, 2.0, 2.0, 2.0, 9.0],
        "pair": [1.0, 4.0],
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, x double")
    assert (
        ordered.assign_range_slices(df, ["key", "x"]).select("slice").distinct().count()
        > 4
    )
    medians = ordered.exact_median(df, ["key"], F.col("x"), "median")
    assert dict(medians.collect()) == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_exact_median_of_huge_values_does_not_overflow(spark):
    df = spark.createDataFrame([(1, 1e308), (1, 1.6e308)], "key int, x double")
    medians = ordered.exact_median(df, ["key"], F.col("x"), "median")
    assert_same_rows(medians.collect(), [(1, 1.3e308)])


def test_rank_across_partitions_assigns_ties_the_same_rank(spark, many_slices):
    values = [*random.Random(2).choices(range(100), k=500), None]
    df = spark.createDataFrame([(value,) for value in values], "x int")
    expected = [(x, 1 + sum(other > x for other in values[:-1])) for x in values[:-1]]
    ranked_df = ordered.with_rank(df, F.col("x"), "rank")
    assert_same_rows(ranked_df.collect(), [*expected, (None, None)])


@pytest.mark.parametrize("max_group_rows", [10_000, 20])
def test_versions_match_with_and_without_skew_splitting(
    spark, many_slices, max_group_rows
):
    rng = random.Random(3)
    states_by_key = {
        "flapping": rng.choices(["a", "a", "a", "b", None], k=300),
        "steady": ["a"] * 250 + [None] * 250,
        "rare": ["a", "b", "b", "a"],
    }
    expected = []
    for key, states in states_by_key.items():
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(states), key=lambda observation: observation[1]
            )
        ]
        ends = [run[0][0] // 2 for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, ends), start=1):
            expected.append((key, version, run[0][1], run[0][0] // 2, end, len(run)))
    rows = [
        (key, s, i // 2, i)
        for key, states in states_by_key.items()
        for i, s in enumerate(states)
    ]
    rng.shuffle(rows)
    observations = spark.createDataFrame(
        rows, "key string, colour string, day int, serial int"
    )
    history = versions(
        observations, "key", ["colour"], ["day", "serial"], max_group_rows
    )
    assert_same_rows(history.collect(), expected)


def test_running_totals_match_sql_for_skewed_series(spark, odd_dir):
    result = indicator_ytd_reconciliation(spark, odd_dir, max_group_rows=4)
    assert_matches_sql(result, INDICATOR_YTD_RECONCILIATION, odd_dir)


def test_split_skewed_groups_preserves_all_rows(spark):
    keys = [None] * 5 + [1] * 4 + [2] * 3
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    regular_df, skewed_df = joins.split_skewed_groups(df, ["key"], max_rows=3)
    assert Counter(row.key for row in regular_df.collect()) == {2: 3}
    assert Counter(row.key for row in skewed_df.collect()) == {None: 5, 1: 4}
    assert joins.split_skewed_groups(df, ["key"], max_rows=5)[1] is None


def test_skew_aware_lookup_keeps_hot_key_spread_across_partitions(
    spark, configure, many_slices
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    lookup_df = df.filter(~F.col("key").eqNullSafe(1)).groupBy("key").count()
    rows = (
        joins.skew_aware_lookup(df, lookup_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row["count"] for row in rows) == {20_000: 20_000, 1: 39_999, None: 1}
    assert max(Counter(row.task for row in rows).values()) < 10_000


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_depends_on_measured_size(spark, configure, max_bytes, is_broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(1000).join(
        joins.broadcast_if_small(spark.range(50), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 50


@pytest.mark.parametrize("harmless_rows", [10_000, 10])
def test_find_roots_handles_long_chains_stars_and_cycles(
    spark, monkeypatch, harmless_rows
):
    monkeypatch.setattr(joins, "HARMLESS_GROUP_ROWS", harmless_rows)
    parents = {node: node + 1 for node in range(300)}
    parents |= dict.fromkeys(range(400, 500), 300)
    parents |= {600: 601, 601: 600, 700: 701, 701: 702, 702: 700, 703: 702, 704: 703}
    expected = [(node, 300, 300 - node) for node in range(300)]
    expected += [(node, 300, 1) for node in range(400, 500)]
    expected += [(node, None, None) for node in parents if node >= 600]
    edges = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert_same_rows(find_roots(edges).collect(), expected)


def test_range_batches_contain_each_row_exactly_once(spark):
    values = [None, *range(10), 3, 3]
    df = spark.createDataFrame([(value,) for value in values], "x int")
    batch_values = [
        [row.x for row in batch.collect()]
        for batch in batches.split_into_range_batches(df, "x", 3)
    ]
    assert len(batch_values) == 3 and all(batch_values)
    assert Counter(x for batch in batch_values for x in batch) == Counter(values)


def test_range_batches_support_dates_outside_python_range(spark):
    df = spark.sql("SELECT explode(array(DATE'0001-01-01', DATE'+10000-01-01')) AS day")
    assert [
        batch.count() for batch in batches.split_into_range_batches(df, "day", 3)
    ] == [1, 0, 1]


def test_replicated_rows_are_numbered_consecutively_across_blocks(spark):
    counts = {
        "none": 0,
        "negative": -1,
        "unknown": None,
        "one": 1,
        "full": 8,
        "more": 9,
    }
    df = spark.createDataFrame(list(counts.items()), "name string, n int")
    copy_indices = defaultdict(list)
    for row in batches.replicate_rows(df, F.col("n"), "copy", block_rows=4).collect():
        copy_indices[row.name].append(row["copy"])
    expected = {"one": [0], "full": list(range(8)), "more": list(range(9))}
    assert {name: sorted(indices) for name, indices in copy_indices.items()} == expected


def test_find_year_columns_requires_full_match_and_prefers_specific_name():
    names = ["y2023_long", "y2023", "y2005", "y2024_other", "total"]
    assert reshape.find_year_columns(names, r"y(\d+)(?:_long)?") == {
        2005: "y2005",
        2023: "y2023_long",
    }
    with pytest.raises(ValueError, match="No column"):
        reshape.find_year_columns(["total"], r"y(\d+)")


@pytest.mark.parametrize(
    ("values", "range_report", "cap_report"),
    [
        ([0, 299], (2, 0, True), (2, 0, True)),
        ([300], (1, 0, True), (1, 1, False)),
        ([1, None], (2, 1, False), (1, 0, True)),
        ([None], (1, 1, False), (0, 0, False)),
        ([], (0, 0, False), (0, 0, False)),
    ],
)
def test_quality_rules_handle_boundaries_nulls_and_empty_input(
    spark, values, range_report, cap_report
):
    df = spark.createDataFrame([(value,) for value in values], "x int")
    rules = quality.in_range("x", (0, 300)), quality.max_below("cap", F.col("x"), 300)
    expected = [("x_in_range", *range_report), ("cap", *cap_report)]
    assert_same_rows(quality.check(df, *rules).collect(), expected)


def test_check_one_row_per_key_detects_missing_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    report = quality.check_one_row_per_key(df, spark.range(3))
    assert {row.id: row.passed for row in report.collect()} == {
        0: False,
        1: True,
        2: False,
    }


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.3)]
    predictions = spark.createDataFrame(rows, "label boolean, p double")
    assert tuple(evaluate_classifier(predictions, "label", "p").first()) == (
        4,
        0.875,
        0.5,
        0.5,
    )
