import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from greentally.llm.mixing import MixConfig, compute_leaf_budgets, mix_sources
from tests.comparing import get_physical_plan
from tests.llm.corpora import DOCUMENTS, with_conflicting_columns

DOMAINS = {"wiki": "books", "novels": "books"}
WEIGHTS = {("books",): 1, ("other",): 1, ("books", "en"): 3, ("other", "en", "spam"): 0}
SIZES = {
    ("en", "wiki"): 100,
    ("en", "novels"): 400,
    ("de", "wiki"): 300,
    ("en", "crawl"): 5_000,
    ("en", "spam"): 900,
}


def corpus(spark):
    """Create documents of 1 to 4 words whose total word count per leaf matches `SIZES`."""
    texts = [
        ("word " * length, lang, source)
        for (lang, source), size in SIZES.items()
        for length in [1, 2, 3, 4] * (size // 10)
    ]
    rows = [(doc_id, *row, 0) for doc_id, row in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).coalesce(2)


@pytest.mark.parametrize(
    "total, budgets",
    [
        (401, [76, 75, 50, 200, 0]),
        # English wiki is exhausted, and only its sibling covers the shortfall.
        (800, [100, 200, 100, 400, 0]),
        # English books are exhausted, so German books cover the shortfall.
        (1_440, [100, 400, 220, 720, 0]),
        # The other domain gets extra budget only once all books are exhausted.
        (3_000, [100, 400, 300, 2_200, 0]),
        (99_000, [100, 400, 300, 5_000, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark, total, budgets):
    weights = WEIGHTS | {("books", "en", "wiki"): 1.001}
    budgets_df = compute_leaf_budgets(
        corpus(spark), MixConfig(weights, DOMAINS, tokens=total, max_epochs=1)
    )
    actual = {(row.lang, row.source): row.budget for row in budgets_df.collect()}
    assert actual == dict(zip(SIZES, budgets))


def test_each_leaf_fills_its_budget_with_shortest_prefix_of_shuffled_epochs(spark):
    docs = corpus(spark)
    config = MixConfig(WEIGHTS, DOMAINS, tokens=2_800, max_epochs=3, seed=5)
    expected = set()
    for leaf, budget in zip(SIZES, [300, 750, 350, 1_400, 0]):
        leaf_docs = docs.where(
            (F.col("lang") == leaf[0]) & (F.col("source") == leaf[1])
        )
        epochs_df = leaf_docs.withColumn(
            "epoch", F.explode(F.lit([0, 1, 2]).cast("array<long>"))
        )
        sort_key = F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id", "text"))
        for row in sorted(
            epochs_df.select("epoch", sort_key, "doc_id", "text").collect()
        ):
            if budget > 0:
                expected.add((row.doc_id, row.epoch))
                budget -= len(row.text.split())
    mixed_df = mix_sources(docs.repartition(5), config, slice_docs=16)
    assert sorted(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == sorted(
        expected
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, None, None),
        (1, "a b", None, None, None),
        (None, "c " * 50_000, "en", None, 0),
        (3, None, "en", "wiki", 0),
        (4, " \n", "en", "wiki", 0),
        (5, "", "fr", "wiki", 0),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS))
    mixed_df = mix_sources(docs, MixConfig(domains=DOMAINS, tokens=10**9))
    actual = mixed_df.collect()
    epoch_counts = Counter((row.doc_id, row.epoch) for row in actual)
    assert epoch_counts == {(1, 0): 2, (1, 1): 2, (None, 0): 1, (None, 1): 1}
    assert {(row.domain, row.leaf, row.tokens) for row in actual} == {
        ("other", "extra", "extra")
    }
    assert not re.search(
        r"EvalPython|Arrow|Pandas|\) Exchange", get_physical_plan(mixed_df)
    )


def test_empty_table_and_zero_budget(spark):
    assert mix_sources(corpus(spark).limit(0), MixConfig()).collect() == []
    assert mix_sources(corpus(spark), MixConfig(tokens=0)).collect() == []


@pytest.mark.parametrize(
    "options", [{"weights": {("a",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
