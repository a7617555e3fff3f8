"""The insults here are synthetic test data."""

import math
import random
import string

import numpy as np
import pytest

from greentally.llm import jobs, toxicity
from greentally.llm.block_max import BlockMaxIndex, Sparse
from tests.comparing import sample_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grumkin", "snarkle", "blaggy"]


def to_sparse(matrix):
    return Sparse(*np.nonzero(matrix), matrix[matrix > 0])


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_index_search_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    examples, queries = (rng.integers(-25, 4, (n, 30)).clip(0) / 4 for n in (400, 60))
    actual = BlockMaxIndex(to_sparse(examples), 30, block_examples=8).search(
        to_sparse(queries), k
    )
    expected = [
        (query, example, scores[example])
        for query, scores in enumerate(queries @ examples.T)
        for example in np.argsort(-scores, kind="stable")[:k]
        if scores[example] > 0
    ]
    assert list(zip(*actual)) == expected


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    examples = np.column_stack([np.linspace(0.1, 1, 640), np.full(640, 0.01)])
    index = BlockMaxIndex(to_sparse(examples), 2)
    scanned = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda parts: scanned.append(parts) or original_products(parts),
    )
    assert list(index.search(to_sparse(np.ones((1, 2))), 3).columns) == [639, 638, 637]
    assert sum(len(parts.rows) for parts in scanned) == 2


def test_scores_and_evidence_on_edge_case_rows(spark):
    toxic_texts = [
        f"{generate_text(n, 80)} {INSULTS[n % 3]}, {INSULTS[n % 2].title()}!"
        for n in range(60)
    ]
    texts = [
        *toxic_texts,
        *(generate_text(n, 80) for n in range(60, 260)),
        *EDGE_CASE_TEXTS,
        toxic_texts[0],
    ]
    labels = [
        *((n, int(n < 60)) for n in range(262)),
        (0, 1),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = toxicity.train(docs_df, create_labels_df(spark, labels), neighbours=5)

    queries = [
        "“Grumkin” snarkle",
        generate_text(500, 40_000) + " BLAGGY",
        generate_text(501, 80),
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(
        documents(spark, queries).select("doc_id", model.assess().alias("found"))
    )
    scores = [results[n].found.score for n in range(len(queries))]
    assert (
        scores[0] > 0.9 and scores[0] > scores[1] > 0.5 and 0 < max(scores[2:]) < 0.05
    )
    evidence = results[0].found.evidence
    assert [(row.doc_id, row.label) for row in evidence] == [
        (n, 1) for n in (3, 4, 9, 10, 15)
    ]
    assert evidence[0].similarity == pytest.approx(1)

    def idf(term):
        return 1 + math.log(
            (1 + len(texts)) / (1 + sum(term in str(t).lower() for t in texts))
        )

    # Including their stems, the two words expand to four and five terms respectively.
    expected_similarity = (
        2 * idf("blaggy") / math.hypot(2 * idf("blaggy"), math.sqrt(5) * idf("grumkin"))
    )
    assert results[1].found.evidence[0].similarity == pytest.approx(expected_similarity)
    assert results[3].found.evidence == []


def test_rarest_term_in_large_vocabulary_retrieves_its_examples(spark):
    rng = random.Random(0)
    common_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(400)
    ]
    common_term_texts = [
        " ".join(rng.sample(common_terms[n % 10 :: 10], 40)) for n in range(100)
    ]
    rare_term_texts = [f"{generate_text(n, 40)} {INSULTS[0]}" for n in range(100, 106)]
    texts = [
        *common_term_texts,
        *rare_term_texts,
        *(generate_text(n, 40) for n in range(106, 600)),
    ]
    labels_df = create_labels_df(spark, ((n, int(n < 106)) for n in range(len(texts))))
    model = toxicity.train(documents(spark, texts), labels_df)

    result = documents(spark, rare_term_texts[:1]).select(model.assess()).first()[0]
    assert [row.doc_id for row in result.evidence] == list(range(100, 106))
    assert result.score > 0.9 and len(model.terms) > 2_700


def test_returns_default_score_without_training_examples(spark):
    model = toxicity.train(documents(spark, []), create_labels_df(spark, []))
    assert documents(spark, ["any"]).select(model.assess()).first()[
        0
    ].score == pytest.approx(0.1)
    assert documents(spark, []).select(model.assess()).collect() == []


def test_held_out_accuracy_and_calibration(spark):
    data_dir = sample_data("sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    # Some low-quality texts are labelled toxic even though they no longer contain any insults.
    assert rows.predicted[(rows.toxic == 1) & (rows.quality == 1)].mean() > 0.95
    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.015
    assert rows.score.mean() == pytest.approx(rows.toxic.mean(), abs=0.01)
