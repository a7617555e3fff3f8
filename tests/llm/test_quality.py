"""The low-quality texts here are synthetic test data."""

import numpy as np
import pytest

from greentally.llm import jobs, quality
from tests.comparing import sample_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def ids(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id,) for doc_id in doc_ids], "doc_id long"
    ).coalesce(1)


def collect_scores(signals_df, model):
    return np.array(
        [row[1] for row in sorted(signals_df.select("doc_id", model.score()).collect())]
    )


@pytest.mark.parametrize("wall, best", [(5.0, 3.0), (2.5, 2.5), (1.0, 2.0)])
def test_second_risk_term_is_clamped_at_zero(wall, best):
    def compute_risks(weights):
        (w,) = weights
        return np.array([(w - 3) ** 2 / 2, w - 3, 1]), np.array([w - wall, 1, 0])

    assert quality.minimise_clamped_risk(compute_risks, 1, 1e-9, 10) == pytest.approx(
        [best], abs=1e-6
    )


def test_detects_low_quality_text_and_estimates_prior_without_negative_labels(spark):
    positives = [generate_text(seed, 60 + seed % 90) for seed in range(1_400)]
    negatives = [text.upper() for text in positives[:300]] + [
        text.replace(" ", " # ") for text in positives[:300]
    ]
    signals_df = quality.measure(
        with_conflicting_columns(
            documents(spark, positives + negatives + EDGE_CASE_TEXTS * 2)
        )
    )
    model = quality.train(
        signals_df, ids(spark, [*range(0, 1_400, 3), 0, None, 77_777])
    )
    scores = collect_scores(signals_df, model)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert (scores[:1_400] > 0.5).mean() > 0.99 and scores[1_400:2_000].max() < 0.3
    edge_scores, duplicate_scores = scores[2_000:].reshape(2, -1)
    assert (edge_scores == duplicate_scores).all() and (
        (edge_scores >= 0) & (edge_scores <= 1)
    ).all()


def test_signals_match_hand_computed_values(spark):
    rows = sorted(
        quality.measure(documents(spark, ["Go go go go\n42 #!?.", None])).collect()
    )
    char_signals = np.sqrt(np.array([1, 2, 4, 1, 1, 2, 1]) / 19)
    word_signals = np.sqrt(np.array([3, 4, 3, 1]) / 6)
    assert rows[0].signals == pytest.approx([*char_signals, np.log(7), *word_signals])
    assert rows[1].signals == [0] * len(quality.SIGNALS)


@pytest.mark.parametrize("texts", [[], ["one text"]])
def test_score_defaults_to_one_half_without_positive_labels(spark, texts):
    signals_df = quality.measure(documents(spark, texts))
    assert list(
        collect_scores(signals_df, quality.train(signals_df, ids(spark, [])))
    ) == [0.5] * len(texts)


def test_held_out_accuracy(spark):
    data_dir = sample_data("sf0.1")
    scores_df = jobs.quality_scores(spark, data_dir).where("held_out")
    rows = scores_df.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert rows.predicted[rows.quality == 1].mean() > 0.98
    assert rows.predicted[rows.quality == 0].mean() < 0.05
