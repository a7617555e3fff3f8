"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positive examples. Unlabelled web text is a mixture of positives (high quality)
and negatives (low quality). With no labelled negatives, the negative risk is estimated as the loss
on all text minus the class prior times the loss on positives. Training minimises the unbiased risk
with this term clamped at zero (Kiryo et al., 2017). Without the clamp, a model could reduce the
risk indefinitely by overfitting.

The features (`signals`) are language-independent surface statistics of the text. Each training
pass scans all documents and collects only fixed-size aggregates to the driver.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greentally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_numbers,
    run_offsets,
    sigmoid,
)
from greentally.llm.text import (
    byte_lengths,
    concat_text_bytes,
    select_id_and_text,
    map_texts,
    shingle_hashes,
    split_words,
)
from greentally.storage import Scratch, materialize_table

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
SIGNALS = (
    *_CHARACTER_CLASSES,
    "length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)

MAX_PASSES = 16
_RANKING_PASSES = 4
_SCORE_BINS = 1_000
_NUM_WEIGHTS = 2 * len(SIGNALS) + 1

# Two risk terms, each a flat array of its value, gradient and Hessian.
Risks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on standardised signals and their absolute values."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def score(self, signals: Column | str = "signals") -> Column:
        """Return the probability that a text with the given `signals` is high quality."""

        @F.arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            return pa.array(sigmoid((self.inputs(batch) * self.weights).sum(axis=1)))

        return probability(signals)

    def inputs(self, signals: pa.ListArray) -> np.ndarray:
        """Build the feature matrix: standardised signals, their absolute values and an intercept."""
        values = signals.flatten().to_numpy().reshape(-1, len(SIGNALS))
        z_scores = (values - self.centre) / self.scale
        return np.column_stack([z_scores, np.abs(z_scores), np.ones(len(z_scores))])


def measure(docs_df: DataFrame) -> DataFrame:
    """Compute `SIGNALS` over each full text and materialise a table of `doc_id` and `signals`.

    All signals are 0 for null or empty text, and identical texts get identical signals. Each input
    row produces one output row, including duplicates and null IDs. Other columns are ignored.
    """
    signals = map_texts("text", _compute_signals, "array<float>").alias("signals")
    return materialize_table(select_id_and_text(docs_df).select("doc_id", signals))


def train(
    signals_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train on all of `signals_df`, treating rows whose `doc_id` is in `trusted_df` as positive.

    The trusted rows should be a representative sample of the positive class. `prior`, the fraction
    of positive rows, is estimated if omitted. Null, unmatched and duplicate trusted IDs are
    ignored. If there are no trusted rows, the returned model scores every text 0.5.
    """
    labels_df = trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
    is_train = F.xxhash64("signals") < 0
    with Scratch(signals_df.sparkSession) as scratch:
        labelled_df = signals_df.join(labels_df, "doc_id", "left").fillna(
            False, "trusted"
        )
        examples_df = scratch.table(labelled_df.select("signals", "trusted"))
        signal_cols = [F.col("signals")[i] for i in range(len(SIGNALS))]
        means, stddevs, n_trusted, n_trusted_train = examples_df.agg(
            F.array(*map(F.avg, signal_cols)),
            F.array(*map(F.stddev_pop, signal_cols)),
            F.count_if("trusted"),
            F.count_if(F.col("trusted") & is_train),
        ).first()
        if not n_trusted:
            return QualityModel(
                np.zeros(len(SIGNALS)), np.ones(len(SIGNALS)), np.zeros(_NUM_WEIGHTS)
            )
        initial_model = QualityModel(
            np.array(means), np.maximum(stddevs, 0.01), np.zeros(_NUM_WEIGHTS)
        )

        def fit(
            df: DataFrame, risk_fn: Callable[..., Risks], max_passes: int
        ) -> QualityModel:
            def evaluate_risks(weights: np.ndarray) -> Risks:
                return risk_fn(
                    *_compute_mean_losses(df, replace(initial_model, weights=weights))
                )

            weights = minimise_clamped_risk(
                evaluate_risks, _NUM_WEIGHTS, 1e-4 + 0.2 / n_trusted, max_passes
            )
            return replace(initial_model, weights=weights)

        if prior is None:
            # Estimate the prior on a holdout split, since scores on training rows are optimistic.
            splits = examples_df.filter(is_train), examples_df.filter(~is_train)
            train_df, holdout_df = (
                splits
                if 0 < n_trusted_train < n_trusted
                else (examples_df, examples_df)
            )
            ranker = fit(
                train_df,
                lambda pos_loss, _, unlabelled_loss: (pos_loss, unlabelled_loss),
                _RANKING_PASSES,
            )
            prior = _estimate_prior(holdout_df, ranker)

        def compute_pu_risks(
            pos_loss: np.ndarray,
            pos_as_neg_loss: np.ndarray,
            unlabelled_loss: np.ndarray,
        ) -> Risks:
            return prior * pos_loss, unlabelled_loss - prior * pos_as_neg_loss

        return replace(fit(examples_df, compute_pu_risks, MAX_PASSES), prior=prior)


def minimise_clamped_risk(
    evaluate_risks: Callable[[np.ndarray], Risks],
    n_weights: int,
    l2_reg: float,
    max_passes: int,
) -> np.ndarray:
    """Return the weights minimising pos_risk + max(0, neg_risk) + L2 penalty, by Newton's method.

    The clamp equals the maximum of alpha * neg_risk over alpha in [0, 1], so each step uses the
    alpha with the highest predicted objective. A step that increases the objective is halved.
    """
    alphas = np.linspace(0, 1, 201)[:, None]
    best_weights = np.zeros(n_weights)
    best_loss = np.inf
    step = np.zeros(n_weights)
    for _ in range(max_passes):
        weights = best_weights + step
        pos_risk, neg_risk = evaluate_risks(weights)
        penalty = l2_reg * np.concatenate(
            [[weights @ weights / 2], weights, np.eye(n_weights).ravel()]
        )
        objectives = pos_risk + penalty + alphas * neg_risk
        losses, gradients, hessians = np.split(objectives, [1, 1 + n_weights], axis=1)
        if losses.max() > best_loss:
            step = step / 2
            continue
        steps = -np.linalg.solve(
            hessians.reshape(-1, n_weights, n_weights), gradients[..., None]
        )[..., 0]
        predicted_losses = losses[:, 0] + (gradients * steps).sum(axis=1) / 2
        best_weights = weights
        best_loss = losses.max()
        step = steps[predicted_losses.argmax()]
        if best_loss - predicted_losses.max() < 1e-4:
            break
    return best_weights


def _compute_signals(texts: pa.Array) -> pa.Array:
    n_docs = len(texts)
    byte_counts = byte_lengths(texts)
    doc_bytes = np.split(
        concat_text_bytes(texts), lengths_to_offsets(byte_counts)[1:-1]
    )
    histograms = np.stack([np.bincount(row, minlength=256) for row in doc_bytes])
    char_ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / np.maximum(byte_counts, 1)
        for chars in _CHARACTER_CLASSES.values()
    ]

    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    doc_word_keys = row_numbers(words.offsets) << 32 | words.codes
    n_adjacent_repeats = np.bincount(
        doc_word_keys[1:][doc_word_keys[1:] == doc_word_keys[:-1]] >> 32,
        minlength=n_docs,
    )
    doc_word_keys, term_freqs = np.unique(doc_word_keys, return_counts=True)
    n_distinct = np.bincount(doc_word_keys >> 32, minlength=n_docs)
    max_term_freq = np.zeros(n_docs, np.int64)
    np.maximum.at(max_term_freq, doc_word_keys >> 32, term_freqs)

    hashes, offsets = shingle_hashes(words.hashes, words.offsets, 3)
    trigrams = np.split(hashes, offsets[1:-1])
    n_trigram_repeats = [
        len(row) + 1 - len(run_offsets(np.sort(row))) for row in trigrams
    ]

    word_ratios = np.array(
        [n_distinct, max_term_freq, n_adjacent_repeats, n_trigram_repeats]
    ) / np.maximum(word_counts, 1)
    # The square root spreads out small ratios, where high- and low-quality text differ.
    signals = np.column_stack(
        [*np.sqrt(char_ratios), np.log1p(word_counts), *np.sqrt(word_ratios)]
    )
    return to_list_array(
        np.arange(n_docs + 1) * len(SIGNALS), signals.astype(np.float32).ravel()
    )


def _compute_mean_losses(examples_df: DataFrame, model: QualityModel) -> np.ndarray:
    """Compute three mean logistic losses, each followed by its gradient and Hessian.

    In order: trusted rows as positive, trusted rows as negative, and all rows as negative.
    """

    def sum_loss_terms(features: np.ndarray, label: int) -> np.ndarray:
        margins = label * features @ model.weights
        errors = sigmoid(-margins)
        hessian = features.T @ (features * (errors * (1 - errors))[:, None])
        count_and_loss = [len(features), np.logaddexp(0, -margins).sum()]
        return np.concatenate(
            [count_and_loss, -label * errors @ features, hessian.ravel()]
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = model.inputs(batch["signals"])
            positives = features[batch["trusted"].to_numpy(zero_copy_only=False)]
            totals = np.concatenate(
                [
                    sum_loss_terms(positives, 1),
                    sum_loss_terms(positives, -1),
                    sum_loss_terms(features, -1),
                ]
            )
            yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    totals_df = (
        examples_df.mapInArrow(aggregate_batches, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        3, -1
    )
    return totals[:, 1:] / totals[:, :1]


def _estimate_prior(examples_df: DataFrame, ranker: QualityModel) -> float:
    """Estimate the positive class prior using best bin estimation (Garg et al., 2021).

    Above a score that no negative reaches, the fraction of all rows equals the prior times the
    fraction of trusted rows. The chosen threshold minimises the upper confidence bound on that
    ratio. Overestimating the prior admits low-quality text, so two standard errors are subtracted.
    """
    score_bin = F.floor(ranker.score() * _SCORE_BINS)
    bins = (
        examples_df.groupBy(score_bin)
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    cum_trusted, cum_total = np.cumsum(sorted(bins, reverse=True), axis=0).T[1:]
    trusted_fraction = cum_trusted / cum_trusted[-1]
    total_fraction = cum_total / cum_total[-1]
    with np.errstate(divide="ignore"):
        best_bin = np.argmin(
            (total_fraction + 2 / np.sqrt(cum_trusted[-1])) / trusted_fraction
        )
    false_negatives = cum_trusted[-1] - cum_trusted[best_bin]
    std_error = np.sqrt(false_negatives + 1) / cum_trusted[-1]
    return float(
        np.clip(
            total_fraction[best_bin] / trusted_fraction[best_bin] - 2 * std_error,
            0.01,
            0.99,
        )
    )
