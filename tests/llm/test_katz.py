import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from greentally.llm import jobs, katz
from greentally.llm.sql import ADD_ONE_SCORES
from greentally.storage import Scratch, size_in_bytes
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    word,
)

SMALL_SIZES = katz.PartitionConfig(block_bytes=20_000, shard_ngrams=30_000, waves=2)
SINGLE_WAVE_SIZES = katz.PartitionConfig(waves=1)
MULTI_HOP_SIZES = katz.PartitionConfig(
    block_bytes=9_000, shard_ngrams=10_000, waves=2, fan_out=3
)


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [("start",), *re.findall(r"[^\x20\x09-\x0D]+", lowered), ("end",)]


def build_reference_model(texts, min_counts):
    """Build an in-memory Katz backoff model that maps an n-gram to P(word | context)."""
    order = len(min_counts)
    counts = Counter(
        tuple(sequence[end - n : end])
        for sequence in map(tokens, texts)
        for end in range(2, len(sequence) + 1)
        for n in range(1, min(order, end) + 1)
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    context_totals = Counter()
    ngrams_by_context = defaultdict(list)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        if count >= min_counts[len(ngram) - 1]:
            ngrams_by_context[ngram[:-1]].append(ngram)

    def discount(n, r):
        try:
            correction = 6 * count_of_counts[n, 6] / count_of_counts[n, 1]
            ratio = (
                (r + 1) * count_of_counts[n, r + 1] / count_of_counts[n, r] / r
                - correction
            ) / (1 - correction)
        except ZeroDivisionError:
            ratio = 1
        return (
            ratio if r <= 5 and 0 < ratio < katz.TRUSTED_SHARE else katz.TRUSTED_SHARE
        )

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - sum(map(probability, ngrams_by_context[context]))
        lower_order_mass = (
            sum(probability(ngram[1:]) for ngram in ngrams_by_context[context])
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(ngram):
        count, context = counts[ngram], ngram[:-1]
        if count >= min_counts[len(ngram) - 1]:
            return discount(len(ngram), count) * count / context_totals[context]
        return backoff_weight(context) * (probability(ngram[1:]) if context else 1)

    return probability


@pytest.mark.parametrize(
    "min_counts, sizes",
    [
        ((1, 1, 2), SMALL_SIZES),
        ((1, 1, 2), MULTI_HOP_SIZES),
        ((1, 1, 1, 1), SINGLE_WAVE_SIZES),
        ((1,), SINGLE_WAVE_SIZES),
    ],
)
def test_scores_match_reference_model(spark, min_counts, sizes):
    train_texts = [
        generate_text(seed % 70, 150) for seed in range(80)
    ] + EDGE_CASE_TEXTS
    texts = [
        *train_texts,
        *(generate_text(seed, 150).title() for seed in range(100, 120)),
    ]
    model = katz.train(
        with_conflicting_columns(documents(spark, train_texts)), min_counts, sizes
    )
    scores = collect_by_id(
        model.score(with_conflicting_columns(documents(spark, texts)), sizes)
    )
    probability = build_reference_model(train_texts, min_counts)
    order = len(min_counts)
    for doc_id, sequence in enumerate(map(tokens, texts)):
        ngrams = (
            tuple(sequence[max(0, end - order) : end])
            for end in range(2, len(sequence) + 1)
        )
        expected = sum(math.log10(probability(ngram)) for ngram in ngrams)
        assert scores[doc_id].score == pytest.approx(expected, rel=1e-9)
        assert scores[doc_id].n_tokens == len(sequence) - 1


def test_reference_model_probabilities_sum_to_one():
    train_texts = [generate_text(seed % 70, 150) for seed in range(80)]
    probability = build_reference_model(train_texts, (1, 1, 2))
    vocabulary = {token for text in train_texts for token in tokens(text)[1:]} | {
        "unknown"
    }
    for context in [
        (),
        (("start",),),
        (word(1),),
        (word(1), word(2)),
        ("unknown", word(3)),
    ]:
        assert sum(
            probability((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_job_uses_discounted_counts_for_singleton_trigrams(spark, tmp_path):
    texts = [generate_text(seed, 60) for seed in range(30)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scores = collect_by_id(jobs.language_model_scores(spark, str(tmp_path)))
    train_texts = [
        text for doc_id, text in enumerate(texts) if not scores[doc_id].held_out
    ]
    assert 0 < len(train_texts) < len(texts)
    probability = build_reference_model(train_texts, (1, 1, 1))
    for doc_id, sequence in enumerate(map(tokens, texts)):
        ngrams = (
            tuple(sequence[max(0, end - 3) : end])
            for end in range(2, len(sequence) + 1)
        )
        expected = sum(math.log10(probability(ngram)) for ngram in ngrams)
        assert scores[doc_id].score == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "min_counts, sizes",
    [
        ((1, 1, 1), MULTI_HOP_SIZES),
        ((1, 1, 2), SINGLE_WAVE_SIZES),
        ((1, 1, 1, 1), SMALL_SIZES),
        ((1,), SINGLE_WAVE_SIZES),
    ],
)
def test_training_scores_match_model_scores(spark, min_counts, sizes):
    rows = [
        *enumerate(
            [generate_text(seed % 30, 150) for seed in range(40)] + EDGE_CASE_TEXTS
        )
    ]
    rows += [rows[0], (0, "a b"), (None, "a b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    model = katz.train(docs, min_counts, sizes, with_scores=True)
    scores = model.training_scores.collect()
    assert len(scores) == len(rows)
    assert Counter(scores) == Counter(model.score(docs, sizes).collect())


@pytest.mark.parametrize("ids", [[*range(30), 0, 1, None, None], []])
def test_job_calls_score_only_on_held_out_documents(spark, monkeypatch, tmp_path, ids):
    rows = [
        (doc_id, generate_text(seed, 20) if seed % 9 else None)
        for seed, doc_id in enumerate(ids)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    original_score = katz.KatzModel.score
    scored_ids = []

    def score_spy(model, docs):
        scored_ids.extend(row.doc_id for row in docs.collect())
        return original_score(model, docs, SINGLE_WAVE_SIZES)

    monkeypatch.setattr(katz.KatzModel, "score", score_spy)
    scores = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(ids)
    assert Counter(scored_ids) == Counter(row.doc_id for row in scores if row.held_out)


def test_counts_are_not_reshuffled_when_joined_with_probability_masses(
    spark, monkeypatch, capsys
):
    original_weigh = katz._weigh

    def weigh_and_explain(*args):
        shards = original_weigh(*args)
        shards.explain()
        return shards

    monkeypatch.setattr(katz, "_weigh", weigh_and_explain)
    katz.train(
        documents(spark, [generate_text(seed, 50) for seed in range(5)]),
        sizes=SINGLE_WAVE_SIZES,
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_training_never_stores_ngrams_twice(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("greentally.storage.shared_folder", lambda _: str(tmp_path))
    original_remove, stored_bytes = Scratch.remove, []

    def measure_and_remove(scratch):
        stored_bytes.append(size_in_bytes(spark, str(tmp_path)))
        original_remove(scratch)

    monkeypatch.setattr(Scratch, "remove", measure_and_remove)
    texts = [generate_text(seed, 1_000) for seed in range(200)]
    katz.train(
        documents(spark, texts), sizes=katz.PartitionConfig(shard_ngrams=160_000)
    )
    sequences = list(map(tokens, texts))
    ngrams = {
        tuple(sequence[i : i + n])
        for sequence in sequences
        for n in (1, 2, 3)
        for i in range(len(sequence))
    }
    # A packed key takes about 6 bytes.
    assert 6 < max(stored_bytes) / len(ngrams) < 12


def test_save_and_load_preserve_scores(spark, out_dir):
    docs = documents(spark, [generate_text(seed, 50) for seed in range(20)])
    model = katz.train(docs.filter("doc_id < 15"), sizes=SINGLE_WAVE_SIZES)
    model.save(out_dir)
    loaded = katz.KatzModel.load(spark, out_dir)
    assert collect_by_id(loaded.score(docs, SINGLE_WAVE_SIZES)) == collect_by_id(
        model.score(docs, SINGLE_WAVE_SIZES)
    )


def test_replicating_small_model_for_larger_corpus_preserves_scores(spark):
    docs = documents(spark, [generate_text(seed, 100) for seed in range(40)])
    model = katz.train(docs.filter("doc_id < 4"), sizes=SINGLE_WAVE_SIZES)
    tiny_sizes = katz.PartitionConfig(
        block_bytes=2_000, shard_ngrams=2_000, waves=1, fan_out=5
    )
    assert model.shards == 1
    assert collect_by_id(model.score(docs, tiny_sizes)) == collect_by_id(
        model.score(docs, SINGLE_WAVE_SIZES)
    )


def test_empty_tables_and_duplicate_or_null_ids(spark):
    model = katz.train(documents(spark, []), sizes=SINGLE_WAVE_SIZES)
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    scores = Counter(map(tuple, model.score(docs, SINGLE_WAVE_SIZES).collect()))
    assert scores == {(1, 3, 0, 0.0, 0.0): 2, (None, 1, 0, 0.0, 0.0): 1}
    assert model.score(documents(spark, []), SINGLE_WAVE_SIZES).collect() == []


@pytest.mark.parametrize("min_counts", [(), (2, 2), (1, 3, 2), (1,) * 8])
def test_rejects_invalid_min_counts(spark, min_counts):
    with pytest.raises(ValueError, match="min_counts"):
        katz.train(documents(spark, []), min_counts)


def test_sample_baseline_matches_sql_and_model_outperforms_it(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir)
    held_out = scores.filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    ids = ", ".join(str(row.doc_id) for row in held_out)
    assert_matches_sql(
        scores.drop("score"), ADD_ONE_SCORES.format(held_out_ids=ids), sample_dir
    )
