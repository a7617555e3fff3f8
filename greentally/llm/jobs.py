"""Jobs that run each operator with production settings on a full table in a data directory.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels`
(`doc_id`, `quality`, `toxic`) and `embeddings` (`vec_id`, `embedding`).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.llm import (
    bpe,
    katz,
    mixing,
    near_duplicates,
    neighbours,
    pseudonyms,
    quality,
    repeats,
    toxicity,
)
from greentally.sources.tables import get_table_path

log = logging.getLogger(__name__)

PSEUDONYM_KEY_CONF = "spark.greentally.pseudonyms.secret"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3

# Default training mix: downweight the large crawl and read small curated sources for up to 2 epochs.
MIX_CONFIG = mixing.MixConfig(
    domains={"src1": "books", "src2": "books"}
    | {f"src{n}": "news" for n in range(3, 8)},
    other_domain="web",
    weights={
        ("web",): 0.5,
        ("news",): 0.3,
        ("books",): 0.2,
        ("web", "en"): 3,
        ("news", "en"): 2,
        ("web", "en", "src0"): 4,
    },
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, or a public fallback suitable only for testing."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_CONF
        )
    return key or "public trial key"


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR."
        )
    return bpe.Tokenizer.from_rank_file(os.path.join(directory, RANK_FILE))


def held_out(num_folds: int, holdout_fold: int) -> Column:
    """Flag rows whose `doc_id` hashes to the fold held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 6/7 of the corpus and return every document's log10 probability."""
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = katz.train(docs_df.filter(~is_held_out), with_scores=True)
    train_tokens = F.lit(model.discounts.tokens).cast("long").alias("train_tokens")
    scores_df = model.training_scores.unionByName(
        model.score(docs_df.filter(is_held_out))
    )
    return scores_df.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for testing."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    examples_df = labels_df.select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(read_corpus_table(spark, data_dir), examples_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its most similar labelled examples."""
    assessment = train_toxicity_model(spark, data_dir).assess().alias("found")
    scores_df = read_corpus_table(spark, data_dir).select("doc_id", assessment)
    prediction = _predicted_label(F.col("found.score"))
    return scores_df.select(
        "doc_id", held_out(4, 2), "found.score", prediction, "found.evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of those labelled high quality."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    is_held_out = held_out(5, 0)
    features_df = quality.measure(read_corpus_table(spark, data_dir))
    model = quality.train(
        features_df, labels_df.filter(~is_held_out & (F.col("quality") == 1))
    )
    scores_df = features_df.select("doc_id", model.score().alias("score"))
    return scores_df.select(
        "doc_id", is_held_out, "score", _predicted_label(F.col("score"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one.

    The result includes a SHA-256 digest of the text remaining after deduplication.
    """
    return repeats.deduplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum `doc_id` in its cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(read_corpus_table(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements."""
    return pseudonyms.pseudonymise(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )


def mixed_documents(
    spark: SparkSession, data_dir: str, recipe: mixing.MixConfig = MIX_CONFIG
) -> DataFrame:
    """Build a training mix with one row per document for each epoch it appears in."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir), recipe)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top `k` neighbours of every 20th embedding by inner product, excluding itself."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings_df), queries_df, k)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    round_trip = load_tokenizer(tokenizer_dir).round_trip("text").alias("trip")
    encoded_df = (
        read_corpus_table(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _predicted_label(score: Column) -> Column:
    return (score >= DECISION_THRESHOLD).cast("int").alias("predicted")
