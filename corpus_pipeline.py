"""Corpus pipeline: filter, deduplicate, pseudonymise, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory.
Every stage except the last returns the columns of the `documents` table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally import cli
from greentally.llm import jobs, mixing, near_duplicates, pseudonyms
from greentally.storage import Scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled examples in `sf_dir`.

    Null, empty and duplicate texts are kept.
    """
    score = jobs.train_toxicity_model(spark, sf_dir).assess()["score"]
    return docs.select(DOCUMENT_COLUMNS).filter(score < jobs.DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Null and empty texts form one group."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return pseudonyms.pseudonymise(docs, jobs.get_pseudonym_key(spark)).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it. Texts with no words are dropped."""
    return mixing.mix_sources(docs, jobs.MIX_CONFIG).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `token_ids`. Null or empty text yields no tokens."""
    token_ids = jobs.load_tokenizer().encode("text").alias("token_ids")
    return docs.select("doc_id", "lang", "source", token_ids).withColumn(
        "n_tokens", F.size("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table yields no rows.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next one is written.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with previous_scratch:
            docs = scratch.table(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, mix and tokenize the documents in a data directory."""
    return run(spark, data_dir)


if __name__ == "__main__":
    sys.exit(cli.main(subjects={"pipeline": [tokenized_corpus]}))
