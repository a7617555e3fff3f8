"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

A few words can make a long text toxic while barely affecting its cosine similarity over the full
vocabulary. Features are therefore limited to terms associated with the toxic label. Terms are words
and word prefixes, so that inflected forms match in any language. A text's nearest labelled examples
cast a similarity-weighted vote, a fitted sigmoid calibrates the vote into a probability, and the
examples are returned as evidence.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greentally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    row_numbers,
    sigmoid,
)
from greentally.llm.block_max import BlockMaxIndex, Sparse
from greentally.llm.fingerprints import sketch
from greentally.llm.text import (
    TokenizedTexts,
    block_slices,
    byte_lengths,
    concat_text_bytes,
    select_id_and_text,
    map_texts,
    split_words,
)
from greentally.storage import Scratch

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
STEM_LETTERS = range(3, 9)
# A selected term must be at least this many times as frequent in toxic examples as in others.
MIN_LIFT = 15

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "“”„‘’«»‹›…—–¡¿"
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, similarity: double, label: int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with sigmoid calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def assess(self, text: Column | str = "text") -> Column:
        """Score the full `text`, returning a struct of `score` (0 to 1) and `evidence`.

        The evidence lists the nearest examples and their `label`, ordered by descending
        `similarity` and then by `doc_id`. A text with no toxic terms, including a null or empty
        one, has no evidence and scores the same as training examples with no toxic terms. The
        score depends only on the text, so duplicate rows get the same score.
        """

        def score_block(texts: pa.Array) -> pa.Array:
            vectors = _to_normalised_tfidf(_count_terms(texts, self.terms), self.idf)
            nearest = self.index.search(vectors, self.neighbours)
            scores = sigmoid(
                self.slope * self.votes(nearest, len(texts)) + self.intercept
            )
            fields = [
                self.doc_ids[nearest.columns],
                nearest.values,
                self.labels[nearest.columns],
            ]
            examples = pa.StructArray.from_arrays(
                fields, ["doc_id", "similarity", "label"]
            )
            evidence = _group_by_row(nearest.rows, examples, len(texts))
            return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

        return map_texts(text, score_block, _PREDICTION_SCHEMA)

    def votes(self, nearest: Sparse, n_texts: int) -> np.ndarray:
        """Return the log odds of each text's vote, smoothed by the class prior with weight 1."""
        weights = nearest.values**2
        is_toxic = self.labels[nearest.columns]
        prior = (self.labels.sum() + 1) / (len(self.labels) + 10)
        positive_votes = np.bincount(nearest.rows, weights * is_toxic, n_texts) + prior
        negative_votes = (
            np.bincount(nearest.rows, weights * (1 - is_toxic), n_texts) + 1 - prior
        )
        return np.log(positive_votes / negative_votes)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Train a model on the `docs` that `labels` (`doc_id`, `label`) marks as toxic (1) or not (0).

    The model is sent to every task, so it is limited to `max_examples` examples, sampled by id
    hash. It keeps all their toxic terms. Document frequencies are computed over all of `docs`.

    Null labels, ids and texts, labels without a document and extra columns are ignored. Examples
    are deduplicated by id, and are toxic if any of their labels is 1. With no examples, every
    text scores 0.1.
    """
    docs = select_id_and_text(docs)
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(
            _sample_training_examples(scratch, docs, labels, max_examples)
        )
        terms = _select_toxic_terms(scratch, examples)
        counts_col = _term_counts_column(terms).alias("cells")
        table = (
            examples.select("doc_id", "label", counts_col).toArrow().sort_by("doc_id")
        )

    term_counts = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in term_counts.flatten().flatten())
    idf = _compute_idf(docs, terms)
    vectors = _to_normalised_tfidf(
        Sparse(term_counts.value_parent_indices().to_numpy(), columns, values), idf
    )
    index = BlockMaxIndex(vectors, len(terms))
    doc_ids = table["doc_id"].to_numpy()
    is_toxic = table["label"].to_numpy()
    return _calibrate(
        ToxicityModel(terms, idf, index, doc_ids, is_toxic, neighbours), vectors
    )


def _sample_training_examples(
    scratch: Scratch, docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled texts and drop near-duplicates within each label.

    Otherwise every rare word in a heavily duplicated toxic text would be selected as a toxic term.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.join(F.broadcast(sampled_labels), "doc_id").groupBy("doc_id", "label")
    texts = scratch.table(texts.agg(F.min("text").alias("text")))
    example = F.struct("doc_id", F.size("hashes").alias("size"))
    sketch_size = F.col("of.size")
    # With a plain explode, Spark would recompute every sketch to check whether it is empty.
    shingles = texts.withColumn("hashes", sketch("text", k=16)).select(
        "label", F.explode_outer("hashes").alias("hash"), example.alias("of")
    )
    first_seen_counts = (
        shingles.groupBy("label", "hash")
        .agg(F.min("of").alias("of"))
        .groupBy("of")
        .count()
    )
    deduplicated_ids = first_seen_counts.filter(
        F.try_divide("count", sketch_size) >= 2 / 3
    ).select("of.doc_id")
    return texts.join(F.broadcast(deduplicated_ids), "doc_id")


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, pa.Array]:
    """Return the tokens, each term's source word id, and the terms (words and their prefixes)."""
    cleaned_bytes = concat_text_bytes(texts).tobytes().translate(_PUNCTUATION_TO_SPACE)
    offsets = lengths_to_offsets(byte_lengths(texts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cleaned_bytes)]
    tokens = split_words(pa.Array.from_buffers(pa.string(), len(texts), buffers))
    normalised = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _UNICODE_PUNCTUATION)
    word_lengths = pc.utf8_length(normalised).to_numpy()
    word_ids = [np.arange(len(normalised))]
    terms = [normalised]
    for length in STEM_LETTERS:
        word_ids.append(np.flatnonzero(word_lengths > length))
        terms.append(
            pc.utf8_replace_slice(normalised.take(word_ids[-1]), length, 2**31, "*")
        )
    return tokens, np.concatenate(word_ids), pa.concat_arrays(terms)


def _build_count_matrix(
    tokens: TokenizedTexts, word_ids: np.ndarray, columns: np.ndarray
) -> Sparse:
    """Build a document-term count matrix from each term's column index; -1 excludes a term."""
    known = np.flatnonzero(columns >= 0)
    columns_by_word = columns[known[np.argsort(word_ids[known], kind="stable")]]
    terms_per_word = np.bincount(word_ids[known], minlength=len(tokens.vocabulary))
    matches = np.flatnonzero(terms_per_word[tokens.codes])
    codes = tokens.codes[matches]
    rows = row_numbers(tokens.offsets)[matches]
    term_ids = columns_by_word[
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    packed_keys, counts = np.unique(
        np.repeat(rows, terms_per_word[codes]) << 32 | term_ids, return_counts=True
    )
    return Sparse(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


def _count_terms(texts: pa.Array, terms: pa.Array) -> Sparse:
    tokens, word_ids, candidates = _extract_terms(texts)
    return _build_count_matrix(
        tokens, word_ids, pc.index_in(candidates, terms).fill_null(-1).to_numpy()
    )


def _group_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    return to_list_array(np.searchsorted(rows, np.arange(n_rows + 1)), values)


def _term_counts_column(terms: pa.Array) -> Column:
    def count_block_terms(texts: pa.Array) -> pa.Array:
        counts = _count_terms(texts, terms)
        entries = pa.StructArray.from_arrays(
            [counts.columns, counts.values], ["term", "count"]
        )
        return _group_by_row(counts.rows, entries, len(texts))

    return map_texts(
        "text", count_block_terms, "array<struct<term: long, count: long>>"
    )


def _select_toxic_terms(scratch: Scratch, examples: DataFrame) -> pa.Array:
    """Select the terms that are significantly overrepresented in toxic examples, using a G-test.

    The threshold increases with the number of terms tested, to limit false positives.
    """

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in block_slices(batch["text"])
        ):
            tokens, word_ids, terms = _extract_terms(block["text"])
            terms = terms.dictionary_encode()
            matrix = _build_count_matrix(tokens, word_ids, terms.indices.to_numpy())
            toxic_counts = np.bincount(
                matrix.columns, block["label"].to_numpy()[matrix.rows]
            )
            columns = [
                terms.dictionary,
                toxic_counts.astype(np.int64),
                np.bincount(matrix.columns),
            ]
            yield pa.record_batch(columns, names=["term", "toxic", "size"])

    def entropy(positives: Column, total: Column) -> Column:
        terms = (
            -n * F.log(F.try_divide(n, total)) for n in (positives, total - positives)
        )
        return sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    total_toxic, total_docs = map(
        F.lit, examples.agg(F.sum("label"), F.count("*")).first()
    )
    partial_counts = examples.mapInArrow(
        count_examples, "term string, toxic long, size long"
    )
    counts = scratch.table(
        partial_counts.groupBy("term").sum().toDF(*partial_counts.columns)
    )
    n_toxic, n_docs = F.col("toxic"), F.col("size")
    entropy_without_term = entropy(total_toxic - n_toxic, total_docs - n_docs)
    gain = (
        entropy(total_toxic, total_docs)
        - entropy(n_toxic, n_docs)
        - entropy_without_term
    )
    meets_min_lift = (
        n_toxic * (total_docs - total_toxic)
        >= MIN_LIFT * (n_docs - n_toxic) * total_toxic
    )
    is_significant = gain > math.log(max(counts.count() / 100, 1_000))
    selected = (
        counts.filter(meets_min_lift & is_significant)
        .select("term", gain.alias("gain"))
        .toArrow()
    )
    return selected.sort_by([("gain", "descending"), ("term", "ascending")])[
        "term"
    ].combine_chunks()


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF. A sentinel term added to every text counts documents."""
    term_id = F.explode_outer(
        F.array_append(_term_counts_column(terms)["term"], len(terms))
    )
    frequencies = np.zeros(len(terms) + 1)
    for term, count in (
        docs.select(term_id.alias("term")).groupBy("term").count().collect()
    ):
        frequencies[term] = count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _to_normalised_tfidf(counts: Sparse, idf: np.ndarray) -> Sparse:
    weights = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(np.bincount(counts.rows, weights**2))
    return counts._replace(values=weights / norms[counts.rows])


def _calibrate(model: ToxicityModel, vectors: Sparse) -> ToxicityModel:
    """Fit the sigmoid (Platt scaling) to the leave-one-out votes of the training examples.

    An L2 penalty shrinks the fit towards slope 1 and intercept 0, and dominates on small samples.
    """
    nearest = model.index.search(vectors, model.neighbours + 1)
    neighbours = nearest.take(nearest.rows != nearest.columns)
    neighbours = neighbours.take(positions_in_runs(neighbours.rows) < model.neighbours)
    inputs = np.column_stack(
        [model.votes(neighbours, len(model.labels)), np.ones(len(model.labels))]
    )
    prior_weights = weights = np.array([1.0, 0.0])
    # Using an upper bound on the Hessian guarantees that the updates never overshoot.
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    for _ in range(500):
        gradient = (
            inputs.T @ (sigmoid(inputs @ weights) - model.labels)
            + weights
            - prior_weights
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return replace(model, slope=weights[0], intercept=weights[1])
