"""Distributed training and scoring for a Katz backoff n-gram language model.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context
count. For an unseen n-gram, it is the context's backoff weight times the lower-order probability.
Weights are computed exactly, so each context's probabilities sum to 1 over the vocabulary, the end
token and a single unknown token.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each n-gram
is identified by a 64-bit key: the low three bits hold its order and the rest hold a hash. The
model is a table of keys, counts and weights, partitioned by key and never broadcast.

Keys and doubles compress poorly, while small counts compress well. Most contexts are singletons
and so have one follower (an n-gram that extends the context by one token). Their weight can be
derived from that follower's lower-order count, so the model stores that count instead.

Training sends each document block the corpus-wide counts of its n-grams. Unless rare n-grams are
pruned, training documents never back off and can be scored in the same pass.
"""

import posixpath
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.llm.arrays import (
    extend_hash,
    mix64,
    factorize_hashes,
    lengths_to_offsets,
    run_offsets,
)
from greentally.llm.memory import reuse_memory
from greentally.llm.parcels import (
    MESSAGE_SCHEMA,
    PARQUET_OPTIONS,
    Payload,
    Layout,
    RaggedArray,
    apply_by_address,
    cogroup_by_address,
    document_layout,
    min_shard_key,
    map_messages,
    id_column,
    pack_document_blocks,
    assign_shards,
    compute_num_shards,
    store,
    store_bucketed,
    store_by_address,
    store_waves_by_address,
)
from greentally.llm.routes import FAN_OUT, ShuffleRoute, plan_shuffle_route
from greentally.llm.text import hash_strings, split_words
from greentally.storage import Scratch

# Good-Turing discounting applies to counts up to this threshold. Larger counts are considered
# reliable and get only a small fixed discount, so every context reserves mass for unseen words.
DISCOUNTED_UP_TO = 5
TRUSTED_SHARE = 0.999

_START, _END = 1, 2
# Both keys occur in every block. They are far apart because close keys slow `factorize_hashes`.
_NO_NGRAM, _START_KEY = 0, 2**62
_ORDER_BITS = 7
# Number of tokens hashed per chunk, sized to keep intermediate arrays in the CPU cache.
_CACHED_TOKENS = 2**13

_BLOCK = document_layout(codes=np.int32, lengths=np.int64, vocabulary=np.uint64)
_COUNTS = Layout(keys=np.uint64, counts=np.int64)
_TOTALS = Layout(counts=np.int64, owned=bool)
_COUNTED = Layout(keys=np.uint64, counts=np.int64, places=np.uint64)
_MASSES = Layout(
    followers=np.uint8,
    shorter_contexts=np.int64,
    own_counts=np.int64,
    own_sums=np.float64,
    shorter_counts=np.int64,
    shorter_sums=np.float64,
)
_MODEL = Layout(
    keys=np.uint64, counts=np.int64, shorter_counts=np.int64, backoffs=np.float64
)
_QUESTIONS = Layout(keys=np.uint64)
_ANSWERS = Layout(counts=np.int64, shorter_counts=np.int64, backoffs=np.float64)

_SUMMARY = (
    "shards long, shares array<array<double>>, tokens long, words long, unknown double"
)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_SCORE_COLUMNS = [field.split()[0] for field in _SCORES.split(",")]


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning and shuffle settings. These do not affect results.

    Each task holds one block of `block_bytes` of text or one shard of `shard_ngrams` n-grams. Large
    shuffles are split into `waves` sequential batches, with only one on disk at a time. With more
    than `fan_out` blocks or shards, shuffles use multiple hops.
    """

    block_bytes: int = 4 * 2**20
    shard_ngrams: int = 2_400_000
    waves: int = 4
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class Discounts:
    """Discount ratios by n-gram order and count, with corpus totals for computing probabilities."""

    shares: np.ndarray
    tokens: int
    words: int
    unknown: float

    def discounted(self, counts: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        """Return the discounted `counts` for n-grams of order `levels` + 1."""
        indices = np.minimum(counts, DISCOUNTED_UP_TO + 1)
        indices += levels * self.shares.shape[1]
        ratios = self.shares.take(indices)
        return np.multiply(ratios, counts, out=ratios)

    def probabilities(self, counts: np.ndarray, level: int) -> np.ndarray:
        """Return the discounted probability of the n-gram of order `level` + 1 at each position."""
        context_counts = np.roll(counts[level - 1], 1) if level else self.tokens
        return self.discounted(counts[level], level) / np.maximum(context_counts, 1)

    def backoffs(
        self, counts: np.ndarray, weights: np.ndarray, level: int
    ) -> np.ndarray:
        """Return the log10 backoff weight of the context of order `level` + 1 at each position."""
        backoffs = weights[level].copy()
        singletons = np.flatnonzero(counts[level] == 1)
        follower_counts = backoffs[singletons].astype(np.int64)
        context_counts = counts[level - 1, singletons] if level else self.tokens
        seen_mass = self.shares[level + 1, 1] * (follower_counts > 0)
        backoffs[singletons] = _compute_backoff_weights(
            seen_mass,
            self.discounted(follower_counts, level) / np.maximum(context_counts, 1),
        )
        return backoffs

    def log_probabilities(
        self, counts: np.ndarray, weights: np.ndarray, level: int
    ) -> np.ndarray:
        """Return each token's Katz log10 probability given the preceding `level` tokens."""
        if level:
            lower_order = self.log_probabilities(counts, weights, level - 1)
            unseen = np.roll(self.backoffs(counts, weights, level - 1), 1) + lower_order
        else:
            unseen = np.full(counts.shape[1], np.log10(self.unknown))
        return np.log10(
            self.probabilities(counts, level), out=unseen, where=counts[level] > 0
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained model, backed by a `table` of `shards` shards in the session's shared storage.

    `training_scores` is set only when trained with `with_scores`, and is not saved with the model.
    """

    order: int
    discounts: Discounts
    table: DataFrame
    shards: int
    training_scores: DataFrame | None = None

    def save(self, path: str) -> None:
        """Write the model to a new directory that any later session can `load`."""
        self.table.write.options(**PARQUET_OPTIONS).parquet(
            posixpath.join(path, "ngrams")
        )
        discounts = self.discounts
        row = (
            self.shards,
            discounts.shares.tolist(),
            discounts.tokens,
            discounts.words,
            float(discounts.unknown),
        )
        summary = self.table.sparkSession.createDataFrame([row], _SUMMARY)
        summary.coalesce(1).write.parquet(posixpath.join(path, "summary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by `save` and partition it for this session."""
        shards, ratios, *totals = spark.read.parquet(
            posixpath.join(path, "summary")
        ).first()
        table = store_by_address(
            Scratch(spark), spark.read.parquet(posixpath.join(path, "ngrams"))
        )
        return cls(len(ratios), Discounts(np.array(ratios), *totals), table, shards)

    def score(
        self, docs: DataFrame, sizes: PartitionConfig = PartitionConfig()
    ) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known` and log10 probability (`score`).

        `base_score` is a baseline log10 probability from an add-one smoothed unigram model. Texts
        are never truncated, and a null or empty text is scored as just the end token. Each input
        row yields one output row, including duplicates and null IDs. Other columns are ignored.
        """
        spark = docs.sparkSession
        # Assign each partition's blocks to waves round-robin to keep the waves balanced.
        wave = (F.shiftright("address", 32) + F.col("address") % 2**32) % sizes.waves
        with Scratch(spark) as scratch:
            blocks = store_by_address(
                scratch, pack_document_blocks(docs, _BLOCK, _words, sizes.block_bytes)
            )
            required_shards = compute_num_shards(
                blocks, sizes.waves * sizes.shard_ngrams / self.order
            )
            replicas = ceil(required_shards / self.shards)
            route = plan_shuffle_route(blocks, replicas * self.shards, sizes.fan_out)
            waves = (blocks.filter(wave == wave_id) for wave_id in range(sizes.waves))
            return store(
                Scratch(spark),
                *(self._scores(wave_df, replicas, route) for wave_df in waves),
            )

    def _scores(
        self, blocks: DataFrame, replicas: int, route: ShuffleRoute
    ) -> DataFrame:
        """Score `blocks`, using shard `replicas` when the input is much larger than the model."""
        order = self.order
        discounts = self.discounts
        shards = self.shards
        table = self.table
        if replicas > 1:
            base_address = F.col("address") * replicas
            table = table.withColumn(
                "address",
                F.explode(F.sequence(base_address, base_address + replicas - 1)),
            )

        def request_ngrams(block_message: pa.Table) -> pa.Table:
            reuse_memory()
            block = _BLOCK.open(block_message)
            keys, _ = _count_keys(_hash_ngrams(block, order)[0])
            replica = int(mix64(np.array([block.address], np.uint64))[0]) % replicas
            addresses = assign_shards(keys, shards) * replicas + replica
            return route.send(_QUESTIONS, block.address, addresses, keys)

        def lookup_ngrams(shard_message: pa.Table, messages: pa.Table) -> pa.Table:
            reuse_memory()
            shard = _MODEL.open(shard_message)
            requests = _QUESTIONS.open(messages)
            weights = _join_weights(shard.keys, shard, order)
            counts, weights = _lookup_sorted(
                requests.keys, shard.keys, shard.counts, weights
            )
            columns = _split_weights(requests.keys, counts, weights, order)
            return route.send(
                _ANSWERS, requests.address, requests.senders, counts, *columns
            )

        def score_documents(block_message: pa.Table, responses: pa.Table) -> pa.Table:
            reuse_memory()
            block = _BLOCK.open(block_message)
            response = _ANSWERS.open(responses)
            keys, ngram_ids = _factorize_ngrams(block, order)
            ngram_ids = ngram_ids.reshape(order, -1)
            weights = _join_weights(keys, response, order).take(ngram_ids[:-1])
            return _score_block(
                block, response.counts.take(ngram_ids), weights, discounts
            )

        lookup_results = cogroup_by_address(
            table,
            route.carry(_QUESTIONS, map_messages(blocks, request_ngrams)),
            lookup_ngrams,
        )
        return cogroup_by_address(
            blocks, route.carry(_ANSWERS, lookup_results), score_documents, _SCORES
        )


def train(
    docs: DataFrame,
    min_counts: tuple[int, ...] = (1, 1, 1),
    sizes: PartitionConfig = PartitionConfig(),
    with_scores: bool = False,
) -> KatzModel:
    """Train a Katz backoff model on all n-grams in `docs`.

    `min_counts` has one pruning threshold per order. N-grams below it are discounted to zero and
    their mass goes to the backoff. The default is an unpruned trigram model, including singletons.
    Duplicate rows are counted each time they occur. Empty input gives a model that assigns
    probability 1 to the unknown token.

    `with_scores` populates `training_scores` with the same rows that `score` would return for
    `docs`. For an unpruned model, this needs no extra shuffle.
    """
    order = len(min_counts)
    if (
        not 1 <= order <= _ORDER_BITS
        or min_counts[0] != 1
        or sorted(min_counts) != [*min_counts]
    ):
        raise ValueError(
            "min_counts needs 1 to 7 entries that start at 1 and never fall."
        )
    spark = docs.sparkSession
    score_inline = with_scores and max(min_counts) == 1
    with Scratch(spark) as scratch, ExitStack() as stack:
        with Scratch(spark) as corpus_scratch:
            blocks = store_by_address(
                corpus_scratch,
                pack_document_blocks(docs, _BLOCK, _words, sizes.block_bytes),
            )
            shards = compute_num_shards(blocks, sizes.shard_ngrams / order)
            route = plan_shuffle_route(blocks, shards, sizes.fan_out)
            waves = np.array_split(np.arange(shards), min(sizes.waves, shards))
            wave_dirs = [stack.enter_context(Scratch(spark)) for _ in waves]
            wave_dfs = [
                store_bucketed(
                    wave_dir,
                    _count_ngrams(blocks, min_counts, shards, wave, route),
                    "shard",
                )
                for wave, wave_dir in zip(waves, wave_dirs)
            ]
            counted = reduce(DataFrame.union, wave_dfs).drop("shard")
            discounts = _estimate_good_turing_discounts(
                counted.filter(F.col("address") < 0), order
            )
            totals = route.carry(_TOTALS, counted.filter(F.col("sender").isNotNull()))
            block_results = _compute_context_masses(
                blocks, totals, order, discounts, shards, route, score_inline
            )
            # With a multi-hop route, this copy of the masses is only needed until it is shuffled.
            block_results = store(
                corpus_scratch if route.hops > 1 else scratch, block_results
            )
            score_rows = block_results.filter(F.col("address").isNull())
            scores = (
                store(Scratch(spark), score_rows.select(_SCORE_COLUMNS))
                if score_inline
                else None
            )
            masses = block_results.filter(F.col("address").isNotNull()).drop(
                *_SCORE_COLUMNS
            )
            if route.hops > 1:
                masses = store(scratch, route.carry(_MASSES, masses))

        def iter_model_waves() -> Iterator[DataFrame]:
            """Yield each wave of the model, then delete that wave's counts from disk."""
            for wave, wave_dir, wave_df in zip(waves, wave_dirs, wave_dfs):
                in_wave = F.col("address").between(int(wave[0]), int(wave[-1]))
                # Address equals shard for these rows, so reuse the existing partitioning by shard.
                counts = wave_df.filter(in_wave & F.col("sender").isNull()).drop(
                    "address"
                )
                counts = counts.withColumnRenamed("shard", "address")
                yield _weigh(counts, masses.filter(in_wave), order, discounts)
                wave_dir.remove()

        table = store_waves_by_address(Scratch(spark), iter_model_waves())
    model = KatzModel(order, discounts, table, shards, scores)
    if with_scores and not score_inline:
        return replace(model, training_scores=model.score(docs, sizes))
    return model


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    reuse_memory()
    words = split_words(pc.ascii_lower(texts))
    return words.codes, np.diff(words.offsets), hash_strings(words.vocabulary)


def _hash_ngrams(block: Payload, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram keys and the token code at each position.

    Unigram keys come first, one per distinct token, indexed by code. Then, for each higher order,
    comes the key of the n-gram ending at each position. A document's positions are a start marker
    (used only as context), its words and an end token.
    """
    offsets = lengths_to_offsets(block.lengths + 2)
    starts, ends = offsets[:-1], offsets[1:] - 1
    tokens = np.append(block.vocabulary, np.array([_START, _END], np.uint64))
    padded = np.zeros(order + offsets[-1], np.int64)
    is_word = np.ones(offsets[-1], bool)
    codes = padded[order:]
    is_word[starts] = is_word[ends] = False
    codes[is_word], codes[starts], codes[ends] = (
        block.codes,
        len(tokens) - 2,
        len(tokens) - 1,
    )

    keys = np.empty(len(tokens) + (order - 1) * len(codes), np.uint64)
    unigrams = mix64(tokens)
    keys[: len(tokens)] = unigrams << 3 | 1
    keys[len(tokens) - 2] = _START_KEY
    higher_order_keys = keys[len(tokens) :].reshape(order - 1, len(codes))
    for begin in range(0, len(codes), _CACHED_TOKENS):
        chunk = padded[begin : begin + order + _CACHED_TOKENS]
        hashes = unigrams.take(chunk)
        chunk_tokens = tokens.take(chunk)
        count = len(chunk) - order
        for level in range(1, order):
            hashes = extend_hash(hashes[:-1], chunk_tokens[level:])
            higher_order_keys[level - 1, begin : begin + count] = (
                hashes[-count:] << 3 | level + 1
            )
    for depth in range(order - 1):
        higher_order_keys[depth:, np.minimum(starts + depth, ends)] = _NO_NGRAM
    return keys, codes


def _factorize_ngrams(block: Payload, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys and the key index for each order and end position."""
    keys, codes = _hash_ngrams(block, order)
    keys, indices = factorize_hashes(keys)
    higher_order_indices = indices[len(indices) - (order - 1) * len(codes) :]
    return keys, np.concatenate([indices.take(codes), higher_order_indices])


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    runs = run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs)


def _levels(keys: np.ndarray) -> np.ndarray:
    """Return the context length (order minus one) of each n-gram."""
    orders = keys.astype(np.uint8) & _ORDER_BITS
    return orders - (orders > 0)


def _is_context(keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Return whether each n-gram is in the model and short enough to have a backoff weight."""
    return (_levels(keys) < order - 1) & (counts > 0)


def _compute_backoff_weights(
    seen_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of a context's leftover mass to that of its lower-order context."""
    return np.log10((1 - seen_mass) / (1 - lower_order_mass))


def _split(
    times: np.ndarray, counts: np.ndarray, doubles: np.ndarray
) -> list[RaggedArray]:
    """Select `counts` where `times` is 1 and `doubles` where it is greater, each with its mask."""
    is_singleton, is_repeated = times == 1, times > 1
    return [
        (np.compress(is_singleton, counts), is_singleton),
        (np.compress(is_repeated, doubles), is_repeated),
    ]


def _join(times: np.ndarray, counts: np.ndarray, doubles: np.ndarray) -> np.ndarray:
    """Merge the values selected by `_split` into one array, with 0 where `times` is 0."""
    values = np.zeros(len(times))
    values[np.flatnonzero(times == 1)], values[np.flatnonzero(times > 1)] = (
        counts,
        doubles,
    )
    return values


def _classify_contexts(keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Return 1 for singleton contexts, 2 for repeated contexts and 0 for all other n-grams."""
    return _is_context(keys, counts, order) * ((counts > 1) + np.uint8(1))


def _split_weights(
    keys: np.ndarray, counts: np.ndarray, weights: np.ndarray, order: int
) -> list[RaggedArray]:
    return _split(_classify_contexts(keys, counts, order), weights, weights)


def _join_weights(keys: np.ndarray, payload: Payload, order: int) -> np.ndarray:
    return _join(
        _classify_contexts(keys, payload.counts, order),
        payload.shorter_counts,
        payload.backoffs,
    )


def _lookup_sorted(
    keys: np.ndarray, known: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up `keys` in the sorted `known` keys and return their `columns` values, or 0 if missing.

    Keys are deduplicated and searched in ascending order for cache locality.
    """
    if not len(known):
        return [np.zeros(len(keys), column.dtype) for column in columns]
    distinct, inverse = factorize_hashes(keys)
    indices = np.searchsorted(known[:-1], distinct)
    is_match = known.take(indices) == distinct
    return [
        np.where(is_match, column.take(indices), 0).take(inverse) for column in columns
    ]


def _count_ngrams(
    blocks: DataFrame,
    min_counts: tuple[int, ...],
    shards: int,
    wave: np.ndarray,
    route: ShuffleRoute,
) -> DataFrame:
    """Count the n-grams that belong to the shards in `wave`.

    Returns three kinds of messages: each shard's counts, its count-of-counts histogram (at a
    negative address), and the corpus-wide counts of each block's n-grams. One of the blocks that
    contain an n-gram is marked as its owner. Each shard records in `places` the key indices of the
    contexts that each block sent, so their masses can be sent without keys. The `shard` column
    identifies the shard that produced each row.
    """
    order = len(min_counts)
    thresholds = np.array([1, *min_counts])
    min_key = min_shard_key(int(wave[0]), shards)
    max_key = min_shard_key(int(wave[-1]) + 1, shards) - 1

    def count_block(block_message: pa.Table) -> pa.Table:
        reuse_memory()
        block = _BLOCK.open(block_message)
        ngrams, codes = _hash_ngrams(block, order)
        in_wave = (ngrams >= min_key) & (ngrams <= max_key)
        repeats = np.bincount(codes) - 1
        keys, counts = _count_keys(np.compress(in_wave, ngrams))
        repeated = np.flatnonzero(in_wave[: len(repeats)] & (repeats > 0))
        np.add.at(counts, np.searchsorted(keys, ngrams[repeated]), repeats[repeated])
        counts[keys == _NO_NGRAM] = 0
        return route.send(
            _COUNTS, block.address, assign_shards(keys, shards), keys, counts
        )

    def count_shard(messages: pa.Table) -> pa.Table:
        reuse_memory()
        partials = _COUNTS.open(messages)
        keys, ngram_ids = factorize_hashes(partials.keys)
        counts = np.bincount(ngram_ids, partials.counts).astype(np.int64)
        orders = (keys & _ORDER_BITS).astype(np.int64)
        histogram = _COUNTS.wrap(-1, 0, *_count_keys(counts << 3 | orders))
        is_retained = counts >= thresholds[orders]
        owner = np.zeros(len(keys), np.int64)
        np.maximum.at(owner, ngram_ids, partials.senders)
        totals = (counts * is_retained)[ngram_ids]
        owned = (owner[ngram_ids] == partials.senders) & (totals > 0)
        responses = route.send(
            _TOTALS, partials.address, partials.senders, totals, owned
        )
        context_indices = (np.cumsum(is_retained) - 1)[
            np.compress(_is_context(partials.keys, totals, order), ngram_ids)
        ]
        table = _COUNTED.wrap(
            partials.address,
            is_retained.sum(),
            keys[is_retained],
            counts[is_retained],
            context_indices,
        )
        rows = pa.concat_tables([table, histogram, responses])
        return rows.append_column("shard", pa.repeat(partials.address, len(rows)))

    block_counts = route.carry(_COUNTS, map_messages(blocks, count_block))
    return apply_by_address(block_counts, count_shard, f"{MESSAGE_SCHEMA}, shard long")


def _estimate_good_turing_discounts(histograms: DataFrame, order: int) -> Discounts:
    """Estimate Katz discount ratios from the count-of-counts histogram of each n-gram order.

    Falls back to `TRUSTED_SHARE` where a small corpus gives no estimate between 0 and that value.
    """
    min_reliable_count = DISCOUNTED_UP_TO + 1

    def unpack_histogram(message: pa.Table) -> pa.Table:
        histogram = _COUNTS.open(message)
        bins = histogram.keys.astype(np.int64)
        return pa.table(
            {"n": bins & _ORDER_BITS, "times": bins >> 3, "ngrams": histogram.counts}
        )

    count_of_counts = (
        map_messages(histograms, unpack_histogram, "n long, times long, ngrams long")
        .groupBy("n", F.least("times", F.lit(min_reliable_count + 1)))
        .agg(F.sum("ngrams"), F.sum(F.col("ngrams") * F.col("times")))
    )
    ngrams, occurrences = np.zeros((2, order + 1, min_reliable_count + 2), np.int64)
    for n, frequency, distinct, total in count_of_counts.collect():
        ngrams[n, frequency], occurrences[n, frequency] = distinct, total

    mass = occurrences[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[:, [min_reliable_count]] / mass[:, [1]]
        estimates = (
            mass[:, 2 : min_reliable_count + 1] / mass[:, 1:min_reliable_count]
            - correction
        ) / (1 - correction)
    ratios = np.full((order, min_reliable_count + 2), TRUSTED_SHARE)
    np.copyto(
        ratios[:, 1:min_reliable_count],
        estimates,
        where=(estimates > 0) & (estimates < TRUSTED_SHARE),
    )
    tokens = int(mass[0].sum())
    unknown_prob = (1 - ratios[0]) @ mass[0] / tokens if tokens else 1.0
    return Discounts(ratios, tokens, int(ngrams[1].sum()), unknown_prob)


def _compute_context_masses(
    blocks: DataFrame,
    totals: DataFrame,
    order: int,
    discounts: Discounts,
    shards: int,
    route: ShuffleRoute,
    with_scores: bool,
) -> DataFrame:
    """Sum the discounted counts of the followers that each block owns, grouped by context.

    Sums are computed for both the context and its lower-order context. A single follower is sent
    as raw counts. The owner of a repeated context also sends the lower-order context's count. The
    caller must still shuffle the messages with `route.carry`. If `with_scores` is set, the output
    also has one score row per document, with a null address.
    """

    def compute_block_masses(
        block: Payload, response: Payload, keys: np.ndarray, ngram_ids: np.ndarray
    ) -> pa.Table:
        counts = response.counts
        levels = _levels(keys)
        num_positions = len(ngram_ids) // order
        # Position of each n-gram's suffix (all but its first token). Its context is just before it.
        suffix_positions = np.zeros(len(keys), np.int32)
        suffix_positions[ngram_ids[num_positions:]] = np.arange(
            len(ngram_ids) - num_positions, dtype=np.int32
        )
        is_context = _is_context(keys, counts, order)
        is_follower = response.owned & (levels > 0)
        contexts = np.flatnonzero(is_context)
        owned = np.flatnonzero(is_follower)
        positions = suffix_positions[owned]
        level = levels[owned]
        context_indices = np.cumsum(is_context, dtype=np.int32).take(
            ngram_ids.take(positions - 1)
        ) - np.int64(1)

        followers = np.minimum(
            np.bincount(context_indices, minlength=len(contexts)), 2
        ).astype(np.uint8)
        repeated = np.flatnonzero((is_follower & (counts > 1))[contexts])
        lower_order_counts, raw_counts = np.zeros((2, len(contexts)), np.int64)
        lower_order_counts[repeated] = counts[
            ngram_ids[suffix_positions[contexts[repeated]]]
        ]
        columns = [followers, lower_order_counts]
        for backoff_steps, follower_counts in enumerate(
            [counts[owned], counts.take(ngram_ids.take(positions))]
        ):
            raw_counts[context_indices] = follower_counts
            sums = np.bincount(
                context_indices,
                discounts.discounted(follower_counts, level - backoff_steps),
                len(contexts),
            )
            columns += _split(followers, raw_counts, sums)
        return route.send(
            _MASSES, block.address, assign_shards(keys[contexts], shards), *columns
        )

    def process_block(block_message: pa.Table, responses: pa.Table) -> pa.Table:
        reuse_memory()
        block = _BLOCK.open(block_message)
        response = _TOTALS.open(responses)
        keys, ngram_ids = _factorize_ngrams(block, order)
        masses = compute_block_masses(block, response, keys, ngram_ids)
        if not with_scores:
            return masses
        counts = response.counts.take(ngram_ids.reshape(order, -1))
        zero_weights = np.broadcast_to(0.0, counts[:-1].shape)
        scores = _score_block(block, counts, zero_weights, discounts)
        return pa.concat_tables([masses, scores], promote_options="default")

    return cogroup_by_address(
        blocks,
        totals,
        process_block,
        f"{MESSAGE_SCHEMA}, {_SCORES}" if with_scores else MESSAGE_SCHEMA,
    )


def _weigh(
    counted: DataFrame, masses: DataFrame, order: int, discounts: Discounts
) -> DataFrame:
    """Build model shards from the `counted` n-grams and backoff weights derived from `masses`."""

    def build_model_shard(shard_message: pa.Table, messages: pa.Table) -> pa.Table:
        reuse_memory()
        shard = _COUNTED.open(shard_message)
        partials = _MASSES.open(messages)
        keys = shard.keys
        counts = shard.counts
        context_indices = shard.places.view(np.int64)
        levels = _levels(keys)
        single_indices, multi_indices = (
            values
            for values, _ in _split(
                partials.followers, context_indices, context_indices
            )
        )

        def sum_by_key(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(indices, values, len(keys))

        def sum_mass(
            raw_counts: np.ndarray, sums: np.ndarray, level: np.ndarray
        ) -> np.ndarray:
            return sum_by_key(
                single_indices, discounts.discounted(raw_counts, level)
            ) + sum_by_key(multi_indices, sums)

        repeated = np.flatnonzero(_is_context(keys, counts, order) & (counts > 1))
        seen_mass = sum_mass(
            partials.own_counts, partials.own_sums, levels[single_indices] + 1
        )[repeated]
        lower_order_mass = sum_mass(
            partials.shorter_counts, partials.shorter_sums, levels[single_indices]
        )[repeated]
        lower_order_counts = np.where(
            levels,
            sum_by_key(context_indices, partials.shorter_contexts),
            discounts.tokens,
        )
        weights = sum_by_key(single_indices, partials.shorter_counts).astype(
            np.float64, copy=False
        )
        weights[repeated] = _compute_backoff_weights(
            seen_mass / counts[repeated],
            lower_order_mass / lower_order_counts[repeated],
        )
        columns = (values for values, _ in _split_weights(keys, counts, weights, order))
        return _MODEL.wrap(shard.address, len(keys), keys, counts, *columns)

    return cogroup_by_address(counted, masses, build_model_shard)


def _score_block(
    block: Payload, counts: np.ndarray, weights: np.ndarray, discounts: Discounts
) -> pa.Table:
    """Score a block's documents from `counts` and `weights`, both indexed by order and position."""
    order = len(counts)
    starts = lengths_to_offsets(block.lengths + 2)[:-1]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    add_one_probs = (counts[0] + 1) / (discounts.tokens + discounts.words + 1)
    return pa.table(
        {
            "doc_id": id_column(block),
            "n_tokens": block.lengths + 1,
            "n_known": sum_by_document(np.sign(counts[0])),
            "base_score": sum_by_document(np.log10(add_one_probs)),
            "score": sum_by_document(
                discounts.log_probabilities(counts, weights, order - 1)
            ),
        }
    )
