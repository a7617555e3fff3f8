"""Near-duplicate detection using Order MinHash (Marçais et al., 2019) and banded alignment.

Each shingle is tagged with its occurrence index within the text. Each sketch repetition samples the
tagged shingles with the smallest hashes and hashes them in text order, so two texts share a bucket
only if the sampled shingles match in both content and order. Candidate pairs from a bucket become
edges once word-level alignment verifies them, and clusters are the connected components.

Every pair in a bucket is covered, but few need alignment. Each member is first compared with the
bucket's pivot, which merges a group of duplicates in linear time. Pairs still in different clusters
are then checked in tiles of bounded size. A word count filter prunes most of them with no false
negatives, and two clusters are compared only until one edge is found. These pairs are generated
and checked locally within each tile.

Bucket collisions between unrelated texts become more common as the corpus grows. Texts are
therefore shuffled once and stay partitioned by node. A text is reshuffled only for a pair that
passes the word count filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from greentally.llm.alignment import within_edits
from greentally.llm.arrays import (
    slice_by_size,
    extend_hash,
    to_list_array,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    row_numbers,
)
from greentally.llm.links import find_connected_components, salted_join
from greentally.llm.parcels import store, store_bucketed
from greentally.llm.text import (
    BLOCK_BYTES,
    TokenizedTexts,
    byte_lengths,
    concat_text_bytes,
    select_id_and_text,
    map_texts,
    shingle_hashes,
    split_words,
    text_or_empty,
)
from greentally.operators.batches import repartition_by_keys
from greentally.storage import Scratch, materialize_table

TILE_TEXTS = 512
# Shuffle coarse word count histograms, then recompute finer ones once the texts are joined in.
_STORED_BINS, _FINE_BINS = 256, 4_096
# Words sketched per chunk, sized so that all repetitions run within the CPU cache.
_CACHED_WORDS = 2**15
_LINKS = "node long, other long"
# The low bits of a permuted hash store its position, so the minimum also gives the argmin.
_POSITION = np.uint64(2**30 - 1)
_TAKEN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their lowercased words have an edit similarity of at least
    `threshold`, defined as 1 - edit distance / longer length. Each bucket key hashes `sampled`
    shingles of `shingle_words` words. Two texts with shingle Jaccard similarity j fail to collide
    in any of the `repetitions` with probability (1 - j ** sampled) ** repetitions.

    One edit changes up to `shingle_words` shingles, so shingles must be short enough for the
    `threshold`. At 0.8, long texts have a bigram similarity of j = 0.47 with random edits and 0.43
    with evenly spaced edits, giving false negative rates of 3e-5 and 4e-4 respectively.
    """

    threshold: float = 0.8
    shingle_words: int = 2
    sampled: int = 3
    repetitions: int = 96
    seed: int = 0

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed, given the word count of the longer text."""
        return np.floor((1 - self.threshold) * word_counts + 1e-9).astype(np.int64)


def find_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its duplicate cluster.

    Texts are compared in full regardless of length. Null, empty and blank texts form one cluster,
    and a text shorter than a shingle matches only texts with the same words. Each input row yields
    one output row, including duplicate rows and rows with a null id. A cluster with only null ids
    has a null `class_id`. Other columns are ignored.
    """
    clusters = _cluster_documents(docs, likeness, tile_texts)
    return clusters.select("doc_id", F.col("first.doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one full row with the smallest `doc_id` per cluster."""
    row_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_node_id())
    clusters = _cluster_documents(docs, likeness, TILE_TEXTS)
    representatives = clusters.filter(F.struct("doc_id", "node") == F.col("first"))
    rows = docs.select(
        row_key.alias("first"), F.struct("*").alias("row")
    ).dropDuplicates(["first"])
    return rows.join(
        representatives.select("first").distinct(), "first", "semi"
    ).select("row.*")


def order_min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Compute a bucket key per repetition for each row of `shingles`. Rows must be non-empty."""
    row_shingle_keys = extend_hash(shingles, row_numbers(offsets).astype(np.uint64))
    order = np.argsort(row_shingle_keys, kind="stable")
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = positions_in_runs(row_shingle_keys[order])
    tagged_hashes = extend_hash(shingles, occurrence)

    high_bits = tagged_hashes & ~_POSITION
    positions = np.arange(len(shingles), dtype=np.uint64)
    rng = np.random.default_rng(likeness.seed)
    multipliers = rng.integers(2**64, size=likeness.repetitions, dtype=np.uint64) | 1
    samples = np.empty(
        (likeness.repetitions, likeness.sampled, len(offsets) - 1), np.uint64
    )
    for multiplier, repetition in zip(multipliers, samples):
        permuted_hashes = high_bits * multiplier | positions
        for sample in repetition:
            sample[:] = np.minimum.reduceat(permuted_hashes, offsets[:-1]) & _POSITION
            permuted_hashes[sample[sample != _POSITION]] = _TAKEN

    tagged_hashes = np.append(tagged_hashes, np.uint64(0))
    buckets = mix64(multipliers)[:, None]
    for sample in np.sort(samples, axis=1).swapaxes(0, 1):
        buckets = extend_hash(buckets, tagged_hashes[np.minimum(sample, len(shingles))])
    return buckets.T


def _text_node_id() -> Column:
    """Return a 64-bit hash of the text as its node id, so exact duplicates share one node."""
    return F.xxhash64(text_or_empty()).alias("node")


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts))


def _buckets(words: TokenizedTexts, likeness: SimilarityConfig) -> np.ndarray:
    """Compute each text's bucket key for each repetition."""
    hashes = words.hashes
    lengths = np.diff(words.offsets)
    shingles, offsets = shingle_hashes(hashes, words.offsets, likeness.shingle_words)
    buckets = np.tile(
        np.arange(likeness.repetitions, dtype=np.uint64), (len(lengths), 1)
    )
    nonempty_rows = np.flatnonzero(lengths)
    for chunk in slice_by_size(lengths[nonempty_rows], _CACHED_WORDS):
        rows = nonempty_rows[chunk]
        bounds = offsets[np.append(rows, rows[-1] + 1)]
        chunk_shingles = shingles[bounds[0] : bounds[-1]]
        buckets[rows] = order_min_hashes(chunk_shingles, bounds - bounds[0], likeness)
    return buckets.view(np.int64)


def _bins(words: TokenizedTexts, count: int) -> np.ndarray:
    """Build a histogram of each text's word hashes with `count` bins, each capped at 255."""
    flat_indices = row_numbers(words.offsets) * count + (words.hashes % count).astype(
        np.int64
    )
    bins = np.bincount(flat_indices, minlength=(len(words.offsets) - 1) * count)
    return bins.clip(max=255).astype(np.uint8).reshape(-1, count)


def _build_sketch(likeness: SimilarityConfig) -> Column:
    """Build a struct column of each text's `buckets`, word count (`words`) and histogram `bins`."""

    def sketch_block(texts: pa.Array) -> pa.Array:
        words = _split_lowercase_words(texts)
        buckets = _buckets(words, likeness)
        bins = _bins(words, _STORED_BINS)
        fields = [
            to_list_array(
                np.arange(0, buckets.size + 1, likeness.repetitions), buckets.ravel()
            ),
            np.diff(words.offsets),
            pa.array(map(bytes, bins), pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["buckets", "words", "bins"])

    return map_texts(
        "text", sketch_block, "buckets array<long>, words long, bins binary"
    )


def _cluster_documents(
    docs: DataFrame, likeness: SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Return each row's `doc_id` and `node`, with those of its cluster representative as `first`."""
    docs = select_id_and_text(docs).select("doc_id", _text_node_id(), "text")
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as corpus_scratch:
            texts = docs.select("node", "text").dropDuplicates(["node"])
            sketches = texts.withColumn("sketch", _build_sketch(likeness))
            sketches = _store_by_node(
                corpus_scratch, sketches.select("node", "text", "sketch.*")
            )
            members = _find_bucket_collisions(scratch, sketches)
            texts = sketches.drop("buckets").join(
                members.select("node").distinct(), "node", "semi"
            )
            texts = _store_by_node(scratch, texts)
        counts, texts = texts.select("node", "words", "bins"), texts.select(
            "node", "text"
        )

        pivot_pairs = members.filter(F.col("node") != F.col("other")).select(
            "node", "other"
        )
        pivot_pairs = scratch.table(pivot_pairs.distinct())
        pivot_pairs = scratch.table(_prefilter_pairs(pivot_pairs, counts, likeness))
        edges = find_connected_components(
            scratch, _aligned(pivot_pairs, texts, likeness)
        )

        # Skip two-member buckets: the pivot comparison has already checked their only pair.
        unresolved = members.filter(F.col("n_rows") > 2).drop("n_rows")
        tiles = _mixed_tiles(
            scratch, unresolved, _add_component_labels(counts, edges), tile_texts
        )
        edges = find_connected_components(
            scratch, edges.union(_find_edges_in_tiles(scratch, tiles, texts, likeness))
        )

        ids = scratch.table(docs.select("doc_id", "node"))
        labels = _add_component_labels(ids.select("node").distinct(), edges)
        ids = scratch.table(salted_join(ids, labels, "node"))
        min_key = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "node"))
        representatives = ids.groupBy("label").agg(
            min_key.dropFields("last").alias("first")
        )
        return materialize_table(
            salted_join(ids, representatives, "label").drop("label")
        )


def _store_by_node(scratch: Scratch, rows: DataFrame) -> DataFrame:
    return store_bucketed(scratch, rows, "node", compression="zstd")


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("other", "node")).drop("other")


def _find_bucket_collisions(scratch: Scratch, sketches: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with its size `n_rows` and pivot `other`."""
    members = sketches.select("node", F.explode("buckets").alias("bucket"))
    pivot = F.min("node").alias("other")
    size = F.count("*").alias("n_rows")
    shared = store(
        scratch, members.groupBy("bucket").agg(pivot, size).filter(F.col("n_rows") > 1)
    )
    return store(scratch, salted_join(members, shared, "bucket", shared))


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `nodes` to both sides of `pairs`, prefixing the pivot's columns with `other_`.

    Only the pivot join needs salting: a pivot can appear in any number of pairs, while a `node`
    appears in at most one per repetition.
    """
    pivots = nodes.toDF("other", *(f"other_{name}" for name in nodes.columns[1:]))
    return salted_join(pairs, pivots, "other").join(nodes, "node")


def _prefilter_pairs(
    pairs: DataFrame, counts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune `pairs` by word `counts`, using the same lower bound as `_WordCountFilter`."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = np.stack(
                [batch["words"].to_numpy(), batch["other_words"].to_numpy()]
            )
            bins = concat_text_bytes(
                pa.concat_arrays([batch["bins"], batch["other_bins"]])
            )
            bins = bins.reshape(2, len(batch), _STORED_BINS)
            bag_distance = (
                (bins - bins.min(axis=0)).sum(axis=2, dtype=np.int64).max(axis=0)
            )
            min_edits = np.maximum(bag_distance, np.ptp(word_counts, axis=0))
            is_candidate = min_edits <= likeness.allowed_edits(word_counts.max(axis=0))
            yield batch.select(["node", "other"]).filter(is_candidate)

    return _join_pair_attributes(pairs, counts).mapInArrow(filter_batches, _LINKS)


def _aligned(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `pairs` that word-level alignment verifies as near duplicates."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = byte_lengths(batch["text"]) + byte_lengths(batch["other_text"])
            for block in (batch[chunk] for chunk in slice_by_size(sizes, BLOCK_BYTES)):
                words = _split_lowercase_words(
                    pa.concat_arrays([block["text"], block["other_text"]])
                )
                codes = np.split(words.codes, words.offsets[1:-1])
                max_edits = likeness.allowed_edits(
                    np.diff(words.offsets).reshape(2, -1).max(axis=0)
                )
                is_match = map(
                    within_edits,
                    codes[: len(block)],
                    codes[len(block) :],
                    max_edits.tolist(),
                )
                yield block.select(["node", "other"]).filter(list(is_match))

    return _join_pair_attributes(pairs, texts).mapInArrow(verify_pairs, _LINKS)


def _mixed_tiles(
    scratch: Scratch, members: DataFrame, labelled: DataFrame, tile_texts: int
) -> DataFrame:
    """Assign texts to tiles so that every cross-cluster pair in a bucket shares a tile.

    Each such pair includes an `outsider`, a text outside the bucket's largest cluster. Tiles only
    cover the cross product of outsiders and bucket members, so the cost stays linear for one very
    large cluster with a few outsiders.
    """
    labelled = _store_by_node(scratch, labelled)
    members = scratch.table(
        members.drop("other").join(labelled.select("node", "label"), "node")
    )
    largest_cluster = F.max(F.struct("count", "label"))
    mixed_buckets = scratch.table(
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n_rows"), largest_cluster.alias("largest"))
        .withColumn("n_outside", F.col("n_rows") - F.col("largest.count"))
        .filter(F.col("n_outside") > 0)
    )

    def assign_tiles(count_col: str, other_count_col: str, is_outsider: bool) -> Column:
        tile_idx = F.pmod("node", F.ceil(F.col(count_col) / tile_texts))

        def build_tile(other_idx: Column) -> Column:
            coords = (
                F.array(tile_idx, other_idx)
                if is_outsider
                else F.array(other_idx, tile_idx)
            )
            return F.struct(coords.alias("tile"), F.lit(is_outsider).alias("outsider"))

        return F.transform(
            F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / tile_texts) - 1),
            build_tile,
        )

    member_tiles = assign_tiles("n_rows", "n_outside", False)
    combined_tiles = F.concat(member_tiles, assign_tiles("n_outside", "n_rows", True))
    assignments = F.when(
        F.col("label") == F.col("largest.label"), member_tiles
    ).otherwise(combined_tiles)
    return (
        salted_join(members.drop("label"), mixed_buckets, "bucket", mixed_buckets)
        .join(labelled, "node")
        .select("bucket", "node", "label", "words", "bins", F.inline(assignments))
    )


def _find_edges_in_tiles(
    scratch: Scratch, tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find enough edges to merge all clusters that have a near-duplicate pair within a tile.

    A first pass selects candidates by word counts, so only their texts need to be joined in.
    """
    assignment_cols = ["bucket", "tile", "node", "label", "outsider"]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["rows"].flatten())
            bins = concat_text_bytes(rows["bins"]).reshape(-1, _STORED_BINS)
            count_filter = _WordCountFilter(
                rows, rows["words"].to_numpy(), bins, likeness
            )
            offsets = lengths_to_offsets(batch["rows"].value_lengths().to_numpy())
            tile_ids = row_numbers(offsets)
            is_candidate = np.zeros(len(rows), bool)
            for i in np.flatnonzero(count_filter.outsider):
                matches = count_filter.partners(
                    i, slice(offsets[tile_ids[i]], offsets[tile_ids[i] + 1])
                )
                is_candidate[matches], is_candidate[i] = True, len(matches) > 0
            yield rows.select(assignment_cols).filter(is_candidate)

    def align(tile: pa.Table) -> pa.Table:
        return _align_tile(tile.combine_chunks().to_batches()[0], likeness)

    def group_by_tile(rows: DataFrame) -> GroupedData:
        return repartition_by_keys(rows, "bucket", "tile").groupBy("bucket", "tile")

    tile_rows = (
        group_by_tile(tiles)
        .agg(F.collect_list(F.struct("*")).alias("rows"))
        .select("rows")
    )
    candidates = scratch.table(
        tile_rows.mapInArrow(find_candidates, tiles.select(assignment_cols).schema)
    )
    return group_by_tile(salted_join(candidates, texts, "node")).applyInArrow(
        align, _LINKS
    )


def _align_tile(rows: pa.RecordBatch, likeness: SimilarityConfig) -> pa.Table:
    """Align a tile's pairs, skipping those already connected or seen in an earlier repetition."""
    words = _split_lowercase_words(rows["text"])
    buckets = _buckets(words, likeness)
    bins = _bins(words, _FINE_BINS)
    earlier_buckets = buckets[:, : np.argmax(buckets[0] == rows["bucket"][0].as_py())]
    count_filter = _WordCountFilter(rows, np.diff(words.offsets), bins, likeness)
    codes = np.split(words.codes, words.offsets[1:-1])
    labels = count_filter.label
    edges = []
    for i in np.flatnonzero(count_filter.outsider):
        candidates = count_filter.partners(i, slice(0, len(rows)))
        for j in candidates[
            (earlier_buckets[candidates] != earlier_buckets[i]).all(axis=1)
        ]:
            max_edits = int(max(count_filter.allowed[i], count_filter.allowed[j]))
            if labels[j] != labels[i] and within_edits(codes[i], codes[j], max_edits):
                labels[labels == labels[j]] = labels[i]
                edges.append((i, j))
    nodes = rows["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": nodes[:, 0], "other": nodes[:, 1]})


class _WordCountFilter:
    """Prunes pairs using a lower bound on edit distance: each excess word in a text costs an edit."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        word_counts: np.ndarray,
        bins: np.ndarray,
        likeness: SimilarityConfig,
    ):
        self.label = rows["label"].to_numpy().copy()
        self.outsider = rows["outsider"].to_numpy(zero_copy_only=False)
        self.allowed = likeness.allowed_edits(word_counts)
        self._words = word_counts
        self._bins = bins
        self._binned = bins.sum(axis=1, dtype=np.int64)

    def partners(self, row: int, tile: slice) -> np.ndarray:
        """Return the indices of candidates from other clusters in `tile` for the outsider `row`."""
        max_edits = np.maximum(self.allowed[tile], self.allowed[row])
        is_eligible = ~self.outsider[tile] & (self.label[tile] != self.label[row])
        positions = np.flatnonzero(
            is_eligible & (np.abs(self._words[tile] - self._words[row]) <= max_edits)
        )
        candidates = tile.start + positions
        overlap = np.minimum(self._bins[candidates], self._bins[row]).sum(
            axis=1, dtype=np.uint32
        )
        return candidates[
            np.maximum(self._binned[candidates], self._binned[row]) - overlap
            <= max_edits[positions]
        ]
