"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct shingle hashes of a text in ascending order. It is a uniform
sample of the shingles that is consistent across texts, so comparing two sketches estimates their
texts' overlap. A sketch with fewer than k hashes holds every shingle. Use the same `k` in all calls.

The column functions operate row by row, so duplicate rows and other columns do not affect the
result. A null sketch yields null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greentally.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from greentally.llm.text import map_texts, shingle_hashes, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full `text`, normalizing case and whitespace.

    Text with fewer than `shingle_size` words forms a single shingle. Null, empty or blank text
    yields an empty sketch. Duplicate shingles count once.
    """
    if k < 2 or shingle_size < 1:
        raise ValueError(
            "A sketch needs k of 2 or more and shingles of at least one word."
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = split_words(pc.utf8_lower(texts))
        hashes, offsets = shingle_hashes(words.hashes, words.offsets, shingle_size)
        rows = map(np.sort, np.split((hashes >> 1).astype(np.int64), offsets[1:-1]))
        sketches = [row[run_offsets(row)[:-1][:k]] for row in rows]
        return to_list_array(
            lengths_to_offsets([len(row) for row in sketches]), np.concatenate(sketches)
        )

    return map_texts(text, sketch_batch, "array<bigint>")


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging the sketches of chunks that overlap by `shingle_size - 1` words yields the sketch of
    the full text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge the sketches in `sketch_col`, treating null as a valid key value.

    Each task emits at most k hashes per group, so groups can be arbitrarily large. Null sketches
    are treated as empty, and an empty input yields no rows.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("group"), F.explode_outer(sketch_col).alias("hash")
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        hashes_df.distinct()
        .withColumn("place", hash_rank)
        .filter(F.col("place") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .select("group.*", F.col("hashes").alias(sketch_col))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from two sketches; return 1 if both are empty."""
    n_shared, n_left, n_right = _count_sketch_overlap(left, right, k)
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        n_shared / (n_left + n_right - n_shared)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; return 1 if `query` is empty.

    The result is null if the reference text is so much larger that no `query` hash falls within
    the range its sketch covers.
    """
    n_shared, n_query, _ = _count_sketch_overlap(query, reference, k)
    return F.when(reference.isNotNull() & (F.size(query) == 0), 1.0).otherwise(
        F.try_divide(n_shared, n_query)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles.

    The count is exact below k; otherwise it is unbiased, with a relative error of about 1/sqrt(k).
    """
    estimate = (k - 1) / (F.get(hashes, k - 1) / _MAX_HASH)
    return F.coalesce(estimate, F.array_size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, 10).cast("long"))


def _count_sketch_overlap(
    left: Column, right: Column, k: int
) -> tuple[Column, Column, Column]:
    """Count the shared, left and right hashes up to the lower of the two sketches' cutoffs."""
    cutoff = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))
    sizes = (
        F.array_size(F.filter(hashes, lambda x: x <= cutoff))
        for hashes in (left, right)
    )
    return F.array_size(F.array_intersect(left, right)), *sizes
