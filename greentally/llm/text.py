"""Task-level text utilities: splitting batches into size-bounded blocks, and tokenizing them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.llm.arrays import (
    slice_by_size,
    extend_hash,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from greentally.llm.memory import limit_arrow_batch_size, release_memory

BLOCK_BYTES = 2 * 2**20
# Fixed per-row overhead, so that a block of empty texts is also bounded.
_ROW_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: `codes` index into `vocabulary`, with one row per text."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token, stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_text_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate all `texts` into a single byte array."""
    text_list = to_list_array(np.array([0, len(texts)]), texts.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(text_list, b"")[0].as_py(), np.uint8)


def from_bytes(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Split `data` into binary values of the given `lengths`, without copying it."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that group `texts` into blocks of about `block_bytes`, keeping texts whole."""
    return slice_by_size(byte_lengths(texts) + _ROW_BYTES, block_bytes)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to the `text` column in an Arrow UDF, one block at a time."""

    @F.arrow_udf(result_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in block_slices(texts, block_bytes):
                yield func(texts[block_slice])
            release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return map_blocks(text_or_empty(text))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize `texts` on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty = byte_lengths(token_lists.values) > 0
    tokens = token_lists.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(tokens.indices.to_numpy(), offsets, tokens.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every `size` consecutive tokens of each row, and return the hashes and their offsets.

    A row with fewer tokens produces one shingle, and an empty row produces none.
    """
    lengths = np.diff(offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, size), 0)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes
    shingles = padded[:-size]
    for shift in range(1, size):
        shingles = extend_hash(shingles, padded[shift : shift - size])
    counts = np.maximum(padded_lengths - size + 1, 0)
    return shingles[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
