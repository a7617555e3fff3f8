"""Byte-level BPE encoding and decoding using a hierarchical-bitmap priority queue.

The distinct pre-tokens in a batch of texts are stored as one doubly linked list of bytes. Mergeable
pairs are bucketed by rank, and a bitmap tree locates the lowest non-empty bucket. The list is never
rescanned, so a million-byte pre-token costs no more per byte than a short word.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from greentally.llm.arrays import (
    slice_by_size,
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)
from greentally.llm.memory import release_memory
from greentally.llm.text import byte_lengths, concat_text_bytes, map_texts

# Pre-tokenization regex for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16, which tiktoken treats as symbols when splitting.
_RECENT_UNICODE_LETTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

_ENCODE_BATCH_BYTES = 8 * 2**20
_DECODE_BATCH_TOKENS = 2**19
# Marks an empty node when used as a token id, and an unmergeable pair when used as a rank.
_SENTINEL = np.iinfo(np.int32).max


class RankQueue:
    """Priority queue of candidate merge positions, bucketed by rank.

    Bit r of the lowest level is set while bucket r is non-empty, and each higher level has one bit
    per 64-bit word below it. Finding the minimum rank takes one find-first-set per level.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping unmergeable pairs."""
        order = np.flatnonzero(ranks != _SENTINEL)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks).tolist()
        for start, end in zip(offsets, offsets[1:]):
            index = int(ranks[start])
            self._buckets.setdefault(index, []).append(positions[start:end])
            for level in self._levels:
                index, bit = divmod(index, 64)
                level[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and sorted positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


class Tokenizer:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = pattern
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pair_keys, merged_ids = zip(*merges, (np.iinfo(np.int64).max, _SENTINEL))
        self._pairs = np.array(pair_keys)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = filter(None, Path(path).read_bytes().splitlines())
        entries = map(bytes.split, lines)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode `text` as token ids, without truncation or special tokens.

        Null or empty text yields no ids. Among pairs of equal rank, the leftmost merges first. Rows
        are encoded independently, so duplicate rows and other columns do not affect the result.
        """
        return map_texts(text, self.encode_block, "array<int>", _ENCODE_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to bytes; return null if the array is null or any id is null or unknown."""

        @F.arrow_udf("binary")
        def decode_udf(batch: pa.Array) -> pa.Array:
            return self.decode_block(batch)

        return decode_udf(F.coalesce(ids, F.array(F.lit(-1))))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode `text` in one UDF, returning a struct of `ids` and `decoded` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_block(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_block(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            encode_and_decode,
            "ids array<int>, decoded binary",
            _ENCODE_BATCH_BYTES,
        )

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ids, running BPE once per distinct pre-token."""
        pre_tokens, offsets = self._split(texts)
        release_memory()
        ids = _TokenLinkedList(self, pre_tokens.dictionary).merge_all()
        release_memory()
        ids = ids.take(pre_tokens.indices)
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def decode_block(self, rows: pa.ListArray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        lengths = rows.value_lengths().to_numpy()
        texts = []
        for batch_slice in slice_by_size(lengths, _DECODE_BATCH_TOKENS):
            ids = rows[batch_slice].flatten().fill_null(-1).to_numpy()
            tokens = self.tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
            texts.append(
                pc.binary_join(
                    to_list_array(lengths_to_offsets(lengths[batch_slice]), tokens), b""
                )
            )
        return pa.concat_arrays(texts)

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the merge rank of each (`left`, `right`) pair, or `_SENTINEL` if unmergeable."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _SENTINEL
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        pattern = regex.compile(self.pattern)

        def pre_tokenize(text: str, has_recent_unicode: bool) -> list[str]:
            if not has_recent_unicode:
                return pattern.findall(text)
            masked_text = regex.sub(
                _RECENT_UNICODE_LETTERS, "\N{REPLACEMENT CHARACTER}", text
            )
            return [
                text[match.start() : match.end()]
                for match in pattern.finditer(masked_text)
            ]

        recent_unicode_flags = pc.match_substring_regex(
            texts, _RECENT_UNICODE_LETTERS
        ).to_pylist()
        rows = [
            pa.array(pre_tokenize(text.as_py(), flag), pa.binary())
            for text, flag in zip(texts, recent_unicode_flags)
        ]
        return pa.concat_arrays(rows).dictionary_encode(), lengths_to_offsets(
            [len(row) for row in rows]
        )


class _TokenLinkedList:
    """Doubly linked list of tokens, with a sentinel node before and after each pre-token."""

    def __init__(self, tokenizer: Tokenizer, pre_tokens: pa.Array):
        self.tokenizer = tokenizer
        lengths = byte_lengths(pre_tokens)
        vocab_ids = (
            pc.index_in(pre_tokens, tokenizer.tokens).fill_null(_SENTINEL).to_numpy()
        )
        # An in-vocabulary pre-token maps directly to its id, even if no merges would produce it.
        out_of_vocab = vocab_ids == _SENTINEL
        self.gaps = lengths_to_offsets(np.where(out_of_vocab, lengths, 1) + 1)
        starts = self.gaps[:-1] + 1
        self.token = np.full(self.gaps[-1] + 1, _SENTINEL, np.int32)
        self.token[starts] = vocab_ids
        byte_ids = tokenizer.byte_ids[
            concat_text_bytes(pre_tokens.filter(out_of_vocab))
        ]
        self.token[concat_ranges(starts[out_of_vocab], lengths[out_of_vocab])] = (
            byte_ids
        )

        positions = np.arange(len(self.token), dtype=np.int32)
        self.preceding = positions - 1
        self.following = positions + 1
        self.pair_rank = tokenizer.merge_ranks(self.token, np.roll(self.token, -1))
        self.queue = RankQueue(len(tokenizer.tokens))
        self.queue.push(self.pair_rank, positions)

    def merge_all(self) -> pa.ListArray:
        """Merge until no mergeable pairs remain and return the token ids for each pre-token."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.pair_rank[positions] == rank]
            if len(valid_positions):
                self._merge(rank, valid_positions)
        token_positions = np.flatnonzero(self.token != _SENTINEL)
        return to_list_array(
            np.searchsorted(token_positions, self.gaps), self.token[token_positions]
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs starting at `positions`, matching sequential left-to-right merging."""
        left = positions
        overlaps = self.following[positions[:-1]] == positions[1:]
        if overlaps.any():
            left = positions[positions_in_runs(lengths_to_offsets(~overlaps)) % 2 == 0]
        right = self.following[left]
        prev_pos = self.preceding[left]
        next_pos = self.following[right]
        prev_token = self.token[prev_pos]
        adjacent = np.flatnonzero(prev_pos[1:] == right[:-1])
        prev_pos[adjacent + 1], prev_token[adjacent + 1] = left[adjacent], rank
        prev_rank = self.tokenizer.merge_ranks(prev_token, rank)
        next_rank = self.tokenizer.merge_ranks(rank, self.token[next_pos])

        preempts = np.minimum(prev_rank, next_rank) < rank
        if preempts.any():
            # A new lower-rank pair takes priority, so defer the later merges in its pre-token.
            prior_preemptions = lengths_to_offsets(preempts)[:-1]
            first_pair_idx = np.arange(len(left)) - positions_in_runs(
                np.searchsorted(self.gaps, left)
            )
            candidates = np.stack(
                [left, right, prev_pos, next_pos, prev_rank, next_rank]
            )
            ready_merges = candidates[
                :, prior_preemptions == prior_preemptions[first_pair_idx]
            ]
            left, right, prev_pos, next_pos, prev_rank, next_rank = ready_merges
            self.queue.push(self.pair_rank[positions], positions)

        self.token[left], self.token[right] = rank, _SENTINEL
        self.following[left], self.preceding[next_pos] = next_pos, left
        self.pair_rank[right] = _SENTINEL
        self.pair_rank[left] = next_rank
        self.pair_rank[prev_pos] = prev_rank
        self.queue.push(
            np.concatenate([next_rank, prev_rank]), np.concatenate([left, prev_pos])
        )
