"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

For any two positions, some offset smaller than the period shifts both into the cover sample. Once
the sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes can be compared
with two rank lookups, regardless of their common prefix length. Suffixes can therefore be sorted
one bucket at a time, with only the text, the sample ranks and the current bucket in memory.
"""

from collections.abc import Iterator

import numpy as np

from greentally.llm.arrays import run_offsets

# A minimum difference cover modulo 32: every residue is the difference of two of its elements.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 2**16

_IN_DIFFERENCE_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the offset that shifts both positions into the sample.
_COVER_OFFSETS = (_IN_DIFFERENCE_COVER[:, None] & _IN_DIFFERENCE_COVER).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of the byte array `text`."""

    def __init__(self, text: np.ndarray):
        padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        self._words = np.ndarray(len(text) + PERIOD, ">u4", padded, strides=1)
        self._wide_words = np.ndarray(len(text), "<u8", padded, strides=1)
        self._ranks = self._rank_sample(len(text))

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets of about `size` suffixes.

        Suffixes with the same four-byte prefix are always in the same bucket.
        """
        prefixes = self._words[starts].astype(np.int64)
        splitters = [*np.unique(np.sort(prefixes)[::size]), 2**32]
        for low, high in zip(splitters, splitters[1:]):
            order = self._sort_by_first_period(
                starts[(prefixes >= low) & (prefixes < high)]
            )
            while len(order.tied):
                tied_starts = order.starts[order.tied]
                pivots = order.pivots()
                offsets = _COVER_OFFSETS[tied_starts % PERIOD, pivots % PERIOD]
                order.refine(
                    np.sign(
                        self._ranks[tied_starts + offsets]
                        - self._ranks[pivots + offsets]
                    )
                    + 1
                )
            yield order.starts

    def agree(
        self, left: np.ndarray, right: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first `prefix_length` bytes are equal.

        `prefix_length` must be at least 8, and every suffix must have at least `prefix_length` bytes.
        """
        match_indices = np.arange(len(left))
        for offset in (prefix_length - 8, *range(0, prefix_length - 8, 8)):
            words = self._wide_words[offset:]
            match_indices = match_indices[
                words[left[match_indices]] == words[right[match_indices]]
            ]
        return np.bincount(match_indices, minlength=len(left)) > 0

    def _sort_by_first_period(self, starts: np.ndarray) -> "_Order":
        order = _Order(starts)
        for offset in range(0, PERIOD, 4):
            order.refine(self._words[order.starts[order.tied] + offset])
        return order

    def _rank_sample(self, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Lookups always stay within the sample."""
        sample = np.add.outer(
            np.arange(0, text_length, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._sort_by_first_period(sample[sample < text_length])
        # Ranks decrease past the end of the text, so a suffix sorts before any that has it as a prefix.
        ranks = np.zeros(text_length + PERIOD, np.int32)
        ranks[text_length:] = np.arange(PERIOD)[::-1]
        ranks[order.starts] = order.ranks + PERIOD
        prefix_length = PERIOD
        while len(tied := order.tied):
            order.refine(ranks[order.starts[tied] + prefix_length])
            ranks[order.starts[tied]] = order.ranks[tied] + PERIOD
            prefix_length *= 2
        return ranks


class _Order:
    """Partially sorted suffixes. Each group of `tied` suffixes shares its first member's rank."""

    def __init__(self, starts: np.ndarray):
        self.starts = starts.copy()
        self.ranks = np.zeros(len(starts), np.int64)
        self.tied = np.arange(len(starts))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by `keys`, which must fit in 32 bits."""
        composite_keys = self.ranks[self.tied] << 32 | keys
        order = np.argsort(composite_keys)
        group_offsets = run_offsets(composite_keys[order])
        group_sizes = np.diff(group_offsets)
        self.starts[self.tied] = self.starts[self.tied[order]]
        self.ranks[self.tied] = np.repeat(self.tied[group_offsets[:-1]], group_sizes)
        self.tied = self.tied[np.repeat(group_sizes > 1, group_sizes)]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle suffix of its group."""
        group_offsets = run_offsets(self.ranks[self.tied])
        return np.repeat(
            self.starts[self.tied[(group_offsets[:-1] + group_offsets[1:]) // 2]],
            np.diff(group_offsets),
        )
