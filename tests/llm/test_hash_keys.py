import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greentally.llm.arrays import factorize_hashes
from greentally.llm.parcels import min_shard_key, assign_shards


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_sorts_hashes_even_if_only_low_bits_differ(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values))
    assert uniques[codes].tolist() == values


def test_only_hashes_with_colliding_high_bits_are_sorted_again(monkeypatch):
    hashes = np.random.default_rng(1).integers(2**64, size=10_000, dtype=np.uint64)
    hashes[[5, 700, 9_000]] = [2**40 + 3, 2**40 + 1, 2**40 + 2]
    original_argsort, input_sizes = np.argsort, []

    def argsort_spy(values, **kwargs):
        input_sizes.append(len(values))
        return original_argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    uniques, codes = factorize_hashes(hashes)
    assert (
        uniques.tolist() == sorted(hashes.tolist()) and (uniques[codes] == hashes).all()
    )
    assert sum(input_sizes) == 3


@pytest.mark.parametrize("shards", [1, 3, 64, 1_001])
def test_min_shard_keys_match_shard_boundaries(shards):
    boundaries = np.array(
        [min_shard_key(shard, shards) for shard in range(1, shards)], np.uint64
    )
    assert assign_shards(boundaries, shards).tolist() == list(range(1, shards))
    assert assign_shards(boundaries - 1, shards).tolist() == list(range(shards - 1))
    assert (min_shard_key(0, shards), min_shard_key(shards, shards)) == (0, 2**64)
