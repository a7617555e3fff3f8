import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from greentally.llm.parcels import MESSAGE_SCHEMA, Layout
from greentally.llm.routes import ShuffleRoute

LAYOUT = Layout(keys=np.uint64, widths=np.int32, data=np.uint8, weights=np.float64)


def entries(sender, peers, count):
    """Generate sorted random addresses and the `LAYOUT` columns, one of them variable-length."""
    rng = np.random.default_rng(sender)
    widths = rng.integers(4, size=count)
    data = rng.integers(256, size=widths.sum())
    keys = rng.integers(2**64, size=count, dtype=np.uint64)
    addresses = np.sort(rng.integers(peers, size=count))
    return addresses, keys, widths, (data, widths), rng.random(count)


def unpack_rows(messages):
    addresses = sorted(set(messages["address"].to_pylist()))
    payloads = (
        LAYOUT.open(messages.filter(pc.field("address") == address))
        for address in addresses
    )
    return [
        {name: np.asarray(values).tolist() for name, values in vars(payload).items()}
        for payload in payloads
    ]


@pytest.mark.parametrize("fan_out, hops", [(27, 1), (26, 2), (3, 3)])
def test_multi_hop_shuffle_matches_direct_shuffle(spark, fan_out, hops):
    route = ShuffleRoute(27, fan_out)
    batches = {i << 32: entries(i, 27, i * 5) for i in range(27)}
    expected = pa.concat_tables(
        LAYOUT.deal(sender, *batch) for sender, batch in batches.items()
    )
    messages = pa.concat_tables(
        route.send(LAYOUT, sender, *batch) for sender, batch in batches.items()
    )
    actual = route.carry(
        LAYOUT, spark.createDataFrame(messages.to_pylist(), MESSAGE_SCHEMA)
    ).toArrow()
    assert route.hops == hops
    assert unpack_rows(actual) == unpack_rows(expected)


@pytest.mark.parametrize("peers", [10**4, 10**6, 25 * 10**6])
def test_fan_out_limits_messages_per_block_for_any_shard_count(peers):
    assert (
        len(ShuffleRoute(peers, 100).send(LAYOUT, 7, *entries(7, peers, 50_000))) <= 100
    )


def test_intermediate_partitions_are_not_skewed():
    route = ShuffleRoute(900, 30)
    messages = pa.concat_tables(
        route.send(LAYOUT, n << 32, *entries(n, 900, 60)) for n in range(900)
    )
    partition_sizes = (
        messages.group_by("address").aggregate([("size", "sum")])["size_sum"].to_numpy()
    )
    assert len(partition_sizes) == 900 and partition_sizes.max() < 3 * 60


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        ShuffleRoute(5, 1)
