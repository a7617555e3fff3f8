"""Multi-hop shuffle routing that avoids tiny messages when there are many blocks and shards.

An all-to-all shuffle from n blocks to n shards produces n * n rows, each holding only a few entries
on a large corpus. The shuffle is therefore split into hops, like the passes of a radix sort. At each
hop, a task batches its messages into at most about `fan_out` rows, which Spark groups into
intermediate partitions of about one block each. The row count then grows as O(n log n).
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from greentally.llm.arrays import mix64
from greentally.llm.parcels import Bundle, Layout, RaggedArray, apply_by_address

# Above this many rows per block, the per-row overhead exceeds the cost of an extra hop.
FAN_OUT = 2_048


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffle plan for up to `peers` senders and `peers` destinations. Does not affect results."""

    peers: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2.")

    @property
    def hops(self) -> int:
        """The number of shuffles, including the final one to the destination."""
        return next(n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.peers)

    def send(
        self,
        layout: Layout,
        sender: int,
        addresses: np.ndarray,
        *columns: np.ndarray | RaggedArray,
    ) -> pa.Table:
        """Partition `columns` like `Layout.deal`. Pass the output through `carry` before delivery."""
        if self.hops == 1:
            return layout.deal(sender, addresses, *columns)
        return self._forward(layout, Bundle.of(sender, addresses, columns), 1)

    def carry(self, layout: Layout, messages_df: DataFrame) -> DataFrame:
        """Run every hop except the last, returning messages keyed by their final addresses."""

        def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda bundles: self._forward(
                layout, layout.open_bundles(bundles), hop
            )

        for hop in range(2, self.hops + 1):
            messages_df = apply_by_address(messages_df, make_forwarder(hop))
        return messages_df

    def _forward(self, layout: Layout, bundle: Bundle, hop: int) -> pa.Table:
        """Partition `bundle` for the given hop.

        Each hop uses more destination buckets and fewer source buckets, keeping partition sizes stable.
        """
        if hop == self.hops:
            return layout.deal_bundles(bundle, bundle.addresses)
        radix = ceil(self.peers ** (1 / self.hops))
        n_dest_buckets = radix**hop
        n_source_buckets = radix ** (self.hops - hop)
        dest_buckets = mix64(bundle.addresses.astype(np.uint64)) % n_dest_buckets
        source_buckets = mix64(bundle.senders.astype(np.uint64)) % n_source_buckets
        return layout.deal_bundles(
            bundle, (dest_buckets * n_source_buckets + source_buckets).astype(np.int64)
        )


def plan_shuffle_route(
    blocks_df: DataFrame, n_shards: int, fan_out: int
) -> ShuffleRoute:
    """Plan a two-way shuffle route between the materialised `blocks_df` and `n_shards` shards."""
    return ShuffleRoute(max(blocks_df.count(), n_shards), fan_out)
