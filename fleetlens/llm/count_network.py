"""Count hashes across a corpus without one row per hash, and return the counts of duplicated hashes to each sender.

There is one *node* (the ``station`` column) per block of text, and each owns one hash bucket. If every block wrote
to every bucket, the row count would be quadratic in the corpus size. Instead, nodes are numbered in base ``fan_out``,
and a hash is routed to its bucket in *hops* that set one digit each, as in a butterfly network. A node sends at most
``fan_out`` packed rows (*messages*) per hop and pre-aggregates the counts of equal hashes, so a hash that occurs in
every block does not become a hot key. The totals of duplicated hashes are returned along the same route.

An *address* is four bytes of a hash, plus one higher-order byte for each bucket digit that has yet to be routed.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from fleetlens.llm.batches import to_binary_array, count_unique, find_run_boundaries

# A digit must fit in a byte. One hop supports 256 nodes, two hops 65,536 and three 16 million.
MAX_FAN_OUT = 256
MAX_NODES_PER_TASK = 16

MESSAGE_SCHEMA = "station BIGINT, digit BIGINT, codes BINARY, counts BINARY"
_CODE_BYTES = 4
_ADDRESS = np.dtype("<u8")
_COUNT = np.dtype("<u2")


@dataclass(frozen=True)
class Tally:
    """Distinct ``addresses`` in ascending order, and their ``counts``."""

    addresses: np.ndarray
    counts: np.ndarray

    def recurring(self) -> "Tally":
        return Tally(self.addresses[self.counts > 1], self.counts[self.counts > 1])

    def look_up(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``queries`` of the addresses present in this tally, and their counts."""
        if not len(self.addresses):
            return np.empty(0, np.int64), self.counts
        positions = np.searchsorted(self.addresses, queries)
        match_indices = np.flatnonzero(
            self.addresses.take(positions, mode="clip") == queries
        )
        return match_indices, self.counts[positions[match_indices]]

    def below(self, place: int) -> np.ndarray:
        """Return the addresses with their highest digit, at position ``place``, masked out."""
        return self.addresses & (1 << 8 * (_CODE_BYTES + place)) - 1

    def merged(self, place: int) -> "Tally":
        """Drop the digit at position ``place`` and sum the counts of addresses that become equal."""
        truncated = self.below(place)
        repeated_indices = np.flatnonzero(self.counts > 1)
        addresses, sums = count_unique(truncated)
        # Most counts are 1 and are already covered by count_unique, so only the excess needs adding.
        np.add.at(
            sums,
            np.searchsorted(addresses, truncated[repeated_indices]),
            self.counts[repeated_indices].astype(np.int64) - 1,
        )
        return Tally(addresses, sums)


def get_node_id(rows: pa.Table) -> int:
    return rows["station"][0].as_py()


def group_by_node(routed_df: DataFrame) -> GroupedData:
    """Group the output of ``CountNetwork.deliver`` by node. This needs no additional shuffle."""
    return routed_df.groupBy("task", "station")


def unpack_messages(messages: pa.Table, place: int) -> Tally:
    """Decode one node's messages. Each address gets its sender's digit at ``place``, so replies can be routed back."""
    messages, width = messages.sort_by("digit"), _CODE_BYTES + place
    codes, counts = (
        b"".join(messages[name].to_pylist()) for name in ("codes", "counts")
    )
    addresses = np.zeros((len(codes) // width, _ADDRESS.itemsize), np.uint8)
    addresses[:, :width] = np.frombuffer(codes, np.uint8).reshape(-1, width)
    addresses[:, width] = np.repeat(
        messages["digit"].to_numpy(),
        pc.binary_length(messages["codes"]).to_numpy() // width,
    )
    return Tally(addresses.view(_ADDRESS).ravel(), np.frombuffer(counts, _COUNT))


@dataclass(frozen=True)
class CountNetwork:
    """Butterfly network that counts hashes by address. Counts saturate at 65,535; every sender gets the same total."""

    fan_out: int
    hops: int
    n_tasks: int

    @classmethod
    def with_at_least(cls, n_nodes: int, n_tasks: int) -> "CountNetwork":
        """Build a network of at least ``n_nodes`` nodes, minimising the number of hops and then the fan-out."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_nodes)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= n_nodes)
        return cls(
            fan_out, hops, max(n_tasks, ceil(fan_out**hops / MAX_NODES_PER_TASK))
        )

    @property
    def n_stations(self) -> int:
        return self.fan_out**self.hops

    @property
    def top(self) -> int:
        """The position of the most significant digit, which the first hop sets."""
        return self.hops - 1

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        addresses = hashes & 0xFFFFFFFF
        fraction = hashes >> 32
        for place in range(self.hops):
            fraction = (fraction & 0xFFFFFFFF) * self.fan_out
            addresses |= fraction >> 32 << 8 * (_CODE_BYTES + place)
        return addresses

    def pack(self, tally: Tally, sender: int, place: int) -> pa.Table:
        """Build one message per address digit at ``place``, for the node that differs from the sender only there."""
        width = _CODE_BYTES + place
        place_value = self.fan_out**place
        sender_digit = sender // place_value % self.fan_out
        addresses = (
            tally.addresses.astype(_ADDRESS, copy=False)
            .view(np.uint8)
            .reshape(-1, _ADDRESS.itemsize)
        )
        bounds = find_run_boundaries(addresses[:, width])
        return pa.table(
            {
                "station": sender
                + (addresses[bounds[:-1], width].astype(np.int64) - sender_digit)
                * place_value,
                "digit": np.full(len(bounds) - 1, sender_digit),
                "codes": to_binary_array(addresses[:, :width].ravel(), bounds * width),
                "counts": to_binary_array(
                    np.minimum(tally.counts, np.iinfo(_COUNT).max).astype(_COUNT),
                    bounds,
                ),
            }
        )

    def deliver(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows to their node. Nodes are assigned to tasks round-robin, as hash partitioning would be skewed."""
        partition_id = (col("station") % self.n_tasks).cast("int")
        return rows.withColumn("task", partition_id).repartitionById(
            self.n_tasks, "task"
        )

    def replies(self, messages: DataFrame, place: int) -> DataFrame:
        """Return the totals of duplicated addresses in messages packed at ``place``, routed back to their senders."""

        def build_reply(node_id: int, received: Tally, duplicates: Tally) -> pa.Table:
            match_indices, totals = duplicates.look_up(received.below(place))
            return self.pack(
                Tally(received.addresses[match_indices], totals), node_id, place
            )

        def aggregate_and_reply(incoming: pa.Table) -> pa.Table:
            received = unpack_messages(incoming, place)
            return build_reply(
                get_node_id(incoming), received, received.merged(place).recurring()
            )

        def forward_counts(incoming: pa.Table) -> pa.Table:
            return self.pack(
                unpack_messages(incoming, place).merged(place),
                get_node_id(incoming),
                place - 1,
            )

        def relay_replies(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            return build_reply(
                get_node_id(incoming),
                unpack_messages(incoming, place),
                unpack_messages(responses, place - 1),
            )

        routed_df = self.deliver(messages)
        if place == 0:
            return self.deliver(
                group_by_node(routed_df).applyInArrow(
                    aggregate_and_reply, MESSAGE_SCHEMA
                )
            )
        responses_df = self.replies(
            group_by_node(routed_df).applyInArrow(forward_counts, MESSAGE_SCHEMA),
            place - 1,
        )
        return self.deliver(
            group_by_node(routed_df)
            .cogroup(group_by_node(responses_df))
            .applyInArrow(relay_replies, MESSAGE_SCHEMA)
        )
