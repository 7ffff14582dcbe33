"""64-bit SimHash fingerprints of windows, and multi-index keys to find near ones, in built-in SQL.

After Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)

from fleetlens.functions.columns import complex_literal
from fleetlens.operators.joins import balanced_join

BITS = 64
# The window widths that have fingerprints. They are odd, so that no bit has a tied vote.
WIDTHS = range(3, 64, 4)
# A larger index is not broadcast but joined.
MAX_BROADCAST_BYTES = 128 << 20

_WIDTHS_PER_STEP = 4
_MAX_FLIPS = 2
_ROW_BYTES = 64
# A look-up costs about this many comparisons, and twice as many for each of these sizes that the index outgrows.
_COMPARISONS_PER_LOOKUP = 8
_CACHE_BYTES = (1 << 20, 8 << 20)


def _feature_expr(place: int) -> str:
    """Never null, which spares every later operation a check."""
    return f"coalesce(_features[{place}], 0L)"


def _sum_bit(a: str, b: str, c: str) -> str:
    return f"({a} ^ {b} ^ {c})"


def _carry_bit(a: str, b: str, c: str) -> str:
    return f"(({a} & {b}) | ({c} & ({a} | {b})))"


def _count_at_least(planes: int, threshold: int) -> str:
    """The bit positions whose count reaches the threshold, compared from the lowest plane up."""
    reaches = "-1L"
    for plane in range(planes):
        reaches = f"(_count{plane} {'&' if threshold >> plane & 1 else '|'} {reaches})"
    return reaches


def with_fingerprints(
    rows: DataFrame, features: Column, widths: Sequence[int]
) -> DataFrame:
    """Repeat each row for every ``width``, with the ``fingerprint`` of that many leading ``features``.

    The features are 64-bit hashes, at least ``max(widths)`` of them. A fingerprint has the bits that most of them
    have. The 64 counts are kept bit-sliced: column ``_count<k>`` holds bit ``k`` of all of them, so a few word-wide
    operations add a feature, and each width carries on from the counts of the one before.
    """
    kept = rows.columns
    rows = rows.select("*", features.alias("_features"))
    first = [_feature_expr(place) for place in range(WIDTHS[0])]
    counts, done = [_sum_bit(*first), _carry_bit(*first)], []
    for step, width in enumerate(
        range(WIDTHS[0], max(widths) + 1, WIDTHS.step), start=1
    ):
        carried = [*kept, "_features", *done]
        if width > WIDTHS[0]:
            rows = rows.selectExpr(
                "*", *(f"{_feature_expr(width - 4 + n)} AS _new{n}" for n in range(4))
            )
            ones = _sum_bit("_new0", "_new1", "_count0")
            twos = _carry_bit("_new0", "_new1", "_count0")
            rows = rows.selectExpr(
                "*",
                f"{twos} AS _twos0",
                f"{_carry_bit('_new2', '_new3', ones)} AS _twos1",
            )
            rows = rows.selectExpr(
                "*", f"{_carry_bit('_twos0', '_twos1', '_count1')} AS _fours"
            )
            higher, carry = range(2, len(counts)), "_fours"
            counts = [
                _sum_bit("_new2", "_new3", ones),
                _sum_bit("_twos0", "_twos1", "_count1"),
            ]
            for plane in higher:
                counts.append(f"_count{plane} ^ ({carry})")
                carry += f" & _count{plane}"
            counts = [*counts, carry][: width.bit_length()]
        planes = [f"{count} AS _count{plane}" for plane, count in enumerate(counts)]
        rows = rows.selectExpr(*carried, *planes)
        if width in widths:
            done.append(f"_fingerprint{width}")
            rows = rows.selectExpr(
                "*", f"{_count_at_least(len(counts), width // 2 + 1)} AS {done[-1]}"
            )
        if step % _WIDTHS_PER_STEP == 0:
            # A generator over all columns starts a new generated method. The JVM would not compile a single long one.
            rows = rows.select(inline(array(struct("*"))))
    return rows.select(
        *kept, posexplode(array(*done)).alias("_place", "fingerprint")
    ).select(*kept, lit(sorted(widths))[col("_place")].alias("width"), "fingerprint")


@dataclass(frozen=True)
class MultiIndex:
    """Keys under which two fingerprints meet whenever they differ in at most ``radius`` bits.

    The bits are cut into ``blocks``, and two such fingerprints differ by at most ``radius // blocks`` in one of them.
    One side lists every value that near its own: the indexed side, or with ``probes_vary`` the probing side, which
    keeps the index small. Fewer blocks mean more keys and fewer chance meetings. Only the radius affects the result.
    """

    radius: int = 11
    blocks: int = 6
    probes_vary: bool = False
    is_broadcast: bool = True

    def __post_init__(self):
        if self.radius < 0 or not 2 <= self.blocks <= BITS:
            raise ValueError(f"Expected a radius of 0 or more and 2 to {BITS} blocks.")

    @staticmethod
    def cheapest(radius: int, n_entries: int, n_widths: int) -> "MultiIndex":
        """The layout that gives a window the least work. It is broadcast if any layout is small enough for that."""
        fewest_blocks = max(radius // (_MAX_FLIPS + 1) + 1, 2)
        layouts = [
            MultiIndex(radius, blocks)
            for blocks in range(fewest_blocks, min(radius + 2, BITS) + 1)
        ]
        layouts += [replace(layout, probes_vary=True) for layout in layouts]
        small = (
            layout
            for layout in layouts
            if layout.size_in_bytes(n_entries, n_widths) <= MAX_BROADCAST_BYTES
        )
        joined = MultiIndex(radius, fewest_blocks, is_broadcast=False)
        return min(
            small,
            key=lambda layout: layout.work_per_window(n_entries, n_widths),
            default=joined,
        )

    def _bounds(self) -> list[tuple[int, int]]:
        return list(
            pairwise(BITS * block // self.blocks for block in range(self.blocks + 1))
        )

    def _flips(self, bits: int) -> list[int]:
        choices = (
            chosen
            for n in range(self.radius // self.blocks + 1)
            for chosen in combinations(range(bits), n)
        )
        return [sum(1 << bit for bit in chosen) for chosen in choices]

    def _n_keys(self, varied: bool) -> int:
        return sum(
            len(self._flips(end - start)) if varied else 1
            for start, end in self._bounds()
        )

    def size_in_bytes(self, n_entries: int, n_widths: int) -> int:
        n_filed = n_entries * self._n_keys(not self.probes_vary)
        n_buckets = min(
            n_filed, n_widths * sum(2 ** (end - start) for start, end in self._bounds())
        )
        return 8 * n_filed + _ROW_BYTES * (n_buckets + n_entries)

    def work_per_window(self, n_entries: int, n_widths: int) -> float:
        """Its look-ups and its chance meetings with entries, counted in comparisons."""
        misses = sum(
            self.size_in_bytes(n_entries, n_widths) > cache for cache in _CACHE_BYTES
        )
        lookups = _COMPARISONS_PER_LOOKUP * 2**misses * self._n_keys(self.probes_vary)
        meeting_chance = sum(
            len(self._flips(end - start)) / 2 ** (end - start)
            for start, end in self._bounds()
        )
        return lookups + meeting_chance * n_entries / n_widths

    def _keyed(self, rows: DataFrame, fingerprint: str, varied: bool) -> DataFrame:
        """Repeat each row for every ``_key`` of its fingerprint. Only fingerprints of the same ``width`` meet."""
        key_bits = -(-BITS // self.blocks)
        width_number = shiftright("width", 2).cast("long")
        keys = (
            shiftleft(width_number * self.blocks + block, key_bits).bitwiseOR(
                shiftrightunsigned(fingerprint, start).bitwiseAND(
                    (1 << end - start) - 1
                )
            )
            for block, (start, end) in enumerate(self._bounds())
        )
        keyed = rows.select("*", posexplode(array(*keys)).alias("_block", "_key"))
        if varied:
            flips = complex_literal(
                [self._flips(end - start) for start, end in self._bounds()],
                "ARRAY<ARRAY<BIGINT>>",
            )
            keyed = keyed.withColumn("_flip", explode(flips[col("_block")]))
            keyed = keyed.withColumn("_key", expr("_key ^ _flip"))
        return keyed.select(*rows.columns, "_key")

    def search(self, windows: DataFrame, entries: DataFrame) -> DataFrame:
        """Join each ``fingerprint`` to every ``entry`` of its ``width`` within the radius, and add their ``distance``.

        A pair appears once for each block in which it meets. Unless the index is broadcast the windows are shuffled,
        so they should then be narrow.
        """

        def join(rows: DataFrame, index: DataFrame, keys: list[str]) -> DataFrame:
            return (
                rows.join(broadcast(index), keys)
                if self.is_broadcast
                else balanced_join(rows, index, keys)
            )

        # An array per key is far smaller, and faster to go through, than a row per key and entry.
        filed = self._keyed(entries, "entry", not self.probes_vary)
        return (
            self._keyed(windows, "fingerprint", self.probes_vary)
            .transform(
                join,
                filed.groupBy("_key").agg(collect_set("entry").alias("_bucket")),
                ["_key"],
            )
            .select(*windows.columns, explode("_bucket").alias("entry"))
            .withColumn(
                "distance", bit_count(col("fingerprint").bitwiseXOR(col("entry")))
            )
            .where(col("distance") <= self.radius)
            .transform(join, entries, ["width", "entry"])
        )
