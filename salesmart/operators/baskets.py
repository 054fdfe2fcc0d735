"""Exact item co-occurrence counts for baskets of any size."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.lookup import KeyFrequencies, lookup_join
from salesmart.operators.records import drop_incomplete
from salesmart.session import get_shuffle_partitions
from salesmart.storage.scratch import materialize, materialize_with_metrics

# Each oversized basket uses one bit of a bitmask, which must fit in a long.
_MAX_OVERSIZED_BASKETS = 62


class Baskets:
    """Input rows grouped into baskets of distinct items.

    ``tiles`` has one row per ``basket`` ID and ``tile``, with the tile's ``items`` and the basket's ``n_tiles``.
    A typical basket fits in a single tile. Larger baskets are hash-partitioned by item into tiles of up to roughly
    ``tile_size`` items, so no task has to hold one in full. Pairs are generated from one or two tiles at a time, and
    only for single-tile baskets or when the pairs themselves are requested.
    """

    def __init__(
        self, rows: DataFrame, basket_col: str, item_col: str, tile_size: int = 512
    ):
        entries = drop_incomplete(
            rows.select(basket_col, item_col).toDF("id", "item"), ["id", "item"]
        )
        tile_counts = entries.groupBy("id").agg(
            ceil(F.count("*") / tile_size).alias("n_tiles")
        )
        # IDs are generated by the same tasks that materialize them, so task retries are safe.
        generated_id = monotonically_increasing_id()
        multi_tile = tile_counts.filter(col("n_tiles") > 1).withColumn(
            "basket", -1 - generated_id
        )
        multi_tile, metrics = materialize_with_metrics(multi_tile, n=F.count("*"))
        self.tiles = materialize(
            lookup_join(entries, multi_tile, "id")
            .fillna({"n_tiles": 1})
            .groupBy(
                "id",
                "basket",
                "n_tiles",
                pmod(xxhash64("item"), "n_tiles").alias("tile"),
            )
            .agg(collect_set("item").alias("items"))
            .select(
                coalesce("basket", generated_id).alias("basket"),
                "n_tiles",
                "tile",
                "items",
            )
        )
        self.tile_size = tile_size
        self._n_bulky = metrics["n"]
        self._ordinary = self.tiles.filter(col("n_tiles") == 1)
        self._bulky = self.tiles.filter(col("n_tiles") > 1)

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self._ordinary.count() + self._n_bulky

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of baskets ``n`` that contain each ``item``."""
        return materialize(
            _entries(self.tiles).groupBy("item").agg(F.count("*").alias("n"))
        )

    def split(self, max_paired_size: int) -> tuple[DataFrame, DataFrame]:
        """Return pairs ``a`` < ``b`` for baskets up to the size limit, and ``basket``/``item`` rows for the rest."""
        is_small = (col("n_tiles") == 1) & (size("items") <= max_paired_size)
        large_entries = _entries(self.tiles.filter(~is_small)).select("basket", "item")
        return _pairs_within_tiles(self.tiles.filter(is_small)), large_entries

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the item pairs ``a`` < ``b`` that co-occur in ``n`` >= ``min_count`` baskets.

        A frequent pair must also occur outside the ``min_count - 1`` largest baskets, so these *oversized* baskets
        are only checked for candidate pairs found elsewhere. Infrequent items are pruned from the remaining
        multi-tile baskets before pairing.
        """
        oversized_ids = self._largest(min_count - 1)
        pairs = (
            self._pairs_outside(oversized_ids, min_count)
            .groupBy("a", "b")
            .agg(F.count("*").alias("n"))
        )
        if oversized_ids:
            candidates = pairs.filter(col("n") + len(oversized_ids) >= min_count)
            pairs = _with_shared_oversized_baskets(
                candidates, self._members(oversized_ids)
            )
            pairs = pairs.withColumn("n", col("n") + col("shared_giants"))
        return pairs.filter(col("n") >= min_count).select("a", "b", "n")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items, ``n_neighbours``, for each ``item`` that has any.

        Pairs are generated only for single-tile baskets. :class:`ItemClasses` counts neighbours in multi-tile ones.
        """
        pairs = _pairs_within_tiles(self._ordinary).distinct()
        if not self._n_bulky:
            return (
                _explode_pair_items(pairs)
                .groupBy("item")
                .agg(F.count("*").alias("n_neighbours"))
            )
        classes = self.item_classes()
        counts = (
            _explode_pair_items(classes.not_counted(pairs))
            .withColumn("n", lit(1))
            .unionByName(classes.neighbour_counts())
        )
        return (
            counts.filter(col("n") > 0)
            .groupBy("item")
            .agg(F.sum("n").alias("n_neighbours"))
        )

    def item_classes(self) -> "ItemClasses":
        """Group the items of multi-tile baskets by which of those baskets contain them."""
        return ItemClasses(_entries(self._bulky), self.tile_size)

    def _largest(self, limit: int) -> list[int]:
        """Return the IDs of the largest multi-tile baskets."""
        if not self._n_bulky:
            return []
        sizes = self._bulky.groupBy("basket").agg(F.sum(size("items")).alias("size"))
        return [
            row.basket
            for row in sizes.orderBy(desc("size"), "basket").take(
                min(limit, _MAX_OVERSIZED_BASKETS)
            )
        ]

    def _members(self, basket_ids: list[int]) -> DataFrame:
        """Return each ``item`` in the given baskets with ``giants``, a bitmask of the ones that contain it."""
        bits = [
            when(col("basket") == basket_id, 2**index)
            for index, basket_id in enumerate(basket_ids)
        ]
        entries = _entries(self._bulky.filter(col("basket").isin(basket_ids)))
        return materialize(
            entries.groupBy("item").agg(bit_or(coalesce(*bits)).alias("giants"))
        )

    def _pairs_outside(self, excluded_ids: list[int], min_count: int = 1) -> DataFrame:
        """Return one row per pair and basket, skipping the excluded baskets."""
        pairs = _pairs_within_tiles(self._ordinary)
        if self._n_bulky == len(excluded_ids):
            return pairs
        multi_tile = self._bulky.filter(~col("basket").isin(excluded_ids))
        if min_count > 1:
            frequent = lookup_join(
                _entries(multi_tile), self.item_counts, "item"
            ).filter(col("n") >= min_count)
            multi_tile = frequent.groupBy("basket", "n_tiles", "tile").agg(
                collect_set("item").alias("items")
            )
        return pairs.unionByName(_pairs_within_tiles(multi_tile)).unionByName(
            _pairs_across_tiles(multi_tile)
        )


class ItemClasses:
    """Equivalence classes of items that appear in exactly the same baskets and so have the same neighbours.

    A class co-occurs with every item in its largest basket, whose size is known. ``beyond`` lists only the
    co-occurring classes outside that basket, so identical baskets add no rows regardless of their number or size.
    """

    def __init__(self, entries: DataFrame, tile_size: int):
        sizes = materialize(entries.groupBy("basket").agg(F.count("*").alias("size")))
        # Summing the hashes fingerprints a set of baskets without collecting it.
        class_id = F.sum(xxhash64("basket").cast("decimal(28)")).alias("class")
        largest = F.max(struct("size", "basket")).alias("largest")
        self._items = materialize(
            lookup_join(entries, sizes, "basket").groupBy("item").agg(class_id, largest)
        )
        self._held = materialize(
            lookup_join(entries, self._items, "item")
            .groupBy("basket", "class", "largest")
            .count()
        )

        tile_counts = self._held.groupBy("basket").agg(
            ceil(F.count("*") / tile_size).alias("n_tiles")
        )
        memberships = lookup_join(self._held, tile_counts, "basket")
        other_classes = memberships.select(
            "basket", pmod(xxhash64("class"), "n_tiles"), "class", "count"
        )
        class_pairs = (
            memberships.filter(col("basket") != col("largest.basket"))
            .select(
                "basket",
                "class",
                "largest",
                explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile"),
            )
            .join(
                other_classes.toDF("basket", "tile", "other", "n"), ["basket", "tile"]
            )
            .select("class", "largest", "other", "n")
        )
        self.beyond = materialize(
            self._outside_largest(materialize(class_pairs.distinct())).drop("largest")
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each ``item`` with ``n``, the number of other items in its baskets."""
        extra_counts = self.beyond.groupBy("class").agg(F.sum("n").alias("further"))
        counts = lookup_join(self._items, extra_counts, "class").fillna({"further": 0})
        return counts.select(
            "item", (col("largest.size") - 1 + col("further")).alias("n")
        )

    def not_counted(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose items ``a`` and ``b`` do not co-occur in any of these baskets."""
        pairs = materialize(pairs)
        frequencies = KeyFrequencies(pairs, "a", "b")
        classified = lookup_join(
            pairs, self._items.withColumnRenamed("item", "a"), "a", frequencies
        )
        classified = materialize(
            lookup_join(
                classified,
                self._items.select("item", "class").toDF("b", "other"),
                "b",
                frequencies,
            )
        )
        joined = lookup_join(
            self._outside_largest(classified),
            self.beyond,
            ["class", "other"],
            classified,
        )
        return joined.filter(col("n").isNull()).select("a", "b")

    def _outside_largest(self, class_pairs: DataFrame) -> DataFrame:
        """Keep the rows whose ``other`` class is not in their ``largest`` basket."""
        memberships = self._held.select(
            "basket", col("class").alias("other"), lit(True).alias("is_inside")
        )
        flagged = lookup_join(
            class_pairs.withColumn("basket", col("largest.basket")),
            memberships,
            ["basket", "other"],
        )
        return flagged.filter(col("is_inside").isNull()).select(class_pairs.columns)


def _entries(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("item", explode("items")).drop("items")


def _explode_pair_items(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("item"))


def _with_shared_oversized_baskets(pairs: DataFrame, bitmasks: DataFrame) -> DataFrame:
    materialized = materialize(pairs)
    pairs = lookup_join(
        lookup_join(materialized, bitmasks.toDF("a", "of_a"), "a"),
        bitmasks.toDF("b", "of_b"),
        "b",
        materialized,
    )
    shared_count = bit_count(col("of_a").bitwiseAND(col("of_b")))
    return pairs.withColumn("shared_giants", coalesce(shared_count, lit(0)))


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("items", posexplode("items").alias("position", "item"))
    return _explode_pairs(
        exploded.select("item", F.slice("items", 1, "position").alias("others"))
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Pair items across a basket's tiles. Each tile pair has its own join key, spreading the basket over all tasks."""
    tile_ids = explode(sequence(lit(0), col("n_tiles") - 1))
    replicated = tiles.select("basket", "items", "tile", tile_ids.alias("partner"))
    join_keys = ["basket", "tile", "partner"]
    lower_tiles = replicated.filter(col("tile") < col("partner")).repartition(
        get_shuffle_partitions(tiles.sparkSession), *join_keys
    )
    return _explode_pairs(
        _entries(
            lower_tiles.join(
                replicated.toDF("basket", "others", "partner", "tile"), join_keys
            )
        )
    )


def _explode_pairs(rows: DataFrame) -> DataFrame:
    """Pair each ``item`` with every element of ``others``, putting the smaller value first."""
    pairs = rows.select("item", explode("others").alias("other"))
    return pairs.select(
        least("item", "other").alias("a"), greatest("item", "other").alias("b")
    )
