"""Exact frequent itemset mining.

Itemsets are extended one item at a time, and only from frequent itemsets, as in Apriori (Agrawal
and Srikant, "Fast Algorithms for Mining Association Rules", 1994). Skewed basket sizes are handled
without truncating baskets or creating straggler tasks:

* Up to 63 of the largest baskets are encoded as bitmasks instead of being expanded into item
  combinations. Each item has one bit per large basket that contains it, so an itemset's support in
  those baskets is the bit count of the AND of its masks. Itemsets that occur only in large baskets
  are found by joining the distinct masks, then joining back to their items.
* All other baskets are hashed into blocks of about ``BLOCK_SIZE`` items, and each pair of blocks is
  processed as a separate group.
* Identical single-block baskets, such as standing orders, are deduplicated and weighted by count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.ranking import top_per_group
from cratehouse.operators.sets import union_all
from cratehouse.session import materialize, materialize_all

BLOCK_SIZE = 128
# Below this many blocks, enumerating combinations is cheaper than bitmask encoding.
LARGE_BASKET_BLOCKS = 5
_BITS_PER_MASK = 63
_TASKS_PER_LARGE_BASKET = 16


@dataclass(frozen=True)
class Baskets:
    """Baskets preprocessed for itemset support counting."""

    _meetings: DataFrame
    _giants: int
    _masks: DataFrame
    _min_baskets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        min_baskets: int,
        block_size: int = BLOCK_SIZE,
    ) -> "Baskets":
        """Build baskets from two bigint columns. Duplicate items in a basket count once."""
        df = df.select(basket_col, item_col).toDF("basket", "item")
        sizes = df.groupBy("basket").agg(ceil(count("*") / block_size).alias("blocks"))
        candidates = df.groupBy("item").count().filter(col("count") >= min_baskets)
        multi_block, candidates = materialize_all(
            sizes.filter("blocks > 1"), candidates.select("item")
        )
        largest = multi_block.filter(col("blocks") >= LARGE_BASKET_BLOCKS).orderBy(
            desc("blocks"), "basket"
        )
        large_ids = [row.basket for row in largest.take(_BITS_PER_MASK)]

        is_large = col("basket").isin(large_ids)
        position = array_position(lit(large_ids).cast("array<bigint>"), col("basket"))
        masks = (
            df.filter(is_large)
            .withColumn("position", position)
            .groupBy("item")
            .agg(expr("bit_or(shiftleft(1L, int(position) - 1)) AS mask"))
        )
        regular_items = df.filter(~is_large).join(candidates, "item", "left_semi")
        occurrences = regular_items.join(multi_block, "basket", "left").fillna(
            1, "blocks"
        )
        block_pairs = materialize(
            _merge_duplicate_baskets(_group_block_pairs(occurrences, []))
        )
        return cls(
            block_pairs,
            len(large_ids),
            materialize(masks) if large_ids else masks,
            min_baskets,
        )

    def frequent_items(self) -> DataFrame:
        """Return each frequent ``item`` with its support count in ``baskets``."""
        single_blocks = self._meetings.filter("low = high")
        occurrences = single_blocks.withColumn("item", explode("items"))
        return self._frequent(occurrences, self._items_of_enough_giants(), ["item"])

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return frequent itemsets of size 2 to ``max_size`` as sorted ``items`` and ``baskets``."""
        block_pairs = self._meetings
        large_basket_sets = self._items_of_enough_giants()
        prefix = []
        results = []
        for size in range(2, max_size + 1):
            prefix = [*prefix, f"item_{size - 1}"]
            candidates = _generate_item_pairs(block_pairs, lower=prefix[-1])
            item_cols = [*prefix, "item"]
            large_basket_sets = self._grow_in_giants(
                large_basket_sets, prefix[-1], self._items_of_enough_giants()
            )
            large_basket_sets = large_basket_sets.filter(col(prefix[-1]) < col("item"))
            frequent = self._frequent(candidates, large_basket_sets, item_cols)
            results.append(frequent.select(array(item_cols).alias("items"), "baskets"))
            if size < max_size:
                frequent_occurrences = candidates.join(frequent, item_cols, "left_semi")
                block_pairs = materialize(
                    _group_block_pairs(frequent_occurrences, ["copies", *prefix])
                )
        return union_all(results)

    def top_partners(self, n: int) -> DataFrame:
        """Return each ``item``'s top ``n`` frequent ``partner`` items by shared ``baskets``.

        ``rank`` starts at 1, with ties broken by the lower id. Among items with the same
        large-basket mask, only the lowest few ids can therefore rank without also co-occurring in
        a regular basket.
        """
        item_masks = self._items_of_enough_giants()
        lowest_ids = top_per_group(item_masks, "rank", ["mask"], ["item"], n + 1).drop(
            "rank"
        )
        large_basket_pairs = self._grow_in_giants(
            item_masks, "other", lowest_ids
        ).select(
            least("other", "item").alias("other"),
            greatest("other", "item").alias("item"),
        )
        pairs = self._frequent(
            _generate_item_pairs(self._meetings, "other"),
            large_basket_pairs.filter("other < item"),
            ["other", "item"],
        )
        directed_pairs = pairs.selectExpr(
            "stack(2, other, item, item, other) AS (item, partner)", "baskets"
        )
        return top_per_group(
            directed_pairs, "rank", ["item"], [desc("baskets"), "partner"], n
        )

    def _items_of_enough_giants(self) -> DataFrame:
        item_masks = self._masks.filter(bit_count("mask") >= self._min_baskets)
        return item_masks if self._giants >= self._min_baskets else item_masks.limit(0)

    def _grow_in_giants(
        self, itemsets: DataFrame, last_col: str, items: DataFrame
    ) -> DataFrame:
        """Extend itemsets with each item that co-occurs in enough large baskets.

        The existing ``item`` column is renamed to ``last_col``.
        """
        if self._giants < self._min_baskets:
            return itemsets.withColumn(last_col, col("item"))

        def explode_mask_bits(df: DataFrame, mask_col: str) -> DataFrame:
            bit = explode(lit([1 << index for index in range(self._giants)])).alias(
                "bit"
            )
            masks = df.select(col("mask").alias(mask_col)).distinct()
            return masks.select(mask_col, bit).filter(f"{mask_col} & bit != 0")

        salt = pmod(F.hash("set_mask"), lit(_TASKS_PER_LARGE_BASKET))
        all_salts = explode(lit(list(range(_TASKS_PER_LARGE_BASKET))))
        itemset_bits = explode_mask_bits(itemsets, "set_mask").withColumn("share", salt)
        item_bits = explode_mask_bits(items, "item_mask").withColumn("share", all_salts)
        joined = itemset_bits.repartition(
            self._giants * _TASKS_PER_LARGE_BASKET, "bit", "share"
        )
        joined = joined.join(item_bits, ["bit", "share"]).selectExpr(
            "*", "set_mask & item_mask AS mask"
        )
        # The join emits a mask pair once per shared bit; deduplicate by keeping the lowest bit.
        mask_pairs = joined.filter(
            f"bit = mask & -mask AND bit_count(mask) >= {self._min_baskets}"
        )
        mask_pairs = materialize(mask_pairs.select("set_mask", "item_mask", "mask"))
        prefixes = itemsets.withColumnsRenamed({"item": last_col, "mask": "set_mask"})
        extensions = items.withColumnRenamed("mask", "item_mask")
        extended_sets = prefixes.join(mask_pairs, "set_mask").join(
            extensions, "item_mask"
        )
        return extended_sets.drop("set_mask", "item_mask")

    def _frequent(
        self, occurrences: DataFrame, large_basket_sets: DataFrame, item_cols: list[str]
    ) -> DataFrame:
        """Count support per itemset, including large baskets, and keep the frequent itemsets."""
        candidates = union_all(
            [occurrences, large_basket_sets.select(*item_cols, lit(0).alias("copies"))]
        )
        support = candidates.groupBy(item_cols).agg(F.sum("copies").alias("baskets"))
        if self._giants:
            support = support.filter(col("baskets") >= self._min_baskets - self._giants)
            for item_col in item_cols:
                masks = prepare_skew_join(
                    self._masks.toDF(item_col, f"{item_col}_mask")
                )
                support = support.join(masks, item_col, "left")
            mask_expr = " & ".join(
                f"coalesce({item_col}_mask, 0)" for item_col in item_cols
            )
            support = support.selectExpr(
                *item_cols, f"baskets + bit_count({mask_expr}) AS baskets"
            )
        return materialize(support.filter(col("baskets") >= self._min_baskets))


def _block(item_col: str) -> Column:
    return pmod(xxhash64(item_col), "blocks")


def _group_block_pairs(occurrences: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect the distinct ``items`` per basket, ``group_cols`` and block pair."""
    replicated = occurrences.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    return replicated.groupBy(
        "basket",
        "blocks",
        *group_cols,
        least(_block("item"), "partner").alias("low"),
        greatest(_block("item"), "partner").alias("high"),
    ).agg(collect_set("item").alias("items"))


def _merge_duplicate_baskets(block_pairs: DataFrame) -> DataFrame:
    """Deduplicate identical single-block baskets, recording their count in ``copies``."""
    multi_block_id = when(col("blocks") > 1, col("basket")).alias("wide_basket")
    items = sort_array("items").alias("items")
    grouped = block_pairs.groupBy(multi_block_id, "blocks", "low", "high", items)
    return grouped.agg(F.min("basket").alias("basket"), count("*").alias("copies"))


def _generate_item_pairs(block_pairs: DataFrame, lower: str) -> DataFrame:
    """Generate each item pair once per basket, with column ``lower`` less than ``item``."""
    belongs_to_block_pair = (col("low") == col("high")) | (
        _block(lower) != _block("item")
    )
    pairs = block_pairs.withColumn(lower, explode("items")).withColumn(
        "item", explode("items")
    )
    return pairs.filter((col(lower) < col("item")) & belongs_to_block_pair)
