"""Find item pairs that co-occur in at least two baskets, without a full self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.operators.lookups import join_lookup
from newsweir.storage import materialize

# Baskets are self-joined in blocks of about this many items to spread large ones across tasks.
BLOCK_ITEMS = 512


def find_frequent_pairs(
    basket_items: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Find all pairs of items that share two or more baskets.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With baskets ordered by size, every
    such pair shares a basket that is not the last for either item. Candidate generation therefore
    skips each item's largest basket, so a single oversized basket yields no candidates. A lookup
    then checks whether each candidate pair also shares the skipped basket.

    Args:
        basket_items: Rows with non-null ``basket`` and ``item``. Duplicates are ignored.
        block_items: See ``BLOCK_ITEMS``.

    Returns:
        One row per pair with ``item_a < item_b``, the co-occurrence count in ``shared``, and each
        item's basket count in ``baskets_a`` and ``baskets_b``.
    """
    distinct = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = distinct.groupBy("basket").agg(F.count("*").alias("size"))
    # Only baskets larger than one block need an exact size; the rest default to 1.
    large = materialize(basket_sizes.filter(F.col("size") > block_items))
    sized = join_lookup(distinct, large, ["basket"], "left", frequency="size").fillna(
        {"size": 1}
    )

    last_basket = F.max(F.struct("size", "basket"))
    item_stats = sized.groupBy("item").agg(
        F.count("*").alias("baskets"), last_basket.alias("last")
    )
    frequent_items = materialize(item_stats.filter(F.col("baskets") > 1))
    prefixes = join_lookup(sized, frequent_items, ["item"], frequency="baskets").filter(
        F.col("basket") != F.col("last.basket")
    )
    candidates = _pair_in_blocks(prefixes, block_items).groupBy("a", "b").count()

    # The only shared basket the count can miss is the earlier of the two items' last baskets.
    a_ends_first = F.col("a.last") < F.col("b.last")
    probes = candidates.withColumns(
        {
            "basket": F.least("a.last", "b.last")["basket"],
            "item": F.when(a_ends_first, F.col("b.item")).otherwise(F.col("a.item")),
        }
    )
    memberships = distinct.withColumn("held", F.lit(1))
    joined = join_lookup(materialize(probes), memberships, ["basket", "item"], "left")
    return joined.select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        (F.col("count") + F.coalesce("held", F.lit(0))).alias("shared"),
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
    ).filter(F.col("shared") > 1)


def _pair_in_blocks(prefixes: DataFrame, block_items: int) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / block_items)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    item = F.struct("item", "baskets", "last")
    left = prefixes.select(
        "basket", item_block.alias("x"), all_blocks.alias("y"), item.alias("a")
    )
    right = prefixes.select(
        "basket", all_blocks.alias("x"), item_block.alias("y"), item.alias("b")
    )
    return left.join(right.hint("merge"), ["basket", "x", "y"]).filter(
        F.col("a.item") < F.col("b.item")
    )
