"""Frequent itemset mining over topic baskets.

Spark's FP-growth has no maximum itemset size, so two baskets that share sixty topics would make it
enumerate 2**60 itemsets. Instead, this module extends only frequent itemsets, one topic at a time. An itemset is
represented as a prefix (``stem``) and a suffix (``ending``), its last item in lexicographic order.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
)

from groundswell.graph.baskets import WIDE_BASKET_THRESHOLD, split_wide_baskets
from groundswell.operators.partitioning import repartition_by_keys
from groundswell.storage.workspace import materialize

_SUFFIX_BATCH_SIZE = 16


def find_frequent_itemsets(
    members: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 2,
    max_size: int = 4,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the frequent itemsets (``topics``) of size 2 to ``max_size`` with their support counts (``baskets``)."""
    min_count = max(
        min_baskets,
        math.ceil(min_support * members.select("basket").distinct().count()),
    )
    # A frequent itemset occurs in at least min_count baskets, so it is still found if min_count - 1 are split off.
    remaining_members, topics = split_wide_baskets(members, wide, min_count - 1)
    items = materialize(
        topics.where(col("size") >= min_count).selectExpr("topic AS ending", "wide")
    )
    candidates = remaining_members.selectExpr(
        "basket", "1L AS baskets", "array_repeat(topic, 0) AS stem", "topic AS ending"
    )
    candidates = candidates.join(items, "ending", "semi")
    results = []
    prefixes = items.selectExpr("array(ending) AS stem", "wide AS stem_wide")
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        frequent = _counted(candidates, prefixes, items).where(
            col("baskets") >= min_count
        )
        if size < max_size:
            frequent = materialize(frequent)
            candidates = candidates.join(frequent, ["stem", "ending"], "semi")
            prefixes = frequent.selectExpr(
                "array_append(stem, ending) AS stem", "wide AS stem_wide"
            )
        results.append(
            frequent.selectExpr("array_append(stem, ending) AS topics", "baskets")
        )
    return reduce(DataFrame.union, results)


def _counted(candidates: DataFrame, prefixes: DataFrame, items: DataFrame) -> DataFrame:
    """Count itemset support: baskets in ``candidates`` plus the ``wide`` baskets containing both prefix and suffix."""
    itemsets = (
        candidates.groupBy("stem", "ending")
        .agg(F.sum("baskets").alias("baskets"))
        .join(prefixes, "stem")
    )
    with_wide_baskets = itemsets.join(items, "ending").withColumn(
        "wide", array_intersect("wide", "stem_wide")
    )
    return with_wide_baskets.selectExpr(
        "stem", "ending", "wide", "baskets + size(wide) AS baskets"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates one item larger by combining the itemsets in a basket that share a prefix.

    Baskets with the same suffixes for a prefix yield the same extensions, so they are deduplicated. Suffixes are
    frequent topics, whose number does not grow with the data, and each task pairs only a small batch with the rest.
    """
    prefix_groups = materialize(
        itemsets.groupBy("basket", "baskets", "stem")
        .agg(sort_array(collect_list("ending")).alias("endings"))
        .where("size(endings) > 1")
        .groupBy("stem", "endings")
        .agg(F.min("basket").alias("basket"), F.sum("baskets").alias("baskets"))
    )
    offsets = explode(expr(f"sequence(1, size(endings) - 1, {_SUFFIX_BATCH_SIZE})"))
    batches = prefix_groups.withColumn("start", offsets).withColumn(
        "endings", expr("slice(endings, start, size(endings))")
    )
    exploded = repartition_by_keys(batches, "basket", "stem", "start").selectExpr(
        "*", f"posexplode(slice(endings, 1, {_SUFFIX_BATCH_SIZE}))"
    )
    suffix_expr = "explode(slice(endings, pos + 2, size(endings))) AS ending"
    return exploded.selectExpr(
        "basket", "baskets", "array_append(stem, col) AS stem", suffix_expr
    )
