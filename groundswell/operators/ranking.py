"""Scoring and top-N rankings. Ties are always broken by name in ascending code-point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    collect_list,
    desc,
    expr,
    inline,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from groundswell.functions.clock import hour_bucket_from_ms
from groundswell.functions.counts import (
    collect_counts,
    decay_coefficient,
    total_attendance,
    trend,
)
from groundswell.operators.ordering import with_row_number
from groundswell.operators.recent import is_within_retention
from groundswell.settings import Settings

# Up to this limit, Spark prunes each task's candidates before the shuffle.
_SMALL_TOP_N_THRESHOLD = 1000


def with_scores(
    state: DataFrame, current_bucket: Column | int, decay: Column | float
) -> DataFrame:
    """Add the total ``attendance`` and the decayed ``trend`` of each row's ``counts``."""
    return state.withColumns(
        {
            "attendance": total_attendance("counts"),
            "trend": trend("counts", current_bucket, decay),
        }
    )


def scores_by(
    mentions: DataFrame, keys: Sequence[str], current_bucket: int, settings: Settings
) -> DataFrame:
    """Score mentions grouped by ``keys`` over the retention window, without an idle timeout."""
    counts = (
        mentions.where(is_within_retention(current_bucket, settings))
        .groupBy(*keys, "bucket")
        .agg(F.sum("weight").alias("attendance"))
        .groupBy(*keys)
        .agg(collect_counts().alias("counts"))
    )
    return with_scores(counts, current_bucket, settings.decay).drop("counts")


def top_n_rows(
    df: DataFrame, n: int, score: str = "trend", name: str = "topic"
) -> DataFrame:
    """Return the ``n`` highest-scoring rows, with a 1-based ``rank`` as the first column.

    Only each task's local top ``n`` rows are merged, which avoids a global sort. If ``n`` is too large
    for one task to merge, the rows are ranked across range partitions instead.
    """
    if n > _SMALL_TOP_N_THRESHOLD:
        return (
            top_per_group(df, [], n, score, name)
            .select("rank", *df.columns)
            .orderBy("rank")
        )
    sortable_row = struct(bitwise_not(score), name, struct(*df.columns).alias("row"))
    top_rows = df.orderBy(desc(score), name).limit(n)
    ranked = top_rows.agg(posexplode(sort_array(collect_list(sortable_row))))
    return ranked.selectExpr("pos + 1 AS rank", "col.row.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    score: str = "trend",
    name: str = "topic",
) -> DataFrame:
    """Return the ``n`` highest-scoring rows for each key, with a 1-based ``rank``."""
    order_by = [desc(score), asc(name)]
    if n <= _SMALL_TOP_N_THRESHOLD:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, keys, order_by, "rank")
    return ranked.where(col("rank") <= n).withColumn("rank", col("rank").cast("int"))


def top_n_cutoff(df: DataFrame, keys: Sequence[str], n: int, score: str) -> DataFrame:
    """Return the ``n``-th highest score as ``bar`` for each key with at least ``n`` topics."""
    return (
        top_per_group(df, keys, n, score)
        .where(col("rank") == n)
        .select(*keys, col(score).alias("bar"))
    )


def rank_state(state: DataFrame, as_of: int, settings: Settings) -> DataFrame:
    """Return the published ranking for a live state: ``rank``, ``topic`` and ``trend``."""
    score = trend("counts", hour_bucket_from_ms(as_of), settings.decay)
    return top_n_rows(state.select("topic", score.alias("trend")), settings.top_n)


def explain_ranking(state: DataFrame, as_of: int, settings: Settings) -> DataFrame:
    """Expand the published ranking to one row per topic and retained hour, with its score contribution."""
    current_bucket = hour_bucket_from_ms(as_of)
    scored = state.select(
        "topic",
        trend("counts", current_bucket, settings.decay).alias("trend"),
        "counts",
    )
    return (
        top_n_rows(scored, settings.top_n)
        .select("rank", "topic", "trend", inline("counts"))
        .withColumn(
            "coefficient", decay_coefficient("bucket", current_bucket, settings.decay)
        )
        .withColumn("contribution", expr("attendance * coefficient"))
    )
