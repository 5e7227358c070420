"""Operators on date ranges (spans) from ``first_day`` to ``last_day``, inclusive.

Each operator first reduces one side to one row per key and day. That side's row count per key is
then bounded by the number of days, regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    sequence,
    unix_date,
    when,
)

from cratehouse.session import materialize


def explode_date_range(first_day: Column, last_day: Column) -> Column:
    """Generate one row per day in the range, or none if it is inverted or has a null bound."""
    return explode(when(first_day <= last_day, sequence(first_day, last_day)))


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return every date from the minimum to the maximum of ``date_col``, without gaps."""
    bounds = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return bounds.select(
        explode_date_range(col("first_day"), col("last_day")).alias(date_col)
    )


def _week(date_col: str) -> Column:
    return floor(unix_date(date_col) / 7)


def join_days(spans: DataFrame, daily: DataFrame, key: str, date_col: str) -> DataFrame:
    """Range-join spans to ``daily``, which must have one row per ``key`` and ``date_col``.

    Spans are exploded into weekly bins, so each bin matches at most seven rows and a key with many
    spans is distributed across weeks. Weeks with no rows in ``daily`` are skipped.
    """
    daily = materialize(daily.withColumn("_week", _week(date_col)))
    (weeks,) = daily.agg(collect_set("_week")).first()
    overlapping_weeks = F.filter(
        expr(f"CAST(array({', '.join(map(str, weeks))}) AS array<bigint>)"),
        lambda week: week.between(_week("first_day"), _week("last_day")),
    )
    binned_spans = spans.withColumn("_week", explode(overlapping_weeks))
    in_range = col(date_col).between(col("first_day"), col("last_day"))
    return binned_spans.join(daily, [key, "_week"]).filter(in_range).drop("_week")


def merge_overlapping_spans(spans: DataFrame, key: str) -> DataFrame:
    """Group each key's overlapping spans into continuous intervals (gaps and islands).

    Returns one row per key and ``first_day``, with the maximum ``last_day`` of the spans starting
    that day and the start date of their island as ``stretch_start``.
    """
    starts = spans.groupBy(key, "first_day").agg(F.max("last_day").alias("last_day"))
    window = Window.partitionBy(key).orderBy("first_day")
    prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        prior_end.isNull() | (prior_end < col("first_day")), col("first_day")
    )
    with_island_starts = starts.withColumn("stretch_start", island_start)
    return with_island_starts.withColumn(
        "stretch_start", F.max("stretch_start").over(window)
    )
