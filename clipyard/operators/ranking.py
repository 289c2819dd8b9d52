"""Exact percent ranks and medians within groups without putting a whole group in one task.

``percent_rank() OVER (PARTITION BY g ORDER BY v)`` sorts each group inside a single task, so one
large group (a busy month, a hot channel) becomes one straggler. Here the rows are first reduced
to one count per distinct value of a group, combined map-side, so a value shared by most of a
group costs one row. The counts are spread over tasks by value range; a small table of the counts
per task then gives every task what lies below its range. The ranges only decide how the work is
split, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.session import checkpoint_dir

SALT = 64


def value_positions(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: its ``rows``, the rows with a smaller value (``before``) and the group's ``total``.

    Null values are left out.
    """
    groups = list(groups)
    checkpoint_dir(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("rows"))
              .repartitionByRange(*groups, value).withColumn("range", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*groups, "range").agg(F.sum("rows").alias("n")).select(
        *groups, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy(*groups)).alias("total"))
    smaller = Window.partitionBy(*groups, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("within", F.coalesce(F.sum("rows").over(smaller), F.lit(0)))
            .join(ranges, [*groups, "range"])
            .select(*groups, value, "rows", (F.col("offset") + F.col("within")).alias("before"), "total"))


def percent_ranks_within(df: DataFrame, groups: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``value -> out`` pair, the percent rank of ``value`` within ``groups``.

    It is the share of the group's other rows that have a smaller value, and 0 in a group of one.
    Rows whose value or group is null get a null rank.
    """
    groups = list(groups)
    for value, out in values.items():
        ranks = value_positions(df, groups, value).select(
            *groups, value, F.lit(0).cast("bigint").alias("__salt"),
            F.when(F.col("total") > 1, F.col("before") / (F.col("total") - 1)).otherwise(0.0).alias(out))
        # rows without a value match nothing; the salt keeps them from meeting in one task
        salt = F.when(F.col(value).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(SALT)) + 1).otherwise(0)
        df = df.withColumn("__salt", salt.cast("bigint")).join(ranks, [*groups, value, "__salt"], "left").drop("__salt")
    return df


def exact_medians_within(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Groups with no non-null value are absent.
    """
    low, high = F.floor((F.col("total") - 1) / 2), F.ceil((F.col("total") - 1) / 2)

    def at(position):
        holds = (F.col("before") <= position) & (position < F.col("before") + F.col("rows"))
        return F.max(F.when(holds, F.col(value).cast("double")))

    return value_positions(df, groups, value).groupBy(*groups).agg(((at(low) + at(high)) / 2).alias(out))
