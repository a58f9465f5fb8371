"""Dense 1..n ranks within groups that stay balanced when one group holds most rows.

`Window.partitionBy(group)` sends a whole group to one task. Here rows are
range-partitioned on (group, order), so a hot group is cut into several
partitions; each row's rank is its position inside its partition plus the
number of rows of its group in earlier partitions. The per-partition counts
are one row per (partition, group), far smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.sources.shared import materialize


def numbered(df: DataFrame, out_col: str, above: int = 0) -> DataFrame:
    """Adds out_col = above + 1, above + 2 and so on without moving any row; which row gets which number is left open.

    The rows are written once where they are. Only the row count of each partition is shared.
    """
    rows = materialize(_positioned(df), "numbered-rows")
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(F.broadcast(sizes.select("_pid", F.coalesce(earlier, F.lit(0)).alias("_before"))), "_pid")
            .withColumn(out_col, F.col("_before") + F.col("_pos") + F.lit(above + 1)).drop("_pid", "_pos", "_before"))


def _positioned(df: DataFrame) -> DataFrame:
    """Rows with their partition and their position in it, from 0."""
    return (df.withColumn("_pid", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))


def grouped_rank(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """Adds out_col = 1..n within each group, in order_cols order (which must be a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols) + list(order_cols)
    # Both uses below must see the same range boundaries and row positions, so the
    # positioned rows are written once.
    ranged = materialize(_positioned(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)), "ranked-rows")
    stats = ranged.groupBy("_pid", *group_cols).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (ranged.join(stats, ["_pid", *group_cols])
            .withColumn(out_col, F.col("_pos") - F.col("_first") + F.col("_before") + 1)
            .drop("_pid", "_pos", "_first", "_before"))
