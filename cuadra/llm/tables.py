"""Small helpers shared by the corpus operators: reading, keeping and linking tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.session import new_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the shared folder and read back, so that later steps don't recompute it."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column, with a missing text as an empty one."""
    return F.coalesce(F.col(name), F.lit(""))


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of undirected links (a, b): one row (node, component) per linked node.

    `component` is the smallest node reachable. Every step hangs each node's
    larger neighbours, then its smaller ones, on the smallest node it knows;
    long chains shrink to stars within a few steps. Only counts reach the driver.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .filter("u <> v").distinct(), label)
    mark = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = kept(hung.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").filter("u <> v").distinct(), label)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == mark:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v")).distinct())
        mark = state
