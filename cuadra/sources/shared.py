"""Intermediate results kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadra.session import new_work_path

# Document keys, fiscal UUIDs and file contents take up most of what is written; zstd halves their random hex digits,
# which the default leaves as they are.
COMPRESSION = "zstd"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes a result that later plans reuse to the shared folder and reads it back.

    Cuts the lineage; a lost executor cannot lose it, and each reuse scans a few
    files instead of re-planning.
    """
    return materialize_union([df], label)


def materialize_union(parts: list[DataFrame], label: str) -> DataFrame:
    """Writes each part, in turn, into one folder of the shared folder and reads the folder back.

    Each part runs as its own moderate job. One plan unioning all of them
    would be re-optimized after every one of its many stages, at a cost that
    grows with the square of the plan's size.
    """
    spark = parts[0].sparkSession
    path = new_work_path(spark, label)
    for part in parts:
        part.write.mode("append").parquet(path, compression=COMPRESSION)
    return spark.read.schema(parts[0].schema).parquet(path)
