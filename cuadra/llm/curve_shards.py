"""Shards cut along a Hilbert curve through several metadata columns.

Each column is quantised into levels of about equally many rows. The levels of a
row name a cell; a space-filling curve orders the cells so that neighbours stay
close in every column at once. Shards are runs of that order, so a filter on any
of the columns touches few of them and files prune by their statistics.

Only DataFrame functions run. Positions come from row counts per cell and salt,
so no task ever sees a whole cell, and no row count reaches the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Rows of one cell are spread over so many groups by a hash.
SALTS = 256


def curve_positions(dims: int, bits: int) -> list[int]:
    """Hilbert index of every cell; a cell's number has `bits` bits for each dimension, the first in front."""
    positions = []
    for cell in range(1 << (dims * bits)):
        x = [(cell >> (bits * (dims - 1 - d))) & ((1 << bits) - 1) for d in range(dims)]
        step = 1 << (bits - 1)
        while step > 1:  # undo rotations, from the coarsest level down
            low = step - 1
            for d in range(dims):
                if x[d] & step:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0] ^= swap
                    x[d] ^= swap
            step >>= 1
        for d in range(1, dims):  # Gray code
            x[d] ^= x[d - 1]
        flip, step = 0, 1 << (bits - 1)
        while step > 1:
            if x[dims - 1] & step:
                flip ^= step - 1
            step >>= 1
        x = [v ^ flip for v in x]
        index = 0
        for b in range(bits - 1, -1, -1):
            for v in x:
                index = (index << 1) | ((v >> b) & 1)
        positions.append(index)
    return positions


def _numbers(df: DataFrame, dims: list[str]) -> list[Column]:
    """Each dimension as a number in the column's own order; NULL comes first."""
    texts = [d for d in dims if isinstance(df.schema[d].dataType, StringType)]
    ends = df.agg(*[f(d).alias(f"{k}{i}") for i, d in enumerate(texts) for k, f in (("lo", F.min), ("hi", F.max))]).first() if texts else None
    out = []
    for d in dims:
        if d in texts:
            # Behind what all values begin with, six bytes tell them apart well enough for a level.
            i = texts.index(d)
            skip = len(os.path.commonprefix([ends[f"lo{i}"] or "", ends[f"hi{i}"] or ""]))
            code = F.rpad(F.substring(F.hex(F.substring(F.col(d), skip + 1, 6)), 1, 12), 12, "0")
            out.append(F.coalesce(F.conv(code, 16, 10).cast("double"), F.lit(-1.0)))
        else:
            out.append(F.coalesce(F.col(d).cast("double"), F.lit(float("-inf"))))
    return out


def _level(number: Column, cuts: list[float]) -> Column:
    """How many cuts lie below the number."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < number))


def with_curve(df: DataFrame, dims: list[str], bits: int = 4) -> DataFrame:
    """`df` with `curve`, the Hilbert index of each row's cell; up to 12 bits in all."""
    if not dims or len(dims) * bits > 12:
        raise ValueError("one to twelve bits in all are supported")
    numbers = _numbers(df, dims)
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(n, shares, 10000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    cell = F.lit(0)
    for i, number in enumerate(numbers):
        cell = cell * (1 << bits) + _level(number, sorted(set(cuts[i] or [])))
    table = F.expr(f"array({','.join(map(str, curve_positions(len(dims), bits)))})")
    return df.withColumn("curve", F.get(table, cell))


def curve_shards(df: DataFrame, dims: list[str], n_shards: int, id_col: str = "doc_id", bits: int = 4) -> DataFrame:
    """`df` with `curve`, `shard` (0 to n_shards - 1) and `slot` (from 0 within the shard).

    Shards are consecutive runs of the curve whose row counts differ by one at
    most. Within a cell, rows follow a hash, then `id_col`. NULLs count as the
    lowest level. Equal rows take neighbouring places in any order. An empty
    table gives an empty result. Columns of `df` named curve, shard or slot are
    replaced; all others stay.
    """
    df = df.drop("curve", "shard", "slot")
    salt = F.pmod(F.xxhash64(id_col, *dims), F.lit(SALTS)).cast("int")
    placed = with_curve(df, dims, bits).withColumn("_salt", salt)
    cells = placed.groupBy("curve", "_salt").agg(F.count("*").alias("_n"))
    whole = cells.groupBy("curve").agg(F.sum("_n").alias("_n"))  # one row per cell of the curve: 4,096 at most
    earlier = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("curve", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
                         F.sum("_n").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("curve").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.join(whole, "curve")
              .select("curve", "_salt", "_total", (F.col("_start") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias("_start")))
    group = Window.partitionBy("curve", "_salt").orderBy(id_col)
    position = F.col("_start") + F.row_number().over(group) - 1
    return (placed.join(starts, ["curve", "_salt"]).withColumn("_position", position)
            .withColumn("shard", F.expr(f"cast(_position * {n_shards} div _total as int)"))
            .withColumn("slot", F.expr(f"_position - (shard * _total + {n_shards - 1}) div {n_shards}"))
            .select(*df.columns, "curve", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Writes each shard into a folder of its own, in files of consecutive slots."""
    part = F.floor(F.col("slot") / rows_per_file)
    (sharded.withColumn("_part", part).repartition("shard", "_part").sortWithinPartitions("shard", "slot")
     .drop("_part").write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path))
