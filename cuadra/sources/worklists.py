"""Work lists: spreadsheet rows naming the orders or invoices a job should touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.ranks import grouped_rank

# Sheets that list order names; all others list move ids.
ORDER_SHEETS = ("global_invoice", "sync_delivered")
FILE_SCHEMA = "sheet string, row_num int, so_name string, record_id bigint, broken string"


def worklist_keys(worklists: DataFrame, sheet: str, key: str) -> DataFrame:
    """Distinct non-NULL keys of one sheet (key is so_name or record_id)."""
    return (worklists.filter((F.col("sheet") == sheet) & F.col(key).isNotNull())
            .select(key).distinct())


def worklist_unknown_keys(worklists: DataFrame, orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Work-list rows whose key is NULL, empty or names no order (order sheets) or move (others)."""
    is_order_sheet = F.col("sheet").isin(*ORDER_SHEETS)
    names = orders.select(F.col("name").alias("_name"))
    ids = moves.select(F.col("id").alias("_id"))
    w = worklists.select("sheet", "row_num", "so_name", "record_id")
    empty = (F.when(is_order_sheet, F.col("so_name").isNull() | (F.col("so_name") == ""))
             .otherwise(F.col("record_id").isNull()))
    w = w.withColumn("_empty", empty)
    j = (w.join(names, is_order_sheet & (w.so_name == names._name), "left")
         .join(ids, ~is_order_sheet & (w.record_id == ids._id), "left"))
    unknown = F.col("_name").isNull() & F.col("_id").isNull()
    return (j.filter(F.col("_empty") | unknown)
            .select("sheet", "row_num", "so_name", "record_id",
                    F.when(F.col("_empty"), "empty").otherwise("unknown").alias("reason")))


def read_worklist_files(spark: SparkSession, path: str) -> DataFrame:
    """Work lists from CSV files with a header and the columns sheet, row_num, so_name, record_id.

    Quoted texts keep their spaces, quotes and line breaks, and a quoted empty text differs
    from a missing one. A line that doesn't fit has its whole text in `broken`, and may
    still have its first values. Each file is read by one task, as a quoted line break can't be told
    from the end of a line elsewhere.
    """
    # With an empty text as the mark of a missing value, quoted empty texts would be missing too.
    return spark.read.schema(FILE_SCHEMA).csv(path, header=True, multiLine=True, escape='"', nullValue="\0", columnNameOfCorruptRecord="broken",
                                              mode="PERMISSIVE")


def write_worklist_files(worklists: DataFrame, path: str) -> None:
    """Work lists as CSV files that `read_worklist_files` gives back unchanged."""
    worklists.select("sheet", "row_num", "so_name", "record_id").write.csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def match_worklist_keys(lines: DataFrame, orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Every line of work-list files with the record that its key names, or the order whose name differs only in case and outer spaces."""
    sound = F.col("broken").isNull()
    by_name = F.col("sheet").isin(*ORDER_SHEETS)
    # One row per name and per plain name, so that no line multiplies.
    names = orders.filter("name is not null").groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("_order"))
    plain = orders.filter("name is not null").groupBy(F.trim(F.lower("name")).alias("_plain")).agg(F.min("name").alias("_similar"))
    ids = moves.select(F.col("id").alias("_move"))
    rows = lines.withColumns({"_so": F.when(sound & by_name, F.col("so_name")), "_record": F.when(sound & ~by_name, F.col("record_id"))})
    rows = (rows.join(names, F.col("_so") == F.col("_name"), "left").join(plain, F.trim(F.lower("_so")) == F.col("_plain"), "left")
            .join(ids, F.col("_record") == F.col("_move"), "left"))
    status = (F.when(~sound, "broken").when(F.coalesce("_so", F.col("_record").cast("string"), F.lit("")) == "", "empty")
              .when(F.coalesce("_order", "_move").isNotNull(), "found").when(F.col("_similar").isNotNull(), "similar").otherwise("unknown"))
    kept = {c: F.when(sound, F.col(c)).alias(c) for c in ("row_num", "so_name", "record_id")}
    return rows.select("sheet", *kept.values(), status.alias("status"), F.when(status == "found", F.coalesce("_order", "_move")).alias("target_id"),
                       F.when(status == "similar", F.col("_similar")).alias("suggestion"))


def split_worklist_batches(worklists: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Per sheet, distinct keys ranked by first row_num, cut into consecutive batches.

    The ranking is range-partitioned, so one sheet with most of the rows still
    spreads over many tasks.
    """
    key = F.coalesce(F.col("so_name"), F.col("record_id").cast("string"))
    keyed = worklists.select("sheet", "row_num", key.alias("key")).filter(F.col("key").isNotNull())
    first = keyed.groupBy("sheet", "key").agg(F.min("row_num").alias("first_row"))
    ranked = grouped_rank(first, ["sheet"], ["first_row", "key"], "rank")
    ranked = ranked.withColumn("batch_no", F.floor((F.col("rank") - 1) / batch_size).cast("bigint") + 1)
    sizes = ranked.groupBy("sheet", "batch_no").agg(F.count(F.lit(1)).alias("batch_size"))
    return (ranked.join(sizes, ["sheet", "batch_no"])
            .select("sheet", "key", F.col("rank").cast("bigint"), "batch_no", "batch_size"))
