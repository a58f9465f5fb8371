"""Where results go: an idempotent document store, table snapshots, an audit log, CSV reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.operators.ranks import numbered
from cuadra.sources.commits import CommitLog, create_once, path_exists, read_text
from cuadra.sources.shared import COMPRESSION, materialize

# Rows of documents, or how they follow from the documents' headers.
Part = DataFrame | Callable[[DataFrame], DataFrame]


class DocumentStore:
    """Headers and lines of created documents under one folder, partitioned by write and run date.

    A document is identified by `doc_key` (kind, order, source and unit hashed), so writing
    the same output twice, or resuming a stopped run, adds nothing that is already stored.

    Each write gets folders of its own, and counts from the moment when a commit names it.
    Of two writers at once, the second to commit starts again from what the first has
    stored, so no document is stored twice and no id is used twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/commits")

    def headers(self) -> DataFrame | None:
        return self.part("headers")

    def lines(self) -> DataFrame | None:
        return self.part("lines")

    def part(self, name: str) -> DataFrame | None:
        """A table of the documents' parts, such as their lines."""
        return self._read(name, self.log.latest()[1])

    def _read(self, name: str, state: dict) -> DataFrame | None:
        if not state:
            return None
        # Folders of writes that were never committed are not even opened.
        schema = T.StructType.fromJson(state["schemas"][name])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").filter(F.col("write_id").isin(state["writes"]))

    def top_id(self) -> int:
        """The largest id of a stored document, 0 without any."""
        return self.log.latest()[1].get("top_id", 0)

    def write(self, headers: DataFrame, lines: Part, run_date_col: str = "run_date",
              ids_above: int | None = None, **parts: Part) -> DataFrame:
        """Stores only new documents; returns the headers that were new.

        The new headers are staged first and read back, so their lines and other parts
        are chosen from exactly what is stored. Parts name their document by doc_key. A part that
        follows from the headers is better given as a function: it gets the new headers and returns
        its rows with their doc_key, run date and document_id, so they need not be looked up again.
        With `ids_above`, new documents are numbered from there on, or from the store's
        largest id if that is higher, and their parts carry the number as document_id.
        """
        if run_date_col not in headers.columns:
            raise ValueError("headers need a run date column")
        while True:
            number, state = self.log.latest()
            stored = self._read("headers", state)
            new = headers if stored is None else headers.join(stored.select("doc_key"), "doc_key", "left_anti")
            top = max(ids_above or 0, state.get("top_id", 0))
            # Numbering stages the rows as well.
            new = materialize(new, "new-documents") if ids_above is None else numbered(new, "id", top)
            count = new.count()
            # A write without news leaves the store as it is, once it has its folders.
            if state and not count:
                return new
            write_id = f"w{uuid.uuid4().hex}"
            owners = new if ids_above is None else new.withColumnRenamed("id", "document_id")
            keys = owners.select("doc_key", run_date_col, *([] if ids_above is None else ["document_id"]))
            schemas = state.get("schemas", {})
            for name, rows in {"headers": new, "lines": lines, **parts}.items():
                if name != "headers":
                    rows = rows(owners) if callable(rows) else rows.join(keys, "doc_key")
                rows = rows.withColumn("write_id", F.lit(write_id))
                rows.write.mode("append").partitionBy("write_id", run_date_col).parquet(f"{self.path}/{name}", compression=COMPRESSION)
                known = T.StructType.fromJson(schemas[name]).fields if name in schemas else []
                more = [T.StructField(f.name, f.dataType) for f in rows.schema if f.name not in [k.name for k in known]]
                schemas = {**schemas, name: T.StructType([*known, *more]).jsonValue()}
            if self.log.commit(number + 1, {"writes": [*state.get("writes", []), write_id], "schemas": schemas,
                                            "top_id": top + count if ids_above is not None else top}):
                return new


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Writes a table as a new snapshot folder and returns it read back; the old one stays."""
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


class AuditLog:
    """Rows that each run adds once, under its own id.

    A run that repeats, for example after a stop, leaves what it has logged before: once
    its changes are written, the old values can't be read again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame, run_id: str) -> bool:
        """Adds the run's rows unless it has added some before; tells whether it did."""
        commit = f"{self.path}/runs/{run_id}"
        if path_exists(self.spark, commit):
            return False
        folder = uuid.uuid4().hex
        rows.withColumn("run_id", F.lit(run_id)).write.parquet(f"{self.path}/rows/{folder}")
        return create_once(self.spark, commit, folder)

    def rows(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows/{read_text(self.spark, f'{self.path}/runs/{run_id}')}")


def write_report_csv(outcomes: DataFrame, path: str, again: bool = False) -> None:
    """A report as CSV with a header, in a new folder, which a repeated run may have written before (`again`)."""
    outcomes.write.mode("ignore" if again else "errorifexists").option("header", "true").csv(path)
