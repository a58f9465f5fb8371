"""Fiscal files taken up as they arrive in a folder, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.streaming.sink import batch_writer


def arriving_files(spark: SparkSession, folder: str, glob: str = "*.xml") -> DataFrame:
    """A stream of the files in a folder and its subfolders whose name fits; their bytes stay unparsed."""
    found = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder))
    return found.selectExpr("path", "cast(modificationTime as timestamp_ntz) as modification_time", "length", "content")


def take_up(files: DataFrame, path: str) -> DataFrame:
    """Takes up all files that have arrived since the last call with this `path`; returns all files taken up so far.

    Each batch is written to its own folder. A batch that repeats after a stop writes the
    same folder again, so no file is skipped or taken up twice.
    """
    (files.writeStream.foreachBatch(batch_writer(f"{path}/files")).option("checkpointLocation", f"{path}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return files.sparkSession.read.schema(files.schema).parquet(f"{path}/files")
