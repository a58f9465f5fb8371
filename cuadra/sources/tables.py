"""Lazy access to the input tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.schemas import SCHEMAS, schema_of


class Tables:
    """Reads `<root>/<name>.parquet` with its declared schema, once per name.

    Scans are lazy: Catalyst prunes columns and pushes filters into each
    Parquet scan of the plans built on top.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(schema_of(name))
            self._cache[name] = reader.parquet(f"{self.root}/{name}.parquet")
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that serves `df` as table `name` (for example a new snapshot)."""
        copy = Tables(self.spark, self.root, self._cache)
        copy._cache[name] = df
        return copy

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
