"""Commits that readers see whole or not at all, also with several writers at once."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop, fs = _path(spark, path)
    return fs.exists(hadoop)


def read_text(spark: SparkSession, path: str) -> str:
    hadoop, fs = _path(spark, path)
    stream = fs.open(hadoop)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a file with its whole content unless it exists; tells whether it did.

    The content is written beside the file and then renamed without overwriting, which
    is atomic wherever the file system's rename is.
    """
    sc = spark.sparkContext
    target, fs = _path(spark, path)
    if fs.exists(target):
        return False
    draft = sc._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(text.encode())
    stream.close()
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    never_overwrite = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), never_overwrite)
        return True
    except Exception:
        if not fs.exists(target):
            raise
        fs.delete(draft, False)
        return False


class CommitLog:
    """Numbered commits, each a small file that holds the whole state after it.

    Whoever creates the next number has committed. A writer that finds the number taken
    reads the new state and tries again from there.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:020}.json"

    def latest(self) -> tuple[int, dict]:
        """The last commit's number and state; 0 and an empty state before the first."""
        folder, fs = _path(self.spark, self.path)
        if not fs.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        return number, self.state(number)

    def state(self, number: int) -> dict:
        return json.loads(read_text(self.spark, self._file(number))) if number else {}

    def commit(self, number: int, state: dict) -> bool:
        """Makes `state` commit `number`; False if another writer has taken that number."""
        return create_once(self.spark, self._file(number), json.dumps(state))
