"""Tables in hash buckets that change together, version by version.

Each table is a set of Parquet folders, one per bucket.  A job writes the buckets
it changes to new folders and then publishes one small file that names the
folders of every table.  Readers follow the newest such file, so they see all
changes of a job or none, and a job that fails leaves everything as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


class VersionedTables:
    """The tables under ``root``.  ``buckets`` is fixed when the first version is
    published; choose it so that a bucket of the largest table is a few hundred MB."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self._root = spark, root.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = path
        self._fs = path(self._root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._load(buckets)

    def _load(self, buckets: int) -> None:
        names = [path.rsplit("/", 1)[1] for path in self._list(f"{self._root}/versions/*.json")]
        self.version = max((int(name.split(".")[0]) for name in names), default=0)
        if self.version:
            path = f"{self._root}/versions/{self.version}.json"
            text = "\n".join(row.value for row in self.spark.read.text(path).collect())
            stored = json.loads(text)
            self.buckets, self._tables = stored["buckets"], stored["tables"]
        else:
            self.buckets, self._tables = buckets, {}

    def _list(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in found or []]

    def bucket(self, *keys: str | Column) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, *keys: str | Column) -> list[int]:
        """The buckets that hold the keys of ``rows`` (at most all there are)."""
        return [r[0] for r in rows.select(self.bucket(*keys)).distinct().collect()]

    def read(self, table: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets."""
        folders = self._tables.get(table, {})
        wanted = folders if buckets is None else [str(b) for b in buckets if str(b) in folders]
        if not wanted:
            # The filter tells the optimizer that there is nothing to join with.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(*(folders[b] for b in wanted))

    def stage(self, table: str, rows: DataFrame, bucket: Column, buckets: Iterable[int] | None = None) -> dict:
        """Write new contents for ``buckets`` (default: all) of a table.  They
        count once :meth:`publish` gets what this returns.

        Each task writes its rows where they are, one file per bucket it holds:
        dealing them out by bucket first would shuffle every table once more."""
        folder = f"{self._root}/data/{table}-{uuid.uuid4().hex[:12]}"
        rows.withColumn(BUCKET, bucket).write.option("compression", "zstd").partitionBy(BUCKET).parquet(folder)
        written = {path.rsplit("=", 1)[1]: path for path in self._list(f"{folder}/{BUCKET}=*")}
        kept = {} if buckets is None else {
            b: path for b, path in self._tables.get(table, {}).items() if int(b) not in set(buckets)}
        return {table: kept | written}

    def publish(self, *staged: dict) -> None:
        """Switch to the staged buckets in one step.  Fails when another job has
        published since these tables were opened."""
        tables = dict(self._tables)
        for change in staged:
            tables |= change
        text = json.dumps({"buckets": self.buckets, "tables": tables}, indent=0)
        target = self._path(f"{self._root}/versions/{self.version + 1}.json")
        draft = self._path(f"{self._root}/versions/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"version {self.version + 1} of {self._root} was published by another job")
        self.version, self._tables = self.version + 1, tables
