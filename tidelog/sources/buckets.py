"""Tables kept in buckets, of which a change rewrites only those it touches.

A streaming job keeps what it must remember between micro-batches (totals per
key, positions already read, current versions) in such tables, and a written
log is corrected in one.  Every row belongs to a numbered bucket.  A change reads
the buckets of its rows, writes them anew into a fresh folder, and then adds
a manifest that says for each bucket which folder holds it.  Readers follow the
newest manifest, so they see a change whole or not at all, and they open one
folder per bucket however many changes there were.

Changes are numbered.  A change made again after a failure (same number) starts
from the manifest before it and so gives the same table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hash_bucket(*key: str, buckets: int = 32) -> Column:
    """Buckets of equal size by a hash of the key."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def range_bucket(position: str, width: int) -> Column:
    """Buckets of ``width`` neighbouring positions: old ones rest while a log grows."""
    return F.floor(F.col(position) / F.lit(width)).cast("int")


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table.  The optimizer sees that it is, and leaves out joins with it."""
    return spark.range(1).limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class BucketTable:
    """A table of ``schema`` under ``folder``; ``bucket`` gives a row's bucket, or
    is the number of the only one."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, bucket: Column | int) -> None:
        self.spark, self.folder, self.schema = spark, folder, schema
        self.only = bucket if isinstance(bucket, int) else None
        self.bucket = F.lit(bucket) if isinstance(bucket, int) else bucket
        self._written: set[str] = set()
        self._manifests: list[str] = []

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[tuple[int, str]]:
        """Numbers and manifest names of all changes, oldest first."""
        fs, path = self._path("manifests")
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(n.split("_")[0]), n) for n in names if n.endswith(".json"))

    def manifest(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket, in the newest version (before change ``before``)."""
        known = [name for number, name in self.versions() if before is None or number < before]
        if not known:
            return {}
        fs, path = self._path(f"manifests/{known[-1]}")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(bucket): folder for bucket, folder in json.loads(text).items()}

    def read(self, buckets: Sequence[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or the rows of some of its buckets."""
        manifest = self.manifest(before)
        folders = [f"{self.folder}/{folder}/bucket={b}" for b, folder in manifest.items()
                   if buckets is None or b in buckets]
        if not folders:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets of ``rows``: numbers only, as many as the table has at most."""
        if self.only is not None:
            return {self.only}
        return {r[0] for r in rows.select(self.bucket.alias("b")).distinct().collect()}

    def replace(self, rows: DataFrame, buckets: set[int], version: int, into: int | None = None) -> None:
        """Make ``rows`` all that ``buckets`` hold, as change number ``version``.

        They go to the buckets they belong to, or all to bucket ``into``.
        """
        folder = f"data/{version:012d}-{uuid.uuid4().hex[:12]}"
        out = rows.select(*self.schema.fieldNames()).withColumn("bucket", self.bucket if into is None else F.lit(into))
        if into is None:  # rows for one bucket keep the order they come in
            # Streams with state in Spark run without adaptive execution, where the hint does nothing and
            # every task would write a file for each bucket.
            adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            out = out.hint("rebalance", "bucket") if adaptive else out.repartition("bucket")
        out.write.partitionBy("bucket").parquet(f"{self.folder}/{folder}")
        fs, path = self._path(folder)
        filled = {int(f.getPath().getName()[7:]) for f in fs.listStatus(path) if f.isDirectory()}
        manifest = {b: f for b, f in self.manifest(before=version).items() if b not in buckets}
        manifest |= {b: folder for b in filled}
        self._written |= {f"{folder}/bucket={b}" for b in filled}

        # A change made again gets the next name, so that no manifest is ever overwritten.
        attempt = sum(number == version for number, _ in self.versions())
        name = f"manifests/{version:012d}_{attempt:04d}.json"
        fs, draft = self._path(f"{name}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if not fs.rename(draft, self._path(name)[1]):
            raise OSError(f"cannot publish {self.folder}/{name}")
        self._manifests.append(name)

    def merge(self, changes: DataFrame, key: Sequence[str], totals: Sequence[Column], version: int,
              buckets: set[int] | None = None) -> None:
        """Fold ``changes`` into the table: per ``key``, ``totals`` over the old row and the new ones.

        ``buckets`` are those of the changes, if already known.
        """
        if buckets is None:
            buckets = self.touched(changes)
        old = self.read(buckets, before=version)
        self.replace(old.unionByName(changes).groupBy(*key).agg(*totals), buckets, version)

    def _folders(self, versions: list[tuple[int, str]]) -> set[str]:
        return {f"{folder}/bucket={b}" for number, _ in versions
                for b, folder in self.manifest(before=number + 1).items()}

    def drop_replaced(self, keep: int = 2) -> None:
        """Delete what newer versions replaced, as far as this object wrote it.

        Readers may still use the last ``keep`` versions, and a change that is
        made again starts from the one before it, so those stay.
        """
        versions = self.versions()[-keep:]
        live, names = self._folders(versions), {f"manifests/{name}" for _, name in versions}
        for name in [*(self._written - live), *(n for n in self._manifests if n not in names)]:
            fs, path = self._path(name)
            fs.delete(path, True)
        self._written &= live
        self._manifests = [n for n in self._manifests if n in names]

    def replaced(self) -> list[str]:
        """Folders of buckets that the newest version no longer reads."""
        live = self._folders(self.versions()[-1:])
        fs, data = self._path("data")
        found = [f"data/{v.getPath().getName()}/{b.getPath().getName()}" for v in fs.listStatus(data)
                 for b in fs.listStatus(v.getPath()) if b.isDirectory()] if fs.exists(data) else []
        return sorted(f"{self.folder}/{b}" for b in found if b not in live)
