"""Running streaming queries over landed logs, and publishing their results.

A streaming job here reads one or more *landing folders*: folders of Parquet
files in a log's declared schema, to which new files are added as records
arrive.  ``read_log_stream`` reads such a folder as a stream.  A job's
``run_*`` function processes what has landed since its last run and stops
(``trigger(availableNow=True)``); running it again is a restart from the
checkpoint, so a scheduler can run it as often as it likes, and a run that
dies part-way is repeated without loss or double counting.

Each job keeps its checkpoints and outputs under one folder, ``root``:
``root/checkpoints/<query>`` and ``root/out/<output>``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidelog.session import use_streaming_defaults
from tidelog.sources.buckets import BucketTable, hash_bucket, no_rows


def checkpoint_path(root: str, query: str) -> str:
    return f"{root}/checkpoints/{query}"


def output_path(root: str, name: str) -> str:
    return f"{root}/out/{name}"


def read_log_stream(spark: SparkSession, folder: str, schema: T.StructType,
                    files_per_batch: int | None = 1) -> DataFrame:
    """A landing folder as a stream, ``files_per_batch`` files per micro-batch
    (all new files in one micro-batch when None).  Files are taken oldest
    first, so a folder landed in log order is read in log order."""
    use_streaming_defaults(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (a bounded run)."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, root: str, query: str,
                  step: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A stream whose micro-batches ``step`` handles, with its checkpoint under ``root``."""
    return stream.writeStream.option("checkpointLocation", checkpoint_path(root, query)).foreachBatch(step)


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Make writes of a micro-batch that do not need each other at the same time.

    Their jobs belong to the micro-batch, so stopping the query stops them too.
    """
    with ThreadPoolExecutor(len(writes)) as threads:
        for write in [threads.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            write.result()


def stream_log(spark: SparkSession, root: str, name: str, schema: T.StructType, **options: str) -> DataFrame:
    """An output log of one query (``append_batch``) as the input stream of another."""
    folder = output_path(root, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(schema).options(recursiveFileLookup="true", **options).parquet(folder)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended well."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch's rows to an output log.

    A batch that is repeated has the same rows, so what it has written whole is
    left alone: another query may be reading it.
    """
    target = f"{folder}/batch_id={batch_id}"
    if not is_committed(rows.sparkSession, target):
        rows.write.mode("overwrite").parquet(target)


SEEN = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType())])
# So many batches' positions are merged into one bucket, so many of those into a larger one, and so on.
MERGE_EVERY = 16


class SeenPositions:
    """The log positions a job has read: a few bytes per record, in sorted files.

    Records may arrive in any order, at any age and more than once; each is
    new exactly once.  Positions count per ``partition`` where records have
    that column.  A micro-batch adds a bucket of its own, and buckets are merged as
    they become many, so there are few however long the job runs.  A batch is
    looked up between its lowest and highest position, and files that hold none
    of that range are not read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = BucketTable(spark, f"{root}/seen", SEEN, 0)

    @staticmethod
    def _positions(rows: DataFrame) -> DataFrame:
        partition = F.col("partition") if "partition" in rows.columns else F.lit(0)
        return rows.select(partition.cast("int").alias("partition"), "seq")

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The records of a micro-batch that no earlier one held, once each."""
        key = ["partition", "seq"] if "partition" in rows.columns else ["seq"]
        fresh = rows.repartition(*key).dropDuplicates(key)
        if not self.table.manifest(before=batch_id):
            return fresh
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        seen = self.table.read(before=batch_id).filter(F.col("seq").between(F.lit(low).cast("long"), F.lit(high).cast("long")))
        return fresh.join(seen.select(*key), key, "left_anti").select(*rows.columns)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Note the positions of a micro-batch's records."""
        span = 1
        while batch_id >= 0 and (batch_id + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        merged = {b for b in self.table.manifest(before=batch_id) if b > batch_id - span} if span > 1 else set()
        positions = self._positions(rows)
        if merged:
            positions = positions.unionByName(self.table.read(merged, before=batch_id))
            positions = positions.repartitionByRange("seq")
        positions = positions.sortWithinPartitions("seq")
        self.table.replace(positions, merged, batch_id, into=batch_id)
        self.table.drop_replaced()


def upsert_batches(folder: str, key: Sequence[str],
                   shape: Callable[[DataFrame], DataFrame] | None = None
                   ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting each batch's rows into a keyed table.

    The table lies in hash buckets, of which a batch rewrites those of its
    keys, so reading it costs the same however many batches there were.  A
    batch repeated after a failure gives the same table.  ``shape`` turns the
    batch into the rows to write (all of them by default), one per key.
    """
    key, tables = list(key), {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = (shape(batch) if shape is not None else batch).persist()
        if not tables:
            tables["out"] = keyed_table(batch.sparkSession, folder, key, rows.schema)
        table = tables["out"]
        buckets = table.touched(rows)
        kept = table.read(buckets, before=batch_id).join(rows.select(*key), key, "left_anti")
        table.replace(kept.unionByName(rows), buckets, batch_id)
        table.drop_replaced()
        rows.unpersist()
    return publish


def keyed_table(spark: SparkSession, folder: str, key: Sequence[str], schema: T.StructType) -> BucketTable:
    """The table that ``upsert_batches`` keeps in ``folder``."""
    return BucketTable(spark, folder, schema, hash_bucket(*key))


def committed_batches(spark: SparkSession, folder: str, schema: T.StructType, format: str = "parquet",
                      after: int | None = None) -> DataFrame:
    """The rows of the ``batch_id=N`` folders under ``folder`` whose write has
    committed (a ``_SUCCESS`` marker exists), with ``batch_id``; only those of
    batches ``after`` one, if given.  A batch
    being rewritten after a failure is left out until it is complete."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            path = status.getPath()
            name, _, number = path.getName().partition("=")
            if name == "batch_id" and (after is None or int(number) > after) and \
                    fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                paths.append(path.toString())
    if not paths:
        return no_rows(spark, full)
    return spark.read.schema(full).option("basePath", folder).format(format).load(paths)


def appended(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an append log written by the file sink (committed files only)."""
    return spark.read.schema(schema).parquet(folder)
