"""Continuous matching of arriving records against a fixed lookup table.

New records are read with Structured Streaming.  Repeats are dropped inside a
micro-batch, and pairs that an earlier batch has already written are not
written again; to see them, a micro-batch reads only those parts of the results
that its own records fall into.  Each micro-batch is matched in ``foreachBatch`` against the
lookup table and its kept pairs are written to the batch's own folder
``batch=<id>``, replaced if the batch is replayed after a failure; together
with the checkpoint this gives exactly-once results across restarts.

The lookup side is laid out once as an index partitioned by a hash bucket
of the block key, so a micro-batch only reads the buckets its own keys fall
into instead of scanning (or shuffling) the whole lookup table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkwright.plans import jobs
from linkwright.session import checkpoint
from linkwright.spec import ClassifierSpec, IndexSpec

# Bucket count of the lookup index: about one bucket per input split of
# the lookup table, within these bounds.
MIN_INDEX_BUCKETS = 8
MAX_INDEX_BUCKETS = 4096
# Tasks that write one bucket, so that a frequent key is not one task's work.
WRITERS_PER_BUCKET = 8
# Parts that the results are divided into by their first id.
RESULT_PARTS = 64


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders or globs; a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def index_buckets(lookup: DataFrame) -> int:
    return max(MIN_INDEX_BUCKETS, min(MAX_INDEX_BUCKETS, lookup.rdd.getNumPartitions()))


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def build_key_index(lookup: DataFrame, key: str, path: str, buckets: int) -> None:
    """Write the lookup records partitioned by the hash bucket of ``key``;
    the bucket count is kept in the folder name ``buckets=<n>``."""
    (lookup.where(F.col(key).isNotNull()).withColumn("_bucket", bucket_of(key, buckets))
     .repartition("_bucket", F.pmod(F.xxhash64(*lookup.columns), F.lit(WRITERS_PER_BUCKET))).write.mode("overwrite").partitionBy("_bucket").parquet(f"{path}/buckets={buckets}"))


def lookup(spark: SparkSession, index_path: str, batch: DataFrame, key: str, buckets: int) -> DataFrame:
    """The lookup rows in the buckets that ``batch``'s keys fall into
    (partition pruning; the bucket list is at most ``buckets`` long)."""
    touched = [r[0] for r in batch.where(F.col(key).isNotNull()).select(bucket_of(key, buckets)).distinct().collect()]
    ref = spark.read.parquet(f"{index_path}/buckets={buckets}")
    if not touched:
        return ref.where(F.lit(False)).drop("_bucket")
    return ref.where(F.col("_bucket").isin(touched)).drop("_bucket")


def match_batch_fn(spark: SparkSession, index_path: str, out_dir: str, index: IndexSpec, rules,
                   classifier: ClassifierSpec, shape: Callable[[DataFrame], DataFrame], buckets: int):
    key = index.key[0]

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch.dropDuplicates())  # read three times below
        ref = lookup(spark, index_path, batch, key, buckets)
        matches = jobs.match(batch, ref, index, rules, classifier)
        rows = shape(matches)
        first, ids = rows.columns[0], rows.columns[:2]
        rows = checkpoint(rows.withColumn("_part", bucket_of(first, RESULT_PARTS)))
        if path_exists(spark, out_dir):
            # Earlier pairs of the same records lie in the same parts; no others are read.
            touched = [r[0] for r in rows.select("_part").distinct().collect()]
            schema = StructType([*rows.schema.fields, StructField("batch", LongType())])
            earlier = spark.read.schema(schema).parquet(out_dir).where(F.col("_part").isin(touched) & (F.col("batch") != batch_id))
            rows = rows.join(earlier, ids, "left_anti")
        rows.write.mode("overwrite").partitionBy("_part").parquet(f"{out_dir}/batch={batch_id}")

    return run


def start_link_stream(spark: SparkSession, arriving: DataFrame, lookup: DataFrame, *, index: IndexSpec, rules,
                      classifier: ClassifierSpec, shape: Callable[[DataFrame], DataFrame], work_dir: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Start the streaming link.  ``shape`` puts the two record ids first.

    ``arriving`` is a streaming DataFrame of mapped records (logical columns);
    ``lookup`` a batch DataFrame with the same logical columns.  Results go
    to ``<work_dir>/matches``; the stream checkpoint to ``<work_dir>/checkpoint``;
    the lookup index to ``<work_dir>/lookup_index`` (built when missing).
    """
    if index.method != "block" or len(index.key) != 1:
        raise ValueError("the streaming link blocks on one key column")
    index_path = f"{work_dir}/lookup_index"
    buckets = index_buckets(lookup)
    if not path_exists(spark, f"{index_path}/buckets={buckets}/_SUCCESS"):
        build_key_index(lookup, index.key[0], index_path, buckets)
    fn = match_batch_fn(spark, index_path, f"{work_dir}/matches", index, rules, classifier, shape, buckets)
    writer = (arriving.writeStream.foreachBatch(fn)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_stream_matches(spark: SparkSession, work_dir: str, schema: str) -> DataFrame:
    """All pairs kept so far, one row per pair."""
    path = f"{work_dir}/matches"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch", "_part").dropDuplicates()
