"""A current snapshot kept from a stream of record versions (upsert by id).

Merge on read, so a micro-batch costs in proportion to its own size, not to
the snapshot:

* each micro-batch is reduced to its newest version per id and written to
  its own log folder ``log/batch=<id>`` (replaced if the batch is replayed,
  so restarts neither lose nor re-apply versions);
* every ``compact_every`` batches the snapshot is compacted into a new base
  ``base/v=<id>`` (complete once its ``_SUCCESS`` marker exists);
* a reader takes the newest complete base and the logs after it and keeps the
  version with the greatest update time per id, so a late older version
  never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwright.sources.tables import latest_rows

COMPACT_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, folder: str, prefix: str, complete_only: bool) -> list[int]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(prefix):
            continue
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if not complete_only or fs.exists(done):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def read_snapshot(spark: SparkSession, snapshot_dir: str, key: str, order_col: str, schema,
                  upto: int | None = None) -> DataFrame | None:
    """Newest version per ``key`` from the newest base and the logs after it
    (only batches up to ``upto`` when given)."""
    bases = [v for v in _numbered(spark, f"{snapshot_dir}/base", "v=", True) if upto is None or v <= upto]
    base = bases[-1] if bases else -1
    logs = [b for b in _numbered(spark, f"{snapshot_dir}/log", "batch=", True)
            if b > base and (upto is None or b <= upto)]
    paths = ([f"{snapshot_dir}/base/v={base}"] if base >= 0 else []) + [f"{snapshot_dir}/log/batch={b}" for b in logs]
    if not paths:
        return None
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    columns = [f.name for f in schema.fields]
    return latest_rows(union, key, order_col).select(*columns)


def upsert_fn(spark: SparkSession, snapshot_dir: str, key: str, order_col: str, compact_every: int = COMPACT_EVERY):
    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_rows(batch, key, order_col).select(*batch.columns)
        fresh.write.mode("overwrite").parquet(f"{snapshot_dir}/log/batch={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            merged = read_snapshot(spark, snapshot_dir, key, order_col, batch.schema, upto=batch_id)
            merged.write.mode("overwrite").parquet(f"{snapshot_dir}/base/v={batch_id}")

    return run


def start_snapshot_stream(spark: SparkSession, versions: DataFrame, *, key: str, order_col: str, work_dir: str,
                          compact_every: int = COMPACT_EVERY, available_now: bool = True,
                          processing_time: str | None = None):
    """Upsert a stream of versions into ``<work_dir>/snapshot``."""
    fn = upsert_fn(spark, f"{work_dir}/snapshot", key, order_col, compact_every)
    writer = versions.writeStream.foreachBatch(fn).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, work_dir: str, key: str, order_col: str, schema) -> DataFrame | None:
    return read_snapshot(spark, f"{work_dir}/snapshot", key, order_col, schema)
