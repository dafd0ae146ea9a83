"""Sources stored by block key, so that repeated links don't move them again.

A customer table that many jobs link against is written once as a bucketed table:
its rows lie in files by a hash of the block key, sorted by it.  A link then moves
only the other side to the buckets and merges both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.operators.blocking import PAIRS_PER_TASK, equi_pairs, grid_sizes


def store_by_key(source: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> None:
    """Write the mapped ``source`` as catalog table ``table``, replacing it; rows without a key are left out.

    ``path`` puts the files there instead of the warehouse.  Choose ``buckets`` so
    that one bucket fits a task.
    """
    rows = source.where(F.col(key).isNotNull()).repartition(buckets, key)
    writer = rows.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(table)


def stored_block_pairs(left: DataFrame, table: str, key: str, carry: list[str], pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The pairs of :func:`.blocking.block_pairs` between ``left`` and a table of :func:`store_by_key`.

    Keys that are too hot for one task are counted first, on the stored side without
    moving it, and only their rows are dealt out anew.
    """
    stored = left.sparkSession.read.table(table)
    count = lambda df, name: df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k0")).agg(F.count(F.lit(1)).alias(name))
    hot = grid_sizes(count(left, "_nl").join(count(stored, "_nr").hint("merge"), "_k0"), ["_k0"], pairs_per_task)
    keys = [r["_k0"] for r in hot.select("_k0").collect()]
    side = lambda df, p: df.select(F.col(key).alias(f"_{p}"), F.col("id").alias(f"id_{p}"), *[F.col(c).alias(f"{p}_{c}") for c in carry])
    usual = side(left.where(~F.col(key).isin(keys)), "l").join(side(stored, "r").hint("merge"), F.col("_l") == F.col("_r")).drop("_l", "_r")
    if not keys:
        return usual
    of = lambda df: df.where(F.col(key).isin(keys))
    return usual.unionByName(equi_pairs(of(left), of(stored), [F.col(key)], [F.col(key)], carry, carry, hot=hot))
