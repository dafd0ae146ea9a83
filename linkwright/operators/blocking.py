"""Candidate pair generation as Spark joins.

Pair frames have the columns ``id_l``, ``id_r`` and, for every carried logical
column ``c``, ``l_c`` and ``r_c``.  Only ids, keys and compared columns enter
the join; other payload is looked up again for the (far fewer) kept pairs.

Skew: the work of a block is quadratic in its size, and a single hot key can
hold a large share of all rows.  Hot keys are found with one cheap aggregate
(per-key counts, combined map-side) and split into an a x b grid of tasks: a
left row goes to one grid row chosen by a hash of its id and is copied to all
b columns, a right row likewise.  Every pair still meets exactly once, and no
task holds more than about ``pairs_per_task`` pairs of one key.  Every such key is
split; their grid sizes are joined to the rows like any other table, so Spark
broadcasts them only when their measured size is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.session import checkpoint, shuffle_partitions

PAIRS_PER_TASK = 4_000_000


def _side(df: DataFrame, prefix: str, key_exprs: list[Column], carry: list[str]) -> DataFrame:
    cols = [F.col("id").alias(f"id_{prefix}")]
    cols += [k.alias(f"_k{i}") for i, k in enumerate(key_exprs)]
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in carry]
    out = df.select(*cols)
    for i in range(len(key_exprs)):
        out = out.where(F.col(f"_k{i}").isNotNull())
    return out


def _hot_keys(left: DataFrame, right: DataFrame, nkeys: int, symmetric: bool, pairs_per_task: int) -> DataFrame:
    """Keys whose pair count exceeds the per-task budget, with grid sizes a x b."""
    keys = [f"_k{i}" for i in range(nkeys)]
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    if symmetric:
        stats = lc.withColumn("_nr", F.col("_nl"))
    else:
        rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
        stats = lc.join(rc, keys)
    return grid_sizes(stats, keys, pairs_per_task)


def grid_sizes(counts: DataFrame, keys: list[str], pairs_per_task: int) -> DataFrame:
    """Of the keys with ``_nl`` left and ``_nr`` right records, those over the per-task budget, with grid sizes a x b."""
    side = max(1, int(math.isqrt(pairs_per_task)))
    pairs = F.col("_nl") * F.col("_nr")
    return (
        counts.where(pairs > F.lit(pairs_per_task))
        .select(
            *keys,
            F.ceil(F.col("_nl") / F.lit(side)).cast("int").alias("_a"),
            F.ceil(F.col("_nr") / F.lit(side)).cast("int").alias("_b"),
        )
    )


def equi_pairs(left: DataFrame, right: DataFrame, left_keys: list[Column], right_keys: list[Column],
               carry_left: list[str], carry_right: list[str], *, dedup: bool = False,
               pairs_per_task: int = PAIRS_PER_TASK, split_hot_keys: bool = True, symmetric: bool = False,
               hot: DataFrame | None = None) -> DataFrame:
    """All (left, right) rows with equal, non-NULL key values.

    ``dedup``: left and right are the same table; each unordered pair of
    different records is returned once, with ``id_l > id_r``.  ``symmetric``
    says both sides have the same key counts, which saves one aggregate.  ``hot``
    are the :func:`grid_sizes` of the keys, if known.
    """
    if len(left_keys) != len(right_keys):
        raise ValueError("left and right keys differ in number")
    L = _side(left, "l", left_keys, carry_left)
    R = _side(right, "r", right_keys, carry_right)
    keys = [f"_k{i}" for i in range(len(left_keys))]
    if split_hot_keys:
        hot = _hot_keys(L, R, len(keys), symmetric, pairs_per_task) if hot is None else hot
        one = F.lit(1)
        L = (L.join(hot, keys, "left")
             .withColumn("_sx", F.pmod(F.xxhash64("id_l"), F.coalesce("_a", one)).cast("int"))
             .withColumn("_sy", F.explode(F.sequence(F.lit(0), F.coalesce("_b", one) - 1)))
             .drop("_a", "_b"))
        R = (R.join(hot, keys, "left")
             .withColumn("_sy", F.pmod(F.xxhash64("id_r"), F.coalesce("_b", one)).cast("int"))
             .withColumn("_sx", F.explode(F.sequence(F.lit(0), F.coalesce("_a", one) - 1)))
             .drop("_a", "_b"))
        keys = keys + ["_sx", "_sy"]
    # The pair count grows with the square of a block, not with the input
    # size, so the join must not be collapsed into a few partitions because
    # its inputs are small: both sides are hash-partitioned on the join keys
    # into the configured number of partitions, which the join then reuses.
    n = shuffle_partitions(left.sparkSession)
    L = L.repartition(n, *keys)
    R = R.repartition(n, *keys)
    pairs = L.join(R, keys).drop(*keys)
    if dedup:
        pairs = pairs.where(F.col("id_l") > F.col("id_r"))
    return pairs


def block_pairs(left: DataFrame, right: DataFrame | None, key: list[str], carry: list[str], *,
                right_key: list[str] | None = None, **kw) -> DataFrame:
    """Block indexing: pairs with equal values of every key column.

    ``right=None`` deduplicates ``left`` (unordered pairs, ``id_l > id_r``).
    """
    dedup = right is None
    rk = right_key or key
    return equi_pairs(left, left if dedup else right, [F.col(k) for k in key], [F.col(k) for k in rk],
                      carry, carry, dedup=dedup, symmetric=dedup, **kw)


def dense_rank_global(keys: DataFrame, col: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 1, 2, 3 ... in sort order.

    A window without partitioning would sort everything in one task.  Instead
    the values are range-partitioned and sorted, each row gets its position
    inside its partition, and per-partition offsets (one small row per
    partition) turn positions into global ranks.  The sorted frame is
    checkpointed first, so the positions cannot change between the two uses.
    """
    spark = keys.sparkSession
    # Keys are small: the cluster's parallelism gives ample partitions.
    n = partitions or min(shuffle_partitions(spark), max(1, spark.sparkContext.defaultParallelism))
    ordered = (keys.select(col).where(F.col(col).isNotNull()).distinct()
               .repartitionByRange(n, col).sortWithinPartitions(col)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = checkpoint(ordered)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted(ordered.groupBy(part.alias("_p")).count().collect())
    offsets, run = [], 0
    for row in counts:
        offsets.append((int(row["_p"]), run))
        run += int(row["count"])
    if not offsets:
        return ordered.select(col, F.lit(0).cast("long").alias("rank")).where(F.lit(False))
    offset_df = spark.createDataFrame(offsets, "_p long, _off long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("_p", part).join(F.broadcast(offset_df), "_p")
            .select(col, (local + F.col("_off") + 1).alias("rank")))


def neighbour_ranks(left: DataFrame, right: DataFrame | None, key: str, right_key: str | None = None) -> DataFrame:
    """Common ranks (_key, rank) of both sides' distinct key values."""
    other = left if right is None else right
    both = left.select(F.col(key).alias("_key")).unionByName(other.select(F.col(right_key or key).alias("_key")))
    return dense_rank_global(both, "_key")


def sorted_neighbourhood_pairs(left: DataFrame, right: DataFrame | None, key: str, carry: list[str], *,
                               window: int = 3, right_key: str | None = None, ranks: DataFrame | None = None,
                               **kw) -> DataFrame:
    """Sorted neighbourhood indexing as an equi-join on ranks.

    The distinct non-NULL key values of both sides are ranked together; a
    pair is a candidate when the ranks of its keys differ by at most
    (window - 1) / 2.  Each left row is copied once per offset and joined on
    rank + offset = rank, which avoids a range (nested loop) join.  A caller that
    needs the ranks again passes its own :func:`neighbour_ranks`.
    """
    half = (window - 1) // 2
    dedup = right is None
    rk = right_key or key
    other = left if dedup else right
    if ranks is None:
        ranks = neighbour_ranks(left, right, key, rk)
    lr = left.join(ranks, left[key] == ranks["_key"]).drop("_key")
    rr = other.join(ranks, other[rk] == ranks["_key"]).drop("_key")
    lr = lr.withColumn("_nb", F.explode(F.sequence(F.col("rank") - half, F.col("rank") + half)))
    return equi_pairs(lr, rr, [F.col("_nb")], [F.col("rank")], carry, carry, dedup=dedup, **kw)
