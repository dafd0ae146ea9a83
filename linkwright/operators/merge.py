"""Merging the records of one entity into a single record, by aggregation only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_records(records: DataFrame, group: str, order: Column, first: list[str]) -> DataFrame:
    """One row per ``group`` value with all other columns of ``records`` and ``merged_records``.

    The records of a group are read in descending ``order``, which must tell them
    apart.  The ``first`` columns come from the first record, every other column
    takes its first non-null value (empty text is a value).  Each value is a
    maximum by order, combined before the shuffle, so a group may be of any size.
    """
    values = [c for c in records.columns if c != group]
    picked = [F.max_by(c, order if c in first else F.when(F.col(c).isNotNull(), order)).alias(c) for c in values]
    return records.groupBy(group).agg(*picked, F.count(F.lit(1)).alias("merged_records"))
