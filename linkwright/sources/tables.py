"""Reading sources: mapped scans, schema checks, metadata and id checks.

A source is read with only its mapped columns, renamed to logical names, so
Catalyst prunes the parquet scan to exactly those columns.  Checks that only
need the schema read the file footer, never the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.spec import SourceSpec, SpecError


def read_raw(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The source table as stored (all columns)."""
    if spec.table is not None:
        return spark.read.table(spec.table)
    reader = spark.read.format(spec.fmt).options(**spec.options)
    if spec.fmt == "csv" and "header" not in spec.options:
        # Header row; every column read as text (no type inference pass).
        reader = reader.option("header", True)
    return reader.load(spec.path) if spec.path is not None else reader.load()


@dataclass(frozen=True)
class ColumnCheck:
    source: str
    logical: str
    physical: str
    present: bool


def check_columns(spark: SparkSession, spec: SourceSpec) -> list[ColumnCheck]:
    """One entry per mapped column: does the physical column exist (case-sensitive)?"""
    physical = set(read_raw(spark, spec).schema.fieldNames())
    return [ColumnCheck(spec.name, lg, ph, ph in physical) for lg, ph in spec.columns.items()]


def require_columns(spark: SparkSession, specs) -> None:
    """Raise before any data is read when a mapped column is missing."""
    problems = []
    for spec in specs:
        missing = [c.physical for c in check_columns(spark, spec) if not c.present]
        if spec.latest_by is not None and spec.latest_by not in read_raw(spark, spec).schema.fieldNames():
            missing.append(spec.latest_by)
        if missing:
            problems.append(f"{spec.name}: missing {missing}")
    if problems:
        raise SpecError("source columns missing: " + "; ".join(problems))


def load_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Mapped scan: logical columns in spec order.

    Order of steps: keep the latest version per id (``latest_by``), collapse
    exact repeated rows (``distinct_rows``), then keep the ``limit`` rows with
    the smallest ids.
    """
    raw = read_raw(spark, spec)
    mapped = [F.col(ph).alias(lg) for lg, ph in spec.columns.items()]
    if spec.latest_by is not None:
        id_col = spec.columns["id"]
        others = [lg for lg in spec.columns if lg != "id"]
        row = F.struct(*[F.col(spec.columns[lg]).alias(lg) for lg in others])
        latest = raw.groupBy(F.col(id_col).alias("id")).agg(F.max_by(row, F.col(spec.latest_by)).alias("_row"))
        df = latest.select("id", *[F.col(f"_row.{lg}").alias(lg) for lg in others]).select(*spec.logical)
    else:
        df = raw.select(*mapped)
    if spec.distinct_rows:
        df = df.dropDuplicates()
    if spec.limit:
        df = df.orderBy(F.col("id").asc()).limit(int(spec.limit))
    return df


def latest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    One aggregate with ``max_by``, combined before the shuffle, so arrival order
    never matters.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def source_metadata(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per table and column: position, type name, row count, non-null count.

    ``tables`` maps table name -> parquet path.  Each table is scanned once;
    all counts come from one aggregate per table.
    """
    parts = []
    for name, path in tables.items():
        df = spark.read.parquet(path)
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
        counts = df.agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, f in enumerate(fields)
        ])).alias("c")
        parts.append(counts.select(F.col("_rows").alias("row_count"), per_col).select(
            F.lit(name).alias("table_name"), "c.column_name", F.col("c.position").cast("int").alias("position"),
            "c.data_type", "row_count", "c.non_null_count",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_check(df: DataFrame, id_col: str) -> DataFrame:
    """Does ``id_col`` identify the distinct rows of ``df``?

    One row: rows (distinct rows), null_ids, repeated_ids (non-null ids on two
    or more differing rows), usable.  Two aggregations: distinct rows, then
    per-id counts, both with partial aggregation.
    """
    distinct = df.dropDuplicates()
    per_id = distinct.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.when(F.col(id_col).isNotNull() & (F.col("n") > 1), F.lit(1))).cast("bigint").alias("repeated_ids"),
    ).withColumn("usable", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0))
