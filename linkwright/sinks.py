"""Writing results: parquet tables, CSV exports, per-comparison bookkeeping.

A result is written once, as parquet; the row count comes from the written
files and the CSV export reads the written table, so the matching plan runs
exactly once per result.  Empty results are not kept as tables (the folder
this call just wrote is removed again) unless ``keep_empty`` asks for an
empty table with the full schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_PREFIX = "linkage"


def safe_name(name: str) -> str:
    """Table-name form: '-' and spaces become '_'."""
    return re.sub(r"[- ]", "_", name)


def best_first(df: DataFrame) -> DataFrame:
    """Rows by score, best first, ties by the two record ids."""
    ids = [c for c in df.columns if c.endswith("_id") or "_id_" in c][:2]
    return df.orderBy(F.col("total_score").desc(), *[F.col(c).asc() for c in ids])


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module has just written (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, *, keep_empty: bool = True) -> int:
    """Write ``df`` as parquet at ``path``, replacing what is there; return rows."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    rows = written.count()
    if rows == 0 and not keep_empty:
        _delete_own(spark, path)
    return rows


def export_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header row, replaced on rerun."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_result(df: DataFrame, results_dir: str, name: str, *, table_prefix: str = "linkage",
                 save_table: bool = True, csv: bool = True, keep_empty: bool = False, order=None) -> dict:
    """Write one named result: table ``<results_dir>/<prefix>_<name>``, CSV
    folder ``<results_dir>/csv/linkage_<name>``.

    ``order`` (a function of a DataFrame, such as :func:`best_first`) sorts both.
    Returns a status dict: status OK / SKIPPED_EMPTY, table_name, csv_name,
    rows, paths.  The CSV name always uses the fixed ``linkage_`` prefix.
    """
    spark = df.sparkSession
    table_name = f"{table_prefix}_{safe_name(name)}" if table_prefix else safe_name(name)
    csv_name = f"{CSV_PREFIX}_{name}"
    table_path = f"{results_dir}/{table_name}"
    order = order or (lambda rows: rows)
    rows = write_table(order(df), table_path, keep_empty=keep_empty)
    if rows == 0 and not keep_empty:
        return {"comparison": name, "status": "SKIPPED_EMPTY", "table_name": None, "csv_name": None,
                "rows": 0, "table_path": None, "csv_path": None}
    csv_path = None
    if csv:
        csv_path = f"{results_dir}/csv/{csv_name}"
        export_csv(order(spark.read.parquet(table_path)), csv_path)
    if not save_table:
        _delete_own(spark, table_path)
        table_path = None
    return {"comparison": name, "status": "OK", "table_name": table_name if save_table else None,
            "csv_name": csv_name if csv else None, "rows": rows, "table_path": table_path, "csv_path": csv_path}


def read_csv_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
