"""Reading document tables and running per-text functions over them."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Characters of text a task holds at once besides the batch it was handed.
SLICE_CHARS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def release_memory() -> None:
    """Free what earlier tasks left in this Python process.

    Functions that travel by value come with their own module globals, models
    included, in reference cycles; a worker process runs many tasks.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, function: Callable[[list[str]], dict], schema: str, text_col: str = "text",
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with what ``function`` makes of its text.

    ``function`` gets a list of texts (null counts as empty) and returns one
    sequence per column of ``schema``, in the order of the texts.
    """
    made = StructType.fromDDL(schema)
    kept = [StructField(c, docs.schema[c].dataType, True) for c in keep]
    out = StructType(kept + made.fields)
    types = arrow_types(made)
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            texts = [t or "" for t in batch.column(n).to_pylist()]
            for start, end in slices(texts):
                columns = function(texts[start:end])
                arrays = [batch.column(i).slice(start, end - start) for i in range(n)]
                arrays += [pa.array(columns[name], type=kind) for name, kind in types]
                yield pa.RecordBatch.from_arrays(arrays, names=out.fieldNames())

    return docs.select(*[F.col(c) for c in keep], F.col(text_col)).mapInArrow(run, out)


def arrow_types(schema: StructType) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [(f.name, to_arrow_type(f.dataType)) for f in schema.fields]


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text and ``text_key``, a hash that tells rows of one id (or none) apart."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("text_key"))


def only_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` named by ``chosen`` (doc_id, text_key), each once, with all their columns."""
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                        F.xxhash64(F.col(text_col)).alias("text_key"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["text_key"] == chosen["text_key"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """doc_id, text and ``label`` (0 or 1) of at most ``limit`` labelled documents to learn from.

    The rows are those whose ids come first by hash, held-out ones left out.
    Only their ids and labels are broadcast; the texts stay where they are.
    """
    usable = F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id"))
    chosen = (labels.where(usable).groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights of a small logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
