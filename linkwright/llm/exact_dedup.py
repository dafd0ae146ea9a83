"""Exact deduplication by content hash, with a byte comparison inside each group.

Two texts are equal when they are identical after every white-space character
(space and U+0009 to U+000D) is deleted.  Rows are grouped by the 128-bit hash
of that normalised text.  The same aggregation carries the smallest and the
largest normalised text of each group: if their bytes are the same, so are all
in between; if not, the hash collided and the group is split by its texts'
SHA-256.  Aggregating before the shuffle sends one row per task for any number
of copies, so a group may hold any share of the rows.

Null texts count as empty.  Of equal texts the longest original (in code
points) stays, then the smallest id; a null id loses to any other.  Of rows
repeated in full, one stays.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import identified, map_texts, only_rows, table
from linkwright.session import checkpoint

WHITE_SPACE = b" \t\n\x0b\f\r"


def content_hash(bare: bytes) -> bytes:
    """The 128-bit hash of a normalised text."""
    return hashlib.md5(bare, usedforsecurity=False).digest()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hasher=content_hash) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text."""
    source = identified(docs, id_col, text_col)

    def hashes(texts: list[str]) -> dict:
        bare = [t.encode("utf-8", "replace").translate(None, WHITE_SPACE) for t in texts]
        return {"chars": [len(t) for t in texts], "hash": [hasher(b) for b in bare], "bare": bare}

    def digests(texts: list[str]) -> dict:
        out = hashes(texts)
        return out | {"text_sha256": [hashlib.sha256(b).hexdigest() for b in out["bare"]]}

    rows = map_texts(source, hashes, "chars int, hash binary, bare binary", keep=("doc_id", "text_key"))
    narrow = map_texts(source, digests, "chars int, hash binary, text_sha256 string", keep=("doc_id", "text_key"))
    # The least of (-length, null id last, id, text) stays.
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    stays = [F.min(rank).alias("stays"), F.count(F.lit(1)).alias("group_size")]

    groups = checkpoint(rows.groupBy("hash").agg(*stays, (F.min("bare") != F.max("bare")).alias("collided")))
    collided = groups.where("collided").select("hash")
    out = narrow.join(groups.where("not collided").drop("collided"), "hash")
    if not collided.isEmpty():
        apart = narrow.join(collided, "hash", "left_semi")
        out = out.unionByName(apart.join(apart.groupBy("hash", "text_sha256").agg(*stays), ["hash", "text_sha256"]))
    kept = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_key") == F.col("stays.text_key"))
    return out.select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256",
                      "text_key")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    return only_rows(docs, exact_groups(docs, id_col, text_col).where("kept"), id_col, text_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, and which of them stay."""
    return exact_groups(table(spark, folder, "documents")).drop("text_key")
