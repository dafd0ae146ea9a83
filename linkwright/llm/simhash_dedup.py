"""Near-duplicate detection by SimHash, with covering-code anchors as join keys.

Fingerprint: ASCII letters are lower-cased, words are runs without white
space, and every shingle of three words (repeats included; the whole sequence
of a shorter text) votes with the 64 bits of its XXH64.  A text without words
has fingerprint zero and is linked like any other.

Linking fingerprints that differ in at most two bits: the 64 bits are cut into
two halves, and one half of a linked pair differs in at most one bit.  In each
half the anchors are the words of a code that covers the 32-bit space within
one bit: the perfect Hamming code of length 31, with the last bit free.  A
fingerprint has one home anchor (at most one bit away) and is replicated to
every anchor within covering radius plus one, that is two bits.  So any linked
pair meets at the home anchor of either side, and the comparison is an
equi-join on the anchor.  Replicas are about 18 per half, whatever the data.

Only distinct fingerprints are compared, so copies cost nothing and one
fingerprint has a bounded number of links.  Connected components of the links
give each document the smallest id it can reach.  Null texts count as empty;
null ids come last, so only a component of null ids has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import identified, map_texts, only_rows, release_memory, table
from linkwright.operators.clusters import connected_components
from linkwright.session import checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> list[int]:
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    return [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(size)))]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per run of ``lengths`` hashes, the 64-bit number of the bits set in over half of them.

    Bits are counted in eight byte lanes at a time: 255 hashes fit a lane.
    """
    out = np.zeros(len(lengths), dtype=np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return out
    ends = np.cumsum(lengths)
    parts = [np.arange(ends[i] - lengths[i], ends[i], 255) for i in filled]
    starts = np.concatenate(parts)
    first = np.cumsum([0] + [len(p) for p in parts[:-1]])
    lanes = np.uint64(0x0101010101010101)
    half = lengths[filled].astype(np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[filled] |= (2 * counts[:, byte] > half).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(texts: list[str]) -> dict:
    """``fp``: the 64 bits of each text's SimHash as a signed number."""
    hashes = [shingle_hashes(t) for t in texts]
    lengths = np.array([len(h) for h in hashes], dtype=np.int64)
    flat = np.fromiter((x for h in hashes for x in h), dtype=np.uint64, count=int(lengths.sum()))
    return {"fp": majority_bits(flat, lengths).view(np.int64)}


# The pairs of positions 1..31 whose exclusive or is the row's number.
PAIRS = np.array([[(i, i ^ s) for i in range(1, 32) if 0 < i ^ s and i < i ^ s] for s in range(1, 32)])


def syndromes(half: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions (1 to 31) of the set bits among the low 31."""
    out = np.zeros(len(half), dtype=np.uint32)
    for i in range(1, 32):
        out ^= ((half >> np.uint32(i - 1)) & np.uint32(1)) * np.uint32(i)
    return out


def flip(half: np.ndarray, position: np.ndarray) -> np.ndarray:
    """``half`` with the bit at ``position`` (1 to 32) flipped; position 0 flips none."""
    return half ^ np.where(position > 0, np.uint32(1) << (np.maximum(position, 1) - 1).astype(np.uint32), 0).astype(np.uint32)


def home_anchor(half: np.ndarray) -> np.ndarray:
    return flip(half, syndromes(half))


def near_anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within two bits of each number."""
    s = syndromes(half)
    rows, home = np.arange(len(half)), flip(half, s)
    off = np.flatnonzero(s)
    pairs = PAIRS[s[off] - 1]
    far = flip(flip(half[off][:, None], pairs[:, :, 0]), pairs[:, :, 1])
    last = np.full(len(half), 32)
    return (np.concatenate([rows, rows, np.repeat(off, far.shape[1])]),
            np.concatenate([home, flip(home, last), far.ravel()]))


def _halves(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    fp = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    bits = fp.view(np.uint64)
    yield 0, fp, (bits & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    yield 1, fp, (bits >> np.uint64(32)).astype(np.uint32)


def _anchored(part: int, anchors: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.int64) * 2 + part), pa.array(fp)], names=["anchor", "fp"])


def _homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for part, fp, half in _halves(batch):
            yield _anchored(part, home_anchor(half), fp)


def _replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for part, fp, half in _halves(batch):
            rows, anchors = near_anchors(half)
            yield _anchored(part, anchors, fp[rows])


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) for the distinct fingerprints ``fp`` that differ in at most ``max_bits`` (two or fewer) bits."""
    if max_bits not in (0, 1, 2):
        raise ValueError("anchors cover differences of two bits at most")
    home = distinct.select("fp").mapInArrow(_homes, "anchor bigint, src bigint")
    near = distinct.select("fp").mapInArrow(_replicas, "anchor bigint, dst bigint")
    close = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return home.join(near, (home["anchor"] == near["anchor"]) & close).select("src", "dst").distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id, and whether it is the row that stays of its component."""
    rows = checkpoint(map_texts(identified(docs, id_col, text_col), fingerprints, "fp bigint", keep=("doc_id", "text_key")))
    # The least of (null id last, id, text) stays.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct = checkpoint(rows.groupBy("fp").agg(F.min(rank).alias("least")))
    joined = connected_components(links(distinct, max_bits))
    members = distinct.join(joined.select(F.col("node").alias("fp"), "component"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = members.groupBy("component").agg(F.min("least").alias("stays"))
    named = members.join(least, "component").select("fp", "stays")
    kept = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_key") == F.col("stays.text_key"))
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("stays.doc_id").alias("component_id"), kept.alias("kept"), "text_key")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, with all its columns."""
    return only_rows(docs, near_groups(docs, id_col, text_col, max_bits).where("kept"), id_col, text_col)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_groups(table(spark, folder, "documents")).drop("text_key")
