"""Document fingerprints that tell how much of one document is in another, however long either is.

A text is the set of its shingles of five words.  Its fingerprint keeps each
shingle whose 64-bit hash is below a fixed fraction of all hashes.  So a shingle
is kept in every document or in none, a long text has more hashes than a short
one, and the share of kept hashes that two fingerprints have in common estimates
the share of common shingles.  The fingerprint of two texts together is the union
of theirs.

A text that keeps no hash by this rule keeps its least one, so that short texts
have fingerprints too.  Fewer than five words are one shingle.  Words are runs
without white space (space and U+0009 to U+000D), ASCII capitals count as small
letters.  Null texts count as empty; a text without words has an empty
fingerprint, which equals any other empty one.

Written out, a fingerprint is its hashes in order, 16 hexadecimal digits each,
with a space between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkwright.llm.documents import release_memory, slices
from linkwright.llm.hashing import FACTOR, code_points, mixed, run_hashes

SHINGLE_WORDS = 5
ONE_IN = 8                                  # the fraction of the shingles that is kept
LIMIT = np.uint64((1 << 64) // ONE_IN)
LIMIT_DIGITS = f"{(1 << 64) // ONE_IN:016x}"


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle and the number of its text, in order."""
    codes, first = code_points(texts)
    starts, _, words = run_hashes(codes, (codes != 32) & ((codes < 9) | (codes > 13)))
    doc = np.searchsorted(first, starts, side="right") - 1
    ends = np.searchsorted(doc, doc, side="right")
    at = np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for _ in range(SHINGLE_WORDS):
        sums = sums * FACTOR + np.where(at < ends, words[np.minimum(at, len(words) - 1)], 0).astype(np.uint64)
        at += 1
    is_first = np.append(True, doc[1:] != doc[:-1])[:len(doc)]
    whole = (at <= ends) | is_first
    return mixed(sums[whole]), doc[whole]


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's fingerprint, written out."""
    hashes, doc = shingle_hashes(texts)
    order = np.lexsort([hashes, doc])
    hashes, doc = hashes[order], doc[order]
    starts_text = np.append(True, doc[1:] != doc[:-1])[:len(doc)]
    # The least hash of a text is the first; others must be below the limit and not repeat the one before.
    kept = starts_text | ((hashes < LIMIT) & np.append(True, hashes[1:] != hashes[:-1])[:len(doc)])
    hashes, doc = hashes[kept], doc[kept]
    edges = np.searchsorted(doc, np.arange(len(texts) + 1))
    digits = hashes.astype(">u8").tobytes().hex(" ", 8)
    return [digits[17 * a:max(0, 17 * b - 1)] if b > a else "" for a, b in zip(edges, edges[1:])]


def with_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each row with fingerprints; ``columns`` maps a text column to the name of its fingerprint."""
    schema = StructType([docs.schema[c] for c in keep] + [StructField(name, StringType()) for name in columns.values()])
    names, n = schema.fieldNames(), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            made = []
            for column in batch.columns[n:]:
                texts = [t or "" for t in column.to_pylist()]
                made.append(pa.array([f for start, end in slices(texts) for f in fingerprints(texts[start:end])], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *made], names=names)

    return docs.select(*keep, *columns).mapInArrow(run, schema)


def _hashes(fingerprint: Column) -> Column:
    return F.filter(F.split(fingerprint, " "), lambda h: h != "")


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.size(whole) == 0, 1.0).otherwise(F.size(part) / F.size(whole))


def likeness(a: Column, b: Column) -> Column:
    """The share of the shingles of either text that both have, estimated from their fingerprints: 1 for equal texts."""
    return _share(F.array_intersect(_hashes(a), _hashes(b)), F.array_union(_hashes(a), _hashes(b)))


def containment(a: Column, b: Column) -> Column:
    """The share of the first text's shingles that are in the second one: 1 for an empty text."""
    return _share(F.array_intersect(_hashes(a), _hashes(b)), _hashes(a))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of both texts together, without shingles across their border."""
    both = F.array_sort(F.array_union(_hashes(a), _hashes(b)))
    return F.array_join(F.concat(F.slice(both, 1, 1), F.filter(F.slice(both, F.lit(2), F.greatest(F.size(both), F.lit(1))), lambda h: h < LIMIT_DIGITS)), " ")
