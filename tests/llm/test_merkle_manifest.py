"""The manifest against a plain tree built in memory, on small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linkwright.llm import merkle_manifest
from linkwright.llm.merkle_manifest import leaf_hash, manifest, proof_digest, verified

SCHEMA = "doc_id long, source string, text string, node string, branch string"
COLUMNS = ["doc_id", "source", "text"]


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([joined(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def plain_path(tree, i):
    out = []
    for level in tree[:-1]:
        start = i // 3 * 3
        out.append(("".join(level[start:i]), "".join(level[i + 1:start + 3])))
        i //= 3
    return out


def plain_manifest(rows):
    """(leaf, subroot, root, path) of each row, sorted by source, id and leaf."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(plain_leaf(row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree(groups[name]) for name in names]
    top = plain_tree([t[-1][0] for t in trees])
    return [(leaf, t[-1][0], top[-1][0], plain_path(t, i) + plain_path(top, j)) for j, t in enumerate(trees) for i, leaf in enumerate(t[0])]


@pytest.mark.parametrize("in_memory", [50_000, 8])
@pytest.mark.parametrize("shares", [{"a": 1}, {None: 1, "": 2, "ä": 3, "z": 4, "b": 29, "B": 10}])
def test_equals_a_plain_tree(spark, shares, in_memory, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "NODES_PER_TASK", in_memory)
    rows = [(i * 7 % 101, source, f"text {i}") for source, n in shares.items() for i in range(n)]
    rows += [(None, "a", None), (None, "a", ""), (3, "a", "same"), (3, "a", "same"), (4, "a", "long \n" * 50_000)] if len(shares) > 1 else []
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = verified(manifest(docs, COLUMNS, carry={"received": leaf_hash([F.col(c) for c in COLUMNS])}))
    got = got.withColumn("proof", proof_digest(F.col("path"))).collect()
    want = plain_manifest(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    plain = [(leaf, sub, root, [p for p in path], joined(*[b + a for b, a in path])) for leaf, sub, root, path in want]
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]], r["proof"]) for r in got) == sorted(plain)


def test_finds_altered_rows(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", None if i == 5 else f"row {i}", None, None) for i in range(40)], SCHEMA)
    text = F.when(F.col("doc_id").isin(4, 5, 11), F.concat(F.coalesce("text", F.lit("")), F.lit(""))).otherwise(F.col("text"))
    text = F.when(F.col("doc_id") == 11, F.lit("changed")).otherwise(text)
    rows = verified(manifest(docs, COLUMNS, carry={"received": leaf_hash([F.col("doc_id"), F.col("source"), text])})).collect()
    # Row 4 is as it was, row 5 is empty text instead of null.
    assert sorted(r["doc_id"] for r in rows if not r["verified"]) == [5, 11]


def test_empty_table(spark):
    rows = manifest(spark.createDataFrame([], SCHEMA), COLUMNS, carry={"received": F.lit("x")})
    assert rows.columns == ["doc_id", "leaf", "subroot", "root", "path", "received"] and verified(rows).count() == 0
