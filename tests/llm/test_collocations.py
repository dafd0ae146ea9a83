"""Collocations against phrases counted one by one, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from linkwright.llm import collocations as col


def plain_collocations(rows, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= 100}
        inside = {(p[i:j], a) for p, a in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        rated = []
        for p, a in found.items():
            if (p, a) in inside:
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:top])]
    return sorted(out)


def test_equal_phrases_counted_one_by_one(spark):
    r = random.Random(2)
    # Short words, so that phrases, ties and overlaps ("a a a") are frequent; and passages that always stand together.
    signs = [" ", " ", "  ", "\t", ", ", ".", "\n", " ;", "\r\n", "\xa0", " ? "]
    rows = []
    for lang in ("en", "de", None, "und"):
        for _ in range(60):
            words = r.choices(["a", "B", "c", "of the", "New York City", "ä", "日本", "once upon a time there was"], [9, 5, 5, 4, 3, 2, 1, 2], k=r.randrange(150))
            rows.append((lang, "".join(w + r.choice(signs) for w in words)))
    rows += [("en", None), ("en", ""), ("fr", "one two"), ("en", "long text " * 2_000), ("en", "x" * 30_000)]
    docs = spark.createDataFrame([(i, *row, "a", "n") for i, row in enumerate(rows)], "doc_id long, lang string, text string, words string, n string")
    want = plain_collocations(rows, 40)
    assert sorted(map(tuple, col.collocations(docs, top=40).collect())) == want and len(want) > 30


def test_automaton_weighs_every_step():
    r = random.Random(6)
    paths = np.array([[r.randrange(1, 4) if i < n else 0 for i in range(col.LONGEST)] for n in (r.randrange(2, 6) for _ in range(500))], dtype=np.uint64)
    weights = np.array([r.randrange(1, 9) for _ in paths])
    order = col.by_order(paths)
    _, depth, word, weight = col.automaton(paths[order], weights[order])
    want = Counter()
    for path, w in zip(paths.tolist(), weights.tolist()):
        for k in range(1, col.LONGEST + 1):
            if path[k - 1]:
                want[tuple(path[:k])] += w
    got = {tuple(x for x in p if x): w for p, w in zip(col.paths_of(depth, word).tolist(), weight.tolist())}
    assert got == want and len(got) == len(depth)


def test_long_texts_are_cut_at_breaks():
    text = "ab cd. ef gh, ij " * 40 + "x" * 200 + "!end"
    parts = list(col.short_parts(text, 50))
    assert re.split(f"[{col.BREAKS}]", ".".join(parts)) == re.split(f"[{col.BREAKS}]", text) and len(parts) > 10


def test_scores_are_exact(spark):
    rows = [(10 ** 12, 10 ** 13, 3 * 10 ** 12, 7 * 10 ** 12 + 1), (100, 999, 101, 103)]
    made = spark.createDataFrame(rows, "a long, n long, l long, r long")
    assert [r[0] for r in made.select(col.score(made.a, made.n, made.l, made.r)).collect()] == [1000 * a * n // (x * y) for a, n, x, y in rows]


def test_empty_table(spark):
    assert col.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
