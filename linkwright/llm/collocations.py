"""Phrases whose words stand together more often than chance: collocations of two to five words.

Everything is counted per language.  A phrase is scored by its weakest cut: with
``a`` occurrences of the phrase, ``l`` and ``r`` of the parts before and after the
cut, and ``n`` words in all, that is the least of 1000 a n / (l r), rounded down.

1. Words and pairs of neighbours are counted over all texts.  Only pairs that are
   frequent can be part of a frequent phrase.  They are marked in a bitmap of
   fixed size: pairs that share a mark cost time, never a phrase.
2. Every run of up to five words over marked pairs is a path of words.  A task
   sorts its paths and builds an acyclic automaton from them, in which each path
   adds only the steps it doesn't share with the one before; a step weighs as many
   occurrences as pass it.  The automaton is cut by ranges of its first two words.
3. Per range the automata of all tasks are united and equal steps' weights summed.
   The frequent ones are the candidates.
4. Composing the automaton with itself looks up the parts: each cut of a candidate
   joins the weights of both its parts.

Texts are cut at the signs of BREAKS and at line ends into pieces, and these at
spaces and tabs into words; ASCII capitals count as small letters.  Words are told
apart by 64-bit hashes.  Null texts are empty, a null language is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwright.llm.documents import SLICE_CHARS, release_memory, slices, table
from linkwright.llm.hashing import FACTOR, code_points, mixed, run_hashes
from linkwright.session import checkpoint, shuffle_partitions

BREAKS = ".,;:!?\n\x0b\x0c\r"
LONGEST = 5                  # words of a phrase
LEAST_COUNT = 100
ABSORBED = 100               # percent of a phrase's occurrences in a longer one that make it superfluous
TOP = 2_000                  # phrases reported per language
MARKS = 1 << 27              # bits of the bitmap of frequent pairs, 16 MB
TASK_WORDS = 1_500_000       # words counted or sorted at once
RANGE_WORDS = 2_000_000      # words of text per range of the united automaton


def short_parts(text: str, limit: int = SLICE_CHARS) -> Iterator[str]:
    """A very long text in parts that end at a break."""
    start = 0
    while len(text) - start > limit:
        end = max(text.rfind(sign, start, start + limit) for sign in BREAKS)
        if end < 0:
            found = re.compile(f"[{BREAKS}]").search(text, start + limit)
            if not found:
                break
            end = found.start()
        yield text[start:end]
        start = end + 1
    yield text[start:]


class Words:
    """The words of some texts: ``codes``, their start and end among the code ``points``, their text's
    number ``doc``, and whether the next word follows in the same piece (``linked``)."""

    def __init__(self, texts: list[str], languages: np.ndarray):
        self.points, first = code_points(texts)
        signs = np.zeros(128, np.int8)
        signs[[ord(c) for c in BREAKS]] = 2
        signs[[32, 9]] = 1
        kinds = np.where(self.points < 128, signs[self.points & 127], 0)
        self.starts, self.ends, hashes = run_hashes(self.points, kinds == 0)
        self.doc = np.searchsorted(first, self.starts, side="right") - 1
        self.codes = mixed(hashes ^ languages[self.doc])
        breaks = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.linked = np.append(breaks[1:] == breaks[:-1], False)[:len(breaks)]

    def pairs(self) -> np.ndarray:
        """A code for each word with the next one; only that of linked words has a meaning."""
        return mixed(self.codes * FACTOR + np.roll(self.codes, -1))

    def spelled(self, at: np.ndarray) -> list[str]:
        return [self.points[a:b].tobytes().decode("utf-32-le") for a, b in zip(self.starts[at], self.ends[at])]


def over_words(function: Callable[[Iterator[list[Words]]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function over groups of about TASK_WORDS words as one over batches of (language's code, text)."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Words]]:
        held, n = [], 0
        for batch in batches:
            rows = [(code, part) for code, text in zip(*(c.to_pylist() for c in batch.columns)) for part in short_parts(text or "")]
            languages, texts = np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64), [r[1] for r in rows]
            for start, end in slices(texts):
                held.append((Words(texts[start:end], languages[start:end]), languages[start:end]))
                n += len(held[-1][0].codes)
                if n >= TASK_WORDS:
                    yield held
                    held, n = [], 0
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from function(groups(batches))

    return run


def count_words_and_pairs(groups: Iterator[list]) -> Iterator[pa.RecordBatch]:
    """(code, n) of the words, the linked pairs, and under each language's own code all its words."""
    for held in groups:
        parts = [np.concatenate([w.codes, w.pairs()[w.linked], languages[w.doc]]) for w, languages in held]
        codes, n = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))], names=["code", "n"])


def bitmap(codes: DataFrame) -> bytes:
    """MARKS bits, those set that the numbers in ``code`` fall on."""
    place = F.pmod("code", F.lit(MARKS)) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out, size = bytearray(MARKS // 8), 4096
    for row in parts:
        out[(row["part"] - 1) * size:row["part"] * size] = row["bits"]
    return bytes(out)


def automaton(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The steps of sorted ``paths`` (a row each, 0 past the end): row that adds the step, depth, word, weight."""
    new = np.logical_or.accumulate(paths != np.roll(paths, 1, axis=0), axis=1)
    new[:1] = True
    sums = np.append(0, np.cumsum(weights))
    passing = np.zeros(paths.shape, np.int64)
    for depth in range(paths.shape[1]):
        starts = np.flatnonzero(new[:, depth])
        passing[starts, depth] = np.diff(np.append(sums[starts], sums[-1]))
    row, depth = np.nonzero(new & (paths != 0))
    return row, depth.astype(np.uint8), paths[row, depth], passing[row, depth]


def paths_of(depth: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The words from the start to each step of an automaton."""
    out = np.zeros((len(depth), LONGEST), np.uint64)
    at = np.arange(len(depth))
    for d in range(LONGEST):
        last = np.maximum.accumulate(np.where(depth == d, at, 0))
        out[:, d] = np.where(depth >= d, word[last], 0)
    return out


def by_order(paths: np.ndarray, *before: np.ndarray) -> np.ndarray:
    return np.lexsort([*paths.T[::-1], *before])


def build_automata(marks, ranges: int) -> Callable:
    """Per group of texts and range of first pairs: the automaton of the paths over marked pairs, and the spelling of words."""
    def run(groups: Iterator[list]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marks.value, np.uint8)
        for held in groups:
            paths, places, codes, spelled, languages = [], [], [], [], []
            for words, own in held:
                pairs = words.pairs()
                mark = (pairs % np.uint64(MARKS)).astype(np.int64)
                joined = words.linked & (bits[mark >> 3] >> (mark & 7).astype(np.uint8) & 1).astype(bool)
                start = np.flatnonzero(joined)
                path, inside = np.zeros((len(start), LONGEST), np.uint64), np.ones(len(start), bool)
                for d in range(LONGEST):
                    path[inside, d] = words.codes[start[inside] + d]
                    inside[inside] = joined[start[inside] + d]
                paths.append(path)
                places.append(mixed(pairs[start]) % np.uint64(ranges))
                code, at = np.unique(words.codes[np.union1d(start, start + 1)], return_index=True)
                at = np.union1d(start, start + 1)[at]
                codes.append(code)
                spelled += words.spelled(at)
                languages.append(own[words.doc[at]])
            path, place = np.concatenate(paths), np.concatenate(places)
            order = by_order(path, place)
            path, place = path[order], place[order]
            code, once = np.unique(np.concatenate(codes), return_index=True)
            language, home = np.concatenate(languages)[once], code % np.uint64(ranges)
            for p in np.union1d(place, home):
                a, b = np.searchsorted(place, [p, p + np.uint64(1)])
                _, depth, word, weight = automaton(path[a:b], np.ones(b - a, np.int64))
                own = np.flatnonzero(home == p)
                cells = [depth.tobytes(), word.tobytes(), weight.tobytes(), code[own].tobytes(), language[own].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([int(p)], pa.int64()), *(pa.array([c], pa.binary()) for c in cells),
                                                  pa.array([[spelled[i] for i in once[own]]], pa.list_(pa.string()))],
                                                 names=["place", "depth", "word", "weight", "code", "language", "spelled"])
    return run


def unite(rows: pa.Table) -> pa.Table:
    """The frequent paths of a range's automata with their summed weights, and each of its words' spelling once."""
    release_memory()
    read = lambda name, kind: [np.frombuffer(c, kind) for c in rows[name].to_pylist()]
    paths = np.concatenate([paths_of(d, w) for d, w in zip(read("depth", np.uint8), read("word", np.uint64))])
    weights = np.concatenate(read("weight", np.int64))
    order = by_order(paths)
    paths, weights = paths[order], weights[order]
    starts = np.flatnonzero(np.append(True, (paths[1:] != paths[:-1]).any(axis=1))[:len(paths)])
    n = np.add.reduceat(weights, starts) if len(starts) else weights
    frequent = (n >= LEAST_COUNT) & (paths[starts, 1] != 0)
    phrases, n = paths[starts[frequent]], n[frequent]
    code, once = np.unique(np.concatenate(read("code", np.uint64)), return_index=True)
    language = np.concatenate(read("language", np.int64))[once]
    spelled = rows["spelled"].combine_chunks().flatten().take(pa.array(once))
    words = [p[p != 0].view(np.int64).tolist() for p in phrases] + code.view(np.int64)[:, None].tolist()
    empty = [None] * len(phrases)
    return pa.table({"words": pa.array(words, pa.list_(pa.int64())), "n": pa.array(n.tolist() + [None] * len(code), pa.int64()),
                     "language": pa.array(empty + language.tolist(), pa.int64()), "spelled": pa.array(empty + spelled.to_pylist(), pa.string())})


def score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 a n / (l r), rounded down, in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(a * 1000) * wide(n), wide(left) * wide(right))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score."""
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    source = docs.select(F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"))
    counted = source.mapInArrow(over_words(count_words_and_pairs), "code bigint, n bigint")
    # Each task has added up its own rows, so they are dealt out before the next sum.
    counted = counted.repartition(shuffle_partitions(spark), "code")
    frequent = checkpoint(counted.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))
    totals = docs.select(lang.alias("lang")).distinct().withColumn("code", F.xxhash64("lang")).join(frequent, "code")
    totals = totals.select("lang", F.col("code").alias("language"), F.col("n").alias("total"))

    marks = spark.sparkContext.broadcast(bitmap(frequent))
    ranges = max(shuffle_partitions(spark), (totals.agg(F.sum("total")).first()[0] or 0) // RANGE_WORDS)
    sent = source.mapInArrow(over_words(build_automata(marks, ranges)), "place bigint, depth binary, word binary, weight binary, "
                             "code binary, language binary, spelled array<string>")
    united = checkpoint(sent.groupBy("place").applyInArrow(unite, "words array<bigint>, n bigint, language bigint, spelled string"))
    phrases = united.where("n is not null").select("words", F.col("n").alias("a"))
    spelled = united.where("n is null").select(F.col("words")[0].alias("code"), "language", "spelled")

    parts = phrases.unionByName(spelled.join(frequent, "code").select(F.array("code").alias("words"), F.col("n").alias("a")))
    # A phrase is superfluous if one more word before or after it is nearly always there.
    size = F.size("words")
    longer = phrases.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), F.col("a").alias("longer"))
    longest = longer.groupBy("words").agg(F.max("longer").alias("longer"))
    left = phrases.join(longest, "words", "left").where(F.coalesce(100 * F.col("longer") < ABSORBED * F.col("a"), F.lit(True))).drop("longer")

    cuts = left.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"before": F.slice("words", F.lit(1), F.col("k")), "after": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(parts.select(F.col("words").alias("before"), F.col("a").alias("l")), "before")
    cuts = cuts.join(parts.select(F.col("words").alias("after"), F.col("a").alias("r")), "after")
    text = left.select("words", F.posexplode("words").alias("at", "code")).join(spelled, "code")
    text = text.groupBy("words").agg(F.max("language").alias("language"), F.array_sort(F.collect_list(F.struct("at", "spelled"))).alias("text"))
    rows = cuts.join(text, "words").join(totals, "language").withColumn("score", score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    rows = rows.groupBy("lang", F.array_join("text.spelled", " ").alias("phrase"), "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = rows.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each share first, so that no task sorts a whole language.
    order, share = [F.desc("score"), F.desc("a"), F.asc("phrase")], F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(spark)))
    for keys in (["lang", share], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return collocations(table(spark, folder, "documents"))
