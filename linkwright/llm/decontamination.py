"""Benchmark decontamination: find training texts that hold test items.

The test items are an inverted index with BM25 impacts, each divided by the
item's own full score, so 1.0 means that a passage has every word of the item.
Every document is cut into overlapping passages that are long enough to hold
any item whole, and each passage is a query: block-max WAND returns all items
whose score reaches the threshold.  A retrieved item counts as found when the
passage also has at least the same share of the five-word shingles of its
question and of its answer.

Words are runs of letters, digits and underscores in lower case.  An item
without its own answer column is split at its last sentence.  Items without a
word are never found; null and empty texts hold none.  The index travels to
the tasks in blocks of at most about ``BLOCK_ITEMS`` items, and the documents
are read once per block, never shuffled.

The same bound on scores tells which passages are worth a query.  Each item's
words are dealt into groups, rarest first, each of which carries more than the
share that a passage may miss.  A passage that reaches the threshold has a word
of every group; a passage for which no item has this is not queried.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.documents import map_texts, table

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+")
SHINGLE_WORDS = 5
THRESHOLD = 0.8
K1, B = 1.2, 0.75
BLOCK_ITEMS = 5_000
POSTING_BLOCK = 32


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


class Postings:
    """One word's items in order, with their impacts and the greatest impact of each block."""

    def __init__(self, items: list[int], impacts: list[float]):
        self.items, self.impacts = items, impacts
        self.peaks = [max(impacts[i:i + POSTING_BLOCK]) for i in range(0, len(items), POSTING_BLOCK)]
        self.peak = max(impacts)


class TestIndex:
    """Items as (id, question words, answer words); the number of items that
    have each word, and of all items, come from the whole benchmark."""

    def __init__(self, items: list[tuple], frequency: dict[str, int], total: int, threshold: float = THRESHOLD):
        self.items, self.threshold = items, threshold
        bodies = [q + a for _, q, a in items]
        self.longest = max(map(len, bodies), default=1)
        mean = sum(map(len, bodies)) / max(1, len(bodies))
        found: dict[str, tuple[list[int], list[float]]] = {}
        self.groups: list[list[list[str]]] = []
        self.telling: dict[str, list[int]] = {}
        for number, body in enumerate(bodies):
            counts: dict[str, int] = {}
            for w in body:
                counts[w] = counts.get(w, 0) + 1
            norm = K1 * (1 - B + B * len(body) / mean)
            impact = {w: math.log(1 + (total - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                      for w, n in counts.items()}
            full = sum(impact.values())
            groups, group, held = [], [], 0.0
            for w in sorted(impact, key=lambda w: (frequency[w], w)):
                group.append(w)
                held += impact[w]
                if held > (1 - threshold + 1e-6) * full:
                    groups.append(group)
                    group, held = [], 0.0
            self.groups.append(groups[1:])
            for w in groups[0]:
                self.telling.setdefault(w, []).append(number)
            for w, value in impact.items():
                numbers, impacts = found.setdefault(w, ([], []))
                numbers.append(number)
                impacts.append(value / full)
        self.postings = {w: Postings(*p) for w, p in found.items()}

    def search(self, passage: set[str]) -> list[tuple[int, float]]:
        """All items that score at least the threshold, by block-max WAND."""
        need = self.threshold - 1e-9
        lists = [self.postings[w] for w in passage if w in self.postings]
        at = [0] * len(lists)
        open_lists = list(range(len(lists)))
        out = []
        while open_lists:
            open_lists.sort(key=lambda i: lists[i].items[at[i]])
            bound = 0.0
            pivot = next((k for k, i in enumerate(open_lists) if (bound := bound + lists[i].peak) >= need), None)
            if pivot is None:
                break
            item = lists[open_lists[pivot]].items[at[open_lists[pivot]]]
            while pivot + 1 < len(open_lists) and lists[open_lists[pivot + 1]].items[at[open_lists[pivot + 1]]] == item:
                pivot += 1
            # The blocks that would hold the item bound its score, up to the nearest block end.
            peak, end = 0.0, len(self.items)
            for i in open_lists[:pivot + 1]:
                block = bisect_left(lists[i].items, item, at[i]) // POSTING_BLOCK
                if block < len(lists[i].peaks):
                    peak += lists[i].peaks[block]
                    last = min((block + 1) * POSTING_BLOCK, len(lists[i].items)) - 1
                    end = min(end, lists[i].items[last] + 1)
            if pivot + 1 < len(open_lists):
                end = min(end, lists[open_lists[pivot + 1]].items[at[open_lists[pivot + 1]]])
            if peak < need:
                target = max(end, item + 1)
            else:
                score = 0.0
                for i in open_lists[:pivot + 1]:
                    at[i] = bisect_left(lists[i].items, item, at[i])
                    if at[i] < len(lists[i].items) and lists[i].items[at[i]] == item:
                        score += lists[i].impacts[at[i]]
                if score >= need:
                    out.append((item, score))
                target = item + 1
            for i in open_lists[:pivot + 1]:
                at[i] = bisect_left(lists[i].items, target, at[i])
            open_lists = [i for i in open_lists if at[i] < len(lists[i].items)]
        return out

    def worth_a_query(self, passage: set[str]) -> bool:
        """Whether some item has a word of each of its groups in the passage."""
        return any(all(not passage.isdisjoint(group) for group in self.groups[number])
                   for word in self.telling.keys() & passage for number in self.telling[word])

    def find(self, text: str) -> list[dict]:
        """The items that ``text`` holds, with the scores of their best passage."""
        words = words_of(text)
        if not self.worth_a_query(set(words)):
            return []
        best: dict[int, dict] = {}
        for start in range(0, max(1, len(words) - self.longest), self.longest):
            passage = words[start:start + 2 * self.longest]
            known = set(passage)
            if not self.worth_a_query(known):
                continue
            for number, score in self.search(known):
                item_id, question, answer = self.items[number]
                shares = [self._share(part, passage) for part in (question, answer)]
                if min(shares) >= self.threshold and score > best.get(number, {"score": 0})["score"]:
                    best[number] = {"item_id": item_id, "score": min(score, 1.0), "question_overlap": shares[0], "answer_overlap": shares[1]}
        return [best[n] for n in sorted(best)]

    @staticmethod
    def _share(part: list[str], passage: list[str]) -> float:
        if not part:
            return 1.0
        size = min(SHINGLE_WORDS, len(part))
        wanted = shingles(part, size)
        return len(wanted & shingles(passage, size)) / len(wanted)


def _item_words(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> DataFrame:
    """item_id, question and answer as words; repeated items once, those without words dropped."""
    def split(texts: list[str]) -> dict:
        sentences = [SENTENCE_END.split(t.strip()) for t in texts]
        whole = [(words_of(t), []) for t in texts]
        parts = [(words_of(" ".join(s[:-1])), words_of(s[-1])) for s in sentences] if answer_col is None else whole
        return {"question": [q or a for q, a in parts], "answer": [a if q else [] for q, a in parts]}

    named = [F.col(id_col).alias("item_id"), F.col(question_col).alias("text")]
    if answer_col is None:
        out = map_texts(items.select(*named), split, "question array<string>, answer array<string>", keep=("item_id",))
    else:
        both = items.select(*named, F.col(answer_col).alias("other"))
        first = map_texts(both, split, "question array<string>, answer array<string>", keep=("item_id", "other")).drop("answer")
        out = map_texts(first, lambda t: {"answer": [words_of(x) for x in t]}, "answer array<string>", "other", ("item_id", "question"))
    return out.where(F.size("question") + F.size("answer") > 0).distinct()


def test_indexes(items: DataFrame, id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                 threshold: float = THRESHOLD, block_items: int = BLOCK_ITEMS) -> list[TestIndex]:
    """The inverted index of the test items, in blocks of about ``block_items``."""
    words = _item_words(items, id_col, question_col, answer_col).persist()
    term = F.explode(F.array_distinct(F.concat("question", "answer"))).alias("term")
    frequency = words.select(term).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = words.count()
    blocks = max(1, math.ceil(total / block_items))
    out = []
    for k in range(blocks):
        block = words.where(F.pmod(F.xxhash64("question", "answer"), F.lit(blocks)) == k)
        held = frequency.join(block.select(term).distinct(), "term", "left_semi")
        rows = sorted(((r["item_id"], r["question"], r["answer"]) for r in block.collect()), key=repr)
        out.append(TestIndex(rows, {r["term"]: r["n"] for r in held.collect()}, total, threshold))
    words.unpersist()
    return out


def _found_type(items: DataFrame, id_col: str) -> str:
    kind = items.schema[id_col].dataType.simpleString()
    return f"found array<struct<item_id:{kind},score:double,question_overlap:double,answer_overlap:double>>"


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                 threshold: float = THRESHOLD, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and test item that it holds, with the scores."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    out = None
    for index in test_indexes(items, item_id_col, question_col, answer_col, threshold, block_items):
        found = map_texts(source, lambda texts, index=index: {"found": [index.find(t) for t in texts]},
                          _found_type(items, item_id_col)).select("doc_id", F.inline("found"))
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      question_col: str = "text", answer_col: str | None = None, threshold: float = THRESHOLD,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    for index in test_indexes(items, item_id_col, question_col, answer_col, threshold, block_items):
        held = map_texts(rows, lambda texts, index=index: {"held": [bool(index.find(t)) for t in texts]}, "held boolean",
                         keep=("row",))
        rows = held.where("not held").select("row", _field("row", text_col).alias("text"))
    return rows.select("row.*")


def _field(struct: str, name: str) -> Column:
    return F.col(struct).getField(name)


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
