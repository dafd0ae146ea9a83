"""Encoding texts with a public BPE tokenizer and decoding the ids again.

The ids are those of the ``tokenizers`` library for the whole text, without
special tokens added.  The tokenizer must be one whose rules never look across
white space (this is checked), so a text is encoded run by run, and a task
encodes each distinct run only once while it remembers it.

Long unsplit runs (text without spaces, long identifiers) are encoded as a
tree: the run is cut into leaves that are encoded in parallel, and
neighbouring halves are joined.  At each join a window of tokens around it is
encoded anew and doubled until its outermost tokens are the ones that were
there: a token sequence is the tokenizer's own exactly when each pair of
neighbours is, so nothing outside such a window can change.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from linkwright.llm.documents import map_texts, table

RUN = re.compile(r"[^ \t\n\r\x0b\x0c]+")
MARKS = ".,!?"
LONG_RUN = 512             # characters from which a run is encoded as a tree
LEAF = 512                 # characters of a leaf
MEMO_RUNS = 400_000        # distinct runs a task remembers


class BpeCodec:
    """A tokenizer file, usable on the driver and, sent along, in tasks."""

    def __init__(self, definition: str):
        self.definition = definition
        self._start()

    @classmethod
    def from_file(cls, path: str) -> BpeCodec:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.definition = state["definition"]
        self._start()

    def _start(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("ab cd.") != self._whole("ab") + self._whole("cd."):
            raise ValueError("this tokenizer looks across white space")
        # Plain words may skip the tokenizer's rules when these only lower-case and split off punctuation.
        spelled = self._spelled(["Ab", "ÉŒ"]) if self.suffix else []
        self.plain = bool(spelled) and self._whole("Ab ÉŒ.") == [i for w in spelled for i in self.ending.encode(w).ids] + self._whole(".")
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def parts(self) -> dict:
        return json.loads(self.definition)

    def _merges_only(self, suffix: str) -> Tokenizer:
        """The same merges over a whole string, without any other rule."""
        model = self.parts["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        options = {"end_of_word_suffix": suffix} if suffix else {}
        return Tokenizer(BPE(model["vocab"], merges, **options))

    @cached_property
    def suffix(self) -> str:
        return self.parts["model"].get("end_of_word_suffix") or ""

    @cached_property
    def ending(self) -> Tokenizer:
        """For a word up to its end."""
        return self._merges_only(self.suffix)

    @cached_property
    def inner(self) -> Tokenizer:
        """For a stretch inside a word."""
        return self._merges_only("")

    @cached_property
    def added(self) -> re.Pattern | None:
        names = sorted((t["content"] for t in self.parts["added_tokens"]), key=len, reverse=True)
        return re.compile("|".join(map(re.escape, names))) if names else None

    def encode(self, text: str) -> list[int]:
        return self.encode_batch([text])[0]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        found = [RUN.findall(t) for t in texts]
        self._learn(set(chain.from_iterable(found)).difference(self.runs))
        packed = self.runs.__getitem__
        out = [array("I", b"".join(map(packed, runs))).tolist() for runs in found]
        if len(self.runs) > MEMO_RUNS:
            self.runs, self.words = {}, {}
        return out

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new runs, packed."""
        pack = lambda ids: array("I", ids).tobytes()
        plain, rest = [], []
        for run in new:
            word = run[:-1] if run[-1] in MARKS else run
            (plain if self.plain and word.lower().isalpha() and len(word) <= LONG_RUN else rest).append(run)
        words = [run[:-1] if run[-1] in MARKS else run for run in plain]
        spelled = self._spelled(words)
        self._learn_words([w for w in set(spelled) if w not in self.words])
        marks = {m: pack(self._whole(m)) for m in MARKS}
        for run, word in zip(plain, spelled, strict=True):
            self.runs[run] = self.words[word] + marks[run[-1]] if run[-1] in MARKS else self.words[word]
        short = [r for r in rest if len(r) <= LONG_RUN]
        for run, made in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False)):
            self.runs[run] = pack(made.ids)
        for run in rest:
            if len(run) > LONG_RUN:
                self.runs[run] = pack(self.encode_long(run))

    def _spelled(self, words: list[str]) -> list[str]:
        """Words of letters as the merges see them: normalised, each byte as one sign."""
        text = " ".join(words)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0].split("\u0120") if text else []

    def _learn_words(self, words: list[str]) -> None:
        """Encode words in one call; each ends at its only token with the word-end suffix."""
        if words:
            ids = np.array(self.ending.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.words[word] = packed[start:end]
                start = end

    @cached_property
    def tokens(self) -> list[str]:
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    @cached_property
    def ends_word(self) -> np.ndarray:
        return np.array([t.endswith(self.suffix) for t in self.tokens])

    def encode_long(self, run: str) -> list[int]:
        """A run without spaces: its words by the tokenizer's own rules, long ones as a tree."""
        ids: list[int] = []
        at = 0
        for found in [*(self.added.finditer(run) if self.added else ()), None]:
            part = run[at:found.start() if found else len(run)]
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)] if self.tokenizer.pre_tokenizer else [part]
            short = iter(self.ending.encode_batch_fast([w for w in words if len(w) <= LEAF], add_special_tokens=False))
            for word in words:
                ids += next(short).ids if len(word) <= LEAF else self.encode_tree(word)
            if found:
                ids.append(self.tokenizer.token_to_id(found.group()))
                at = found.end()
        return ids

    def encode_tree(self, word: str) -> list[int]:
        """Leaves in parallel, then joins of neighbours, level by level."""
        leaves = [word[i:i + LEAF] for i in range(0, len(word), LEAF)]
        level = [e.ids for e in self.inner.encode_batch_fast(leaves[:-1], add_special_tokens=False)]
        level.append(self.ending.encode(leaves[-1], add_special_tokens=False).ids)
        while len(level) > 1:
            joined = [self._join(level[i], level[i + 1], i + 2 == len(level)) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(level) // 2 * 2:]
        return level[0]

    def _join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        size = 4
        while True:
            before, after = left[-size:], right[:size]
            to_end = last and size >= len(right)
            window = "".join(self.inner.id_to_token(i) for i in before + after)
            if to_end and self.suffix:
                window = window.removesuffix(self.suffix)
            made = (self.ending if to_end else self.inner).encode(window, add_special_tokens=False).ids
            if (size >= len(left) or made[0] == before[0]) and (size >= len(right) or made[-1] == after[-1]):
                return left[:-size] + made + right[size:]
            size *= 2

    def decode(self, ids: list[int]) -> str:
        """The library's text for the ids; without a decoder of its own, a tokenizer joins its tokens by spaces."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, codec: BpeCodec, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The token ids of each row's text, as ``ids``."""
    return map_texts(docs, lambda texts: {"ids": codec.encode_batch(texts)}, "ids array<int>", text_col, keep)


def round_trip_digests(docs: DataFrame, codec: BpeCodec, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Number and digest of each text's ids, and the digest of the text they decode to."""
    def function(texts: list[str]) -> dict:
        ids = codec.encode_batch(texts)
        decimal = [str(i) for i in range(len(codec.tokens))].__getitem__
        return {"n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(" ".join(map(decimal, i)).encode()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids]}

    return map_texts(docs, function, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", text_col, keep)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    codec = BpeCodec.from_file(tokenizer_path("word_bpe_49k.json"))
    return round_trip_digests(table(spark, folder, "documents"), codec)
