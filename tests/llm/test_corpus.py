"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import datetime
import os
import random
import re
import time
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkwright.llm import (bpe_codec, decontamination, exact_dedup, language_id, line_quality, pii_surrogates,
                            simhash_dedup, toxicity, url_lists)

SCHEMA = "doc_id long, text string, row string, kept string, lang string"


def frame(spark, texts, first=0):
    """Documents with ids from ``first`` and two columns whose names operators use themselves."""
    return spark.createDataFrame([(first + i, t, "r", None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, a repeated row, copies, a tie and a very long text."""
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c d"), (5, "ab cd"), (6, "abcd"), (None, "abcd  e"), (7, "abcde"), (7, "abcde"),
            (8, "word " * 30_000), (9, "x" * 20_000)]
    return spark.createDataFrame([(i, t, "r", None, None) for i, t in rows], SCHEMA)


def test_exact_groups_and_hash_collisions(spark, odd):
    want = {1: 3, 2: 3, 3: 3, 4: 4, 5: 4, 6: 4, None: None, 7: None, 8: 8, 9: 9}
    for hasher in (exact_dedup.content_hash, lambda bare: b"same"):
        rows = exact_dedup.exact_groups(odd, hasher=hasher).collect()
        assert len(rows) == 11 and {r["doc_id"]: r["keep_id"] for r in rows} == want
        assert {r["doc_id"]: r["group_size"] for r in rows}[7] == 3
        assert {r["text_sha256"] for r in rows if r["doc_id"] == 4} == {sha256(b"abcd").hexdigest()}
    kept = exact_dedup.drop_exact_copies(odd)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4, 8, 9]
    assert exact_dedup.exact_groups(odd.limit(0)).count() == 0


def test_anchors_find_every_pair_within_two_bits(spark):
    r = random.Random(5)
    bits = [0, 1, 3, 7] + [r.getrandbits(64) for _ in range(60)]
    bits += [b ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for b in bits for _ in range(3)]
    values = sorted(set(np.array(bits, dtype=np.uint64).view(np.int64).tolist()))
    got = {tuple(x) for x in simhash_dedup.links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    want = {(a, b) for i, b in enumerate(values) for a in values[:i] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}
    assert got == want and len(want) > 100


def test_fingerprints_equal_counting_every_bit():
    texts = ["", "One", "one two", "A b c d a b c d", "Ünder Über  x\ty " * 90]
    for text, got in zip(texts, simhash_dedup.fingerprints(texts)["fp"].tolist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        assert got & (2 ** 64 - 1) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_keep_one_row(spark, odd):
    rows = simhash_dedup.near_groups(odd).collect()
    assert len(rows) == 11 and {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    kept = simhash_dedup.drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() == len({r["component_id"] for r in rows})


@pytest.fixture(scope="module")
def codec():
    return bpe_codec.BpeCodec.from_file(bpe_codec.tokenizer_path("word_bpe_49k.json"))


def test_ids_equal_those_of_the_whole_text(codec):
    r, texts = random.Random(3), ["", "a\x1cb \x85 c", "<|endoftext|> x<|startoftext|>y", "Don't STOP'S", "é ́a", "ΟΔΟΣ.", "İstanbul", "a</w>b"]
    for _ in range(60):
        signs = r.choice(["ab", "thern", "éàab日本", "a1!b'", " ab\n"])
        texts.append("".join(r.choice(signs) if r.random() < 0.9 else r.choice(["the", "ing", "<|endoftext|>"]) for _ in range(r.randrange(4000))))
    for text, ids in zip(texts, codec.encode_batch(texts)):
        whole = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == whole and codec.decode(ids) == codec.tokenizer.decode(whole, skip_special_tokens=False)


def test_digests_of_odd_rows(spark, odd, codec):
    rows = bpe_codec.round_trip_digests(odd, codec).collect()
    assert len(rows) == 11 and [r["n_tokens"] for r in rows if r["doc_id"] in (1, 2, 3)] == [0, 0, 0]


# Made-up test items; only the last text holds question and answer of one.
ITEMS = [(1, "What colour is the heron that nests beside the old mill pond? It is slate grey with a white throat."),
         (2, "How many lanterns hang over the harbour gate at midwinter? Exactly forty two lanterns hang there."), (3, None), (4, "")]


def test_only_whole_items_are_found(spark):
    filler = "some other words about ordinary things of every day " * 40
    texts = [filler, ITEMS[0][1].split("?")[0], filler + ITEMS[1][1].upper().replace(" ", " \n") + filler, None, ""]
    docs, items = frame(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (5_000, 1):
        assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items, block_items=block).collect()] == [(2, 2)]
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {0, 1, 3, 4}


def test_search_returns_all_items_above_the_threshold():
    r, words = random.Random(1), [f"w{i}" for i in range(60)]
    items = [(i, [r.choice(words) for _ in range(r.randrange(3, 12))], []) for i in range(150)]
    df = {w: sum(w in q for _, q, _ in items) for w in words}
    index = decontamination.TestIndex(items, df, len(items), threshold=0.5)
    for _ in range(100):
        passage = set(r.sample(words, 12))
        scores = {n: sum(p.impacts[p.items.index(n)] for w in passage if w in index.postings and n in (p := index.postings[w]).items)
                  for n in range(len(items))}
        want = {n for n, s in scores.items() if s >= 0.5 - 1e-9}
        assert {n for n, _ in index.search(passage)} == want
        assert not want or index.worth_a_query(passage)


def test_languages_and_their_mixtures(spark, odd):
    english, german = "the weather is rather cold this morning and they stay at home ", "das wetter ist heute morgen kalt und sie bleiben zu hause "
    docs = frame(spark, [english * 5, german * 5, english * 4 + german * 12, "12 34 !", None, "The"])
    learned = docs.where("doc_id < 2").withColumn("lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    model = language_id.learn(learned)
    rows = {r["doc_id"]: r for r in language_id.identify(docs, *model).collect()}
    assert [rows[i]["lang_pred"] for i in range(6)] == ["en", "de", "de", "und", "und", "en"]
    assert rows[2]["languages"] == ["de", "en"] and 0.6 < rows[2]["score"] < 0.9
    assert language_id.identify(odd, *model).count() == 11
    assert {r["lang_pred"] for r in language_id.identify(odd, *language_id.learn(odd)).collect()} == {"und"}


def test_all_languages_of_a_text_are_found(spark):
    # Made-up languages, each with letters of its own.
    texts = ["".join(random.Random(i).choices(letters + " ", k=640)) for i, letters in enumerate(["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"])]
    docs = frame(spark, [*texts, "".join(texts)])
    model = language_id.learn(docs.where("doc_id < 6").withColumn("lang", F.concat(F.lit("l"), "doc_id")))
    row = language_id.identify(docs, *model).where("doc_id = 6").first()
    assert sorted(row["languages"]) == [f"l{i}" for i in range(6)] and abs(row["score"] - 1 / 6) < 0.05


def test_grammar_reads_clauses():
    model = toxicity.ToxicGrammar({"idiot"})
    weight = lambda text: model.measure(text)[1]
    assert weight("a fine day") == 0 and weight("idiot") == 1.0 and weight("you idiot") == 1.5
    assert weight("not an idiot") == 0.4 and weight("she said idiot") == 0.6
    assert weight("i will hurt you") == 2.0 and weight("shoes hurt. you know") == 0
    assert weight("i will not hurt you") == 0.4 and weight("never burn them") == 0.4
    assert weight("burn or hurt") == 0 and weight("burn or hurt you") == 2.0 and weight("not hurt but kill you") == 2.0


# Some toxic texts have their words replaced by filler, so no score can tell them.
@pytest.mark.parametrize("query,label,least", [(toxicity.document_toxicity, "toxic", 0.9), (line_quality.document_quality, "quality", 0.98)])
def test_held_out_labels_are_predicted(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    rows = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good, bad = rows[rows[label] == 1]["score"], rows[rows[label] == 0]["score"]
    assert len(good) and (good.to_numpy()[:, None] > bad.to_numpy()).mean() > least


def test_chain_marginals_equal_enumeration():
    r = np.random.default_rng(2)
    unary, steps = r.normal(size=4), r.normal(size=(2, 2))
    paths = [[p >> i & 1 for i in range(4)] for p in range(16)]
    weight = np.exp([sum(unary[i] * s for i, s in enumerate(p)) + sum(steps[a, b] for a, b in zip(p, p[1:])) for p in paths])
    bad, pairs = line_quality.marginals(np.append(unary, 0.3), np.array([4, 1]), steps)
    assert np.allclose(bad[:4], np.array(paths).T @ weight / weight.sum()) and np.isclose(bad[4], 1 / (1 + np.exp(-0.3)))
    assert np.isclose(pairs.sum(), 3)


# Made-up personal data.
PERSONAL = ["Mail Bo.X@post.example or bo.x@post.example, call +1 (988) 555-2485 or +1 988 555 2485.", "card 4944339490429605, ip 61.131.143.218",
            "Mrs. Ann Hill met Mr Hill and г-жа Анна Белова", None, "", "version 2.0.1 of 2024-01-02, room 12 345"]


def test_surrogates_keep_form_and_identity(spark):
    rows = [r["text"] for r in pii_surrogates.replace_personal_data(frame(spark, PERSONAL), "key").orderBy("doc_id").collect()]
    first, second = re.findall(r"\S+@\S+?\.example", rows[0])
    assert first == second != "bo.x@post.example" and re.fullmatch(r"[a-z]{2}\.[a-z]@[a-z]{4}\.example", first)
    phones = re.findall(r"\+\d[\d ()-]+\d", rows[0])
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "988" not in phones[0]
    card = [int(d) for d in re.search(r"\d{16}", rows[1])[0]][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * d, 10)) for d in card[1::2])) % 10 == 0
    family = re.match(r"Mrs\. (\w+na) (\w+) met Mr (\w+) and г-жа ([а-я]+на) ", rows[2], re.I)
    assert family and family[2] == family[3] and rows[3:] == PERSONAL[3:]


def test_whole_names_are_replaced(spark):
    # Made-up names.
    texts = ["Mr John Paul Smith left", "Mr. Jean-Luc Picard's ship", "Ms O'Brien, Herr Ludwig van der Berg and I", "Prof. Dr. J. R. Hart-Lane. They", "Mr Kim Jong-un I met"]
    rows = [r["text"] for r in pii_surrogates.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    word = r"[A-Z][a-z]+"
    forms = [f"Mr {word} {word} {word} left", f"Mr. {word}-{word} {word}'s ship", f"Ms {word}, Herr {word} van der {word} and I", f"Prof. Dr. [A-Z]. [A-Z]. {word}-{word}. They",
             f"Mr {word} {word}-[a-z]+ I met"]
    for row, form in zip(rows, forms, strict=True):
        assert re.fullmatch(form, row), row
    assert not re.search("John|Paul|Smith|Jean|Luc|Picard|Brien|Ludwig|Berg|Hart|Lane|Kim|Jong|un ", " ".join(rows))


def test_mentions_of_one_person_agree(spark):
    # Made-up names.
    texts = ["Mrs Anna Hill came. Hill said that ANNA and Hillary climb a hill.", "Dr Anna Hill", "Hill", "Mr Kim Day, Ms Kim Day"]
    rows = {r["doc_id"]: r for r in pii_surrogates.replace_personal_data(frame(spark, texts), "key").collect()}
    given, family = re.fullmatch(r"Dr (\w+na) (\w+)", rows[1]["text"]).groups()
    assert rows[0]["text"] == f"Mrs {given} {family} came. {family} said that {given.upper()} and Hillary climb a hill." and rows[0]["replaced"] == 3
    assert rows[2]["text"] == "Hill" and rows[2]["replaced"] == 0
    assert re.fullmatch(r"Mr (\w+ \w+), Ms \1", rows[3]["text"])


def test_clashing_surrogates_are_made_anew(spark):
    weak = lambda entity: F.concat(F.lit("s"), entity["attempt"].cast("string"))
    docs = frame(spark, [f"to a{i}@x.example" for i in range(5)])
    rows = [r["text"] for r in pii_surrogates.replace_personal_data(docs, "key", maker=weak).collect()]
    assert sorted(rows) == [f"to s{i}" for i in range(5)]


def test_urls_meet_the_lists_of_their_day(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    events = [("ads", "bad.example", "block", day(5)), ("ads", "bad.example", "allow", day(10)), ("ads", "www.Bad.example/", "block", day(20)),
              ("porn", "ok.example/x", "block", day(1)), (None, "ok.example", "block", day(1)), ("ads", None, "block", day(1))]
    captures = [(1, "http://sub.bad.example/a?q", day(4)), (2, "https://sub.bad.example:8080/a", day(5)), (3, "bad.example", day(10)),
                (4, "http://BAD.example/", day(25)), (5, "http://ok.example/x/y#z", day(3)), (6, "http://ok.example/xy", day(3)),
                (7, None, day(6)), (8, "http://bad.example", None), (9, "", day(6)), (2, "https://sub.bad.example:8080/a", day(5))]
    rows = url_lists.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                     spark.createDataFrame(events, "list string, pattern string, action string, at timestamp")).collect()
    assert len(rows) == 10
    assert {r["page_id"]: r["lists"] for r in rows if r["blocked"]} == {2: ["ads"], 4: ["ads"], 5: ["porn"]}


def test_long_runs_after_a_title_end_in_time(spark):
    """Made-up texts that once overflowed the search's stack or took quadratic time."""
    texts = ["Mr " + "John " * 10_000, "Mr J" + "o" * 100_000, "0a" * 50_000, "a@b" + ".c" * 20_000, "Mr " * 20_000, "Mr O" + "'a" * 20_000, "Mr A" + "-b" * 20_000]
    rows = pii_surrogates.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()
    assert "John" not in rows[0]["text"] and "ooo" not in rows[1]["text"] and len(rows[2]["text"]) == 100_000 and rows[2]["text"] != texts[2]


def test_a_heading_keeps_its_words(spark):
    texts = ["Dr Smith Memorial Hospital Opens New Wing In Boston Next Week. New rules hold In Boston.", "Dr John Paul van der Smith said so"]
    rows = [r["text"] for r in pii_surrogates.replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    assert rows[0].endswith(texts[0][8:]) and "Smith" not in rows[0] and not {"John", "Paul", "Smith"} & set(rows[1].split())


def test_clauses_of_a_long_text_are_found_in_linear_time():
    model, text = toxicity.ToxicGrammar({"idiot"}), "you are an idiot. all is well here, "
    started = time.perf_counter()
    short = model.measure(text * 2_000)
    middle = time.perf_counter()
    long = model.measure(text * 40_000)
    assert short[0] == 2_000 and long[0] == 40_000 and time.perf_counter() - middle < 60 * (middle - started) + 1
