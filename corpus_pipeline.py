"""Prepare a document corpus for training: five stages from raw texts to token ids.

Each stage takes (spark, docs, data folder) and returns what it keeps of
``docs`` with all columns; the last returns each document's token counts and
digests.  The output of a stage is written as Parquet and read again as the
next one's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwright.llm import bpe_codec, decontamination, exact_dedup, language_id, simhash_dedup
from linkwright.llm.documents import table
from linkwright.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text in any language go."""
    return language_id.drop_undetermined(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash_dedup.drop_near_copies(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the documents that are left."""
    codec = bpe_codec.BpeCodec.from_file(bpe_codec.tokenizer_path("word_bpe_49k.json"))
    return bpe_codec.round_trip_digests(docs, codec)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, in a new folder below the shared one."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
