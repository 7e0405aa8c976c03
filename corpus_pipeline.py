"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  All but the last return the columns of the
documents unchanged; the last returns the packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store
from agripanel.llm.decontamination import find_passages
from agripanel.llm.near_duplicates import group_near_duplicates
from agripanel.llm.packing import pack_documents
from agripanel.llm.quality import learn_quality, quality_scorer
from agripanel.llm.toxicity import learn_toxicity, toxicity_scorer

PASSAGE_WORDS = 10
SHORT_ITEMS_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5."""
    score = toxicity_scorer(spark, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose quality score is at least 0.3."""
    score = quality_scorer(spark, learn_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score("text") >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies; rows without an id all stay.

    Every row has its own key, as rows with the same id may hold different texts.
    """
    row = f"row_{uuid.uuid4().hex}"
    keyed = store(docs.where("doc_id IS NOT NULL").withColumn(row, F.monotonically_increasing_id()), "keyed")
    groups = group_near_duplicates(keyed, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    first = keyed.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
    return keyed.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark.

    An item shorter than a passage may be everyday words, so such items count only where they make up ``SHORT_ITEMS_SHARE`` of a document.
    """
    found = f"found_{uuid.uuid4().hex}"
    benchmark = read_table(spark, data_dir, "benchmark")
    short = F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)) < PASSAGE_WORDS
    kept = find_passages(docs, benchmark.where(~short), found, window=PASSAGE_WORDS).where(F.col(f"{found}.n_hit") == 0).drop(found)
    if benchmark.where(short).isEmpty():
        return kept
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return find_passages(kept, benchmark.where(short), found, window=PASSAGE_WORDS).where((hit == 0) | (hit < SHORT_ITEMS_SHARE * words)).drop(found)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
