"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it left, and its result is
written and read again before the next one starts. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import exact_dedup, near_dedup, packing, personal_data, quality_rules, toxicity
from stratus.llm.queries import tokenizer_file
from stratus.llm.storage import corpus_table, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the base limits that no learned quality rule rejects and that are not toxic."""
    labels = corpus_table(spark, sf_dir, "labels")
    # The row travels whole, as the verdict's column names may occur in it too.
    judged = quality_rules.judge_documents(docs.select(F.struct("*").alias("_document"), "text"), quality_rules.learn_rules(docs, labels),
                                           toxicity=toxicity.learn_toxicity(docs, labels))
    return judged.where("kept").select("_document.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.keep_documents(docs, exact_dedup.label_copies(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, which share 80 % of their shingles or more."""
    return exact_dedup.keep_documents(docs, near_dedup.link_documents(docs, percent=80))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs.select(F.struct("*").alias("_document"), "text"))
    clean = found.select("_document", personal_data.redact(F.col("text"), F.col("spans")).alias("_clean"))
    changed = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return clean.select(*[changed.get(c, F.col("_document")[c]).alias(c) for c in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of a table folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
