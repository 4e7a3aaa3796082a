"""The text operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (byte_pairs, exact_dedup, fill_in_middle, language_model, main_text, near_dedup, packing, personal_data,
                         quality_rules, repeated_spans, simhash, token_alignment, token_shards, toxicity)
from stratus.llm.storage import corpus_table
from stratus.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as digests."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", byte_pairs.token_ids("text", path).alias("ids"))
    return docs.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(byte_pairs.decoded_text("ids", path), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into training sequences of 4096 tokens."""
    return packing.pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the group of near-duplicates it belongs to and whether it is the one that stays."""
    return near_dedup.link_documents(corpus_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(corpus_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur elsewhere."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return repeated_spans.remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the word pairs of the corpus predict every document."""
    return language_model.score_documents(corpus_table(spark, sf_dir, "documents"))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token files in a shuffled training order, written to the shared work folder; one row per sequence."""
    return token_shards.write_shards(corpus_table(spark, sf_dir, "documents"), new_work_dir(spark, "token-files"),
                                     tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its exact copies (white space aside) stays."""
    return exact_dedup.label_copies(corpus_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether the base limits, the learned rules and the toxicity filter keep it."""
    docs, labels = corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels")
    judged = quality_rules.judge_documents(docs.select("doc_id", "text"), quality_rules.learn_rules(docs, labels),
                                           toxicity=toxicity.learn_toxicity(docs, labels))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"measures.{c}").alias(c) for c in counts], "base_failed", "kept")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [personal_data.count_of_kind("base_spans", k.name).alias(f"n_{k.name}") for k in personal_data.BASE_KINDS]
    base, spans = (personal_data.span_list(F.col(c)) for c in ("base_spans", "spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common its token pairs are in the corpus."""
    aligned = token_alignment.align_documents(corpus_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents with nearly the same one."""
    return simhash.link_documents(corpus_table(spark, sf_dir, "documents"))


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and the text that its output is restored to, as digests."""
    outputs = fill_in_middle.rearrange_documents(corpus_table(spark, sf_dir, "documents"))
    return fill_in_middle.restore_documents(outputs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
