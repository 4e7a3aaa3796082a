"""Exact deduplication of documents by their text without white space.

Copies are combined in three steps, each grouping by digest *and* full
content, so two texts are merged only when they are really equal:

1. every input task reduces its own copies to one row (partial aggregation);
2. the tasks' rows meet per (digest, content, salt), the salt being derived
   from the input task, so the copies of one text are spread over many tasks;
3. the at most ``salts`` winners of a text are combined.

The winners, without their texts, are joined back to the documents by digest.
Adaptive execution splits that join where one text has very many copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.expressions import without_space

SALTS = 16


def label_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of the documents whose texts are equal after deleting white space, the one
    with the longest original text stays, then the one with the smallest id.

    * A null text counts as empty; all empty or blank texts form one group.
    * A null id is larger than any other id: such a row stays only if no
      other copy is as long.
    * Rows repeated with the same id are all labelled, and all count in ``group_size``.
    * An empty table gives an empty result; other columns are ignored.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), without_space(original).alias("content"),
                       F.length(original).alias("length"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    # The largest rank wins: longest text first, then smallest id; a null sorts below every number.
    rank = F.struct(F.col("length"), (-F.col("doc_id")).alias("negated_id"))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n")))
    groups = (salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
              .select("digest", (-F.col("best.negated_id")).alias("keep_id"), "group_size"))
    return (rows.select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def keep_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is labelled ``kept``, all columns unchanged.

    A row repeated whole comes once. Rows without an id stay, as no label belongs to them alone.
    """
    kept = labels.where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")))
