"""Stupid-backoff language-model scores, as joins of counts and n-grams.

The counts of all words and word pairs of the corpus are two tables partitioned
by hash. The documents' word pairs are joined to them and their log scores are
summed per document. A pair that occurs once in the corpus says nothing about
other texts, so it backs off to its second word:

    score(w | v) = n(v w) / n(v)        if n(v w) >= MIN_COUNT
                   BACKOFF * n(w) / N   otherwise
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.expressions import words

BACKOFF = 0.4
MIN_COUNT = 2


def score_documents(docs: DataFrame, corpus: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words and log10_score (sum over the words) of every document, under the counts of ``corpus``.

    ``corpus`` defaults to ``docs``. Words are compared in lower case; the first
    word of a text backs off to its own count. A word that ``corpus`` lacks
    counts as seen once. A text without words scores 0. Rows with the same id
    are scored together as one document.
    """
    def pairs(table: DataFrame) -> DataFrame:
        tokens = F.transform(words(F.lower(F.coalesce(F.col(text), F.lit("")))), lambda w: F.xxhash64(w))
        listed = table.select(F.col(doc_id).alias("doc_id"), tokens.alias("w"))
        both = F.arrays_zip(F.concat(F.array(F.lit(None).cast("long")), "w").alias("before"), F.col("w").alias("word"))
        # The zip is one longer than the text has words; its last entry has no word.
        return (listed.select("doc_id", F.explode_outer(both).alias("p")).select("doc_id", "p.before", "p.word")
                .withColumn("pair", F.when(F.col("before").isNotNull(), F.xxhash64("before", "word"))))

    scored, counted = pairs(docs), pairs(docs if corpus is None else corpus).where("word is not null")
    word_counts = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    pair_counts = (counted.where("pair is not null").groupBy("pair").agg(F.count(F.lit(1)).alias("n_pair"))
                   .where(F.col("n_pair") >= MIN_COUNT))
    total = word_counts.agg(F.coalesce(F.sum("n_word"), F.lit(1)).alias("total"))
    # Each pair needs one word count: that of its first word if the pair is known, else that of its second.
    known = (scored.where("word is not null").join(pair_counts, "pair", "left")
             .select("doc_id", "n_pair", F.when(F.col("n_pair").isNotNull(), F.col("before")).otherwise(F.col("word")).alias("word")))
    count = F.coalesce(F.col("n_word"), F.lit(1))
    score = F.when(F.col("n_pair").isNotNull(), F.col("n_pair") / count).otherwise(BACKOFF * count / F.col("total"))
    sums = (known.join(word_counts, "word", "left").join(F.broadcast(total))
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_words"), F.sum(F.log10(score)).alias("log10_score")))
    ids = docs.select(F.col(doc_id).alias("doc_id")).distinct().withColumnRenamed("doc_id", "id")
    return (ids.join(sums, F.col("id").eqNullSafe(F.col("doc_id")), "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
                    F.coalesce("log10_score", F.lit(0.0)).alias("log10_score")))
