"""Toxicity filter: the share of a text's words that mark toxic texts, against a learned limit.

``learn_toxicity`` lists the words that labelled toxic documents use far more often
than others, and finds the share of such words that tells both apart best. For
that, every labelled text is measured with the words of the other half of the
texts, as an unseen text will be: words listed because of a text say nothing about it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.expressions import let
from stratus.llm.storage import written

#: Labelled documents used for learning, at most.
MAX_LABELLED_ROWS = 20_000
#: A marking word occurs in at least so many toxic texts, and in a share of them so many times that of the other texts.
MIN_TEXTS = 3
RATIO = 20
#: Marking words that are kept, at most; those in the most toxic texts come first.
MAX_WORDS = 2_000


@dataclass(frozen=True)
class Toxicity:
    """A text is toxic if more than ``limit`` of its words are among ``words``."""
    words: tuple[str, ...] = ()
    limit: float = 1.0

    def found_in(self, text: Column) -> Column:
        return marked_share(text, self.words) > self.limit if self.words else F.lit(False)


def letter_words(text: Column) -> Column:
    """The runs of letters in lower case, so that punctuation does not hide a word."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"), "")


def marked_share(text: Column, marking: tuple[str, ...]) -> Column:
    """The share of the text's words that are among ``marking``; zero for a text without words."""
    return let(letter_words(text), lambda w: F.size(F.filter(w, lambda x: x.isin(*marking))) / F.greatest(F.size(w), F.lit(1)))


def best_limit(shares: list[tuple[float, int]]) -> float:
    """The limit with the fewest errors on (share, 1 if toxic); the highest of several."""
    ordered = sorted(shares, reverse=True)
    best, gain, most = 1.0, 0, 0
    for i, (share, toxic) in enumerate(ordered):
        gain += 1 if toxic else -1
        below = ordered[i + 1][0] if i + 1 < len(ordered) else 0.0
        if gain > most and below < share:
            best, most = (share + below) / 2, gain
    return best


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> Toxicity:
    """Marking words and limit, learned from ``labels`` (doc_id, toxic: 1 toxic, 0 not).

    At most ``max_rows`` labelled ids are used, chosen by a hash of the id. A text
    counts once, as toxic if any of its labels says so. Rows without id or label
    are ignored; without labelled toxic texts nothing is found toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
                    .groupBy("text").agg((F.max("toxic") == 1).cast("int").alias("toxic"))
                    .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), "labelled-texts")
    groups = [(half, toxic) for half in (0, 1) for toxic in (0, 1)]
    tally = [F.count_if((F.col("half") == half) & (F.col("toxic") == toxic)).alias(f"n{half}{toxic}") for half, toxic in groups]
    total = texts.agg(*tally).first()

    def marking(halves: tuple[int, ...]) -> Column:
        clean, toxic = (sum(F.col(f"n{half}{t}") for half in halves) for t in (0, 1))
        all_clean, all_toxic = (sum(total[f"n{half}{t}"] for half in halves) for t in (0, 1))
        return (toxic >= MIN_TEXTS) & (toxic * all_clean >= RATIO * (clean + 0.5) * all_toxic)

    lists = {"half0": (0,), "half1": (1,), "both": (0, 1)}
    counted = (texts.select("half", "toxic", F.explode(F.array_distinct(letter_words(F.col("text")))).alias("word"))
               .groupBy("word").agg(*tally).select("word", (F.col("n01") + F.col("n11")).alias("n"),
                                                   *[marking(halves).alias(name) for name, halves in lists.items()]))
    found = counted.where("half0 or half1 or both").orderBy(F.desc("n"), "word").limit(MAX_WORDS).collect()
    half0, half1, both = (tuple(r.word for r in found if r[name]) for name in lists)
    if not both:
        return Toxicity()
    text = F.col("text")
    unseen = F.when(F.col("half") == 0, marked_share(text, half1)).otherwise(marked_share(text, half0))
    return Toxicity(both, best_limit([tuple(r) for r in texts.select(unseen, "toxic").collect()]))
