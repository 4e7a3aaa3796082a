"""Quality filter: a learned, ordered list of readable threshold rules.

``text_measures`` computes the measures of every text with Spark expressions.
``learn_rules`` learns a decision list for the rejected class by sequential
covering: a rule grows one threshold condition at a time while its information
gain rises, is pruned on labelled rows held back from growing, and the rows it
covers are set aside before the next rule is learned. ``verdict`` turns the
list into one ordered ``CASE WHEN`` expression, so filtering runs inside the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.expressions import let, without_space, words
from stratus.llm.toxicity import Toxicity

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Labelled rows used for learning, at most; the bound keeps what reaches the driver constant.
MAX_LABELLED_ROWS = 20_000

#: Measures a rule may use; each is a ratio, so a rule means the same for short and long texts.
FEATURES = ("symbols_per_word", "upper_share", "exclamations_per_word", "pipes_per_word", "digit_share",
            "duplicate_line_share", "repeated_word_share", "mean_word_length")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a window of five words that occurs at least twice in the text."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours after sorting; both members of each such pair are repeated.
        pairs = F.zip_with(F.slice(windows, F.lit(1), F.size(windows) - 1), F.slice(windows, F.lit(2), F.size(windows)),
                           lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        return let(starts, lambda s: F.when(F.size(s) == 0, 0).otherwise(WINDOW + F.aggregate(
            F.zip_with(F.slice(s, F.lit(1), F.size(s) - 1), F.slice(s, F.lit(2), F.size(s)),
                       lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda total, gap: total + gap)))

    def repeated(t: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(t) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(t, i, WINDOW)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered)))

    return let(tokens, lambda t: F.when(F.size(t) <= WINDOW, 0).otherwise(repeated(t)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``: counts of the text and the ratios in ``FEATURES``.

    A null text has no words. Ratios of a text without words are zero.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: without_space(line) != "")
        return F.struct(
            F.size(words(t)).cast("long").alias("n_words"),
            F.length(without_space(t)).cast("long").alias("word_chars"),
            _count_of(t, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
            _repeated_words(words(t)).cast("long").alias("n_repeat_words"),
            _count_of(t, _UPPER).alias("n_upper"), _count_of(t, "!").alias("n_exclamations"),
            _count_of(t, "|").alias("n_pipes"), _count_of(t, "0123456789").alias("n_digits"))

    def ratios(c: Column) -> Column:
        per_word, per_char = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
        return F.struct(
            *[c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            (c["n_symbols"] / per_word).alias("symbols_per_word"), (c["n_upper"] / per_char).alias("upper_share"),
            (c["n_exclamations"] / per_word).alias("exclamations_per_word"),
            (c["n_pipes"] / per_word).alias("pipes_per_word"), (c["n_digits"] / per_char).alias("digit_share"),
            (c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))).alias("duplicate_line_share"),
            (c["n_repeat_words"] / per_word).alias("repeated_word_share"),
            (c["word_chars"] / per_word).alias("mean_word_length"))

    return docs.withColumn("measures", let(let(value, counts), ratios))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _covers(rule: Rule, row: dict) -> bool:
    return all(c.holds(row) for c in rule)


def _grow(rows: list[dict], target: str, max_conditions: int, levels: int) -> Rule:
    """Add the condition with the largest information gain until only the target class is covered."""
    rule: Rule = ()
    for _ in range(max_conditions):
        positive = sum(r[target] for r in rows)
        if positive in (0, len(rows)):
            break
        before, best_gain, best = math.log2(positive / len(rows)), 0.0, None
        for feature in FEATURES:
            ordered = sorted((r[feature], r[target]) for r in rows)
            ahead = [0]
            for _, hit in ordered:
                ahead.append(ahead[-1] + hit)
            for step in range(1, levels):
                at = len(ordered) * step // levels
                while 0 < at < len(ordered) and ordered[at][0] == ordered[at - 1][0]:
                    at += 1
                if not 0 < at < len(ordered):
                    continue
                cut = (ordered[at - 1][0] + ordered[at][0]) / 2
                for above, hits, n in ((False, ahead[at], at), (True, positive - ahead[at], len(ordered) - at)):
                    gain = hits * (math.log2(hits / n) - before) if hits else 0.0
                    if gain > best_gain:
                        best_gain, best = gain, Condition(feature, above, cut)
        if best is None:
            break
        rule += (best,)
        rows = [r for r in rows if best.holds(r)]
    return rule


def _worth(rule: Rule, rows: list[dict], target: str) -> float:
    """(hits - misses) / covered on the held-back rows; -1 for a rule that covers none."""
    covered = [r[target] for r in rows if _covers(rule, r)]
    return (2 * sum(covered) - len(covered)) / len(covered) if covered else -1.0


def covering_rules(rows: list[dict], target: str, max_rules: int = 12, max_conditions: int = 4,
                   levels: int = 64, min_worth: float = 0.6) -> list[Rule]:
    """The ordered rules for ``target`` = 1, learned from ``rows`` (a dict of measures and the 0/1 target each)."""
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < max_rules and any(r[target] for r in grow):
        rule = _grow(grow, target, max_conditions, levels)
        if not rule:
            break
        # Keep the shortest beginning of the rule that is worth most on the held-back rows.
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, prune, target))
        if _worth(rule, prune, target) < min_worth:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not _covers(rule, r)] for part in (grow, prune))
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> list[Rule]:
    """Rules for rejecting a document, learned from ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``max_rows`` labelled ids are used, chosen by a hash of the id; each
    id counts once, with its lowest label. Rows without id or label are ignored;
    with no labelled document the list is empty and rejects nothing.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    labelled = text_measures(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    found = labelled.select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"),
                            *[F.col(f"measures.{f}").alias(f) for f in FEATURES]).collect()
    rows = sorted((r.asDict() for r in found), key=lambda r: (hash(r["doc_id"] * 2654435761 % 2**32), r["doc_id"]))
    return covering_rules(rows, "bad")


def verdict(rules: list[Rule], measures: str = "measures") -> Column:
    """False for a text that one of the rules rejects, as an ordered conditional expression."""
    def holds(c: Condition) -> Column:
        value = F.col(f"{measures}.{c.feature}")
        return value > c.threshold if c.above else value <= c.threshold

    chain = F
    for rule in rules:
        chain = chain.when(reduce(Column.__and__, map(holds, rule)), False)
    return chain.otherwise(True) if rules else F.lit(True)


def judge_documents(docs: DataFrame, rules: list[Rule], text: str = "text", toxicity: Toxicity = Toxicity()) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated five-word windows. ``kept``: neither that nor rejected by a rule nor toxic.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return (text_measures(docs, text).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules) & ~toxicity.found_in(F.col(text))))
