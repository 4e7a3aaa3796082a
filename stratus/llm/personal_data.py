"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a Spark expression on one row: ``regexp_extract_all`` gives the
matches, the pieces between them (``split``) give their places.

Four kinds are always reported when their pattern and check hold: ``email``,
``ip``, ``card`` (Luhn) and ``phone``. The other kinds carry a score: that of
the pattern, raised by a passed checksum and by a context word shortly before
the match; they are reported from ``MIN_SCORE`` and only where they do not
overlap one of the four.

Repetitions are possessive and start at the beginning of a run, which gives the
same matches as the plain patterns but needs no backtracking, so a very long
run of letters or digits neither overflows the stack nor takes quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.expressions import let

MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column, reverse: Column) -> Column:
        digit = F.substring(reverse, place, 1).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return let(F.reverse(digits), lambda r: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.length(r), F.lit(1))), F.lit(0), lambda t, i: add(t, i, r)) % 10 == 0)


def mod97_valid(account: Column) -> Column:
    """Whether an international account number leaves remainder 1 by the mod-97 rule."""
    moved = let(F.regexp_replace(account, " ", ""), lambda a: F.concat(F.substring(a, 5, 40), F.substring(a, 1, 4)))

    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        number = F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _small_parts(ip: Column) -> Column:
    return F.forall(F.split(ip, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    needs: str                                  # a text without a match of this has none of the kind
    valid: Callable[[Column], Column] | None = None
    score: float = 1.0
    checked: float = 0.0                        # added when ``valid`` holds; 0: an invalid match is dropped
    context: str = ""
    near: float = 0.0                           # added when a context word comes shortly before


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _small_parts),
    # Fewer than 12 digits can never pass, so the pattern asks for them at once.
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9][\x20-]?[0-9]",
         lambda v: let(_digits(v), lambda d: (F.length(d) <= 19) & luhn_valid(F.substring(d, 1, 19)))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", lambda v: F.length(_digits(v)).between(9, 15)),
)

SCORED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         mod97_valid, 0.2, 0.5, "iban|account|konto|compte|cuenta", 0.2),
    Kind("national_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "[0-9]{3}",
         None, 0.3, 0.0, "phone|tel|call|mobile|fax", 0.4),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,64}(?![A-Za-z0-9])", "[A-Za-z0-9]{16}",
         lambda v: v.rlike("[0-9]"), 0.2, 0.0, "password|passwd|token|secret|api.?key", 0.5),
)


def _places(text: Column, kind: Kind, rank: int) -> Column:
    """All matches of one kind as spans: code points, end exclusive."""
    def locate(matches: Column) -> Column:
        pieces = F.split(text, kind.pattern, -1)
        step = F.zip_with(matches, F.slice(pieces, F.lit(1), F.size(matches)),
                          lambda m, before: F.struct(m.alias("value"), F.length(before).alias("gap")))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<value:string,start:int,end:int>>").alias("found"))

        def place(acc: Column, x: Column) -> Column:
            start = acc["at"] + x["gap"]
            end = start + F.length(x["value"])
            return F.struct(end.alias("at"), F.array_append(acc["found"], F.struct(
                x["value"].alias("value"), start.alias("start"), end.alias("end"))).alias("found"))

        return F.aggregate(step, empty, place, lambda acc: acc["found"])

    def score(m: Column) -> Column:
        total = F.lit(kind.score)
        if kind.valid and kind.checked:
            total = total + F.when(kind.valid(m["value"]), kind.checked).otherwise(0.0)
        if kind.context:
            first = F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0))
            before = F.lower(F.substring(text, first + 1, m["start"] - first))
            total = total + F.when(before.rlike(kind.context), kind.near).otherwise(0.0)
        return total

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                lambda m: F.when(F.size(m) > 0, locate(m)))
    if kind.valid and not kind.checked:
        found = F.filter(found, lambda m: kind.valid(m["value"]))
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                  F.lit(kind.name).alias("kind"), score(m).alias("score")))
    return F.coalesce(F.when(text.rlike(kind.needs), spans), F.array()).cast(_SPAN)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two array columns of spans, ordered by start, then kind: ``base_spans`` and ``spans`` (all).

    A span has start, rank (order of its kind), end (code points, end exclusive),
    kind and score. A null or empty text has no spans. Equal rows get
    equal results; rows are neither added nor dropped.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def all_of(kinds: tuple[Kind, ...], first: int) -> Callable[[Column], Column]:
        return lambda t: F.array_sort(F.concat(*[_places(t, k, first + i) for i, k in enumerate(kinds)]))

    scored = let(value, all_of(SCORED_KINDS, len(BASE_KINDS)))
    apart = F.filter(scored, lambda s: (s["score"] >= MIN_SCORE) & ~F.exists(
        F.col("base_spans"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (docs.withColumn("base_spans", let(value, all_of(BASE_KINDS, 0)))
            .withColumn("spans", F.array_sort(F.concat("base_spans", apart))))


def count_of_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; a span that begins inside another is merged into it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(kept, F.concat(F.lit("<"), s["kind"], F.lit(">")))).alias("parts")))

    cleaned = F.aggregate(spans, start, replace, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
