"""Keyword rules that map a free-text sky description to one of six weather classes.

The class of a text is the first rule, in priority order, having one of its
keywords anywhere in the lower-cased text. There is no trimming and no word
boundary, so ``snow grains`` is rainy (``grains`` contains ``rain``). A text no
rule matches, an empty text and a null text have no class (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six weather classes with their keywords, in priority order (first match wins).
CONDITION_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("thunderstorm", ("squall", "thunderstorm")),
    ("rainy", ("drizzle", "rain")),
    ("snowy", ("sleet", "snow")),
    ("cloudy", ("cloud",)),
    ("foggy", ("fog", "mist", "haze")),
    ("sunny", ("clear", "sun")),
]

# The class domain in its declared order, used for class listings and reports.
WEATHER_CLASSES = ["rainy", "snowy", "sunny", "foggy", "cloudy", "thunderstorm"]


def _as_col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def condition_flag(text: Column | str, keywords: tuple[str, ...]) -> Column:
    """True when the lower-cased text contains any keyword; null for a null text."""
    lowered = F.lower(_as_col(text))
    flag = None
    for word in keywords:
        hit = lowered.contains(word)
        flag = hit if flag is None else (flag | hit)
    return flag


def classify(text: Column | str, rules=CONDITION_RULES) -> Column:
    """One CASE WHEN chain over the lower-cased text; stays inside whole-stage codegen."""
    expr = None
    for name, keywords in rules:
        hit = condition_flag(text, keywords)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def flag_columns(text: Column | str, rules=CONDITION_RULES) -> list[Column]:
    """``is_<class>`` booleans for every rule, so overlapping keywords are visible."""
    return [F.coalesce(condition_flag(text, kw), F.lit(False)).alias(f"is_{name}")
            for name, kw in rules]


def match_count(text: Column | str, rules=CONDITION_RULES) -> Column:
    """Number of classes whose keywords occur in the text."""
    total = F.lit(0)
    for _, kw in rules:
        total = total + F.coalesce(condition_flag(text, kw), F.lit(False)).cast("int")
    return total


def classes_frame(spark, rules=None):
    """The class domain as a tiny DataFrame (one row per class), for left joins that keep empty classes."""
    names = [n for n, _ in rules] if rules else WEATHER_CLASSES
    return spark.createDataFrame([(n,) for n in names], "weather_condition string")
