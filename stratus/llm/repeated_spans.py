"""Remove long byte strings that occur more than once in a corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another.

*Partitioning.* Every such window chooses an anchor: the short string in it with
the smallest hash. Equal windows choose equal anchors, so equal windows meet when
records (the neighbouring windows with one anchor) are dealt out by anchor.
Anchors that occur once in the corpus are dropped before any text moves.

*Search.* A task sorts its records into a Burrows-Wheeler transform and finds
common prefixes by increasing length: a breadth-first backward extension of
suffix intervals marks where neighbouring suffixes first differ, and stops at
``LENGTH``. Neighbours not told apart by then share a repeated window.

*Hot anchors* are dealt to several tasks. Each reports a digest of every distinct
window once; digests reported by two tasks are repeats as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import written

LENGTH = 200
ANCHOR = 32
#: Windows hashed at a time in one text; positions must fit the low bits of a hash.
STRETCH = 1 << 22
POSITION = np.uint64((1 << 24) - 1)
#: Bytes of records searched at a time.
BLOCK_BYTES = 1_500_000
#: Windows in a record at most.
RECORD_WINDOWS = 4_096
#: Records with one anchor that a task is given, about.
HOT = 2_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def anchored(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every record of a text, in order: anchor hash, first window, number of windows, and whether windows in it may be equal."""
    keys, starts, counts, inside = [], [], [], []
    for base in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[base:base + STRETCH + LENGTH - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part, 0, (1,)).astype(np.uint64)
        n = len(part) - ANCHOR + 1
        value = np.zeros(n, np.uint64)
        for i, odd in enumerate(_ODD):
            value = (value ^ eight[8 * i:8 * i + n]) * odd
            value ^= value >> np.uint64(32)
        # The smallest hash in every window, the leftmost of equal ones: running minima from both ends of blocks.
        width, windows = LENGTH - ANCHOR + 1, len(part) - LENGTH + 1
        padded = np.full(-(-n // width) * width, ~np.uint64(0))
        padded[:n] = (value & ~POSITION) | np.arange(n, dtype=np.uint64)
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        at = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & POSITION
        moved = np.flatnonzero(np.diff(at, prepend=~np.uint64(0)))
        found = value[at[moved].astype(np.int64)]
        # In a text that repeats itself, the anchor moves on to an equal string: that is still the same record.
        new = np.diff(found, prepend=~found[:1]) != 0
        first = moved[new]
        if np.diff(first, append=windows).max() > RECORD_WINDOWS:
            first = np.unique(np.concatenate([first, *(np.arange(a, b, RECORD_WINDOWS) for a, b in zip(first, np.append(first[1:], windows)))]))
        record = np.searchsorted(moved[new], first, side="right") - 1
        keys.append(found[new][record])
        inside.append((np.diff(np.flatnonzero(new), append=len(new)) > 1)[record])
        starts.append(first + base)
        counts.append(np.diff(first, append=windows))
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return tuple(map(np.concatenate, (keys, starts, counts, inside)))


def sorted_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by their first ``depth`` symbols at least; where the first seven symbols change in that order."""
    n, width = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = (key << 9) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    new = np.diff(key[order], prepend=-1) != 0
    by_seven = new.copy()
    slot = np.arange(n)
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, slot, 0))
    while width < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        items = order[tied]
        key = rank[items] * (n + 1) + rank[np.minimum(items + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        items, key = items[by_key], key[by_key]
        first = np.diff(key, prepend=-1) != 0
        order[tied], new[tied] = items, first
        rank[items] = np.maximum.accumulate(np.where(first, tied, 0))
        width *= 2
    return order, by_seven


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """For every position, whether the ``length`` symbols from there also start elsewhere. The last symbol must be a unique 0."""
    n = len(symbols)
    order, new = sorted_suffixes(symbols, length)
    last = symbols[order - 1]  # the transform: the symbol before each suffix
    back = np.empty(n, np.int64)
    back[np.argsort(last, kind="stable")] = np.arange(n)  # where the suffix one symbol longer stands
    apart = np.append(new, True)  # suffix i differs from suffix i - 1 within the symbols seen so far
    low = np.flatnonzero(new)
    high = np.append(low[1:], n) - 1
    for _ in range(7, length):
        if not len(low):
            break
        size = high - low + 1
        owner = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)
        key = (owner << 9) | last[at]
        by_key = np.argsort(key, kind="stable")
        at, first = at[by_key], np.diff(key[by_key], prepend=-1) != 0
        low, high = back[at[first]], back[at[np.append(first[1:], True)]]
        fresh = ~apart[high + 1]
        low, high = low[fresh], high[fresh]
        apart[high + 1] = True
    shared = np.empty(n, bool)
    shared[order] = ~(apart[:-1] & apart[1:])
    return shared


def repeated_windows(records: list[bytes]) -> list[np.ndarray]:
    """For every record, which of its windows also occur in another one. The records must differ."""
    sizes = np.array([len(r) + 1 for r in records])
    symbols = np.frombuffer(b"\0".join(records) + b"\0\0", np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(sizes)
    symbols[ends - 1], symbols[-1] = 1, 0
    shared = repeated_starts(symbols, LENGTH)
    return [shared[end - size:end - LENGTH] for end, size in zip(ends, sizes)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and end index of every run of true flags."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (row, start, stop) of the records of a partition that is sorted by anchor and share.

    For a shared anchor also the digest of every distinct window, with its place if it is not repeated here.
    """
    held: dict[tuple, dict[bytes, list[tuple[int, int]]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        # Records that are all equal need no search; a single one may hold equal windows. Two shares of one anchor may hold the same record.
        texts = list(dict.fromkeys(record for group in held.values()
                                   if len(group) > 1 or len(next(iter(group.values()))) == 1 for record in group))
        found = dict(zip(texts, repeated_windows(texts))) if texts else {}
        out: list[tuple] = []
        for (_, _, shares), group in held.items():
            reported: set[bytes] = set()
            for record, places in group.items():
                flags = found.get(record, np.zeros(len(record) - LENGTH + 1, bool)) | (len(places) > 1)
                runs = [(int(a), int(b) + LENGTH - 1) for a, b in _runs(flags)]
                out += [(row, start + a, start + b, None) for row, start in places for a, b in runs]
                if shares > 1:
                    row, start = places[0]
                    for i, repeated in enumerate(flags.tolist()):
                        digest = xxhash.xxh3_128_digest(record[i:i + LENGTH])
                        if digest not in reported:
                            reported.add(digest)
                            out.append((None, 0, 0, digest) if repeated else (row, start + i, start + i + LENGTH, digest))
        for i in range(0, len(out), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[i:i + 50_000]), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["row", "start", "stop", "digest"])

    for batch in batches:
        for key, share, shares, row, start, record in zip(*(c.to_pylist() for c in batch.columns)):
            group = (key, share, shares)
            if size > BLOCK_BYTES and group not in held:
                yield from flush()
                held, size = {}, 0
            places = held.setdefault(group, {}).setdefault(record, [])
            size += 0 if places else len(record)
            places.append((row, start))
    if held:
        yield from flush()


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys, _, _, inside = anchored(text.as_py())
            keys = np.repeat(keys.view(np.int64), 1 + inside)  # such a record is searched even if no other has its anchor
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), row)), pa.array(keys)], ["row", "key"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each text (row, text, anchors) whose anchor is listed."""
    for batch in batches:
        for row, text, listed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data, shares = text.as_py(), {a["key"]: a["shares"] for a in listed.as_py()}
            keys, starts, counts, _ = anchored(data)
            rows = [(k, row % shares[k], shares[k], row, s, data[s:s + n + LENGTH - 1])
                    for k, s, n in zip(keys.view(np.int64).tolist(), starts.tolist(), counts.tolist()) if k in shares]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["key", "share", "shares", "row", "start", "record"])


def find_repeats(texts: DataFrame) -> DataFrame:
    """Repeated stretches of ``texts`` (row long, text binary): row and its maximal spans (start, stop), in order."""
    anchors = written(texts.where(F.octet_length("text") >= LENGTH).mapInArrow(_anchors, "row long, key long"), "anchors")
    common = anchors.groupBy("key").agg((F.count(F.lit(1)) / HOT + 1).cast("long").alias("shares"), F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = written(anchors.join(common, "key").groupBy("row").agg(F.collect_set(F.struct("key", "shares")).alias("anchors")), "listed")
    records = texts.join(listed, "row").select("row", "text", "anchors")  # the planner knows the size of the written list
    dealt = (records.mapInArrow(_records, "key long, share long, shares long, row long, start long, record binary")
             .repartition("key", "share").sortWithinPartitions("key", "share"))
    found = written(dealt.mapInArrow(_search, "row long, start long, stop long, digest binary"), "repeats")
    elsewhere = found.where("digest is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    late = found.where("digest is not null and row is not null").join(elsewhere, "digest")
    stretches = found.where("digest is null").unionByName(late).select("row", F.struct("start", "stop").alias("span"))
    lists = stretches.groupBy("row").agg(F.collect_list("span.start").alias("starts"), F.collect_list("span.stop").alias("stops"))
    return lists.select("row", _merged("starts", "stops").alias("spans"))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[dict[str, int]]:
    """Overlapping and touching spans joined to maximal ones, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return [{"start": a, "stop": b} for a, b in zip(starts[new].tolist(), reach[np.append(new[1:], True)].tolist())]


def _merged(starts: str, stops: str) -> Column:
    @F.pandas_udf("array<struct<start:long,stop:long>>")
    def merge(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([merge_spans(a, b) for a, b in zip(one, two)], dtype=object)

    return merge(starts, stops)


def _kept(text: str, spans: str) -> Column:
    """The bytes outside the spans."""
    @F.pandas_udf("binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        rows = []
        for data, removed in zip(texts, found):
            edges = [0, *(e for s in (removed if removed is not None else ()) for e in (s["start"], s["stop"])), len(data)]
            rows.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(rows, dtype=object)

    return cut(text, spans)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` (maximal runs: start, stop in bytes) and ``kept`` (the bytes that remain).

    A null text counts as empty. Strings are judged on the input, not on what
    is left, and never cross documents. Rows that repeat id and text are
    documents of their own, so they remove each other's long texts. Rows are
    told apart by a 64-bit hash of id and text.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.withColumn("_row", F.xxhash64(F.col(doc_id), data)).withColumn("_data", data)
    spans = written(find_repeats(rows.select(F.col("_row").alias("row"), F.col("_data").alias("text"))), "spans")
    joined = rows.join(spans.withColumnRenamed("row", "_row").withColumnRenamed("spans", "_spans"), "_row", "left")
    return joined.select(*[joined[c] for c in docs.columns], F.octet_length("_data").cast("long").alias("n_bytes"),
                         F.coalesce("_spans", F.array()).alias("removed"), _kept("_data", "_spans").alias("kept"))
