"""Near-duplicate documents by MinHash with tensored banding, verified on full shingle sets.

1. Every document becomes its set of five-word shingles and a sketch of minimum
   hashes. Documents with equal sets are one node from here on.
2. Two small collections of bands are cut from the sketch; every *pair* of a
   band of one and a band of the other is a table key. 2 * n bands give
   n ** 2 tables, so the sketch needs about the square root of the hashes
   that as many independent bands would.
3. In every bucket the nodes are first compared with one hub, not with each
   other, and linked nodes are joined into components. Nodes outside a bucket's
   largest component then meet new hubs of it, as long as that joins many of them.
   Of the buckets that still hold several components, small ones are compared pair
   by pair. Parity bitmaps, which differ in at most as many bits as the sets differ
   in shingles, rule out most pairs that are no near-copies.
4. Large ones hold texts that share much, yet mostly too little to be linked.
   Their nodes meet again under rare shingles: with shingles ordered from rare to
   frequent, linked sets always share one among the first of each, early enough
   for the rest to reach the threshold (prefix and positional filter).
5. A candidate pair whose sketches and sizes leave a link possible is decided on
   the full sets, so every reported link is exact.

At the threshold a linked pair meets in no bucket at a chance of at most 0.0003.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import written

WORDS = 5
ROWS = 2           # minimum hashes in a band
#: Linked documents at the threshold meet in no bucket with at most this chance.
MISSED = 0.0003
#: Linked documents at the threshold are ruled out by their sketches with at most this chance.
RULED_OUT = 1e-6
#: Buckets up to this size are compared pair by pair after the hubs; the nodes of larger ones by their rare shingles.
SMALL_BUCKET = 24
#: Hubs of a bucket in the later passes.
HUBS = 16
#: New hubs are tried as long as each pass leaves at most this share of the pairs of the one before.
WORTHWHILE = 0.7
#: Shingles are counted in this many slots, whatever the corpus holds. Sharing a slot costs candidates, never a link.
SLOTS = 1 << 20
#: Length of a parity bitmap in 64-bit numbers.
PARITY = 8
#: Up to this many ids are sent to every task to find their documents.
SENT_IDS = 500_000


@cache
def _multipliers(n: int) -> np.ndarray:
    """The first ``n`` of a fixed series of odd numbers."""
    return np.random.default_rng(20).integers(1, 2**63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_MIX = _multipliers(WORDS)
SKETCHES = "doc_id long, n_shingles long, set_id binary, sketch array<int>, parity array<long>"
SETS = "doc_id long, shingles binary"
MEMBERS = "key long, node long, n long, rest long, parity array<long>"


@dataclass(frozen=True)
class Threshold:
    """Two documents are linked if 100 * |A and B| >= percent * |A or B|; the size of the search follows from that."""
    percent: int

    @property
    def bands(self) -> int:
        """Bands in each of the two collections."""
        return next(n for n in count(1) if 2 * (1 - (self.percent / 100) ** ROWS) ** n <= MISSED)

    @property
    def hashes(self) -> int:
        return 2 * self.bands * ROWS

    @property
    def agreeing(self) -> int:
        """Fewer equal minimum hashes than this rule a link out."""
        n, p, below = self.hashes, self.percent / 100, 0.0
        for k in range(n):
            below += math.comb(n, k) * p ** k * (1 - p) ** (n - k)
            if below > RULED_OUT:
                return k
        return n


def shingles(text: str) -> np.ndarray:
    """The sorted distinct hashes of the text's five-word shingles, A-Z in lower case.

    A text of fewer words has one shingle, all of it; a text without words none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes, both touch ASCII alone
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i:i + count]) * _MIX[i]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def sketch(found: np.ndarray, hashes: int) -> np.ndarray:
    """The minimum of each of ``hashes`` hash functions over a set, as 32-bit numbers."""
    low = [((found ^ (found >> np.uint64(31))) * m ^ (m >> np.uint64(7))).min() >> np.uint64(32) for m in _multipliers(WORDS + 1 + hashes)[WORDS + 1:]]
    return np.array(low, np.uint64).astype(np.uint32).view(np.int32)


def parity(found: np.ndarray) -> np.ndarray:
    """For every bit, whether an odd number of the set's shingles falls on it."""
    bits = np.bincount(((found >> np.uint64(32)) % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    for batch in batches:
        yield [(i, shingles(t.as_py() or "")) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]


def sketch_documents(docs: DataFrame, hashes: int) -> DataFrame:
    """doc_id, set size, digest of the set, sketch (null for an empty set) and parity bitmap of every document."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _texts(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in rows], pa.int64()), pa.array([len(s) for _, s in rows], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for _, s in rows], pa.binary()),
                pa.array([sketch(s, hashes) if len(s) else None for _, s in rows], pa.list_(pa.int32())),
                pa.array([parity(s) for _, s in rows], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, SKETCHES)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The full shingle set of every document, as sorted unsigned 64-bit integers."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()),
                                              pa.array([s.tobytes() for _, s in rows], pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, SETS)


def similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two full shingle sets reach the threshold."""
    one, two = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(two) - common)


def _linked(set_a: str, set_b: str, percent: int) -> Column:
    @F.pandas_udf("boolean")
    def link(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    return link(set_a, set_b)


def table_keys(found: Column, n: int) -> Column:
    """One key for every pair of a band of the first and a band of the second collection of ``n`` bands."""
    bands = [F.xxhash64(*[found[b * ROWS + r] for r in range(ROWS)]) for b in range(2 * n)]
    return F.flatten(F.transform(F.array(*bands[:n]), lambda g, i: F.transform(
        F.array(*bands[n:]), lambda h, j: F.xxhash64(i, j, g, h))))


def matched(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, whatever the planner takes their size for.

    It judges written tables by their compressed files and does not know how many rows an
    ``explode`` adds, so left alone it may gather a table of many million rows on the driver to broadcast it.
    """
    return left.join(right.hint("merge"), on, how)


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (node, root) rearranged so that every node of a component points to its smallest node."""
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        near = matched(both, low, "node")
        edges = written(near.select(F.col("root").alias("node"), F.col("low").alias("root"))
                        .unionByName(low.select("node", F.col("low").alias("root"))).where("node <> root").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of ``docs`` fall in each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for rows in _texts(batches):
            for _, found in rows:
                np.add.at(total, (found % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = docs.select("doc_id", "text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_shingles(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The rarest shingles of every document, as many as linked sets need to have one in common.

    Columns: key (the shingle), node, n (set size), rest (shingles from this one to the most frequent), parity (bitmap).
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _texts(batches):
            for node, found in rows:
                frequency = counts[(found % np.uint64(SLOTS)).astype(np.int64)]
                first = np.lexsort((found, frequency))[:len(found) + 1 - -(-percent * len(found) // 100)]
                at = np.flatnonzero(frequency[first] > 1)
                yield pa.RecordBatch.from_arrays([pa.array(found[first[at]].view(np.int64)), pa.array(np.full(len(at), node, np.int64)),
                                                  pa.array(np.full(len(at), len(found), np.int64)), pa.array(len(found) - at),
                                                  pa.array([parity(found)] * len(at), pa.list_(pa.int64()))],
                                                 ["key", "node", "n", "rest", "parity"])

    return docs.select("doc_id", "text").mapInArrow(choose, MEMBERS)


def _with_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    return matched(members, labels, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")


def _differing(one: Column, two: Column) -> Column:
    """In how many bits two parity bitmaps differ."""
    return reduce(Column.__add__, [F.bit_count(one[i].bitwiseXOR(two[i])) for i in range(PARITY)])


def _reachable_hubs(met: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, other) of the nodes of ``met`` (node, n, parity, hub) and their hubs that may be linked."""
    differing = _differing(F.col("parity"), F.col("hub.parity"))
    return (met.where(differing * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("hub.n")))
            .select("node", F.col("hub.node").alias("other")).distinct())


def _hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a bucket with the bucket's hub, if they may be linked."""
    # The order is the same in all buckets, so near-copies that share many buckets meet the same few hubs.
    hubs = members.groupBy("key").agg(F.min_by(F.struct("node", "n", "parity"), F.xxhash64("node")).alias("hub"))
    return _reachable_hubs(matched(members, hubs, "key").where("node <> hub.node"), percent)


def _new_hub_pairs(members: DataFrame, labels: DataFrame, turn: int, percent: int) -> DataFrame:
    """The nodes outside the largest component of each bucket, each with the hub of another one, if they may be linked.

    A bucket has up to ``HUBS`` hubs, of different components. Which of them a node
    meets differs by bucket and turn, so it meets many and the rows do not multiply.
    """
    placed = _with_component(members, labels)
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"),
                                                   F.min_by(F.struct("node", "n", "parity"), F.xxhash64("node", F.lit(turn))).alias("hub"))
    slot = F.pmod(F.xxhash64("component", F.lit(turn)), F.lit(HUBS))
    chosen = parts.groupBy("key", slot.alias("slot")).agg(F.max(F.struct("m", "component", "hub")).alias("best"))
    hubs = chosen.groupBy("key").agg(F.max("best").alias("main"), F.collect_list("best").alias("hubs"))
    outside = matched(placed, hubs, "key").where(F.col("component") != F.col("main.component"))
    met = F.get("hubs", F.pmod(F.xxhash64("node", "key", F.lit(turn)), F.size("hubs")).cast("int"))
    across = outside.select("node", "n", "parity", "component", met.alias("met")).where(F.col("component") != F.col("met.component"))
    return _reachable_hubs(across.select("node", "n", "parity", F.col("met.hub").alias("hub")), percent)


def _joined_by_hubs(members: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: Threshold) -> DataFrame:
    """Components of the nodes that are linked to hubs of their buckets, or to each other through them."""
    labels = components(_links(_hub_pairs(members, threshold.percent), nodes, docs, threshold))
    before = None
    for turn in count(1):
        pairs = written(_new_hub_pairs(members, labels, turn, threshold.percent), "hub-pairs")
        left = pairs.count()
        if not left or before is not None and left > WORTHWHILE * before:
            return labels
        labels, before = components(labels.unionByName(_links(pairs, nodes, docs, threshold))), left


def _pairs_across(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components with a common key whose sets can still reach the threshold.

    The members of a key's largest component are compared with the others only,
    so a component with very many members costs no more than its neighbours.
    """
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"))
    largest = sizes.groupBy("key").agg(F.max_by("component", "m").alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    rows = matched(placed, largest, "key").withColumn("outside", F.col("component") != F.col("main"))
    # The smaller of two linked sets has more of itself from the first common shingle on than the larger one needs to have.
    small = rows.where(F.col("rest") * (100 + percent) >= 2 * percent * F.col("n")).select("key", "node", "component", "n", "rest", "parity", "outside")
    large = rows.select("key", "outside", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n", "rest", "parity")])
    differing = _differing(F.col("parity"), F.col("other_parity"))
    both = F.col("n") + F.col("other_n")
    reachable = ((F.least("rest", "other_rest") * (100 + percent) >= percent * both)
                 & (differing * (100 + percent) <= (100 - percent) * both))
    return reduce(DataFrame.unionByName, [
        matched(one.drop("outside"), two.drop("outside"), "key").where("component <> other_component and n <= other_n").where(reachable)
        .select("node", F.col("other_node").alias("other"))
        for one, two in ((small.where("outside"), large), (small.where("not outside"), large.where("outside")))])


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``ids``.

    The ids are written first, so that their number is known when the join is
    planned: up to ``SENT_IDS``, texts are not shuffled to find them.
    """
    ids = written(ids, "chosen-ids")
    return docs.join(F.broadcast(ids), "doc_id", "left_semi") if ids.count() <= SENT_IDS else matched(docs, ids, "doc_id", "left_semi")


def _remaining_pairs(members: DataFrame, labels: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components that a bucket or, for large buckets, a rare shingle brings together."""
    placed = _with_component(members, labels)
    buckets = placed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("c0"), F.max("component").alias("c1"))
    still_open = written(matched(placed, buckets.where("c0 <> c1").select("key", "size"), "key"), "open-buckets")
    crowded = still_open.where(F.col("size") > SMALL_BUCKET).select(F.col("node").alias("doc_id")).distinct()
    texts = written(_chosen(docs, crowded).select("doc_id", "text").dropDuplicates(["doc_id"]), "crowded-texts")
    rare = _with_component(rare_shingles(texts, shingle_counts(texts), percent), labels)
    small = still_open.where(F.col("size") <= SMALL_BUCKET).withColumn("rest", F.col("n")).drop("size")
    return _pairs_across(written(small.unionByName(rare), "rare-keys"), percent)


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (node, other) that reach the threshold, as edges (node, root)."""
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    one, two = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab")
    agreeing = reduce(Column.__add__, [(F.col("s_a")[i] == F.col("s_b")[i]).cast("int") for i in range(threshold.hashes)])
    close = written(matched(matched(pairs, one, "a"), two, "b").where(
        (100 * F.least("n_a", "n_b") >= threshold.percent * F.greatest("n_a", "n_b")) & (agreeing >= threshold.agreeing)).select("a", "b"), "pairs")
    wanted = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    sets = written(shingle_sets(_chosen(docs, wanted)).dropDuplicates(["doc_id"]), "sets")
    with_a = matched(close, sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    return written(matched(with_a, sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
                   .where(_linked("set_a", "set_b", threshold.percent)).select(F.col("b").alias("node"), F.col("a").alias("root")), "links")


def link_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest linked id) and kept.

    Documents are linked if they share at least ``percent`` of their shingles.
    Links go through other documents. A document without words (or text) is
    linked with nothing. A row without an id is kept and has no component. Rows
    that repeat an id get equal results.
    """
    threshold = Threshold(percent)
    sketches = written(sketch_documents(docs, threshold.hashes), "sketches")
    nodes = written(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
                         F.first("parity").alias("parity")), "nodes")
    keyed = nodes.select(F.explode(table_keys(F.col("sketch"), threshold.bands)).alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = written(matched(matched(keyed, shared, "key"), nodes.select("node", "n", "parity"), "node"), "buckets")
    labels = _joined_by_hubs(members, nodes, docs, threshold)
    labels = components(labels.unionByName(_links(_remaining_pairs(members, labels, docs, percent), nodes, docs, threshold)))
    placed = matched(nodes, labels, "node", "left").select("set_id", F.coalesce("root", "node").alias("node"))
    component = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    return (matched(sketches.select("doc_id", "n_shingles", "set_id"), placed, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
