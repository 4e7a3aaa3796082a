"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found with BK-trees.

1. A document's fingerprint has a bit set if most of its shingles' hashes have it.
   From here on, documents with one fingerprint are one node.
2. Two fingerprints within the radius agree in at least one of ``BLOCKS`` blocks of
   bits, so fingerprints are dealt into shards that agree in a block. A crowded shard
   is dealt again by blocks of the bits that are still free. A shard whose
   fingerprints agree in all but twelve bits holds at most ``SHARD`` of them, so this
   ends, and no shard grows with the corpus.
3. Every shard becomes a BK-tree: the children of a node are keyed by their distance
   from it, and a search follows only the edges that can lead into the radius. Trees
   are built and searched in the task that holds the shard: sending them to every
   executor would take all fingerprints through the driver.
4. A search also skips subtrees that belong to the searcher's own group already, so
   a shard reports one link for each merge of two groups, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.near_dedup import components
from stratus.llm.storage import written

WORDS = 3
SEED = 42
RADIUS = 3
BITS = 64
#: With one block more than differing bits, one block has none of them.
BLOCKS = RADIUS + 1
#: Most fingerprints in a shard; as many as twelve free bits can tell apart.
SHARD = 1 << 12
#: Hashes whose bits are counted at a time.
STRETCH = 1 << 16


def shingle_hashes(text: bytes) -> np.ndarray:
    """XXH64 of every shingle of a text, repeats included; of the whole sequence if it has fewer words."""
    words = text.lower().split()  # on bytes, both touch ASCII alone
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(WORDS, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)


def fingerprint(text: bytes) -> int:
    """The text's 64 bits: each is 1 if more than half of the shingle hashes have it. No words: 0."""
    hashes = shingle_hashes(text)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), STRETCH):
        part = hashes[at:at + STRETCH].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed number) of every document."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(bytes(t.as_buffer())) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, "doc_id long, fingerprint long")


class LinkingTree:
    """A BK-tree that links every fingerprint it is given to those before it within ``radius``."""

    def __init__(self, radius: int = RADIUS):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []    # a node of the same group, nearer to the group's first one
        self.common: list[int] = []   # a node whose group the whole subtree belongs to, or -1

    def _first(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = node = self.group[self.group[node]]
        return node

    def _belongs(self, subtree: int, node: int) -> bool:
        """Whether a whole subtree is known to be in the group of a node."""
        return self.common[subtree] >= 0 and self._first(self.common[subtree]) == self._first(node)

    def add(self, value: int) -> list[int]:
        """Add a fingerprint. Returns one fingerprint within the radius for each group that it joins together."""
        node = len(self.values)
        self.group.append(node)
        links = []
        waiting = [0] if node else []
        while waiting:
            at = waiting.pop()
            if self._belongs(at, node):
                continue
            distance = (self.values[at] ^ value).bit_count()
            if distance <= self.radius and self._first(at) != self._first(node):
                self.group[self._first(node)] = self._first(at)
                links.append(self.values[at])
            children = self.children[at]
            if self.common[at] < 0 and all(self._belongs(c, at) for c in children.values()):
                self.common[at] = at  # groups have been joined since
            waiting += [children[d] for d in range(distance - self.radius, distance + self.radius + 1) if d in children]
        self._insert(node, value)
        return links

    def _insert(self, node: int, value: int) -> None:
        at = 0
        while node:
            if not self._belongs(at, node):
                self.common[at] = -1
            distance = (self.values[at] ^ value).bit_count()
            if distance not in self.children[at]:
                self.children[at][distance] = node
                break
            at = self.children[at][distance]
        self.values.append(value)
        self.children.append({})
        self.common.append(node)


def shard_links(values: Sequence[int]) -> list[tuple[int, int]]:
    """Links that join the same fingerprints together as all pairs within the radius would."""
    tree = LinkingTree()
    return [(value, other) for value in values for other in tree.add(value)]


def block_masks(free: int) -> list[int]:
    """The free bits (set in ``free``) cut into ``BLOCKS`` blocks, as masks."""
    bits = [1 << b for b in range(BITS) if free >> b & 1]
    return [sum(bits[i * len(bits) // BLOCKS:(i + 1) * len(bits) // BLOCKS]) for i in range(BLOCKS)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _dealt(rows: DataFrame, frees: Sequence[int]) -> DataFrame:
    """Every row (fixed, fingerprint) once for each block of the bits outside ``fixed``: shards agree in one block more."""
    options: Column = F.create_map(*[c for free in frees for c in (
        F.lit(_signed(~free & (1 << BITS) - 1)), F.array(*[F.lit(_signed(~free & (1 << BITS) - 1 | m)) for m in block_masks(free)]))])
    return (rows.select(F.explode(options[F.col("fixed")]).alias("fixed"), "fingerprint")
            .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("fixed"))))


def shards(nodes: DataFrame) -> Iterator[DataFrame]:
    """Groups of 2 to ``SHARD`` distinct fingerprints (column ``members``); any two within the radius share a group."""
    frees = [(1 << BITS) - 1]
    rows = nodes.select(F.lit(0).cast("long").alias("fixed"), "fingerprint")
    while True:
        dealt = _dealt(rows, frees)
        sizes = written(dealt.groupBy("fixed", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shard-sizes")
        shared = dealt.join(sizes, ["fixed", "value"])
        yield (shared.where(F.col("size") <= SHARD).groupBy("fixed", "value")
               .agg(F.collect_list("fingerprint").alias("members")).select("members"))
        crowded = sizes.where(F.col("size") > SHARD)
        fixed = [r.fixed for r in crowded.select("fixed").distinct().collect()]  # at most one mask for each choice of blocks
        if not fixed:
            return
        frees = [~f & (1 << BITS) - 1 for f in fixed]
        rows = written(dealt.join(crowded, ["fixed", "value"]).select("fixed", "fingerprint").distinct(), "crowded-shards")


def _links(members: str) -> Column:
    @F.pandas_udf("array<struct<node:long,root:long>>")
    def search(lists: pd.Series) -> pd.Series:
        return lists.map(lambda values: [{"node": a, "root": b} for a, b in shard_links(values.tolist())])

    return search(members)


def link_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 lowercase hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``RADIUS`` bits,
    also by way of others; component_id is the smallest id of those linked. Texts
    without words, null ones included, have fingerprint zero and are linked like
    any other. A row without an id gets the component of its fingerprint, null if
    no linked row has an id. Repeated rows get equal results; an empty table gives
    none; other columns are ignored.
    """
    found = written(fingerprints(docs), "fingerprints")
    nodes = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    links = None
    for level in shards(nodes):
        edges = written(level.select(F.explode(_links("members")).alias("link")).select("link.*"), "links")
        links = edges if links is None else links.unionByName(edges)
    placed = nodes.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return (found.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
