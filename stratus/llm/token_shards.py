"""Token sequences written in training order, as files that a trainer reads from start to end.

The documents' tokens, each document followed by the end id, form sequences of
fixed length. A keyed Feistel permutation gives every sequence a slot in the
training order: a bijection, computed from the sequence's number alone, so nothing
is sorted or kept to shuffle the corpus. Numbers fill a range that is no power of
two; a slot outside it is permuted again until it falls inside (cycle-walking).
Every range of slots becomes one file in which all sequences take the same number
of bytes: sequence k starts at k times that, so a reader can resume anywhere.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.byte_pairs import vocabulary
from stratus.llm.storage import written

SEQUENCE_TOKENS = 1024
#: Bytes of text that one file's tokens come from, about.
SHARD_TEXT_BYTES = 64_000_000
ROUNDS = 6
END = "<|endoftext|>"


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed bijection of 0 .. size - 1."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) & mask
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(size))):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, key: int = 0, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write all documents below ``folder`` and return one row per sequence, in the order of the files.

    Columns: position (in the training order, from 0), shard, file, offset (in
    bytes), doc_id (of the document the sequence begins in), crc32. Files hold
    little-endian unsigned integers, of 16 bits if the vocabulary allows. A null
    text counts as empty and gives its end id. The last sequence of an input
    partition is filled with end ids. An empty table writes nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # A text has no more tokens than bytes, so this bounds the sequences of a partition without encoding anything.
    bound = texts.groupBy(F.spark_partition_id().alias("p")).agg(F.sum(F.octet_length("text") + 1).alias("n"))
    last, most, total = bound.agg(F.max("p"), F.max("n"), F.sum("n")).first()
    per_partition = (most or 0) // length + 1
    size = ((last or 0) + 1) * per_partition
    shards = max(1, -(-(total or 0) // SHARD_TEXT_BYTES))
    width = -(-size // shards)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        end = next(i for i, b in words.bytes_of.items() if b == END.encode())
        kind = "<u2" if max(words.bytes_of) < 2**16 else "<u4"
        step = length * np.dtype(kind).itemsize
        first, done = TaskContext.get().partitionId() * per_partition, 0
        rest, owner = bytearray(), None

        def emit(rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
            nonlocal done
            slots = permute(np.arange(first + done, first + done + len(rows)), size, key)
            done += len(rows)
            return pa.RecordBatch.from_arrays([pa.array(slots // width), pa.array(slots), pa.array([r[0] for r in rows], pa.int64()),
                                               pa.array([r[1] for r in rows], pa.binary())], ["shard", "slot", "doc_id", "tokens"])

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                owner = owner if rest else doc_id
                rest += np.frombuffer(words.encode_text(text.as_py()), "<u4").astype(kind).tobytes() + np.array([end], kind).tobytes()
                at = 0
                while len(rest) - at >= step:
                    rows.append((owner, bytes(rest[at:at + step])))
                    at, owner = at + step, doc_id
                del rest[:at]
            if rows:
                yield emit(rows)
        if rest:
            yield emit([(owner, bytes(rest) + np.full(length, end, kind).tobytes()[len(rest):])])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, shard, offset = None, None, 0
        for batch in batches:
            if file is None:
                shard = batch.column(0)[0].as_py()
                name = f"tokens-{shard:06d}.bin"
                store.create_dir(root, recursive=True)
                # Under another name until complete: a task that is lost or runs twice leaves no half-written shard.
                partial = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
                file = store.open_output_stream(partial)
            tokens = batch.column(3).to_pylist()
            file.write(b"".join(tokens))
            offsets = offset + np.cumsum([0, *map(len, tokens)])
            offset = int(offsets[-1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([name] * len(tokens)), pa.array(offsets[:-1]), batch.column(2),
                pa.array([zlib.crc32(t) for t in tokens], pa.int64())], ["shard", "slot", "file", "offset", "doc_id", "crc32"])
        if file is not None:
            file.close()
            store.move(partial, posixpath.join(root, name))

    dealt = (texts.mapInArrow(sequences, "shard long, slot long, doc_id long, tokens binary")
             .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot"))
    listed = written(dealt.mapInArrow(write, "shard long, slot long, file string, offset long, doc_id long, crc32 long"), "shards")
    sizes = listed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("end"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.when(F.col("n") > 1, F.col("end") / (F.col("n") - 1)).otherwise(1).cast("long").alias("step"))
    return (listed.join(F.broadcast(starts), "shard")
            .select((F.col("start") + F.expr("offset div step")).alias("position"), "shard", "file", "offset", "doc_id", "crc32"))
