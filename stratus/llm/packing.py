"""Pack tokenised documents into fixed-length training sequences.

A document longer than a sequence is cut into pieces; nothing else is cut.
Packing is hierarchical best fit:

1. every partition packs its own pieces, each into the fullest bin that still
   has room, largest pieces first, and writes its bins;
2. nearly full bins are finished; the others, as items that stay together, meet
   the underfull bins of other partitions and are packed again;
3. rounds go on with fewer, fuller partitions until one is left or until the
   remaining bins would be more than one task should hold.

A bin is one row holding its pieces, at most one for each token, so moving a
bin needs no join. Every round is written to the shared work folder.
"""

from __future__ import annotations

import functools
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.byte_pairs import byte_alphabet
from stratus.llm.storage import written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Bins at least this full are finished.
NEARLY_FULL = 0.995
#: Partitions whose underfull bins meet in one task of the next round, and the most bins such a task gets.
FAN_IN = 8
TASK_BINS = 200_000
#: Words remembered by a Python worker.
KNOWN_WORDS = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = "fill long, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"

#: Python's ``str.split`` separates at these too; the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class WordTokens(dict):
    """Ids (little-endian unsigned 32-bit) of words separated by white space.

    For tokenizers that compose and lower-case characters, drop white space and
    split words by ``SPLIT``, so that words, and the parts of a word, are independent.
    Words and parts met before are looked up; the others go to the tokenizer's model.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._alphabet = {byte: char for char, byte in byte_alphabet().items()}
        self._parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if "<|" in word:  # may hold a special token
            return self._encode(word)
        # Lower-casing is by character: a capital sigma does not depend on its place in the word.
        text = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        ids = b"".join([self._parts.get(p) or self._part(p) for p in self.SPLIT.findall(text)])
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() and part.isprintable() else "".join(map(self._alphabet.__getitem__, part.encode()))
        ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(symbols)])
        if len(self._parts) >= 2 * KNOWN_WORDS:
            self._parts.clear()
        if len(part) < 100:
            self._parts[part] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _NOT_SPACE.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of a file, read once in each Python worker."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token ids, each followed by the end id, in pieces of at most ``size`` tokens.

    Every document gives at least one piece (a null or empty text: the end id
    alone). ``start`` counts the document's ids before the piece.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: the fullest one with room for it, else a new one."""
    room: dict[int, list[int]] = {}  # bins by free space
    free = bins = 0  # bit n of free: there is a bin with n places free
    chosen = []
    for size in sizes:
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                free &= ~(1 << space)
        else:
            space, at, bins = capacity, bins, bins + 1
        chosen.append(at)
        if space > size:
            room.setdefault(space - size, []).append(at)
            free |= 1 << (space - size)
    return chosen


def pack_partition(batches: Iterator[pa.RecordBatch], capacity: int = SEQUENCE_TOKENS) -> Iterator[pa.RecordBatch]:
    """Merge the bins of one partition by best fit, largest first. The order of the input does not matter."""
    table = pa.Table.from_batches(list(batches)).combine_chunks() if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    fill = table["fill"].to_numpy()
    lists = table["pieces"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    first = lists.flatten().take(pa.array(np.asarray(lists.offsets)[:-1] - np.asarray(lists.offsets)[0]))
    keys = [first.field(k).fill_null(-1).to_numpy(zero_copy_only=False) for k in ("ids_crc32", "piece", "doc_id")]
    order = np.lexsort((*keys, -fill))
    bins = np.array(best_fit(fill[order].tolist(), capacity))
    by_bin = np.argsort(bins, kind="stable")
    lists, item_bin = lists.take(pa.array(order[by_bin])), bins[by_bin]
    pieces = lists.flatten()
    starts = np.flatnonzero(np.diff(item_bin, prepend=-1))  # the first item of every bin
    offsets = np.append(np.asarray(lists.offsets)[starts] - np.asarray(lists.offsets)[0], len(pieces))
    lengths = pieces.field("length").to_numpy()
    before = np.cumsum(lengths) - lengths
    places = before - np.repeat(before[offsets[:-1]], np.diff(offsets))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = pa.StructArray.from_arrays([*[pieces.field(n) for n in names], pa.array(places)], [*names, "offset"])
    out = pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(lengths, offsets[:-1])),
                                      pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), packed)], ["fill", "pieces"])
    for at in range(0, out.num_rows, 2_000):
        yield out.slice(at, 2_000)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset, gapless from 0 in each sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Rows
    repeated in ``docs`` are packed once each; an empty table gives no sequence.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_partition(batches, size)

    item = F.struct("*", F.lit(0).cast("long").alias("offset"))
    bins = written(token_pieces(docs, tokenizer, size)
                   .select(F.col("length").alias("fill"), F.array(item).alias("pieces")).mapInArrow(pack, BINS), "bins")
    finished = []
    partitions = max(bins.rdd.getNumPartitions(), 1)
    while True:
        underfull = bins.where(F.col("fill") < NEARLY_FULL * size)
        count = underfull.count()
        fewer = max(-(-partitions // FAN_IN), -(-count // TASK_BINS), 1)
        if partitions == 1 or fewer >= partitions or not count:
            break
        finished.append(bins.where(F.col("fill") >= NEARLY_FULL * size))
        bins = written(underfull.repartition(fewer).mapInArrow(pack, BINS), "bins")
        partitions = fewer
    everything = functools.reduce(DataFrame.unionByName, finished, bins)
    return (everything.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset"))
