"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

A text is tokenised whole by both vocabularies. Where both have a token that ends
at one byte and the next tokens begin with a space, the text can be cut without
looking further: the tokens between two such *anchors* form a window. Windows
are mostly single words, so their alignment is looked up by the two tuples of
token ids and worked out only once in a worker for most of them.

A link joins the two tokens that end at the same byte. How often an id pair is
linked is counted per document first, then over the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.byte_pairs import BytePairs
from stratus.llm.storage import written

SPACE_MARK = "▁"
#: Window alignments remembered in a worker.
KNOWN_WINDOWS = 300_000
#: Longer windows are not remembered.
WINDOW_TOKENS = 32
#: Stands between the two lists of ids in a window's key.
NO_ID = b"\xff\xff\xff\xff"
#: An id pair is one number: the first tokenizer's id in the high bits.
ID_BITS = 32
BATCH_BYTES = 16_000_000


class PlainBytePairs(BytePairs):
    """A byte-level vocabulary that reads special tokens in a text as plain text."""

    def _encode(self, text: str) -> list[int]:
        return self._coder.encode_ordinary(text)


class Pieces:
    """A sentencepiece model. It puts a space before every text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of = {i: self._bytes(i) for i in range(self._model.vocab_size())}

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int64)


class Aligner:
    """Aligns the tokens of two vocabularies, one text at a time."""

    def __init__(self, byte_pairs: str, pieces: str):
        self._a, self._b = PlainBytePairs(byte_pairs), Pieces(pieces)
        tokens = [[v.bytes_of.get(i, b"") for i in range(max(v.bytes_of) + 1)] for v in (self._a, self._b)]
        self._lengths = [np.array([len(t) for t in found]) for found in tokens]
        self._marked = [np.array([t.startswith(b" ") for t in found]) for found in tokens]
        self._names = [str(i) for i in range(max(map(len, tokens)))]
        self._windows: dict[bytes, str] = {}

    def _window(self, a: list[int], b: list[int], ends_a: list[int], ends_b: list[int]) -> str:
        """The groups of a window as text, given where they end."""
        names, groups, i, j = self._names, [], 0, 0
        for x, y in zip(ends_a, ends_b):
            groups.append(",".join([names[t] for t in a[i:x]]) + "|" + ",".join([names[t] for t in b[j:y]]))
            i, j = x, y
        return ";".join(groups)

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Number of tokens in both vocabularies, the groups as text, and all links as id pairs.

        Byte-level tokens always make up the text; the others are held against it.
        """
        line = " " + text
        a = np.frombuffer(self._a.encode_text(line), "<u4").astype(np.int64)
        b = self._b.encode(text)
        ids_a, ids_b = a.tolist(), b.tolist()
        if not text or b"".join([self._b.bytes_of[t] for t in ids_b]) != line.encode():
            return 0, 0, "", a[:0]
        _, at_a, at_b = np.intersect1d(np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b]), assume_unique=True, return_indices=True)
        # Shared ends before tokens that begin with a space close a window; so does the end of the text.
        anchors = np.append(self._marked[0][a[at_a[:-1] + 1]] & self._marked[1][b[at_b[:-1] + 1]], True)
        ends_a, ends_b, i, j, first, found = (at_a + 1).tolist(), (at_b + 1).tolist(), 0, 0, 0, []
        # The two tuples of ids are one key of bytes: it is compared at once, and does not burden garbage collection.
        raw_a, raw_b = a.astype("<u4").tobytes(), b.astype("<u4").tobytes()
        for last in np.flatnonzero(anchors).tolist():
            x, y = ends_a[last], ends_b[last]
            key = raw_a[4 * i:4 * x] + NO_ID + raw_b[4 * j:4 * y]
            window = self._windows.get(key)
            if window is None:
                window = self._window(ids_a[i:x], ids_b[j:y], [e - i for e in ends_a[first:last + 1]], [e - j for e in ends_b[first:last + 1]])
                if x - i <= WINDOW_TOKENS:
                    if len(self._windows) >= KNOWN_WINDOWS:
                        self._windows.clear()
                    self._windows[key] = window
            found.append(window)
            i, j, first = x, y, last + 1
        return len(a), len(b), ";".join(found), a[at_a] << ID_BITS | b[at_b]


@functools.lru_cache(maxsize=1)
def aligner(byte_pairs: str, pieces: str) -> Aligner:
    """The two vocabularies, read once in each Python worker."""
    return Aligner(byte_pairs, pieces)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def align_documents(docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored) with its aligned tokens.

    ``byte_pairs`` is the file of a byte-level vocabulary (a), ``pieces`` that of a
    sentencepiece model (b). Columns: doc_id, n_a and n_b (tokens), n_groups, groups
    (``a1,a2|b1;a3|b2,b3``: the ids between shared ends), and the distinct linked
    pairs with how many times each occurs in the text.

    A null or empty text has no tokens. Nor has one that a vocabulary does not
    keep byte for byte, as its tokens have no certain place.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_pairs, pieces).align
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_a, n_b, groups, links = align(text.as_py() or "")
                pairs, times = np.unique(links, return_counts=True)
                rows.append((doc_id, n_a, n_b, len(links), groups, pairs, times))
                size += len(groups)
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, ALIGNED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in ALIGNED.split(", ")])


def _occurrences(aligned: DataFrame, *columns: str) -> DataFrame:
    return (aligned.select(*columns, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select(*columns, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair: pair, count, and whether no other partner of the b id has more."""
    counts = _occurrences(aligned).groupBy("pair").agg(F.sum("times").alias("count"))
    counts = written(counts.withColumn("b", F.col("pair").bitwiseAND((1 << ID_BITS) - 1)), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links to the b id's most frequent partner, ties included) and count_sum.

    ``aligned`` holds ``pairs`` and ``times`` as ``align_documents`` makes them, with any other columns. A document
    without links has zeros.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times", "n_links", "n_best", "count_sum")]
    rows = written(aligned.select(*others, "pairs", "times", F.monotonically_increasing_id().alias("_row")), "aligned")
    counts = written(link_counts(rows), "best-links")
    # The id pairs of two vocabularies are few in most corpora; as the table is written, the planner knows its size.
    sums = (_occurrences(rows, "_row").join(counts, "pair").groupBy("_row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "_row", "left").select(
        *others, *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")])
