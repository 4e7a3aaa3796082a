"""Fill-in-the-middle documents: the middle of a text moves to its end, so that a model learns to fill gaps.

A document is a *piece table*: an ordered list of descriptors (buffer, start,
stop) over buffers that never change, here the text and the sentinels. Cutting a
document splits a descriptor, rearranging it permutes descriptors, and a digest
reads the pieces in order. Text is copied only when an output is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of documents that are rearranged, and of those the share that starts with the suffix, in percent.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

SENTINELS = b"<P><S><M>"
#: The parts of a document after each sentinel, by form: prefix 0, middle 1, suffix 2.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: The sentinel that stands before each part, as its place in the sentinel buffer.
_MARKS = {0: (0, 3), 2: (3, 6), 1: (6, 9)}
TEXT, MARK = 0, 1

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\v\f\r")] = True


@dataclass(frozen=True)
class PieceTable:
    """A document as pieces (buffer, start, stop) of immutable buffers."""
    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes | memoryview) -> PieceTable:
        return cls((memoryview(text), memoryview(SENTINELS)), ((TEXT, 0, len(text)),))

    def cut(self, places: Sequence[int]) -> PieceTable:
        """The same document with a piece border at each of the (rising) places; equal places leave an empty piece."""
        pieces, at, left = [], 0, list(places)
        for buffer, start, stop in self.pieces:
            while left and left[0] <= at + stop - start:
                middle = start + left.pop(0) - at
                pieces.append((buffer, start, middle))
                at, start = at + middle - start, middle
            pieces.append((buffer, start, stop))
            at += stop - start
        return PieceTable(self.buffers, tuple(pieces))

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The pieces in another order; those not named are left out."""
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def marked(self, form: str) -> PieceTable:
        """Prefix, middle and suffix in the order of ``form``, a sentinel before each."""
        return PieceTable(self.buffers, tuple(p for part in ORDERS[form] for p in ((MARK, *_MARKS[part]), self.pieces[part])))

    def restored(self, form: str) -> PieceTable:
        """The original order of an output that was read back as one piece."""
        whole = bytes(self)
        edges = [0]
        for part in ORDERS[form]:
            start, stop = _MARKS[part]
            at = whole.index(SENTINELS[start:stop], edges[-1])
            edges += [at, at + stop - start]
        # Two empty pieces come first, then sentinel and part in turn.
        parts = [3 + 2 * ORDERS[form].index(part) for part in range(3)]
        return self.cut(edges).arranged(parts)

    def __iter__(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:stop] for buffer, start, stop in self.pieces)

    def __bytes__(self) -> bytes:
        return b"".join(self)

    def sha256(self) -> str:
        """Digest of the document, read piece by piece."""
        digest = hashlib.sha256()
        for piece in self:
            digest.update(piece)
        return digest.hexdigest()


def unit_ends(text: memoryview) -> np.ndarray:
    """Where the units of a text end, in bytes: a word with the white space before it, or white space at the end."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def characters(text: memoryview) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four repeatable 32-bit draws for a document."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(found[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(doc_id: int | None, text: memoryview, seed: int = SEED) -> tuple[int, str, PieceTable, tuple[int, int] | None]:
    """Number of units, form and output of one text, and the characters in its prefix and middle (None if it stays plain)."""
    whole, ends = PieceTable.of(text), unit_ends(text)
    n, (first, second, chance, side) = len(ends), draws(doc_id, seed)
    raw = bytes(text) if chance % 100 < REARRANGED else b""
    if not raw or any(SENTINELS[i:i + 3] in raw for i in (0, 3, 6)):
        return n, "plain", whole, None
    places = [int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1)))]
    parts = whole.cut(places)
    prefix, middle, _ = parts
    form = "spm" if side % 100 < SUFFIX_FIRST else "psm"
    return n, form, parts.marked(form), (characters(prefix), characters(middle))


def _view(text: pa.StringScalar) -> memoryview:
    return memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")


OUTPUTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
BATCH_BYTES = 16_000_000


def rearrange_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored) with its fill-in-the-middle output.

    Columns: doc_id, n (units), form (plain, psm or spm), prefix_chars and
    middle_chars (null if plain), output and its output_sha256.

    A null or empty text stays plain and its output is empty. So does a text that
    holds a sentinel, as it could not be restored. A row's form and cuts depend
    on its id and the seed alone, so repeated rows get equal outputs; all rows
    without an id share one draw.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, form, output, chars = rearrange(doc_id, _view(text), seed)
                rows.append((doc_id, n, form, *(chars or (None, None)), bytes(output), output.sha256()))
                size += len(rows[-1][5])
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, OUTPUTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in OUTPUTS.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    columns[5] = columns[5].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, names)


def restore_documents(outputs: DataFrame) -> DataFrame:
    """``outputs`` with ``restored`` and ``restored_sha256``: the original text, rebuilt from output and form alone."""
    kept = [f.name for f in outputs.schema if f.name not in ("restored", "restored_sha256")]
    schema = ", ".join([*(f"`{n}` {outputs.schema[n].dataType.simpleString()}" for n in kept), "restored string, restored_sha256 string"])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, digests = [], []
            for output, form in zip(batch.column("output"), batch.column("form").to_pylist()):
                table = PieceTable.of(_view(output))
                table = table.restored(form) if form in ORDERS else table
                texts.append(bytes(table))
                digests.append(table.sha256())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(texts, pa.binary()).cast(pa.string()),
                                              pa.array(digests, pa.string())], [*kept, "restored", "restored_sha256"])

    return outputs.select(*kept).mapInArrow(rebuild, schema)
