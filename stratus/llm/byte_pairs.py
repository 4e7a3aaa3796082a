"""Byte-pair encoding and decoding of texts of any length in constant memory.

The encoder is a transducer: it reads a text block by block and emits tokens as
soon as no later character can change them. That is so

* before white space that follows another character, where the split pattern
  always starts a new word;
* in a text without white space, where a letter or number meets another kind of
  character, which starts a new word as well; and
* inside a word longer than a block, at a token boundary more than the *merge
  list's lookahead* before the end of what has been read.

The lookahead follows from the merge list (``sufficient_lookahead``). The decoder
turns token bytes into text incrementally, holding back an unfinished character.
"""

from __future__ import annotations

import codecs
import functools
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 65_536


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that settle it, whatever follows them.

    More text can change a token only through a chain of merges: a merge that
    does or does not happen at the end decides whether its left neighbour finds
    its partner, and so on. Merges apply in list order, so along a chain the
    position in the list rises, and the partner must begin where the previous
    merge of the chain began. The longest such chain, in bytes, plus the longest
    token bounds how far a change can reach.
    """
    reach: dict[bytes, int] = {}  # by token: the longest chain that a change of this token, or of what follows it, ends
    longest = most = 0
    for left, right in merges:
        chain = len(left) + reach.get(right, 0)
        whole = left + right
        reach[left] = max(reach.get(left, 0), chain)
        reach[whole] = max(reach.get(whole, 0), reach[left])
        longest, most = max(longest, len(whole)), max(most, chain)
    return most + longest


def _kind(char: str) -> str:
    """The class of the split pattern that a character belongs to."""
    return "space" if char.isspace() else {"L": "letter", "N": "number"}.get(unicodedata.category(char)[0], "other")


class BytePairs:
    """A byte-level vocabulary read from a tokenizer file (JSON)."""

    def __init__(self, path: str, block_chars: int = BLOCK_CHARS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.lookahead = max(sufficient_lookahead((raw(a), raw(b)) for a, b in pairs), *map(len, special), 1)
        self.block_chars = block_chars
        self._special = tuple(special)
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._coder = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _encode(self, text: str) -> list[int]:
        return self._coder.encode(text, allowed_special="all")

    def _word_start(self, text: str) -> int:
        """The last place where white space follows another character; 0 if there is none."""
        at = max(text.rfind(" "), text.rfind("\n"))
        while at > 0 and text[at - 1].isspace():
            at -= 1
        return max(at, 0)

    def _kind_change(self, text: str) -> int:
        """The last place where a letter or number is followed by another kind of character; 0 if there is none.

        Places inside a special token don't count, nor those too near the end to tell.
        """
        for at in range(len(text) - max(map(len, self._special), default=1), 0, -1):
            before = _kind(text[at - 1])
            if (before in ("letter", "number") and _kind(text[at]) != before and unicodedata.category(text[at]) != "Cn"
                    and not any(s in text[max(at - len(s) + 1, 0):at + len(s) - 1] for s in self._special)):
                return at
        return 0

    def _stable(self, text: str) -> tuple[list[int], str]:
        """Tokens of ``text`` that no continuation changes, and the rest of the text."""
        if at := self._word_start(text) or self._kind_change(text):
            return self._encode(text[:at]), text[at:]
        ids = self._encode(text)
        data = text.encode("utf-8", "surrogatepass")
        end = len(data)
        for n in range(len(ids), 0, -1):
            if 0 < end <= len(data) - self.lookahead and data[end] & 0xC0 != 0x80:
                before, after = data[:end].decode("utf-8", "surrogatepass")[-1], data[end:end + 4].decode("utf-8", "ignore")[:1]
                if after and after != "'" and _kind(before) == _kind(after):
                    return ids[:n], data[end:].decode("utf-8", "surrogatepass")
            end -= len(self.bytes_of[ids[n - 1]])
        return [], text

    def encode(self, blocks: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of the text that the blocks make up, each part as soon as it is settled."""
        rest = ""
        for block in blocks:
            rest += block
            if len(rest) > self.block_chars:
                ids, rest = self._stable(rest)
                yield ids
        yield self._encode(rest)

    def encode_text(self, text: str) -> bytes:
        """All token ids of a text as little-endian unsigned 32-bit integers."""
        blocks = (text[i:i + self.block_chars] for i in range(0, len(text), self.block_chars))
        return b"".join(np.array(ids, "<u4").tobytes() for ids in self.encode(blocks))

    def decode(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of the token ids; bytes that are no UTF-8 become the replacement character."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", True)

    def decode_ids(self, data: bytes) -> str:
        """The text of ids written by ``encode_text``."""
        ids = np.frombuffer(data, "<u4")
        return "".join(self.decode(ids[i:i + self.block_chars].tolist() for i in range(0, len(ids), self.block_chars)))


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a file, read once in each Python worker."""
    return BytePairs(path)


def token_ids(text: str, path: str) -> Column:
    """The tokens of a text column as binary: little-endian unsigned 32-bit ids. A null or empty text has none."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: vocabulary(path).encode_text(t or ""))

    return encode(F.coalesce(F.col(text), F.lit("")))


def decoded_text(ids: str, path: str) -> Column:
    """The text of a column made by ``token_ids``."""
    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: vocabulary(path).decode_ids(t or b""))

    return decode(F.col(ids))
