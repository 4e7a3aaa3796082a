"""Token alignment, fingerprint groups and fill-in-the-middle outputs against plain brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from stratus.llm import fill_in_middle, queries, simhash, token_alignment
from stratus.llm.byte_pairs import byte_alphabet
from tests.llm.test_corpus import SCHEMA, documents

WORD = r"[^\x20\x09-\x0D]+"


def rows() -> list[tuple]:
    """The shared odd documents, and made-up ones that these operators could trip over."""
    texts = ["sentinel <P> inside", "almost <P sentinel <S", "<", "M> a <M", "a▁b ▁", "x  y\n\n z \t", "<|endoftext|> plain",
             "\x00 nul", "é ﬁ   wide", "tail space ", " " * 300, "don't 12345 a1b2", "a b", "A B", "<0x41> byte"]
    texts += [f"{w} {w} and more of {w} here, again and again" for w in ("rain", "snow", "Rain", "fog")] * 6
    return documents() + [(1000 + i, t, None, None, None, None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_outputs(docs, empty):
    def expected(doc_id, text):
        units = re.findall(rf"[\x20\x09-\x0D]*{WORD}|[\x20\x09-\x0D]+", text)
        n, key = len(units), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(key[i:i + 8], 16) for i in (0, 8, 16, 24)]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            return doc_id, n, "plain", None, None, text, text
        one, two = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
        if h[3] % 100 < 80:
            return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text
        return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text

    got = fill_in_middle.restore_documents(fill_in_middle.rearrange_documents(docs)).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got) == Counter(
        expected(i, t or "") for i, t, *_ in rows())
    assert all(r.output_sha256 == sha(r.output) and r.restored_sha256 == sha(r.restored) for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore_documents(fill_in_middle.rearrange_documents(empty)).count() == 0


def test_piece_table_cuts_anywhere():
    table = fill_in_middle.PieceTable.of(b"abcdef").cut([2, 4]).cut([0, 2, 3, 6])
    assert bytes(table) == b"abcdef" and [bytes(p) for p in table if len(p)] == [b"ab", b"c", b"d", b"ef"]


def fingerprint(text: str) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Every node's smallest linked node."""
    first = {n: n for n in nodes}

    def find(n):
        while first[n] != n:
            n = first[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        first[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_groups(docs, empty):
    prints = [(i, fingerprint(t or "")) for i, t, *_ in rows()]
    close = [(a, b) for a, b in combinations({f for _, f in prints}, 2) if (a ^ b).bit_count() <= 3]
    group, ids = groups(close, {f for _, f in prints}), defaultdict(list)
    for i, f in prints:
        ids[group[f]] += [i] if i is not None else []
    want = Counter((i, f"{f:016x}", min(ids[group[f]], default=None)) for i, f in prints)
    assert Counter(map(tuple, simhash.link_documents(docs).collect())) == want
    assert simhash.link_documents(empty).count() == 0


def near(rng: random.Random, value: int, bits: int) -> int:
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


def test_tree_links_join_what_all_pairs_join():
    rng = random.Random(4)
    for spread in (2, 5, 12):
        middles = [rng.getrandbits(64) for _ in range(4)]
        values = list({near(rng, rng.choice(middles), rng.randint(0, spread)) for _ in range(300)})
        links = simhash.shard_links(values)
        close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
        assert groups(links, values) == groups(close, values)
        assert len(links) < len(values) and set(map(frozenset, links)) <= set(map(frozenset, close))


def test_crowded_shards_are_dealt_again(spark, monkeypatch):
    """Fingerprints that agree in most bits, with a small limit on shards: no link is lost."""
    monkeypatch.setattr(simhash, "SHARD", 40)
    rng = random.Random(5)
    middle = rng.getrandbits(63)
    values = list({near(rng, middle, rng.randint(0, 9)) & (1 << 63) - 1 for _ in range(500)})
    links, sizes = [], []
    for level in simhash.shards(spark.createDataFrame([(v,) for v in values], "fingerprint long")):
        for row in level.collect():
            sizes.append(len(row.members))
            links += simhash.shard_links(row.members)
    close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert max(sizes) <= 40 and groups(links, values) == groups(close, values)


def test_aligned_tokens(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.no_truncation()
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet, counts, found = byte_alphabet(), Counter(), []
    for i, text, *_ in rows():
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in one.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [two.id_to_piece(t)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((i, [], [], [], []))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        cuts = sorted(ends_a.keys() & ends_b.keys())
        links = [(a[ends_a[c]], b[ends_b[c]]) for c in cuts]
        parts, i_a, i_b = [], 0, 0
        for c in cuts:
            parts.append(",".join(map(str, a[i_a:ends_a[c] + 1])) + "|" + ",".join(map(str, b[i_b:ends_b[c] + 1])))
            i_a, i_b = ends_a[c] + 1, ends_b[c] + 1
        counts.update(links)
        found.append((i, a, b, parts, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter((i, len(a), len(b), len(parts), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
                    ";".join(parts)) for i, a, b, parts, links in found)
    aligned = token_alignment.align_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model"))
    got = token_alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert Counter(map(tuple, got)) == want
    assert sum(r.n_a == 0 for r in got) > 3
    assert token_alignment.score_links(aligned.where("false")).count() == 0


def ends(tokens: list[bytes]) -> dict[int, int]:
    at, found = 0, {}
    for k, token in enumerate(tokens):
        at += len(token)
        found[at] = k
    return found
