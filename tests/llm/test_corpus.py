"""The text operators against brute force, on small documents that the tests build."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stratus.llm import (byte_pairs, exact_dedup, language_model, main_text, near_dedup, packing, personal_data, quality_rules,
                         repeated_spans, token_shards, toxicity)
from stratus.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, row long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, repeated rows, nulls, an empty and a long text.

    The personal data in them is made up for the test.
    """
    rng = random.Random(1)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [base, base, base.replace(" ", "  "), base + " end", base + " other end", passage + " tail one", "head two " + passage]
    texts += [None, "", " \n\t", "word", "word", sentence(rng, 20_000), "=" * 3000, "é ü ß 日本 \U0001f600 " * 40]
    texts += ["mail a.b@example.com or c_d@example.org, card 4111 1111 1111 1111, ip 10.0.0.255 not 10.0.0.256, +1 (555) 010-0199"]
    rows = [(i, t, "en", "s", len(t or ""), 1, None) for i, t in enumerate(texts)]
    return rows + [rows[30], rows[30], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t, *_ in documents():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    want = Counter((i, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g)
    got = exact_dedup.label_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.label_copies(empty).count() == 0


def near_groups(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= percent * len(a | b)]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies(docs, empty):
    got = near_dedup.link_documents(docs).collect()
    assert len(got) == len(documents())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == near_groups(
        {i: t for i, t, *_ in documents() if i is not None})
    assert all(r.kept for r in got if r.doc_id is None)
    assert near_dedup.link_documents(empty).count() == 0


def test_near_copies_among_many_similar_texts(spark):
    """Variants of one made-up text, most of them too far apart to be linked, share large buckets."""
    rng = random.Random(5)
    base, texts = sentence(rng, 300).split(), {}
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(300), rng.randint(2, 9)):
            words[at] = sentence(rng, 1) + str(i)
        texts[i] = " ".join(words)
    want = near_groups(texts)
    assert 10 < len({component for _, component in want.values()}) < 150
    got = near_dedup.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_near_copies_from_a_lower_threshold(spark, small_dir):
    """Pairs of made-up texts that share between 80 and 85 % of their shingles."""
    rng, texts = random.Random(7), {}
    for i in range(0, 80, 2):
        words = sentence(rng, 204).split()
        texts[i] = " ".join(words)
        for at in (20, 70, 120, 170):  # 20 of 200 shingles change: 180 of 220 are shared
            words[at] = f"other{i}"
        texts[i + 1] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert near_groups(texts) != near_groups(texts, 80)
    for percent in (80, 85):
        got = near_dedup.link_documents(docs, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(texts, percent)
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, small_dir).collect()} == set(range(0, 80, 2))


def test_repeated_strings(docs, empty):
    data = [(i, (t or "").encode()) for i, t, *_ in documents()]
    seen = Counter(d[k:k + 200] for _, d in data for k in range(len(d) - 199))
    want = Counter()
    for i, d in data:
        removed = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            removed[k:k + 200] |= seen[d[k:k + 200]] > 1
        want[i, bytes(np.frombuffer(d, np.uint8)[~removed])] += 1
    got = repeated_spans.remove_repeats(docs).select("doc_id", "kept", "removed", "n_bytes").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want
    assert all(r.n_bytes == len(r.kept) + sum(s.stop - s.start for s in r.removed) for r in got)
    assert repeated_spans.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("length", [7, 8, 13])
def test_interval_expansion(length):
    rng = random.Random(length)
    for _ in range(60):
        symbols = np.array([rng.choice([2, 3]) for _ in range(rng.randint(1, 60))] + [0], np.uint16)
        seen = Counter(tuple(symbols[i:i + length]) for i in range(len(symbols) - length + 1))
        want = [seen[tuple(symbols[i:i + length])] > 1 for i in range(len(symbols))]
        assert repeated_spans.repeated_starts(symbols, length).tolist() == want


def test_personal_data(docs, empty):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    text = documents()[45][1]
    spans = [(s.kind, text[s.start:s.end]) for s in found[45].base_spans]
    assert spans == [("email", "a.b@example.com"), ("email", "c_d@example.org"), ("card", "4111 1111 1111 1111"),
                     ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-0199")]
    assert found[37].spans == [] and found[None].spans == []
    clean = personal_data.find_personal_data(docs.where("doc_id = 45")).select(personal_data.redact(docs["text"], personal_data.F.col("spans")))
    assert clean.first()[0] == "mail <email> or <email>, card <card>, ip <ip> not 10.0.0.256, <phone>"
    assert personal_data.find_personal_data(empty).count() == 0


def test_long_run_of_matches_does_not_overflow(spark):
    text = "a." * 50_000 + " " + "1 " * 50_000 + "x@" + "b." * 20_000 + "c"
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [s.kind for s in row.base_spans] == ["email"]


def test_text_measures_and_rules(docs, empty):
    for r in quality_rules.text_measures(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.measures.n_words, r.measures.word_chars, r.measures.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    rng = random.Random(2)
    rows = [{f: rng.random() for f in quality_rules.FEATURES} for _ in range(1500)]
    for r in rows:
        r["bad"] = int(r["digit_share"] > 0.7 and r["upper_share"] <= 0.5 or r["mean_word_length"] > 0.9)
    rules = quality_rules.covering_rules(rows[:1000], "bad")
    hits = sum(any(all(c.holds(r) for c in rule) for rule in rules) == bool(r["bad"]) for r in rows[1000:])
    assert hits >= 0.95 * 500
    assert quality_rules.learn_rules(docs, empty.selectExpr("doc_id", "1 as quality")) == []
    assert quality_rules.judge_documents(empty, rules).count() == 0


def test_toxic_texts_are_rejected_and_others_stay(spark, docs, empty):
    """Well-formed texts, some with insults; words and labels are made up for the test."""
    rng = random.Random(6)
    texts = {}
    for i in range(600):
        words = sentence(rng, 80).split()
        if i % 5 == 0:
            for at in rng.sample(range(80), 3):
                words[at] = rng.choice(["Zounderkite,", "gobermouch", "gobermouch!", "MUMPSIMUS", "(rakefire)"])
        texts[i] = " ".join(words)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)] + [(None, 1, 1), (1, 1, None)],
                                   "doc_id long, quality int, toxic int")
    learned = toxicity.learn_toxicity(table, labels)
    assert {"zounderkite", "gobermouch", "mumpsimus", "rakefire"} <= set(learned.words)
    judged = quality_rules.judge_documents(table, quality_rules.learn_rules(table, labels), toxicity=learned)
    unseen = {r.doc_id: r.kept for r in judged.where("doc_id >= 300").collect()}
    assert unseen == {i: i % 5 != 0 for i in range(300, 600)}
    assert toxicity.learn_toxicity(docs, labels.limit(0)) == toxicity.learn_toxicity(empty, labels) == toxicity.Toxicity()


def test_encoding_round_trip(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library, small = Tokenizer.from_file(path), byte_pairs.BytePairs(path, block_chars=300)
    texts = [t or "" for _, t, *_ in documents()] + ["x<|endoftext|>y", "ab" * 4000, " " * 2000 + "z", "don't" * 500]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(small.encode_text(text), "<u4").tolist() == ids
        assert small.decode_ids(np.array(ids, "<u4").tobytes()) == text
    assert small.decode_ids(np.array(library.encode("é").ids[:1] * 2, "<u4").tobytes()) == library.decode(library.encode("é").ids[:1] * 2)


def test_packing(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library, want = Tokenizer.from_file(path), Counter()
    for i, t, *_ in documents():
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        for p in range(0, len(ids), 4096):
            want[i, p // 4096, p, len(ids[p:p + 4096]), zlib.crc32(np.array(ids[p:p + 4096], "<u4").tobytes())] += 1
    got = packing.pack_documents(docs, path).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(bins) <= -(-sum(r.length for r in got) // 4096) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_language_scores(docs, empty):
    scores = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert scores[37].n_words == 0 and scores[37].log10_score == 0
    assert scores[30].log10_score / scores[30].n_words > scores[0].log10_score / scores[0].n_words  # its pairs occur elsewhere
    assert language_model.score_documents(empty).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 4097])
def test_permutation(size):
    assert sorted(token_shards.permute(np.arange(size), size, 5)) == list(range(size))


def test_token_files(docs, empty, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_shards.write_shards(docs, f"file://{tmp_path}", path, length=64).collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    for r in rows:
        with open(os.path.join(tmp_path, r.file), "rb") as file:
            file.seek(r.offset)
            assert zlib.crc32(file.read(128)) == r.crc32
    assert token_shards.write_shards(empty, f"file://{tmp_path}/none", path).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>No</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>"
            "<div class='ad'>Buy now, today only, at our shop.</div><article><h1>Fish &amp; chips</h1><p><b>It is\n  served hot.<br><p>Always.</article>"
            "<div class='comments'><p>First comment here!</p></div><footer>Copyright</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 3000)], "page_id long, html string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert texts == {1: "Fish & chips It is served hot. Always.", 2: "", 3: "", 4: ""}


def test_pipeline_stages(spark, docs, empty, small_dir):
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == columns, name
        assert stage(spark, empty, small_dir).count() == 0
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and 32 in ids and not {30, 31, 33, 34} & set(ids)


def test_pipeline_stages_keep_columns_named_like_their_own(spark, small_dir):
    own = ["kept", "measures", "base_failed", "spans", "base_spans", "_found"]
    text = "Made-up contact for this test: a.b@example.com answers every question that readers of the weekly paper send in."
    docs = spark.createDataFrame([(1, text, *own)], "doc_id long, text string, " + ", ".join(f"{c} string" for c in own))
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.without_personal_data):
        (row,) = stage(spark, docs, small_dir).collect()
        assert [row[c] for c in own] == own
    assert "example.com" not in row.text
