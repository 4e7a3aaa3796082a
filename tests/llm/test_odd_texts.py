"""Personal data in random texts, texts that repeat themselves, and the work done for large groups of similar texts.

All personal data in these texts is made up.
"""

import random
import re

from stratus.llm import near_dedup, personal_data, repeated_spans
from stratus.llm.queries import F


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    """The four base kinds by their plain patterns."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), rank, name, m.end()) for rank, (name, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def test_personal_data_in_random_texts(spark):
    rng = random.Random(7)
    parts = ["10.0.0.1", "@", "example.com", "+", " ", "4111 1111 1111 1111", "555", "-", ".", "x", "(0)", "1", "é", "\n", "300.1.1.1", "+49 30 1234567"]
    texts = ["10.0.0.1@example.com"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)).collect()
    assert len(rows) == len(texts) and sum(len(r.base_spans) for r in rows) > 500
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == plain_spans(r.text)
        assert [s.start for s in r.spans] == sorted(s.start for s in r.spans)


def repeated_bytes(texts: list[bytes]) -> list[set[int]]:
    """Bytes in a 200-byte string that also starts elsewhere."""
    places: dict[bytes, list] = {}
    for row, text in enumerate(texts):
        for i in range(len(text) - 199):
            places.setdefault(text[i:i + 200], []).append((row, i))
    found = [set() for _ in texts]
    for starts in places.values():
        for row, i in starts if len(starts) > 1 else ():
            found[row].update(range(i, i + 200))
    return found


def test_texts_that_repeat_themselves(spark, monkeypatch):
    rng = random.Random(8)
    noise = "".join(rng.choice("abcdef ") for _ in range(400))
    texts = ["a" * 200, "a" * 199 + "b" * 400, "xy" * 3000 + noise, "abc" * 150 + noise[:250], "b" * 30_000, noise[::-1]]
    # Records of a text of one letter are few and equal.
    keys, starts, counts, _ = repeated_spans.anchored(b"z" * 100_000)
    assert len(keys) == -(-99_801 // repeated_spans.RECORD_WINDOWS) and len(set(keys.tolist())) == 1 and counts.sum() == 99_801
    for windows in (repeated_spans.RECORD_WINDOWS, 150):
        monkeypatch.setattr(repeated_spans, "RECORD_WINDOWS", windows)
        for text in texts:
            keys, starts, counts, _ = repeated_spans.anchored(text.encode())
            assert starts.tolist() == [0, *(starts + counts).tolist()[:-1]] and counts.sum() == len(text) - 199
    got = repeated_spans.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for r, want in zip(got, repeated_bytes([t.encode() for t in texts])):
        assert set().union(*(range(s.start, s.stop) for s in r.removed)) == want
        assert bytes(r.kept) == bytes(b for i, b in enumerate(texts[r.doc_id].encode()) if i not in want)


def test_pairs_grow_with_the_number_of_similar_texts(spark, monkeypatch):
    """Texts near the threshold, each with a word of its own: the compared pairs stay in proportion to the texts."""
    checked = []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, *rest: (checked.append(pairs.distinct().count()), links(pairs, *rest))[1])
    for n in (300, 1200):
        rng, checked[:] = random.Random(n), []
        base = [f"w{i}" for i in range(120)]
        texts = [(i, " ".join(w if j != at else f"x{i}" for j, w in enumerate(base))) for i in range(n) for at in [rng.randrange(120)]]
        rows = near_dedup.link_documents(spark.createDataFrame(texts, "doc_id long, text string")).agg(
            F.max("component_id").alias("last"), F.count(F.lit(1)).alias("n")).first()
        assert (rows.last, rows.n) == (0, n)
        assert sum(checked) < 3 * near_dedup.HUBS * n


def test_hubs_out_of_reach_are_not_compared(spark):
    """Two groups of near copies with half of their text in common share a bucket: only the hub's own group is compared with it."""
    def text(i: int) -> str:
        return " ".join([f"w{j}" for j in range(150)] + [f"{'ab'[i % 2]}{j}" for j in range(150)] + [f"x{i}"])

    sets = [near_dedup.shingles(text(i)) for i in range(20)]
    members = spark.createDataFrame([(1, i, len(s), near_dedup.parity(s).tolist()) for i, s in enumerate(sets)],
                                    "key long, node long, n long, parity array<long>")
    pairs = near_dedup._hub_pairs(members, 80).collect()
    hub = pairs[0].other
    assert {(r.node, r.other) for r in pairs} == {(i, hub) for i in range(20) if i % 2 == hub % 2 and i != hub}


def test_no_table_of_near_copies_is_gathered_for_a_broadcast(spark, monkeypatch):
    """Every text has many table keys, so their tables outgrow the driver long before the planner expects it."""
    plans, write = {}, near_dedup.written
    monkeypatch.setattr(near_dedup, "written", lambda df, purpose: (
        plans.setdefault(purpose, []).append(df._jdf.queryExecution().executedPlan().toString()), write(df, purpose))[1])
    texts = [(i, " ".join(f"w{j if j != i else -i}" for j in range(120))) for i in range(40)]
    assert near_dedup.link_documents(spark.createDataFrame(texts, "doc_id long, text string")).count() == 40
    assert {"buckets", "links", "pairs", "hub-pairs", "open-buckets"} <= set(plans)
    assert not [purpose for purpose, found in plans.items() if any("BroadcastExchange" in plan for plan in found) and purpose not in ("sets", "crowded-texts")]
