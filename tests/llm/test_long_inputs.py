"""Texts without white space, deeply nested pages, and page marginals against all labellings."""

import itertools
import math
import random
import time

import pytest

from stratus.llm.byte_pairs import BytePairs
from stratus.llm.main_text import PageTree, trained_model
from stratus.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def small_blocks():
    return BytePairs(tokenizer_file("byte_bpe_50k.json"), block_chars=700)


def test_random_texts_without_spaces_encode_as_a_whole(small_blocks):
    rng = random.Random(8)
    parts = ["a", "Z", "7", "42", "-", "'", "'s", "'ll", "é", "中", "٣", "½", "͸", "😀", "<|endoftext|>", "<|endof", "text|>", "ing"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.randint(1, 2500)))
        pieces = (text[i:i + 700] for i in range(0, len(text), 700))
        assert list(itertools.chain(*small_blocks.encode(pieces))) == small_blocks._encode(text)


@pytest.mark.parametrize("unit", ["a1", "x-", "7é", "ab12<|endoftext|>"])
def test_texts_without_spaces_are_emitted_block_by_block(small_blocks, unit):
    text = unit * 5000
    parts = list(small_blocks.encode(text[i:i + 700] for i in range(0, len(text), 700)))
    assert max(map(len, parts)) <= 1500 and list(itertools.chain(*parts)) == small_blocks._encode(text)


@pytest.mark.parametrize("html", ["<div>" * 60_000 + "x", "<p>" + "<b>" * 60_000 + "x" + "</i>" * 60_000, "<ul><li>" * 30_000 + "</ul>" * 9])
def test_deep_pages_take_time_in_proportion(html):
    start = time.process_time()
    trained_model().text(html)
    assert time.process_time() - start < 20


def test_marginals_equal_the_sum_over_all_labellings():
    model = trained_model()
    html = ("<div class=content><p>" + "word " * 30 + "</p><div><a href=x>more</a></div></div><nav><ul><li><a>home</a><li>a</ul></nav>"
            "<footer>" + "small print " * 9 + "</footer>")
    tree = PageTree(html)
    n = len(tree.parent)
    own = [math.exp(sum(model.weight.get(f, 0.0) for f in tree.evidence(b))) for b in range(n)]
    total, main = 0.0, [0.0] * n
    for labels in itertools.product((0, 1), repeat=n - 1):
        labels = (0, *labels)
        weight = math.prod(model.child[labels[tree.parent[b]]][labels[b]] * (own[b] if labels[b] else 1) for b in range(1, n))
        total += weight
        main = [m + weight * y for m, y in zip(main, labels)]
    assert n > 7 and model.probabilities(tree) == pytest.approx([m / total for m in main])
