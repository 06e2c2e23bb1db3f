"""Spelling variants against every pair of words."""

import random
import re
from collections import Counter

import pytest

from vaultwerk.llm import spelling


def one_edit(word, letters):
    """All strings one edit from a word."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {x + y[1:] for x, y in cut if y} | {x + c + y for x, y in cut for c in letters}
    return (made | {x + c + y[1:] for x, y in cut if y for c in letters}) - {word}


def brute(counts, ratio=2):
    letters = set("".join(counts))
    near = {w: one_edit(w, letters) & counts.keys() for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block", [1024, 3])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "PRODUCT_WORDS", 8)
    draw = random.Random(5)
    # Made-up words over few letters, so that many are one edit apart.
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): draw.randint(1, 60) for _ in range(400)}
    counts |= {"a" * 3000: 9, "a" * 2999: 4}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = spelling.group_variants(words).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == brute(counts)


def test_chains_lead_to_their_last_form(spark):
    # Each word is one edit from the next, which is twice as frequent.
    chain = ["abcdefghijkl"[: 2 + i] for i in range(10)]
    words = spark.createDataFrame([(w, 3 << i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.group_variants(words).collect()} == {chain[-1]}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße, STRASSE strasse!", None, "", "ÉTUDE étude Étude's", "x" * 70_000 + " naïve" * 3, "strasse\x00strasse"]
    expected = Counter()
    for text in texts:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c < "\x7f" else c for c in run)] += 1
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in spelling.count_words(docs, "text", 5, 2).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling.count_words(spark.createDataFrame([], "text string"), "text").collect() == []
