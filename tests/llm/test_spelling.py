"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from churnlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    shared = len(os.path.commonprefix([a, b]))
    return len(b) - len(a) == 1 and b[shared + 1:] == a[shared:]


#: Words around the length from which rotations are hashed, and far beyond.
_LONG = [w for w, n in (("b" * 60_000, 2), ("b" * 60_001, 7), ("ab" * 50, 2), ("ab" * 49 + "bb", 9), ("ab" * 50 + "a", 30),
                        ("ab" * 50 + "b", 9), ("ab" * 50 + "é", 9), ("ab" * 49 + "abab", 2)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with slips of the pen; few letters, so that double ones and chains occur."""
    draw = random.Random(5)
    base = ["".join(draw.choices("abé", k=draw.randrange(4, 7))) for _ in range(25)]
    made = []
    for i in range(400):
        words = []
        for _ in range(30):
            word = base[min(int(draw.expovariate(0.3)), 24)]
            while draw.random() < 0.12:
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(["", "a", "b" + word[at], "ø"]) + word[at + 1:]
            words.append(word.upper() if draw.random() < 0.1 else word)
        made.append(draw.choice([" ", "-", "日", "1"]).join(words))
    return made + [None, "", "?", *_LONG] + [made[3]] * 50


def test_equals_a_comparison_of_all_words(spark, texts):
    docs = spark.createDataFrame([(t, 1, 2, "x") for t in texts], "text string, n int, word int, prefix string").repartition(6)
    found = {r.word: r for r in spelling.spelling_variants(docs, times=3, least_letters=4).collect()}
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    seen = Counter(lower(w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    seen = {w: n for w, n in seen.items() if len(w) >= 4 and n >= 2}
    assert found.keys() == seen.keys()
    forms = {}
    for word, n in seen.items():
        near = [v for v in seen if _near(word, v)]
        best = min(near, key=lambda v: (-seen[v], v), default=None)
        forms[word] = best if best and seen[best] >= 3 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == seen.get(forms[word])
    longest = 0
    for word in seen:
        root, steps = word, 0
        while forms[root]:
            root, steps = forms[root], steps + 1
        longest = max(longest, steps)
        assert found[word].root == root
    assert longest > 1


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
