"""Importance resampling against a plain count over all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from churnlens.llm import resampling

SCHEMA = "doc_id long, text string, score string, rank string, _fits int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, copies, short texts, a very long one, equal ids, clashing columns."""
    draw = random.Random(3)
    words = ["Korva", "tumel9", "été", "silo-bemt", "ARUN", "x" * 40, "dofi"]
    made = [(i, " ".join(draw.choices(words, k=draw.randrange(60))), "s", "r", 1) for i in range(150)]
    made += [(200 + i, made[7][1], "s", "r", 1) for i in range(40)]
    return made + [(300, None, None, None, None), (301, "", "s", "r", 1), (302, "?! -", "s", "r", 1), (5, made[9][1], "s", "r", 1),
                   (None, made[9][1], "s", "r", 1), (303, " ".join(draw.choices(words, k=50_000)), "s", "r", 1)]


TARGET = [("dofi arun dofi\tnew",), (None,), ("silo",)]


def _features(text, longest):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_weights_and_ranks(spark, rows, longest):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = resampling.resample(docs, spark.createDataFrame(TARGET, "text string"), percent=15, longest=longest, buckets=50)
    source = Counter(b for _, text, *_ in rows for b in _features(text, longest)[1])
    target = Counter(b for text, in TARGET for b in _features(text, longest)[1])
    gain = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (target.total() + 50))))
            for b in range(50)]
    expected = []
    for key, text, *_ in rows:
        n_words, buckets = _features(text, longest)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        drawn = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        expected.append([key, n_words, len(buckets), weight,
                         weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))), None])
    fit = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:len(fit) * 15 // 100], 1):
        row[5] = rank
    order = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(map(tuple, expected), key=order)


def test_rare_features_hash_as_frequent_ones():
    words = resampling.words_of("a b c a")
    known = resampling.WordStates({b"a": zlib.crc32(b"a")})
    pairs = resampling.PairStates({(b"a", b"b"): zlib.crc32(b"a b")}, known)
    assert resampling.hashed(words, known, pairs).tolist() == [zlib.crc32(f) for f in (b"a", b"b", b"c", b"a", b"a b", b"b c", b"c a")]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one two " * 20, "s", "r", 1)], SCHEMA)
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, percent=100).first()["rank"] == 1
