"""Documents drawn so that their words resemble those of a target collection.

Words, and if asked pairs of words, are hashed into buckets by CRC-32. A bucket's
gain says how much more common it is in the target than in the documents. A
document's weight is the mean gain of its features. Noise fixed by the seed and
the doc_id is added, and the highest scores are drawn. That is importance
resampling without replacement.

Few words make up most of a text. The most frequent ones are broadcast with the
CRC-32 they end in, and the most frequent pairs with their bucket. Rarer words and
pairs are hashed where they occur. Either way a feature lands in the same bucket,
so the frequent ones set the speed and never a total.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import stored
from churnlens.operators.ranking import global_rank

#: Frequent words, and frequent pairs, that are broadcast; each is at most HEAD_BYTES long.
HEAD = 1 << 16
HEAD_BYTES = 32

#: A-Z in lower case, other ASCII characters than letters and digits as blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any other characters than ASCII ones, A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WordStates(dict):
    """CRC-32 after each frequent word; others are hashed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairStates(dict):
    """CRC-32 of each frequent pair; others go on from the state of their first word."""

    def __init__(self, pairs: dict, words: WordStates):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]])


def hashed(words: list[bytes], known: WordStates, pairs: PairStates | None) -> np.ndarray:
    """CRC-32 of every word, then of every pair joined by a blank if ``pairs`` is given."""
    found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    if pairs is None or len(words) < 2:
        return found
    return np.concatenate((found, np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)))


def _frequent(texts: DataFrame, longest: int) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The most frequent words and pairs. Tasks forget rare ones on the way, which keeps their memory bounded."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                counts[0].update(words)
                if longest > 1:
                    counts[1].update(zip(words, words[1:]))
                for seen in counts:
                    if len(seen) > 8 * HEAD:
                        kept = seen.most_common(HEAD)
                        seen.clear()
                        seen.update(dict(kept))
        for size, seen in enumerate(counts, 1):
            common = [(f if size == 1 else b" ".join(f), n) for f, n in seen.most_common(HEAD) if n > 1]
            common = [(f, n) for f, n in common if len(f) <= HEAD_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(common), pa.int32()), pa.array([f for f, _ in common], pa.binary()),
                 pa.array([n for _, n in common], pa.int64())], ["size", "feature", "n"])

    totals = stored(texts.mapInArrow(count, "size int, feature binary, n long")
                    .groupBy("size", "feature").agg(F.sum("n").alias("n")), "frequent-features")
    top = [[bytes(r.feature) for r in totals.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(HEAD).collect()]
           for size in range(1, longest + 1)]
    return top[0], [tuple(p.split(b" ")) for p in top[1]] if longest > 1 else []


class Features:
    """Turns texts into bucket numbers on the workers, with the frequent features at hand."""

    def __init__(self, texts: DataFrame, longest: int, buckets: int):
        if longest not in (1, 2):
            raise ValueError("features are single words, or words and pairs")
        words, pairs = _frequent(texts, longest)
        states = WordStates((w, crc32(w)) for w in words)
        known = {pair: crc32(b" ".join(pair)) for pair in pairs}
        self.buckets = buckets
        self._shared = texts.sparkSession.sparkContext.broadcast((dict(states), known, longest))

    def totals(self, texts: DataFrame) -> np.ndarray:
        """How many features of all texts fall into each bucket."""
        shared, buckets = self._shared, self.buckets

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, pairs = _opened(shared)
            total = np.zeros(buckets, np.int64)
            for batch in batches:
                for text in batch["text"]:
                    total += np.bincount(hashed(words_of(text.as_py()), known, pairs) % buckets, minlength=buckets)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

        out = np.zeros(buckets, np.int64)
        for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            out[row.bucket] = row.n
        return out

    def weighed(self, docs: DataFrame, gains: np.ndarray) -> DataFrame:
        """doc_id, n_words, n_features and weight, the floored mean gain of the document's features."""
        shared, buckets = self._shared, self.buckets

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, pairs = _opened(shared)
            for batch in batches:
                rows = []
                for text in batch["text"]:
                    words = words_of(text.as_py())
                    found = hashed(words, known, pairs)
                    rows.append((len(words), len(found), int(gains[found % buckets].sum()) // max(1, len(found))))
                columns = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

        return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _opened(shared) -> tuple[WordStates, PairStates | None]:
    words, pairs, longest = shared.value
    known = WordStates(words)
    return known, PairStates(pairs, known) if longest > 1 else None


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the source, floored.

    One is added to every count, so that a bucket may be empty.
    """
    buckets, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.astype(float), target.astype(float))], np.int64)


def noise(seed: int, key: str = "doc_id") -> Column:
    """1000 times a Gumbel draw, floored, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank (null where a document isn't drawn) of every row.

    Drawn are ``percent`` of the documents with at least ``least_words`` words,
    rounded down. Null and empty texts have no features, weight 0, and are never
    drawn. Equal scores go by doc_id, null last; each of several rows with one
    doc_id has its own rank. Without target texts all words count alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    features = Features(texts.select("text"), longest, buckets)
    gains = bucket_gains(features.totals(texts.select("text")), features.totals(target.select(F.col("text").cast("string"))))
    scored = stored(features.weighed(texts, gains).withColumn("score", F.col("weight") + noise(seed)), "resampling-weights")
    fits = F.col("n_words") >= least_words
    draws = scored.where(fits).count() * percent // 100
    ranked = global_rank(scored.withColumn("_fits", fits), [F.desc("_fits"), F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("_fits") & (F.col("rank") <= draws), F.col("rank")).alias("rank"))


def draw_like_benchmark(spark, folder: str) -> DataFrame:
    """Weight, score and rank of every document, where the benchmark's texts are the target."""
    drawn = resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
