"""Language of a text by unigram pieces, summed over all ways to cut its words into pieces.

The pieces are the lower-case letter sequences of a fixed public vocabulary. For
each language, every piece has a probability, learned by expectation
maximisation from labelled texts. A word's probability in a language is the sum
over all its segmentations, which the forward algorithm finds; a text's is the
product over its words. No segmentation is ever chosen.

Words of up to 24 letters are scored together, by length. Longer ones, up to a whole
text in scripts without blanks, are scored one by one in logarithms, which hold out
at any length. Letters outside the vocabulary weigh the same in every language.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import stored
from churnlens.llm.windows import powers

TOGETHER = 24  # letters, with the blank before them, up to which words are scored together
UNKNOWN = 1e-7
_LETTERS = re.compile(r"[^\W\d_]+")
#: Turns every ASCII character but the letters into a blank.
_BLANKS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def vocabulary(path: str | None = None) -> list[str]:
    """Lower-case letter pieces, at a word's start with a blank before them, from a file of BPE ranks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pieces = set()
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "replace").lower()
            if piece.removeprefix(" ").isalpha():
                pieces.add(piece)
    return sorted(pieces)


def tokens_of(text: str | None) -> list[bytes]:
    """The lower-case text in UTF-8, cut at everything in ASCII that is no letter."""
    return (text or "").lower().encode().translate(_BLANKS).split()


def word_parts(token: bytes) -> list[str]:
    """The letter runs of a token, each with a blank before it."""
    if token.isalpha():
        return [" " + token.decode()]
    runs = ("".join(filter(str.isalpha, run)) for run in _LETTERS.findall(token.decode()))
    return [" " + run for run in runs if run]


class PieceIndex:
    """Finds pieces inside many words at once through polynomial hashes.

    Pieces are numbered from 2; 0 stands for no piece, 1 for a letter outside the vocabulary.
    """

    def __init__(self, pieces: list[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        for places, same in _by_length(pieces):
            hashes[places] = self.sums(same)[:, -1]
        self.longest = max(map(len, pieces), default=1)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], (order + 2).astype(np.int32)
        # Most parts of a word are no piece, which the upper bits of their hashes tell at once.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    @staticmethod
    def sums(words: list[str]) -> np.ndarray:
        codes = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        sums = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
        np.cumsum(codes * powers(codes.shape[1])[0][:codes.shape[1]], axis=1, out=sums[:, 1:])
        return sums

    def steps(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length: (start, end, words with a piece there, its number in each of them)."""
        sums, steps = self.sums(words), []
        inverse = powers(sums.shape[1])[1]
        for end in range(1, sums.shape[1]):
            for start in range(max(0, end - self.longest), end):
                found = np.full(len(words), int(end - start == 1), np.int32)
                wanted = (sums[:, end] - sums[:, start]) * inverse[start]
                likely = np.flatnonzero(self.seen[wanted >> np.uint64(44)])
                if len(likely):
                    wanted = wanted[likely]
                    place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                    found[likely] = np.where(self.hashes[place] == wanted, self.numbers[place], found[likely])
                rows = np.flatnonzero(found)
                if len(rows):
                    steps.append((start, end, rows, found[rows]))
        return steps


    def spans(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece in one word of any length, by end."""
        sums, found = self.sums([word])[0], []
        inverse = powers(len(sums))[1]
        for size in range(1, min(self.longest, len(word)) + 1):
            wanted = (sums[size:] - sums[:-size]) * inverse[:len(sums) - size]
            place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            number = np.where(self.hashes[place] == wanted, self.numbers[place], int(size == 1))
            start = np.flatnonzero(number)
            found.append((start, start + size, number[start]))
        start, end, number = map(np.concatenate, zip(*found))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], number[order]


def _log_sums(into: np.ndarray, out_of: np.ndarray, logs: np.ndarray, length: int) -> np.ndarray:
    """Log sum over all ways from place 0 to each place, by steps that are sorted by ``into``."""
    sums = np.full((length + 1, logs.shape[1]), -np.inf)
    sums[0] = 0.0
    cuts = np.searchsorted(into, np.arange(1, length + 2))
    for place in range(1, length + 1):
        own = slice(cuts[place - 1], cuts[place])
        sums[place] = np.logaddexp.reduce(sums[out_of[own]] + logs[own], axis=0)
    return sums


def _forward(steps: list, chances: np.ndarray, count: int, length: int) -> np.ndarray:
    sums = np.zeros((length + 1, count, chances.shape[1]))
    sums[0] = 1.0
    for start, end, rows, piece in steps:
        sums[end, rows] += sums[start, rows] * chances[piece]
    return sums


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for places in groups.values():
        for at in range(0, len(places), 20_000):
            yield np.array(places[at:at + 20_000]), [words[i] for i in places[at:at + 20_000]]


def word_scores(words: list[str], index: PieceIndex, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    for places, same in _by_length(words):
        length = len(same[0])
        if length > TOGETHER:
            for place, word in zip(places, same):
                start, end, piece = index.spans(word)
                out[place] = _log_sums(end, start, np.log(chances[piece]), length)[length]
            continue
        out[places] = np.log(_forward(index.steps(same), chances, len(same), length)[length])
    return out


def _expected(words: list[str], counts: np.ndarray, index: PieceIndex, chances: np.ndarray) -> np.ndarray:
    """How often each piece occurs in ``words``, over all segmentations by their probability (one language)."""
    total = np.zeros(len(chances))
    for places, same in _by_length(words):
        length = len(same[0])
        if length > TOGETHER:
            for n, word in zip(counts[places], same):
                start, end, piece = index.spans(word)
                logs = np.log(chances[piece])
                ahead = _log_sums(end, start, logs, length)
                back = np.argsort(-start, kind="stable")
                behind = _log_sums(length - start[back], length - end[back], logs[back], length)[::-1]
                share = np.exp(ahead[start] + logs + behind[end] - ahead[length])[:, 0]
                total += np.bincount(piece, share * n, len(total))
            continue
        steps = index.steps(same)
        ahead = _forward(steps, chances, len(same), length)
        behind = np.zeros_like(ahead)
        behind[length] = 1.0
        for start, end, rows, piece in reversed(steps):
            behind[start, rows] += behind[end, rows] * chances[piece]
        weight = counts[places] / ahead[length][:, 0]
        for start, end, rows, piece in steps:
            share = ahead[start, rows, 0] * chances[piece, 0] * behind[end, rows, 0] * weight[rows]
            total += np.bincount(piece, share, len(total))
    return total


class LanguageModel:
    """Piece probabilities per language; ``chances[i, j]`` is piece i's in ``languages[j]``."""

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances

    @property
    def index(self) -> PieceIndex:
        return PieceIndex(self.pieces)

    @cached_property
    def scorer(self) -> _Scorer:
        """Kept with the model, so that a Python worker's later tasks know the tokens of its earlier ones."""
        return _Scorer(self)


def _chances(counts: np.ndarray) -> np.ndarray:
    """Smoothed shares per language, with the rows for no piece and for an unknown letter in front."""
    inner = (counts[2:] + 0.05) / (counts[2:].sum(axis=0) + 0.05 * (len(counts) - 2))
    return np.vstack([np.zeros(counts.shape[1]), np.full(counts.shape[1], UNKNOWN), inner])


def learn(labelled: DataFrame, pieces: list[str], per_language: int = 2_000, turns: int = 3) -> LanguageModel:
    """Fit the model on rows (doc_id, text, lang) with a label and a text.

    About ``per_language`` texts of each language are used, chosen by a hash of
    their row; all, where there are fewer. That bound keeps the fit equally fast
    at any size. Word counts and expected piece counts are summed in Spark; the
    driver gets one number per language and piece.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    unit = F.pmod(F.xxhash64(F.lit(3), "doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.join(F.broadcast(share), "lang").where(unit < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for lang, text in zip(batch["lang"], batch["text"]):
                for token, n in Counter(tokens_of(text)).items():
                    for part in word_parts(token):
                        found[lang, part] += n
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    words = stored(chosen.mapInPandas(count, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    model = LanguageModel(pieces, languages, _chances(np.zeros((len(pieces) + 2, len(languages)))))
    for _ in range(turns if languages else 0):
        current = model

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = current.index
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    own = current.chances[:, [current.languages.index(lang)]]
                    total = _expected(rows["word"].tolist(), rows["n"].to_numpy(float), index, own)
                    used = np.flatnonzero(total)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": total[used]})

        sums = (words.mapInPandas(expect, "lang string, piece int, n double")
                .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros((len(pieces) + 2, len(languages)))
        counts[sums["piece"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
        model = LanguageModel(pieces, languages, _chances(counts))
    return model


class _Scorer:
    """Scores texts, remembering the scores of up to ``limit`` tokens."""

    def __init__(self, model: LanguageModel, limit: int = 600_000):
        self.model, self.index, self.limit = model, model.index, limit
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1))

    def learn_tokens(self, tokens: set[bytes]) -> None:
        fresh = [t for t in tokens if t not in self.known]
        if not fresh:
            return
        parts = [word_parts(t) for t in fresh]
        flat = sorted({p for ps in parts for p in ps})
        place = {p: i for i, p in enumerate(flat)}
        scores = word_scores(flat, self.index, self.model.chances)
        owner = np.repeat(np.arange(len(fresh)), [len(ps) for ps in parts]) + len(self.known)
        which = [place[p] for ps in parts for p in ps]
        end = len(self.known) + len(fresh)
        if end > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((end, self.scores.shape[1]))))
        np.add.at(self.scores[:, :-1], owner, scores[which])
        np.add.at(self.scores[:, -1], owner, 1.0)
        self.known.update(zip(fresh, range(len(self.known), end)))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability among the learned ones for each text."""
        sums = np.zeros((len(texts), len(self.model.languages) + 1))
        for at in range(0, len(texts), 500):
            tokens = [tokens_of(t) for t in texts[at:at + 500]]
            if len(self.known) > self.limit:
                self.forget()
            self.learn_tokens(set().union(*tokens))
            get = self.known.__getitem__
            for i, own in enumerate(tokens, at):
                if own:
                    sums[i] = self.scores[list(map(get, own))].sum(axis=0)
        logs, lettered = sums[:, :-1], sums[:, -1] > 0
        if not self.model.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        best = logs.argmax(axis=1)
        chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.model.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
        return names, np.where(lettered, chance, 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for each row, from the whole text alone.

    ``score`` is the language's probability among the learned ones. A text that
    is null or has no letter gets ``und`` and 0, as does any if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LanguageModel(model.pieces, model.languages, model.chances))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = shared.value.scorer
        for batch in batches:
            names, chance = scorer(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": chance})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, lang_pred string, score double")


def certain(spark: SparkSession, model: LanguageModel, least: float):
    """A function on text columns: whether a text has a letter and a language of at least that probability."""
    shared = spark.sparkContext.broadcast(LanguageModel(model.pieces, model.languages, model.chances))

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        names, chance = shared.value.scorer(texts.tolist())
        return pd.Series((np.array(names, object) != "und") & (chance >= least))

    return check


def held_out():
    """A fixed quarter of documents that never serves for learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def predict_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs.where(~held_out()), vocabulary())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
