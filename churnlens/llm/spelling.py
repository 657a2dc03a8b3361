"""Rare spellings of a word, led back to the usual one.

Two words are near if one character inserted, deleted or replaced turns one into
the other. Each word is marked with a terminator and turned through all its
rotations. The rotation that ends in the character at hand shares everything
before it with every word that differs there: a replacement is the same prefix
with another last character, an insertion is a prefix that is itself a whole
rotation of the shorter word. Sorted by prefix, near words lie side by side.

The words under one prefix differ in one character, so there are never more than
the alphabet has letters. Each is told how many the others are and which of them is
most frequent; pairs are not formed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import shuffle_width, stored
from churnlens.operators.ranking import global_rank

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 20

#: From this many letters on, rotations are hashed, not written out.
LONG = 100

#: Latin-1 letters from A to z and from U+00C0 on, A-Z in lower case; the rest as blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_END = "$"


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of ``A-Za-z`` and U+00C0 to U+00FF with A-Z in lower case, one Latin-1 byte a character."""
    return (text or "").encode("latin-1", "replace").translate(_FOLD).split()


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its number of occurrences in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def counted() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= least_letters]
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()),
                                               pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(letter_runs(text.as_py()))
                if len(seen) >= HELD_WORDS:
                    yield counted()
        yield counted()

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every rotation of each word cut before its last character, and every whole one with no character."""
    for batch in batches:
        for at in range(0, batch.num_rows, 5000):
            part = batch.slice(at, 5000)
            prefixes, lasts, counts = [], [], []
            for word, n in zip(part["word"].to_pylist(), part["n"].to_pylist()):
                turned = [word[i:] + _END + word[:i] for i in range(len(word) + 1)]
                prefixes += turned
                prefixes += [r[:-1] for r in turned[1:]]
                lasts += [""] * len(turned) + list(word)
                counts += [n] * (2 * len(word) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(prefixes, pa.string()), pa.array(lasts, pa.string()),
                                              pa.array(counts, pa.int64())], ["prefix", "last", "n"])


def _running_hashes(word: str) -> list[bytes]:
    """A hash of the empty text, of the first letter, of the first two, and so on."""
    state = xxhash.xxh3_64()
    out = [state.digest()]
    for letter in word:
        state.update(letter)
        out.append(state.digest())
    return out


def _hashed_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for long words, whose rotations would take the square of their length.

    A prefix is told by the hashes of its two parts, and a word by its number. Words
    of just LONG letters meet each other as written out, and only longer ones here.
    """
    for batch in batches:
        for word, n, number in zip(*(batch[c].to_pylist() for c in ("word", "n", "number"))):
            heads, tails = _running_hashes(word), _running_hashes(word[::-1])[::-1]
            prefixes = [h + t for h, t in zip(heads, tails)]
            lasts, following = [""] * len(prefixes), [*word, ""]
            if len(word) > LONG:
                prefixes += [h + t for h, t in zip(heads, tails[1:])]
                lasts += word
                following += [*word[1:], ""]
            rows = len(prefixes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefixes, pa.binary()), pa.array(lasts, pa.string()), pa.array([n] * rows, pa.int64()),
                 pa.array(following, pa.string()), pa.array([number] * rows, pa.int64())],
                ["prefix", "last", "n", "following", "number"])


def _near(members: list[tuple]) -> Iterator[tuple]:
    """(word, near words met here, count and name of the most frequent) for the words under a prefix.

    Members are (last character, the one that follows it in the word, n, word).
    Dropping any letter of a double one gives the same shorter word, so that pair
    meets several times. It counts only where the last of the equal letters goes.
    """
    best = sorted((-n, word) for _, _, n, word in members)[:2]
    replaced = sum(last != "" for last, *_ in members)
    whole = len(members) - replaced
    inserted = sum(last not in ("", following) for last, following, *_ in members)
    for last, following, _, word in members:
        n, other = best[best[0][1] == word]
        near = inserted if last == "" else replaced - 1 + (whole if last != following else 0)
        if near:
            yield word, near, -n, other


def _scan(names: pa.DataType):
    """Read rotations in the order of their prefixes and tell near words of one another."""
    columns = ("prefix", "last", "n") if names == pa.string() else ("prefix", "last", "n", "following", "number")

    def spelt(row: tuple) -> tuple:
        if len(row) > 3:
            return row[1], row[3], row[2], row[4]
        tail, head = row[0].split(_END)
        return row[1], tail[:1], row[2], head + row[1] + tail

    def packed(found: list) -> pa.RecordBatch:
        kinds = (names, pa.int64(), pa.int64(), names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found) if found else ((),) * 4, kinds)],
                                          ["word", "near", "other_n", "other"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in columns)) for batch in batches)
        found = []
        for _, group in groupby(rows, key=itemgetter(0)):
            members = list(group)
            if len(members) > 1:
                found += _near([spelt(m) for m in members])
                if len(found) >= 10_000:
                    yield packed(found)
                    found = []
        yield packed(found)

    return scan


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and count and spelling of its most frequent near word, for distinct words that have one."""
    parts = shuffle_width(words.sparkSession)

    def met(turned: DataFrame, kind: str, names: pa.DataType) -> DataFrame:
        return summed(turned.repartition(parts, "prefix").sortWithinPartitions("prefix").mapInArrow(
            _scan(names), f"word {kind}, near long, other_n long, other {kind}"))

    def summed(found: DataFrame) -> DataFrame:
        top = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
        return (found.groupBy("word").agg(F.sum("near").alias("near"), top.alias("top"))
                .select("word", "near", (-F.col("top.less")).alias("other_n"), F.col("top.other").alias("other")))

    short = met(words.where(F.length("word") <= LONG).select("word", "n").mapInArrow(
        _rotations, "prefix string, last string, n long"), "string", pa.string())
    numbers = global_rank(words.where(F.length("word") >= LONG).select("word", "n"), ["word"], "number")
    long = met(numbers.mapInArrow(_hashed_rotations, "prefix binary, last string, n long, following string, number long"),
               "long", pa.int64()).withColumnsRenamed({"word": "a", "other": "b"})
    long = (long.join(numbers.select(F.col("number").alias("a"), "word"), "a")
            .join(numbers.select(F.col("number").alias("b"), F.col("word").alias("other")), "b"))
    return summed(short.unionByName(long.drop("a", "b"))).withColumnRenamed("near", "n_near")


def spelling_variants(docs: DataFrame, times: int = 10, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the texts.

    ``form`` is the word's most frequent near word (ties: the smallest) if that occurs
    at least ``times`` as often, else null. ``root`` is reached by following forms. Null
    and empty texts have no words; repeated rows count each time.
    """
    if times < 2:
        raise ValueError("a usual spelling occurs at least twice as often")
    words = stored(word_counts(docs, least_letters, least_count), "word-counts")
    usual = F.col("other_n") >= F.col("n") * times
    known = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("other")).alias("form"),
        F.when(usual, F.col("other_n")).alias("form_n")), "near-words")
    # Counts grow with each form followed, which bounds the chains; each join doubles the steps taken.
    most = known.agg(F.max("n")).first()[0] or 1
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
