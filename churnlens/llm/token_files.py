"""Token ids of documents in compressed files, in doc_id order.

Ids get canonical Huffman codes made from their counts over all documents. A
file set is a folder with two Parquet tables: ``code`` holds the code lengths,
``blocks`` the documents. A block stands alone: it names its documents and their
token counts, and has their bits with an offset every 256 tokens, so a reader
can start at any block and decodes many stretches at once by table. ``part`` and
``block`` give the order of blocks.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from churnlens.llm.common import shuffle_width, stored
from churnlens.llm.huffman import Code, code_lengths
from churnlens.session import work_path

BLOCK_TOKENS = 1 << 20

#: Printable ASCII and Latin letters that are composed, lower-cased and split alike by Python and the tokenizer.
_PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
#: The tokenizer's own split pattern for such characters in lower case.
_SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
_PROBE = ["Don't", "we'll,", "it's.", "a1b22%%", "'sad", "Äpfel-Mus", "(Été)", "re''re", "STRASSE", "œuvre", "x_y"]


class _Spelling(dict):
    """Byte-level spelling of each character (by code point), for ``str.translate``."""

    def __init__(self):
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        found = self[code] = "".join(s for s, _ in self.spell.pre_tokenize_str(chr(code)))
        return found


class WordEncoder:
    """Ids of a text, word by word, with the ids of words seen before kept in memory.

    This is exact for tokenizers that never join characters across white space,
    which a probe checks. Words of plain letters go straight to the tokenizer's
    model in the parts it would split them into, if the probe finds that equal too.
    """

    def __init__(self, path: str, limit: int = 650_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.limit = self.tokenizer.model, limit
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letter, self.spelling = "H" if self.kind.itemsize == 2 else "I", _Spelling()
        self.parts: dict[str, bytes] = {}
        encoder = self

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                ids = self[word] = encoder.word(word)
                return ids

        self.known = Known()
        self.quick = True
        self.quick = all(self.word(w) == self.slow(w) for w in _PROBE)
        self.by_word = self.slow(" ".join(_PROBE)) == b"".join(map(self.slow, _PROBE))

    def slow(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            # Byte-level spelling leaves printable ASCII as it is.
            spelled = part if part.isascii() else part.translate(self.spelling)
            ids = [t.id for t in self.model.tokenize(spelled)]
            found = self.parts[part] = struct.pack(f"<{len(ids)}{self.letter}", *ids)
        return found

    def word(self, word: str) -> bytes:
        if self.quick and word.isascii() and word.isalpha():
            return self.part(word.lower())
        if self.quick and _PLAIN.fullmatch(word):
            return b"".join(map(self.part, _SPLIT.findall(word.lower())))
        return self.slow(word)

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.slow(text)
        if len(self.known) > self.limit:
            self.known.clear()
        if len(self.parts) > self.limit:
            self.parts.clear()
        return b"".join(map(self.known.__getitem__, text.split()))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, which serves several tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 2 or 4 bytes each) of each text; null counts as empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                own = batch.slice(at, 1000)
                ids = [encoder(t.as_py() or "") + end for t in own["text"]]
                sizes = pa.array([len(i) // encoder.kind.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([own["doc_id"], sizes, pa.array(ids, pa.binary()),
                                                  pa.array([encoder.kind.itemsize] * len(ids), pa.int32())],
                                                 ["doc_id", "n_tokens", "ids", "bytes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, bytes int")


def _read_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(i.as_py(), f"<u{b}") for i, b in zip(batch["ids"], batch["bytes"].to_pylist())]


def _counts(ids: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for own in _read_ids(batch):
                if len(own):
                    found = np.bincount(own, minlength=len(total))
                    found[:len(total)] += total
                    total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # Narrow to one number per id and task before anything moves.
    rows = ids.select("ids", "bytes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


BLOCKS = ("part int, block int, start long, n_tokens long, doc_ids array<long>, sizes array<long>, "
          "offsets binary, bits binary")


def _pack(lengths: np.ndarray):
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
             pa.binary()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, start, block = Code(lengths), TaskContext.get().partitionId(), 0, 0
        keys, waiting = [], []

        def closed() -> pa.RecordBatch:
            numbers = np.concatenate(waiting)
            bits, offsets = code.encode(numbers)
            row = [part, block, start, len(numbers), keys, [len(w) for w in waiting], offsets.tobytes(), bits]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        held = 0
        for batch in batches:
            for key, own in zip(batch["doc_id"].to_pylist(), _read_ids(batch)):
                keys.append(key)
                waiting.append(own)
                held += len(own)
                if held >= BLOCK_TOKENS:
                    yield closed()
                    start, block, held, keys, waiting = start + held, block + 1, 0, [], []
        if keys:
            yield closed()
    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode all texts and write them to the new folder ``path`` in ascending doc_id order."""
    spark = docs.sparkSession
    ids = stored(token_ids(docs, tokenizer, end_id), "token-ids")
    lengths = code_lengths(_counts(ids))
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    (ids.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_pack(lengths), BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids_crc32 of every document."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before, offsets = 0, []
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["n"]
    offsets = spark.createDataFrame(offsets, "part int, before long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                numbers = code.decode(row["bits"], np.frombuffer(row["offsets"], np.int64), row["n_tokens"])
                ends = np.cumsum(np.array(row["sizes"], np.int64))
                starts = ends - row["sizes"]
                sums = [zlib.crc32(numbers[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                first = starts + (row["start"] + row["before"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(first), pa.array(row["sizes"], pa.int64()),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(offsets), "part").select(
        "before", "start", "n_tokens", "doc_ids", "sizes", "offsets", "bits").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files, read them back and tell where each lies."""
    path = work_path(spark, "llm", "token-files", fresh=True)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id=1)
    return read_token_files(spark, path)
