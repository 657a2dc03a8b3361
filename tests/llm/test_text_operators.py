"""The text operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import (decontamination, huffman, language, merkle, mixing, passages, sharding, simhash, suffixes,
                           token_files, warc)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, _order int"
_draw = random.Random(4)
_WORDS = {"xx": ["korva", "tumel", "silo", "bemt", "arun", "dofi"], "yy": ["zhaq", "wyth", "grux", "phlox", "vyb", "quaj"]}


def _text(lang: str, n: int) -> str:
    return " ".join(_draw.choice(_WORDS[lang]) + str(_draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages, nulls, no words, one long text, clashing columns."""
    shared, made = _text("xx", 60), []
    for i in range(120):
        lang = "xx" if i % 3 else "yy"
        text = _text(lang, 30 + i) if i % 5 else f"{_text(lang, 10)}\n{shared}\t{_text(lang, 10)}"
        made.append((i, text, lang, f"s{i % 4}" if i % 7 else None, "a", i))
    made += [(200 + i, made[4][1], "xx", "s0", "a", 1) for i in range(30)]
    made += [(300, None, None, None, None, None), (301, "", "xx", "s1", "a", 1), (302, " \n ", None, "s1", "a", 1),
             (303, "a" * 700, "xx", "s2", "a", 1), (304, _text("yy", 6000), "yy", "s2", "a", 1), (305, "12 !", "xx", "s3", "a", 1)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_repeated_earlier_go(docs, rows, empty):
    found = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    seen = set()
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (found[key].n_words, found[key].n_removed, found[key].kept_text) == (len(words), sum(gone), kept.decode())
    assert passages.without_repeats(empty).count() == 0


def test_bytes_found_elsewhere_go(docs, rows, empty):
    found = {r.doc_id: r for r in suffixes.without_repeated_bytes(docs).collect()}
    texts = {key: (text or "").encode() for key, text, *_ in rows}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for key, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(found[key].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert found[key].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert suffixes.without_repeated_bytes(empty).count() == 0


def test_suffixes_are_sorted_with_their_common_prefixes():
    draw = np.random.default_rng(1)
    for size, letters in ((1, 2), (200, 1), (400, 2), (400, 200)):
        data = draw.integers(0, letters, size).astype(np.uint8)
        text, order = data.tobytes(), suffixes.suffix_order(data)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(data, order, 50)
        for a, b in zip(order, order[1:]):
            assert shared[b] == min(50, len(os.path.commonprefix([text[a:], text[b:]])))


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {key: simhash.fingerprint(text) for key, text, *_ in rows}
    group = {key: key for key in prints}
    for _ in prints:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == group:
            break
        group = new
    assert {k: r.component_id for k, r in found.items()} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_anchors_meet_within_the_distance():
    draw = random.Random(2)
    for threshold in (1, 2):
        for _ in range(300):
            a = draw.getrandbits(32)
            b = a
            for bit in draw.sample(range(32), threshold):
                b ^= 1 << bit
            _, anchor, home = simhash.anchors(np.array([a], np.uint32), threshold)
            _, other, _ = simhash.anchors(np.array([b], np.uint32), threshold)
            assert home.sum() == 1 and anchor[home][0] in other


def test_languages_are_told_apart_on_held_out_texts(docs, empty):
    pieces = sorted({w[i:j] for ws in _WORDS.values() for w in ws for i in range(len(w)) for j in range(i + 1, len(w) + 1)})
    model = language.learn(docs.where("doc_id % 4 != 2"), pieces)
    found = language.identify(docs, model).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    for row in found:
        if not re.search("[a-z]", row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        elif row.doc_id % 4 == 2:
            assert row.lang_pred == row.lang and 0.5 <= row.score <= 1
    assert {r.lang_pred for r in language.identify(docs, language.learn(empty, pieces)).collect()} == {"und"}


def test_a_words_chance_sums_over_all_segmentations():
    pieces, chances = ["a", "ab", "b"], np.array([[0.0], [1e-7], [0.5], [0.3], [0.2]])
    assert np.exp(language.word_scores(["ab"], language.PieceIndex(pieces), chances)[0, 0]) == pytest.approx(0.5 * 0.2 + 0.3)


def test_long_words_sum_over_all_segmentations_too():
    pieces = ["a", "ab", "b", "ba", "abababababababa"]
    counts = np.array([[0.0], [1e-7], [0.3], [0.2], [0.3], [0.1], [0.1]])
    index, chance = language.PieceIndex(pieces), dict(zip(pieces, counts[2:, 0]))

    def total(word):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[i] * chance.get(word[i:end], 1e-7 if end - i == 1 else 0) for i in range(end)))
        return sums[-1]

    for word in ("ab" * 30, "abba" * 20 + "x", "ab" * 12):
        assert language.word_scores([word], index, counts)[0, 0] == pytest.approx(np.log(total(word)))
        found = language._expected([word], np.array([2.0]), index, counts)
        letters = sum(found[i + 2] * len(p) for i, p in enumerate(pieces)) + found[1]
        assert letters == pytest.approx(2 * len(word))
    assert np.isfinite(language.word_scores(["ab" * 20_000], index, counts)).all()


def test_fingerprints_and_splices(docs, rows, empty):
    found = {r.doc_id: r for r in merkle.compare_with_next(docs).collect()}
    order = sorted(((k, t or "") for k, t, *_ in rows), reverse=True)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1]):
        edited = merkle.spliced(text, following)
        row = found[key]
        assert row.fingerprint == merkle.fingerprint(text) and row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == merkle.likeness(row.fingerprint, merkle.fingerprint(following))
    assert merkle.compare_with_next(empty).count() == 0


def test_an_edit_is_located():
    lines = [_text("xx", 12) for _ in range(80)]
    changed = "\n".join(lines[:40] + ["new line"] + lines[41:])
    before, after = merkle.fingerprint("\n".join(lines)), merkle.fingerprint(changed)
    assert len(merkle.differing_sections(before, after)) <= 2 and 0.9 < merkle.likeness(before, after) < 1


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "files"), path, end_id=1)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[key].start, found[key].n_tokens) == (start, len(ids))
        assert found[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_huffman_codes_are_bounded_and_decode():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 0])
    lengths = huffman.code_lengths(counts, 5)
    assert lengths.max() == 5 and sum(2.0 ** -n for n in lengths[lengths > 0].astype(int)) <= 1
    code = huffman.Code(lengths, 5)
    numbers = np.random.default_rng(3).integers(1, 13, 3000)
    bits, offsets = code.encode(numbers)
    assert (code.decode(bits, offsets, len(numbers)) == numbers).all()


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    found = sharding.into_shards(docs).collect()
    assert len(found) == len(rows)
    by_text, slots, sizes = {}, {}, Counter()
    for r in found:
        assert by_text.setdefault(r.text, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = {}
    for r in docs.select(F.xxhash64("text").alias("h"), sharding.text_size().alias("n")).collect():
        groups[r.h] = groups.get(r.h, 0) + r.n
    assert max(sizes.values()) == sharding.smallest_capacity([groups[h] for h in sorted(groups)], 8)[0]
    assert sharding.into_shards(empty).count() == 0


def test_sharding_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}", i * 3, "b", 1.5) for i in range(40)],
                                 "doc_id long, text string, _bin long, _before string, _doc double")
    found = sharding.into_shards(docs)
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(tuple, found.drop("shard", "slot").collect())) == sorted(map(tuple, docs.collect()))


def test_smallest_capacity_is_smallest():
    assert sharding.smallest_capacity([3, 1, 4, 1, 5, 9, 2, 6], 3) == (14, [5, 7])
    assert sharding.smallest_capacity([7], 4) == (7, [])


def test_mix_comes_near_its_targets(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    found = mixing.draw(sized, mixing.plan_mix(sized)).collect()
    taken, target, most = Counter(), {}, {}
    for r in found:
        assert len(r.draws) <= 3
        taken[r.source] += r.size * len(r.draws)
        target[r.source] = r.target
        most[r.source] = max(most.get(r.source, 0), r.size)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= most[s] for s in target)
    mix = mixing.mixed(docs)
    assert [r.doc_id for r in mix.collect()] == [key for _, key in sorted((d, r.doc_id) for r in found for d in r.draws)]
    assert mix.columns == docs.columns and mixing.mixed(empty).count() == 0


def test_a_long_document_does_not_end_a_source_early(spark):
    # One document holds a third of source "a"; its place in the order depends on the seed.
    sizes = [(i, "a", 40 + i % 23) for i in range(200)]
    sizes += [(500, "a", sum(r[2] for r in sizes) // 2), *((1000 + i, "b", 100) for i in range(110))]
    sized = spark.createDataFrame(sizes, "doc_id long, source string, size long").coalesce(1).cache()
    for seed in (1, 4):
        plan = mixing.plan_mix(sized, weights=(1, 3), seed=seed, block_words=1000)
        found = mixing.draw(sized, plan, seed=seed).where("source = 'a'").collect()
        taken = sum(r.size * len(r.draws) for r in found)
        assert 0.2 < found[0].target / found[0].source_size < 0.5
        assert abs(taken - found[0].target) <= 31


def test_targets_share_the_excess():
    assert mixing.targets([10, 100, 0], [5, 1, 2], 3) == [30.0, 80.0, 0.0]


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(8, 50)))) for i in range(40)]
    rows = [(1000 + i, " ".join(draw.choices(vocabulary, k=200))) for i in range(40)]
    for key, text in items:
        words = text.split()
        for _ in range(len(words) // 5):
            words[draw.randrange(len(words))] = "changed"
        around = draw.choices(vocabulary, k=80)
        rows.append((key, " ".join(around[:40] + words + around[40:])))
    rows += [(3000, None), (3001, "")]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= {(k, k) for k, _ in items} and len(pairs) >= 39
    assert all(r.edits <= r.item_words * 0.2 for r in found)


def test_phrases_of_few_words_are_found_as_they_are(spark):
    benchmark = spark.createDataFrame([(1, "one"), (2, "two three"), (3, "four five six"), (4, "a b c d"), (5, "?!")], "item_id long, text string")
    rows = [(10, "x One, y"), (20, "two x three"), (21, "x two three"), (30, "four five six"), (31, "four five x six"), (40, "A b c d."), (41, "a b c e")]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10, 1), (21, 2), (30, 3), (40, 4)]
    assert decontamination.leaks(spark.createDataFrame([], "doc_id long, text string"), benchmark).count() == 0
    assert decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_unrelated_windows_hardly_ever_collide():
    draw = np.random.default_rng(2)
    items = decontamination.Items([(i, " ".join(f"w{n}" for n in draw.integers(0, 2000, 30))) for i in range(200)], decontamination.Search())
    windows = draw.integers(0, 2000, (2000, 30)) + 1
    words, starts = np.append(windows.ravel(), np.zeros(8, np.int64)), np.arange(2000) * 30
    assert items.collide(words, draw.integers(0, 200, 2000), starts).mean() < 0.01


def test_short_benchmark_items_are_found_with_their_middle_word_changed(spark):
    benchmark = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(5))) for i in range(30)], "item_id long, text string")
    rows = [(i, f"some words w{i}x0 w{i}x1 changed w{i}x3 w{i}x4 and others") for i in range(30)]
    rows += [(100 + i, f"some words w{i}x0 w{i}x1 changed twice w{i}x4 and others") for i in range(30)]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(i, i, 1) for i in range(30)]


def test_stages_decide_row_by_row(spark, tmp_path):
    """Repeated rows leave one; a rejected row without a doc_id takes no other one along."""
    texts = [_text("xx" if i % 2 else "yy", 60) for i in range(30)]
    rows = [(i, text, "xx" if i % 2 else "yy", "s") for i, text in enumerate(texts)]
    rows += [rows[3]] * 4 + [(None, texts[5], "xx", "s"), (None, "12 !", None, "s"), (None, None, None, None)]
    clean = [_text("xx", 60) for _ in range(3)]
    item = _text("yy", 20)
    rows += [(None, text, "xx", "s") for text in clean] + [(None, f"{_text('yy', 30)} {item} {_text('yy', 30)}", "yy", "s")]
    folder = str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lang string, source string, _row string")
    for i, stage in enumerate((corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.without_benchmark)):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    found = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert found == sorted([*enumerate(texts), *((None, text) for text in clean)], key=str)
    for stage in (corpus_pipeline.mixed_sources, corpus_pipeline.into_shards):
        docs = stage(spark, docs, folder)
    assert docs.columns[-2:] == ["shard", "slot"] and corpus_pipeline.ROW not in docs.columns
    assert {(r.text, r["_row"]) for r in docs.collect()} == {(t, "kept") for t in (*texts, *clean)}


def test_texts_stay_where_no_language_is_learned(spark):
    rows = [(1, "korva tumel", None), (2, "12 !", None), (3, None, None), (4, "\u00e9", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_warc_derivatives_link_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>One&amp;two<script>x</script><p><a href='/b'>three</a>"
    record = warc.join_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:made-up>"),
                               ("WARC-Target-URI", "http://a.example/c"), ("WARC-Payload-Digest", "sha1:X")], block)
    rows = [(1, bytearray(record)), (2, None), (3, bytearray(b"")), (4, bytearray(record.replace(b"response", b"request")))]
    found = {r.type: r for r in warc.derivatives(spark.createDataFrame(rows, "page_id long, record binary")).collect()}
    fields, text = warc.split_record(bytes(found["conversion"].record))
    assert text == b"One&two\nthree" and dict(fields)["WARC-Refers-To"] == "<urn:uuid:made-up>"
    assert dict(fields)["WARC-Block-Digest"] == warc.digest(text)
    fields, facts = warc.split_record(bytes(found["metadata"].record))
    assert dict(fields)["WARC-Concurrent-To"] == found["conversion"].record_id
    assert b"source-warc-payload-digest: sha1:X" in facts and b"outlink: http://a.example/b" in facts


def test_every_response_has_two_derivatives(spark):
    """Made-up pages: no header, a broken link, a page said to be in another encoding, repeated rows, and no rows at all."""
    bodies = {1: b"HTTP/1.1 200 OK\r\n\r\n", 2: b"HTTP/1.1 404 Not Found\r\n\r\n<a href='http://[broken'>x</a>",
              3: "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\u00e9".encode("latin-1")}
    rows = [(key, bytearray(warc.join_record([("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:uuid:page-{key}>")], body)))
            for key, body in bodies.items()]
    responses = spark.createDataFrame(rows + rows[:1], "page_id long, record binary")
    made = warc.derivatives(responses).collect()
    assert Counter((r.page_id, r.type) for r in made) == {
        (key, kind): 1 + (key == 1) for key in bodies for kind in ("metadata", "conversion")}
    assert all(r.refers_to == f"<urn:uuid:page-{r.page_id}>" for r in made)
    assert len({r.record_id for r in made}) == 6
    texts = {r.page_id: warc.split_record(bytes(r.record))[1].decode() for r in made if r.type == "conversion"}
    assert texts == {1: "", 2: "x", 3: "caf\u00e9"}
    assert warc.derivatives(responses.limit(0)).count() == 0
