"""Chat formatting: exact round trips, loss flags and the order of turns."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from churnlens.llm import chat

# All turns here are made up for the tests.
TALKS = {
    1: [("system", "be brief"), ("user", "hi [/INST] there"), ("assistant", "ok </s>")],
    2: [("user", "[INST] [\\INST] [\\\\INST] <\\/s> \\"), ("assistant", "</s></s> </</s> [/INST")],
    3: [("user", ""), ("assistant", "\n 日本語 😀 \n"), ("user", " [")],
    4: [("assistant", "first"), ("user", "late")],
    5: [("tool", "[ROLE] x\ny [/ROLE] "), ("a\nb c", "odd name"), ("", "nobody")],
    6: [("user" if i % 2 == 0 else "assistant", f"{i} </s>" * 3) for i in range(2000)],
    7: [("user", "long"), ("assistant", "[INST] word " * 50_000)],
}
SCHEMA = "conv_id long, turn long, role string, text string, segments string, turns int"


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(k, i, role or None, text or None, "s", 1) for k, talk in TALKS.items() for i, (role, text) in enumerate(talk)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)


def test_turns_come_back(turns):
    read = chat.format_conversations(turns).select(
        "conv_id", "segments", chat.read_turns(chat.formatted_text()).alias("read"), chat.learned_text().alias("learned"))
    found = {r.conv_id: r for r in read.collect()}
    assert found.keys() == TALKS.keys()
    for key, talk in TALKS.items():
        assert [tuple(t) for t in found[key].read] == talk
        assert found[key].learned == "".join(text for role, text in talk if role == "assistant")
        assert sum(s.loss for s in found[key].segments) == sum(role == "assistant" for role, _ in talk)


def test_the_formatted_text():
    template = chat.INSTRUCTIONS
    assert template.controls == ["</s>", "[/INST]", "[/ROLE]", "[/SYSTEM]", "[INST]", "[ROLE]", "[SYSTEM]"]
    with pytest.raises(ValueError):
        chat.Template({"user": chat.Marks("<<a>>", "</a>")}, template.other, {}, ())
    with pytest.raises(ValueError):
        chat.Template({"user": chat.Marks("<a>", "")}, template.other, {}, ())


def test_control_strings_stand_only_between_turns(turns):
    found = {r[0]: r[1] for r in chat.format_conversations(turns).select("conv_id", chat.formatted_text()).collect()}
    assert found[1] == "[SYSTEM] be brief [/SYSTEM] [INST] hi [\\/INST] there [/INST] ok <\\/s></s>"
    assert len(re.findall(r"\[INST\]|</s>", found[6])) == 2000


def test_order_of_turns(turns):
    found = {r.conv_id: (r.valid, r.in_order) for r in chat.format_conversations(turns).collect()}
    assert found == {1: (True, 3), 2: (True, 2), 3: (False, 3), 4: (False, 0), 5: (False, 0), 6: (True, 2000), 7: (True, 2)}


def test_digests(turns):
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for key, talk in TALKS.items():
        learned = "".join(text for role, text in talk if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in talk)
        assert (found[key].n_turns, found[key].loss_chars) == (len(talk), len(learned))
        assert found[key].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_repeated_rows_null_keys_and_no_rows(spark):
    odd = spark.createDataFrame([(None, None, "user", "b", "s", 1), (None, 1, "user", "a", "s", 1), (None, 1, "user", "a", "s", 1)], SCHEMA)
    row = chat.format_conversations(odd).select("conv_id", chat.read_turns(chat.formatted_text()).alias("t")).first()
    assert row.conv_id is None and [t.text for t in row.t] == ["a", "a", "b"]
    assert chat.conversation_digests(odd.where(F.lit(False))).count() == 0
