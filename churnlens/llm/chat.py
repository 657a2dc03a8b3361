"""Conversations as training text, with the parts that count towards the loss.

A template declares how each role's turns are marked, which of them are learned,
and in which order roles may speak, as a finite-state machine. A conversation
becomes a list of segments of text, each with its loss flag. Joined, they are the
text to tokenize.

The template's control strings may occur inside a turn's text. There a backslash
after their first character breaks them, and text that already looks broken gets
one backslash more. So the text splits at control strings into exactly the turns
that went in.

All of it is SQL functions; texts never leave Spark's own workers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Marks:
    """What stands before and after a turn, and whether its text is learned."""
    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Marks by role, marks for any other role, and the order of turns.

    ``order`` gives for each state the roles that may speak and the state they
    lead to. ``complete`` holds the states in which a conversation may end. One
    role at most may have an empty opening.
    """
    roles: dict[str, Marks]
    other: Marks
    order: dict[str, dict[str, str]]
    complete: tuple[str, ...]
    start: str = "start"
    controls: list[str] = field(init=False)

    def __post_init__(self):
        marks = [*self.roles.values(), self.other]
        controls = sorted({m.strip() for x in marks for m in (x.opening, x.closing)} - {""})
        firsts = {c[0] for c in controls}
        if not all(m.closing.strip() for m in marks) or any(set(c[1:]) & firsts for c in controls):
            raise ValueError("a turn needs a closing, and no control string may begin inside another")
        object.__setattr__(self, "controls", controls)


#: Instructions in brackets, answers up to an end mark; only answers are learned.
INSTRUCTIONS = Template(
    roles={"system": Marks("[SYSTEM] ", " [/SYSTEM] "), "user": Marks("[INST] ", " [/INST] "),
           "assistant": Marks("", "</s>", learned=True)},
    other=Marks("[ROLE] ", " [/ROLE] "),
    order={"start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"}, "asked": {"assistant": "answered"},
           "answered": {"user": "asked"}},
    complete=("answered",))


def _broken(template: Template, backslash: str, before: str) -> str:
    """A pattern for ``backslash`` at the place where a control string breaks."""
    return "|".join(before.format(re.escape(c[0])) + backslash + rf"(?=\\*{re.escape(c[1:])})" for c in template.controls)


def escaped(text: Column, template: Template) -> Column:
    """The text with every control string broken by a backslash."""
    return F.regexp_replace(text, _broken(template, "", "{}"), r"$0\\")


def unescaped(text: Column, template: Template) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _broken(template, r"\\", "(?<={})"), "")


def _by_role(role: Column, template: Template, value, other) -> Column:
    out = F
    for name, marks in template.roles.items():
        out = out.when(role == name, F.lit(value(marks)))
    return out.otherwise(other)


def _segments(turn: Column, template: Template) -> Column:
    """Opening, text and closing of a turn; other roles carry their name in the first line."""
    role = turn["role"]
    named = F.concat(F.lit(template.other.opening), F.url_encode(role), F.lit("\n"))
    parts = ((_by_role(role, template, lambda m: m.opening, named), F.lit(False)),
             (turn["text"], _by_role(role, template, lambda m: m.learned, F.lit(template.other.learned))),
             (_by_role(role, template, lambda m: m.closing, F.lit(template.other.closing)), F.lit(False)))
    return F.array(*(F.struct(text.alias("text"), learned.alias("loss")) for text, learned in parts))


def _checked(turns: Column, template: Template) -> Column:
    """The state after the last turn (empty after a turn out of order) and how many turns kept to the order."""
    steps = F.create_map(*(F.lit(x) for state, roles in template.order.items() for role, after in roles.items()
                           for x in (f"{state} {role}", after)))

    def step(at: Column, turn: Column) -> Column:
        after = F.coalesce(F.try_element_at(steps, F.concat(at["state"], F.lit(" "), turn["role"])), F.lit(""))
        return F.struct(after.alias("state"), (at["n"] + (after != "").cast("int")).alias("n"))

    return F.aggregate(turns, F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("n")), step)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), in_order and valid.

    Turns go by ``turn``, null last; rows that share a turn number all stay, by role
    and text. Null texts and roles count as empty. ``in_order`` is the number of turns
    before the first that the template's order forbids; ``valid`` says that there is
    none and the conversation may end there. Turns out of order are formatted all
    the same. Rows with a null conv_id form one conversation.

    Texts are escaped before they cross the network. A conversation is one training
    text and so one row, which has to fit into memory.
    """
    text = escaped(F.coalesce("text", F.lit("")), template)
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    held = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return (held.withColumn("_end", _checked(F.col("turns"), template))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
                    F.col("_end.n").alias("in_order"),
                    F.col("_end.state").isin(*template.complete).alias("valid")))


def formatted_text(segments: str = "segments") -> Column:
    """The text to tokenize."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments", template: Template = INSTRUCTIONS) -> Column:
    """All text that counts towards the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def read_turns(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    closings = {m.closing for m in (*template.roles.values(), template.other)}
    pieces = F.split(text, "|".join(map(re.escape, sorted(closings))))
    openings = sorted(((m.opening, role) for role, m in template.roles.items()), reverse=True)

    def turn(piece: Column) -> Column:
        after = lambda opening: piece.substr(F.lit(len(opening) + 1), F.length(piece))
        as_turn = lambda role, text: F.struct(role.alias("role"), unescaped(text, template).alias("text"))
        named = after(template.other.opening)
        name = F.substring_index(named, "\n", 1)
        out = F.when(piece.startswith(template.other.opening),
                     as_turn(F.url_decode(name), named.substr(F.length(name) + 2, F.length(named))))
        for opening, role in openings:
            out = out.when(piece.startswith(opening), as_turn(F.lit(role), after(opening)))
        return out

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What each formatted conversation gives back: its turns and its learned text, as checksums and lengths."""
    done = format_conversations(turns, template).select("conv_id", "valid", "in_order", formatted_text().alias("formatted"),
                                                        learned_text(template=template).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.withColumn("turns", read_turns(F.col("formatted"), template)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "in_order")
