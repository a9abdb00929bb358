"""Conversations as training text with a loss mask.

A template says in plain data how each role's turn opens and closes and whether
its text is trained on.  A finite-state machine over the roles checks the turn
order and writes the segments.  The output is a list of segments; their texts joined are the formatted
conversation, and only segments with ``loss`` count in training.  Control
strings inside a turn's text are escaped, so the format can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallylake.llm.batches import with_columns


class Turn(NamedTuple):
    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turn markers by role, and the roles that may follow each role.

    ``follows[""]`` lists the roles that may begin a conversation, and ``last``
    those that may end it.  With ``strict``, turns out of order are not trained on.
    A role without markers of its own is written with
    ``other``, followed by its name and ``named``.  No marker may contain a
    backslash, be part of another one, or overlap with another one's end.
    """

    turns: Mapping[str, Turn]
    follows: Mapping[str, tuple[str, ...]]
    last: tuple[str, ...] = ("assistant",)
    strict: bool = False
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    named: str = "[TEXT]"
    markers: re.Pattern = field(init=False, repr=False)

    def __post_init__(self) -> None:
        strings = {s for t in [*self.turns.values(), self.other] for s in t[:2]} | {self.named}
        pattern = "|".join(re.escape(s) for s in sorted(strings, key=len, reverse=True))
        object.__setattr__(self, "markers", re.compile(f"({pattern})"))


INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)

SEGMENTS = "array<struct<text: string, loss: boolean>>"


def escape(text: str, template: Template) -> str:
    """Break up every control string with a backslash, doubling those already there."""
    return template.markers.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class Machine:
    """Walks through a conversation role by role and emits its segments.

    The state is the role of the last turn.  A transition writes the turn as the
    template says and gives its text the loss flag of its role.  A role that may not
    follow the state is a fault, and ``problem`` names the first; a strict template
    also takes the loss off such a turn."""

    def __init__(self, template: Template) -> None:
        self.template, self.state, self.places = template, "", 0
        self.segments: list[tuple[str, bool]] = []
        self.problem: str | None = None

    def step(self, role: str, text: str) -> None:
        """The transition for one turn."""
        allowed = role in self.template.follows.get(self.state, ())
        if not allowed and self.problem is None:
            self.problem = f"turn {self.places}: {role or 'no role'} after {self.state or 'the start'}"
        turn = self.template.turns.get(role)
        head = turn.opens if turn else self.template.other.opens + escape(role, self.template) + self.template.named
        turn = turn or self.template.other
        self.segments += [(head, False), (escape(text, self.template), turn.loss and (allowed or not self.template.strict)), (turn.closes, False)]
        self.state, self.places = role, self.places + 1

    def end(self) -> None:
        """The conversation is over."""
        if self.problem is None and self.state not in self.template.last:
            self.problem = f"ends with {self.state or 'no turn'}"


def run_turns(turns: list[tuple[str, str]], template: Template) -> Machine:
    """The machine after all (role, text) turns."""
    machine = Machine(template)
    for role, text in turns:
        machine.step(role, text)
    machine.end()
    return machine


def order_problem(roles: list[str], template: Template) -> str | None:
    """The first fault in the order of the roles; None if the machine accepts them."""
    return run_turns([(role, "") for role in roles], template).problem


def turns_of(text: str, template: Template) -> list[tuple[str, str]]:
    """Read the (role, text) turns back from a formatted conversation."""
    roles = {turn.opens: role for role, turn in template.turns.items()}
    parts = iter(template.markers.split(text)[1:])
    turns = []
    for marker in parts:
        role = roles.get(marker)
        if role is None:
            role = unescape(next(parts))
            next(parts)
        turns.append((role, unescape(next(parts))))
        next(parts)  # the closing marker
        next(parts)  # nothing lies between two turns
    return turns


def format_chats(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: conv_id, segments, problem.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by number, those without one first; equal numbers go by role and
    text, and repeated rows stay.  A null text or role counts as empty.
    Conversations that break the template's turn order are formatted all the
    same, with ``problem`` naming the first fault.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [run_turns([(t["role"], t["text"]) for t in chat], template) for chat in batch.column("turns").to_pylist()]
            segments = [[{"text": s, "loss": loss} for s, loss in run.segments] for run in runs]
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            columns = [batch.column("conv_id"), pa.array(segments, kind), pa.array([run.problem for run in runs], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "segments", "problem"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(formatted, f"conv_id long, segments {SEGMENTS}, problem string")


def read_chats(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Recover turns and trained text from ``format_chats`` output.

    Adds turns (role and text, unescaped), trained (the text under
    the loss mask, unescaped) and formatted_chars, and drops the segments.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chats = batch.column("segments").to_pylist()
            texts = ["".join(s["text"] for s in chat) for chat in chats]
            turns = [[{"role": r, "text": t} for r, t in turns_of(text, template)] for text in texts]
            trained = ["".join(unescape(s["text"]) for s in chat if s["loss"]) for chat in chats]
            added = {
                "turns": pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                "trained": pa.array(trained, pa.string()),
                "formatted_chars": pa.array([*map(len, texts)], pa.int64()),
            }
            yield with_columns(batch.select(kept), added)

    kept = [c for c in formatted.columns if c not in ("segments", "turns", "trained", "formatted_chars")]
    schema = StructType([formatted.schema[c] for c in kept])
    schema = schema.add("turns", ArrayType(StructType().add("role", "string").add("text", "string"))).add("trained", "string").add("formatted_chars", "long")
    return formatted.select(*kept, "segments").mapInArrow(read, schema)
