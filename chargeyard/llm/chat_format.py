"""Format conversations for training: marked turns, and which parts of the text the loss covers.

A template is data: markers, the roles that are learnt, and which role may follow which. A finite-state machine over the
roles walks each conversation and emits its text in segments, each with a loss flag. Texts may hold the template's own
control strings; those are escaped so that no text can end its turn, and reading a formatted conversation restores them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and the roles' order.

    ``follows`` maps a state, which is the role of the last turn or ``START``, to the roles that may come next. A
    conversation may end in the states of ``ends``. ``controls`` are strings with a meaning for the model beside the
    markers. All control strings have at least two characters, of which the first does not come again.
    """

    opens: str = "<|im_start|>"
    closes: str = "<|im_end|>"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    ends: frozenset[str] = frozenset({"assistant"})
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        controls = (self.opens, self.closes, *self.controls)
        heads = {control[:1] for control in controls}
        if any(len(control) < 2 or control[1] == "\\" or heads & set(control[1:]) for control in controls):
            raise ValueError("a control string's first character may not come again in any of them, nor a backslash after it")

    @cached_property
    def _control(self) -> re.Pattern[str]:
        controls = sorted((self.opens, self.closes, *self.controls), key=len, reverse=True)
        return re.compile("|".join(f"(?<={re.escape(c[0])})\\\\*(?={re.escape(c[1:])})" for c in controls))

    def escape(self, text: str) -> str:
        """``text`` with one more backslash after the first character of each control string."""
        return self._control.sub(lambda slashes: slashes[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """What :func:`escape` was given."""
        return self._control.sub(lambda slashes: slashes[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as segments with loss flags; the loss covers the text alone, and only of learnt roles."""
        name = self.escape(json.dumps(role, ensure_ascii=False)[1:-1])
        return [(f"{self.opens}{name}\n", False), (self.escape(text), role in self.learnt), (f"{self.closes}\n", False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        if not (turn.startswith(self.opens) and turn.endswith(f"{self.closes}\n")):
            raise ValueError("not a whole formatted turn")
        name, _, text = turn[len(self.opens): -len(self.closes) - 1].partition("\n")
        return json.loads(f'"{self.unescape(name)}"'), self.unescape(text)


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), in order within each conversation.

    Returns ``conv_id``, ``position`` (from 0), ``segments`` with ``text`` and ``loss``, and ``expected``: whether the
    role may follow the one before. Turns out of order are formatted too. Rows are ordered by turn, then role and text,
    NULL first. NULL roles and texts read as empty; rows without a ``conv_id`` are one conversation. A conversation
    passes through one task as a stream and is never held whole.
    """
    template = template or ChatTemplate()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            places, segments, expected = [], [], []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation != current:
                    current, state, position = conversation, START, 0
                role = role or ""
                places.append(position)
                expected.append(role in template.follows.get(state, ()))
                segments.append([{"text": part, "loss": loss} for part, loss in template.segments(role, text or "")])
                state, position = role, position + 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(segments, SEGMENTS), pa.array(expected, pa.bool_())], ["conv_id", "position", "segments", "expected"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(formatted, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, expected boolean")


def read_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted turns back, as :func:`format_conversations` orders them, into one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each with a line break), ``loss_chars`` and
    ``loss_sha256`` (of all unescaped text that the loss covers), ``formatted_chars``, ``misplaced`` (turns whose role may
    not follow) and ``complete`` (whether the last turn may end a conversation).
    """
    template = template or ChatTemplate()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, misplaced long, complete boolean"
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[part.split()[1]] for part in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, role = False, None, START
        turns, learnt, counts = sha256(), sha256(), [0, 0, 0, 0]

        def row() -> tuple:
            return current, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2], counts[3], role in template.ends

        for batch in batches:
            done = []
            for conversation, position, segments, expected in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if position == 0:
                    if started:
                        done.append(row())
                    started, current, turns, learnt, counts = True, conversation, sha256(), sha256(), [0, 0, 0, 0]
                turn = "".join(segment["text"] for segment in segments)
                role, text = template.read(turn)
                turns.update(f"{role}\n{text}\n".encode())
                under_loss = template.unescape("".join(segment["text"] for segment in segments if segment["loss"]))
                learnt.update(under_loss.encode())
                counts = [counts[0] + 1, counts[1] + len(under_loss), counts[2] + len(turn), counts[3] + (not expected)]
            if done:
                yield batch_of(done)
        if started:
            yield batch_of([row()])

    return formatted.select("conv_id", "position", "segments", "expected").mapInArrow(read, schema)
