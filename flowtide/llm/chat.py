"""Chat formatting: turns become template segments with a loss flag each.

A finite-state machine over roles says which turn may follow which. Conversations
stream through sorted partitions one turn at a time, so neither a long
conversation nor one that holds much of the table has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from flowtide.session import ship_package

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How one turn is written, and in which order roles may speak.

    ``segments`` lists the pieces of a turn; ``{role}`` and ``{text}`` stand for the
    turn's own. The text piece carries loss when the role is in ``trained``. Control
    strings start with ``<|``, which is escaped wherever a turn contains it.
    ``follows`` maps the last role (``start`` at first) to those that may come next.
    """

    segments: tuple[str, ...] = ("<|im_start|>{role}\n", "{text}", "<|im_end|>\n")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def write(self, role: str, text: str) -> list[dict]:
        known = {"{role}": escape_role(role), "{text}": escape(text)}
        out = []
        for piece in self.segments:
            loss = piece == "{text}" and role in self.trained
            filled = re.sub(r"\{role\}|\{text\}", lambda m: known[m[0]], piece)
            out.append({"text": filled, "loss": loss})
        return out

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn; raises ValueError if it isn't one."""
        pattern = re.escape("".join(self.segments))
        pattern = pattern.replace(re.escape("{role}"), r"(?P<role>[^\n]*)").replace(re.escape("{text}"), r"(?P<text>.*)")
        found = re.fullmatch(pattern, formatted, re.DOTALL)
        if not found or formatted.count("<|") != "".join(self.segments).count("<|"):
            raise ValueError("not one formatted turn")
        return unescape_role(found["role"]), unescape(found["text"])


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


FORMATTED = "conv_id long, position long, role string, segments array<struct<text: string, loss: boolean>>, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text) with its segments.

    ``position`` counts a conversation's turns from 0 and ``in_order`` says whether
    the role may stand there. Every turn is formatted, in order or not. The rows of
    a conversation come out together and in order, within one partition. Turns sort
    by number, then role and text, nulls first; repeated rows are separate turns. A
    null role or text counts as empty, and columns other than the four are left out.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("in_order", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, position, state = object(), 0, START
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, position, state = conv, 0, START
                role = role or ""
                rows.append({
                    "conv_id": conv, "position": position, "role": role,
                    "segments": template.write(role, text or ""), "in_order": role in template.follows.get(state, ()),
                })
                position, state = position + 1, role
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, FORMATTED)
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, digests of what its formatted turns say when read back.

    Shows that formatting lost nothing: ``turns_sha256`` covers role and text of all
    turns, ``loss_sha256`` the unescaped text that carries loss. ``in_order`` is true
    when every turn may follow the one before and the last role may end a conversation.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, said, lossy, last = None, None, None, ""

        def closed() -> dict:
            return open_ | {
                "turns_sha256": said.hexdigest(), "loss_sha256": lossy.hexdigest(),
                "in_order": open_["in_order"] and last in template.last,
            }

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if open_ is None or row["position"] == 0:
                    if open_:
                        done.append(closed())
                    open_ = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
                    said, lossy = hashlib.sha256(), hashlib.sha256()
                formatted = "".join(s["text"] for s in row["segments"])
                last, text = template.read(formatted)
                trained = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
                said.update(f"{last}\n{text}\n".encode())
                lossy.update(trained.encode())
                open_["n_turns"] += 1
                open_["loss_chars"] += len(trained)
                open_["formatted_chars"] += len(formatted)
                open_["in_order"] &= row["in_order"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if open_:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    return format_conversations(turns, template).mapInArrow(run, DIGESTS)
