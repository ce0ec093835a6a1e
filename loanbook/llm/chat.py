"""Formats conversations of typed content parts for training.

A turn becomes ``<|turn|>role<|text|>content<|end|>``. A visitor flattens its
parts in order: text is copied, an image, audio clip or document becomes a
numbered placeholder, ``<|image:0|>``, and an attachment record with the number
of tokens that it expands to. Wherever a text itself holds ``<|``, a backslash
goes between, and one more if there are some already; reading takes it out again.

Turns are formatted in order by a stream over sorted rows. A conversation of
any length takes no more memory than one batch of its turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATCH_PIXELS, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 1024

_ATTACHMENT = pa.struct([("number", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>", re.S)
TURN_COLUMNS = ("position long, formatted string, loss_start long, loss_end long, "
                "attachments array<struct<number:bigint,kind:string,ref:string,tokens:bigint>>")


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one conversation and numbers its attachments."""

    def __init__(self) -> None:
        self.number = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        kind = part.get("type") or "text"
        return getattr(self, f"visit_{kind}", self.visit_other)(part)

    def visit_text(self, part: dict) -> str:
        return escaped(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part.get(side) or 0) / PATCH_PIXELS) for side in ("width", "height"))
        return self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self.attach("audio", part, math.ceil((part.get("seconds") or 0) * TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> str:
        return self.attach("document", part, (part.get("pages") or 0) * TOKENS_A_PAGE)

    def visit_other(self, part: dict) -> str:
        return self.attach("other", part, 0)

    def attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"number": self.number, "kind": kind, "ref": part.get("ref"), "tokens": tokens})
        self.number += 1
        return f"<|{kind}:{self.number - 1}|>"


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, visitor, position, at = object(), PartVisitor(), 0, 0
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("position", "formatted", "loss_start", "loss_end", "attachments")}
        rows = [c.to_pylist() for c in batch.columns]
        for conv, role, parts in zip(rows[0], rows[1], rows[2]):
            if conv != conversation:
                conversation, visitor, position, at = conv, PartVisitor(), 0, 0
            visitor.attachments = []
            head = f"<|turn|>{escaped(role or '')}<|text|>"
            content = "".join(visitor.visit(p) for p in parts or [] if p is not None)
            start = at + len(head)
            out["position"].append(position)
            out["formatted"].append(f"{head}{content}<|end|>")
            out["loss_start"].append(start if role == "assistant" else None)
            out["loss_end"].append(start + len(content) if role == "assistant" else None)
            out["attachments"].append(visitor.attachments)
            position, at = position + 1, start + len(content) + len("<|end|>")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(_ATTACHMENT))
        yield pa.record_batch({"conv_id": batch.column(0)} | {k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """One row a turn, in order within each partition: conv_id, position,
    formatted text, where the conversation's loss mask covers it (code points,
    null unless the assistant speaks) and its attachments.

    ``conversations`` has conv_id, turn, role and either text or parts, an array
    of structs with type, text, ref, width, height, seconds and pages, of which
    any may be missing. A null text or part is empty. Rows are ordered by turn,
    null first, repeats of a turn by role and content. The formatted texts of a
    conversation, joined by position, are its training text.
    """
    columns = {c.lower() for c in conversations.columns}
    parts = (F.col("parts") if "parts" in columns else
             F.array(F.struct(F.lit("text").alias("type"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (conversations.select("conv_id", F.col("role").cast("string"), parts.alias("parts"), "turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
            .select("conv_id", "role", "parts").mapInArrow(_format, f"conv_id {kind}, {TURN_COLUMNS}"))


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.turns, self.masked, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        role, text = map(unescaped, _TURN.fullmatch(formatted).groups())
        self.all.update(f"{role}\n{text}\n".encode())
        if start is not None:
            masked = unescaped(formatted[start - self.chars:end - self.chars])
            self.loss.update(masked.encode())
            self.masked += len(masked)
        self.turns, self.chars = self.turns + 1, self.chars + len(formatted)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: list[_Digest]) -> pa.RecordBatch:
        return pa.record_batch({
            "conv_id": pa.array([d.conv_id for d in found], kind), "n_turns": pa.array([d.turns for d in found], pa.int64()),
            "turns_sha256": pa.array([d.all.hexdigest() for d in found], pa.string()),
            "loss_chars": pa.array([d.masked for d in found], pa.int64()),
            "loss_sha256": pa.array([d.loss.hexdigest() for d in found], pa.string()),
            "formatted_chars": pa.array([d.chars for d in found], pa.int64())})

    now = None
    for batch in batches:
        kind, done = batch.column(0).type, []
        for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv != now.conv_id:
                done += [now] * (now is not None)
                now = _Digest(conv)
            now.add(formatted, start, end)
        yield rows(done)
    if now is not None:
        yield rows([now])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation its turns, what the loss mask covers and the formatted
    length, all read back from the formatted turns."""
    turns = formatted_turns(conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        _digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
