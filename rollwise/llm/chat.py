"""Chat turns as training text that a parser reads back exactly.

A turn is written ``### name: text</turn>`` and a line feed. Every turn is parsed again by the
grammar below. If the parser doesn't find the same name and text, the content holds marks of
the grammar, and these are escaped until it does:

* ``### ``, ``</turn>`` and, in names, ``: `` are marks; a backslash takes a mark's meaning away.
* Before a mark, backslashes come in pairs that stand for one each; an odd one escapes the mark.
* Elsewhere a backslash is a backslash.

Turns are rendered row by row, so a conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, AFTER_NAME, END = "### ", ": ", "</turn>"
_IN_NAME = re.compile(r"(\\*)(### |: |</turn>)")
_IN_TEXT = re.compile(r"(\\*)(### |</turn>)")


def _read(rendered: str, start: int, marks: re.Pattern, closing: str) -> tuple[str, int]:
    """Content from ``start`` up to the closing mark, and the place after that mark."""
    content, at = [], start
    for found in marks.finditer(rendered, start):
        slashes, mark = found.groups()
        content += [rendered[at:found.start()], "\\" * (len(slashes) // 2)]
        at = found.end()
        if len(slashes) % 2:
            content.append(mark)
        elif mark == closing:
            return "".join(content), at
        else:
            raise ValueError(f"{mark!r} can't stand here")
    raise ValueError(f"{closing!r} is missing")


def parse_turn(rendered: str, start: int = 0) -> tuple[str, str, int]:
    """Name and text of the turn at ``start``, and where the next one begins."""
    if not rendered.startswith(BEGIN, start):
        raise ValueError("a turn must begin here")
    name, at = _read(rendered, start + len(BEGIN), _IN_NAME, AFTER_NAME)
    text, at = _read(rendered, at, _IN_TEXT, END)
    if rendered[at:at + 1] != "\n":
        raise ValueError("a turn ends with a line feed")
    return name, text, at + 1


def parse_conversation(rendered: str) -> list[tuple[str, str]]:
    """Names and texts of all turns of a rendered conversation."""
    turns, at = [], 0
    while at < len(rendered):
        name, text, at = parse_turn(rendered, at)
        turns.append((name, text))
    return turns


def _escape(content: str, marks: re.Pattern) -> str:
    """Double the backslashes before each mark and before the end, and escape the marks."""
    content = marks.sub(lambda found: found[1] * 2 + "\\" + found[2], content)
    kept = content.rstrip("\\")
    return content + "\\" * (len(content) - len(kept))


def render_turn(name: str, text: str) -> tuple[str, int, int]:
    """A turn that parses back to this name and text, and where its text begins and ends."""
    written_name, written_text = name, text
    for _ in range(2):
        start = len(BEGIN) + len(written_name) + len(AFTER_NAME)
        rendered = f"{BEGIN}{written_name}{AFTER_NAME}{written_text}{END}\n"
        try:
            if parse_turn(rendered) == (name, text, len(rendered)):
                return rendered, start, start + len(written_text)
        except ValueError:
            pass
        written_name, written_text = _escape(name, _IN_NAME), _escape(text, _IN_TEXT)
    raise AssertionError(f"no rendering found for {name!r}")


def render_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Each turn's part of the training text, with the span that the loss counts.

    ``turns`` has conv_id, turn, role and text; a null role or text is taken as empty. The
    parts of a conversation, joined in the order of ``turn``, are its text. ``loss_start`` and
    ``loss_end`` bound the text of turns by ``learned``; for others both are 0. Repeated rows
    are repeated turns, and other columns are left out.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                part, start, end = render_turn(role, text)
                parts.append(part)
                starts.append(start if role == learned else 0)
                ends.append(end if role == learned else 0)
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "turn": batch.column("turn"),
                                              "part": parts, "loss_start": pa.array(starts, pa.int64()),
                                              "loss_end": pa.array(ends, pa.int64())})

    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    return plain.mapInArrow(render, "conv_id long, turn long, part string, loss_start long, loss_end long")


def read_back(parts: DataFrame) -> DataFrame:
    """Digests of each conversation as parsed from its rendered parts.

    ``turns_sha256`` covers name, line feed, text and line feed of each turn, ``loss_sha256``
    the unescaped text under the loss spans; both over UTF-8. Turns go by ``turn`` (null first),
    equal ones by their text. Spark sorts the turns, and a task reads them one after another,
    so that no conversation needs to fit in memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current: object = ()
        for batch in batches:
            for conv_id, part, start, end in zip(*(batch.column(name).to_pylist() for name in
                                                   ("conv_id", "part", "loss_start", "loss_end")), strict=True):
                if conv_id != current or not rows:
                    if len(rows) >= 5000:
                        yield _digests(rows)
                        rows = []
                    current = conv_id
                    rows.append([conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                row = rows[-1]
                name, text, _ = parse_turn(part)
                row[1] += 1
                row[2].update(f"{name}\n{text}\n".encode())
                if end:
                    told, _ = _read(part[start:end] + END, 0, _IN_TEXT, END)
                    row[3] += len(told)
                    row[4].update(told.encode())
                row[5] += len(part)
        if rows:
            yield _digests(rows)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


def _digests(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_pydict({
        "conv_id": pa.array(columns[0], pa.int64()), "n_turns": pa.array(columns[1], pa.int64()),
        "turns_sha256": [digest.hexdigest() for digest in columns[2]], "loss_chars": pa.array(columns[3], pa.int64()),
        "loss_sha256": [digest.hexdigest() for digest in columns[4]], "formatted_chars": pa.array(columns[5], pa.int64())})
