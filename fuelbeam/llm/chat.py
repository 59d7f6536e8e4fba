"""Formats conversations as training windows within a token budget.

A window is a run of whole turns. Running sums of the turns' tokens decide
where it ends. The next window repeats the system turn and the last turns
before it, as far as a share of the budget allows; the loss mask covers each
assistant text once, in the window where it is new.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is written "### role: text</turn>" and a line break. Inside roles and
# texts a backslash goes before each backslash, "###", "</turn>" and, in roles, colon.
TURN_END = "</turn>\n"
_ESCAPED = re.compile(r"\\|###|</turn>")
_WRITTEN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def count_tokens(text: str) -> int:
    """Words and punctuation marks: a rough measure that needs no vocabulary, for languages that part words."""
    return sum(1 for _ in _TOKEN.finditer(text))


class PieceCounter:
    """Counts the tokens of a SentencePiece model. The file is read once, here; tasks get its contents."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as f:
            self.model, self.encode = f.read(), None

    def __getstate__(self) -> dict:
        return {"model": self.model, "encode": None}

    def __call__(self, text: str) -> int:
        if self.encode is None:
            from sentencepiece import SentencePieceProcessor

            self.encode = SentencePieceProcessor(model_proto=self.model).encode
        return len(self.encode(text, num_threads=1))


@dataclass
class Turn:
    role: str
    text: str
    written: str
    start: int  # of the text within ``written``
    tokens: int


def write_turn(role: str, text: str, tokens: Callable[[str], int] = count_tokens) -> Turn:
    head = f"### {escape(role).replace(':', chr(92) + ':')}: "
    written = head + escape(text) + TURN_END
    return Turn(role, text, written, len(head), tokens(written))


@dataclass
class TurnWindow:
    """Formatted text; how many of its turns repeat earlier ones; character spans under the loss mask."""

    text: str
    n_turns: int
    n_repeated: int
    n_tokens: int
    loss: list[tuple[int, int]] = field(default_factory=list)


def windows(turns: Iterable[Turn], budget: int, history: float = 0.25) -> Iterator[TurnWindow]:
    """Cut a conversation into windows; holds no more than one window of turns at a time.

    Each turn is new in exactly one window. A turn over the budget gets a
    window of its own. The system turn is repeated if it takes at most half of
    the budget, other turns as far as they fit into ``history`` of it.
    """
    system: Turn | None = None
    held: list[Turn] = []
    repeated = total = 0

    def close() -> TurnWindow:
        text, loss = [], []
        at = 0
        for i, turn in enumerate(held):
            if turn.role == "assistant" and i >= repeated:
                loss.append((at + turn.start, at + len(turn.written) - len(TURN_END)))
            text.append(turn.written)
            at += len(turn.written)
        return TurnWindow("".join(text), len(held), repeated, total, loss)

    for number, turn in enumerate(turns):
        if len(held) > repeated and total + turn.tokens > budget:
            yield close()
            kept: list[Turn] = []
            room = min(history * budget, budget - turn.tokens - (system.tokens if system else 0))
            for old in reversed(held):
                if old is system or old.tokens > room:
                    break
                room -= old.tokens
                kept.append(old)
            held = ([system] if system and system.tokens + turn.tokens <= budget else []) + kept[::-1]
            repeated, total = len(held), sum(t.tokens for t in held)
        if number == 0 and turn.role == "system" and 2 * turn.tokens <= budget:
            system = turn
        held.append(turn)
        total += turn.tokens
    if held:
        yield close()


_WINDOW = "conv_id long, window long, text string, n_turns long, n_repeated long, n_tokens long, loss array<struct<start:long,end:long>>"
_WINDOW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("n_turns", pa.int64()),
        ("n_repeated", pa.int64()),
        ("n_tokens", pa.int64()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows with about ``most`` characters of text each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, str))
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def format_conversations(
    turns: DataFrame, budget: int = 2048, history: float = 0.25, tokens: Callable[[str], int] = count_tokens
) -> DataFrame:
    """Windows of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``tokens`` counts the tokens of a written turn; pass a ``PieceCounter`` to
    keep to the budget of a model.

    Returns ``conv_id, window, text, n_turns, n_repeated, n_tokens, loss``; the
    first ``n_repeated`` turns of a window stand in earlier ones, and ``loss``
    lists character spans. A conversation's windows follow each other in one
    partition.

    Turns are ordered by number (null first), then role and text; repeated
    rows are turns of their own. Null roles and texts are empty, rows with a
    null ``conv_id`` form one conversation. Turns pass through a task one
    after the other, so a conversation may have any length.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(batches), key=lambda r: r[0]):
                written = (write_turn(role, text, tokens) for _, _, role, text in group)
                for number, w in enumerate(windows(written, budget, history)):
                    loss = [{"start": a, "end": b} for a, b in w.loss]
                    yield conversation, number, w.text, w.n_turns, w.n_repeated, w.n_tokens, loss

        yield from _batched(made(), _WINDOW_SCHEMA)

    return ordered.mapInArrow(run, _WINDOW)


def read_turns(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn in a formatted window."""
    turns, at = [], 0
    while at < len(text):
        found = _WRITTEN.match(text, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def digest_windows(formatted: DataFrame) -> DataFrame:
    """Read windows back: number and digest of the turns, size and digest of the text under the loss mask.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars`` per conversation. ``formatted`` must come straight from
    ``format_conversations``, whose order it relies on.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        def made() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(batches), key=lambda r: r[0]):
                turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
                for _, text, repeated, spans in group:
                    for role, said in read_turns(text)[repeated:]:
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    for span in spans:
                        target = unescape(text[span["start"] : span["end"]])
                        loss.update(target.encode())
                        loss_chars += len(target)
                    chars += len(text)
                yield conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batched(made(), schema)

    return formatted.select("conv_id", "text", "n_repeated", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
