"""Chat conversations as token ids with a loss mask, assembled from tokens.

Roles and texts are encoded one by one and joined by reserved ids, which no
text can produce.  A tool that sees the conversation as a string is safe too:
control strings inside texts are broken by an escape character, and reading
back takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.byte_bpe import ByteBpe, from_content

# Strings that common chat templates give a meaning, those of this one included.
CONTROL = ["<|turn|>", "<|says|>", "<|end|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<|system|>", "<|user|>",
           "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
MARKS = CONTROL[:3]  # before a role, between role and text, and after a text
ESCAPE = "\x1b"
_TO_ESCAPE = re.compile("|".join(map(re.escape, [ESCAPE, *CONTROL])))
_ESCAPED = re.compile(f"{ESCAPE}({ESCAPE}?)")


def escape(text: str) -> str:
    """Breaks each control string after its first character; an escape character is doubled."""
    return _TO_ESCAPE.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def assemble(turns: list[tuple[str, str]], encoder: ByteBpe, learned_role: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of a conversation; the mask covers the texts of one role."""
    turn, says, end = range(encoder.size, encoder.size + 3)
    segments, changes = [], []
    for role, text in turns:
        body = encoder.encode(escape(text))
        segments += [[turn], encoder.encode(escape(role)), [says], body, [end]]
        changes += [0, 0, 0, len(body) if role == learned_role else 0, 0]
    starts = np.cumsum([0, *map(len, segments)])
    steps = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(steps, starts[:-1], np.sign(changes))
    np.add.at(steps, starts[:-1] + changes, -np.sign(changes))
    return np.concatenate([np.zeros(0), *segments]).astype(np.int32), np.cumsum(steps)[:-1].astype(np.int8)


def read_back(ids: np.ndarray, mask: np.ndarray, encoder: ByteBpe) -> tuple[list[tuple[str, str]], str, str]:
    """Turns, text under the mask, and the whole conversation as a string, from the assembled tokens alone."""
    marks = np.flatnonzero(ids >= encoder.size)
    turns, learned, shown = [], [], []
    for turn, says, end in marks.reshape(-1, 3):
        role, text = encoder.decode(ids[turn + 1:says]), encoder.decode(ids[says + 1:end])
        turns.append((unescape(role), unescape(text)))
        shown += [MARKS[0], role, MARKS[1], text, MARKS[2]]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    for a, b in edges.reshape(-1, 2):
        learned.append(unescape(encoder.decode(ids[a:b])))
    return turns, "".join(learned), "".join(shown)


def format_conversations(turns: DataFrame, tokenizer_file: str, learned_role: str = "assistant") -> DataFrame:
    """Conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``ids`` and ``loss_mask`` (1 where a token is
    learned).  Turns are ordered by ``turn``, NULL first, and equal ones by role
    and text; repeated rows stay.  A NULL role or text is empty, and rows
    without a ``conv_id`` make up one conversation.  Other columns are ignored.
    A conversation becomes one row, so one has to fit in a task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = turns.sparkSession.sparkContext.broadcast(f.read())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = from_content(content.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                made = [assemble([(t["role"], t["text"]) for t in row], encoder, learned_role)
                        for row in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": part.column("conv_id"), "ids": pa.array([x for x, _ in made], pa.list_(pa.int32())),
                    "loss_mask": pa.array([x for _, x in made], pa.list_(pa.int8()))})

    kind = dict(turns.dtypes)["conv_id"]
    return (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
            .mapInArrow(build, f"conv_id {kind}, ids array<int>, loss_mask array<tinyint>"))


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Reads formatted conversations back: their turns and learned texts as digests, and the length as a string."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = formatted.sparkSession.sparkContext.broadcast(f.read())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = from_content(content.value)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column("ids"), batch.column("loss_mask"), strict=True):
                turns, learned, shown = read_back(ids.values.to_numpy(), mask.values.to_numpy(), encoder)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(shown)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id")} | {
                n: pa.array(c, t) for n, c, t in zip(
                    ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"), columns,
                    (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)})

    return formatted.mapInArrow(read, f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")
