"""Format conversations for training, with shared beginnings stored once.

Conversations that start with the same turns form a prefix tree. Its turns are
written depth first, each once; a turn's position ids go on from its parent's,
and its attention intervals cover its ancestors, so that every conversation is
read as if it stood alone.

Conversations sorted by their turns are the leaves of the tree in depth-first
order, so each task builds its part of the tree as it reads them. A sequence
that is full is closed, and the turns still shared start the next one; a very
common first turn thus spreads over as many tasks as its conversations need.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tidewater.llm.packing import default_tokenizer, token_ids

_CONTROL = re.compile(r"([\\<])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn>([^\\<]*(?:\\.[^\\<]*)*)<text>([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)

SEQUENCE = """ids binary, turns array<struct<start: int, text_start: int, text_end: int, end: int, position: int, parent: int,
 loss: boolean, attends: array<struct<start: int, end: int>>>>,
 conversations array<struct<conv_id: {}, turn: int>>"""


def escaped(text: str) -> str:
    """A text in which no control string of the template is left."""
    return _CONTROL.sub(r"\\\1", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class _Tree:
    """One sequence being written: its tokens, turns and conversations."""

    def __init__(self, encode: Callable[..., bytes]) -> None:
        self.encode, self.ids, self.size, self.turns, self.conversations = encode, [], 0, [], []

    def add(self, role: str, text: str, parent: int) -> int:
        parts = [self.encode(f"<turn>{escaped(role)}<text>", False), self.encode(escaped(text), False), self.encode("</turn>\n", False)]
        at = [self.size]
        for part in parts:
            at.append(at[-1] + len(part) // 4)
        above = self.turns[parent] if parent >= 0 else None
        attends = [dict(x) for x in above["attends"]] if above else []
        if above and attends and attends[-1]["end"] == above["start"]:
            attends[-1]["end"] = above["end"]
        elif above:
            attends.append({"start": above["start"], "end": above["end"]})
        self.turns.append({"start": at[0], "text_start": at[1], "text_end": at[2], "end": at[3], "parent": parent,
                           "position": above["position"] + above["end"] - above["start"] if above else 0,
                           "loss": role == "assistant", "attends": attends})
        self.ids += parts
        self.size = at[3]
        return len(self.turns) - 1


def _writer(tokenizer: str, length: int, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        tree, path = _Tree(encode), []  # path: role, text and number of each turn of the conversation before

        def written() -> pa.RecordBatch:
            row = {"ids": b"".join(tree.ids), "turns": tree.turns, "conversations": tree.conversations}
            return pa.RecordBatch.from_pylist([row], schema=kind)

        for batch in batches:
            for row in batch.to_pylist():
                turns = [(t["role"] or "", t["text"] or "") for t in row["turns"]]
                if tree.size >= length:
                    yield written()
                    tree, path = _Tree(encode), []
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][:2] == turns[shared]:
                    shared += 1
                del path[shared:]
                for role, text in turns[shared:]:
                    path.append((role, text, tree.add(role, text, path[-1][2] if path else -1)))
                tree.conversations.append({"conv_id": row["conv_id"], "turn": path[-1][2]})
        if tree.conversations:
            yield written()
    return run


def format_conversations(conversations: DataFrame, tokenizer: str | None = None, length: int = 1 << 15) -> DataFrame:
    """Write conversations as token sequences that share common beginnings.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``; other
    columns are ignored. Turns are taken in order of ``turn`` (null first), then
    role and text; repeated rows are turns of their own. A null role or text is
    empty, and each row without an id is a conversation. A sequence is closed
    with the conversation that brings it to ``length`` tokens.

    Returns ``ids`` (little-endian unsigned 32-bit), ``turns`` and
    ``conversations`` (``conv_id`` and its last turn). A turn has the bounds of
    its tokens and of its text, the position id of its first token, its parent
    (-1: none), whether its text counts for the loss, and the intervals of
    earlier turns it attends to.
    """
    schema = SEQUENCE.format(conversations.schema["conv_id"].dataType.simpleString())
    kind = to_arrow_schema(StructType.fromDDL(schema))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone")
    turns = conversations.select("conv_id", "turn", "role", "text", alone).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    partitions = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.withColumn("path", path).repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(_writer(tokenizer or default_tokenizer(), length, kind), schema)


def _reader(tokenizer: str, id_type: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = token_ids(tokenizer).text
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                ids, turns = row["ids"], row["turns"]
                texts = [decode(ids[4 * t["start"]:4 * t["end"]]) for t in turns]
                losses = [unescaped(decode(ids[4 * t["text_start"]:4 * t["text_end"]])) if t["loss"] else "" for t in turns]
                for conversation in row["conversations"]:
                    path, at = [], conversation["turn"]
                    while at >= 0:
                        path.append(at)
                        at = turns[at]["parent"]
                    path.reverse()
                    text = "".join(texts[i] for i in path)
                    said = [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(text)]
                    out.append({"conv_id": conversation["conv_id"], "formatted": text, "loss_text": "".join(losses[i] for i in path),
                                "turns": [{"role": role, "text": t} for role, t in said]})
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("conv_id", id_type), ("formatted", pa.string()), ("loss_text", pa.string()), ("turns", pa.list_(turn))]))
    return run


def read_conversations(sequences: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read each conversation back from the tokens of formatted sequences.

    Returns ``conv_id, formatted`` (its text in the template), ``loss_text`` (all
    that counts for the loss) and ``turns`` (``role, text``).
    """
    id_type = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType
    return sequences.mapInArrow(
        _reader(tokenizer or default_tokenizer(), to_arrow_type(id_type)),
        f"conv_id {id_type.simpleString()}, formatted string, loss_text string, turns array<struct<role: string, text: string>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
