"""Pack tokenised documents into sequences of a fixed length.

Best-fit decreasing: the pieces of a group of documents are placed longest
first, each into the open sequence whose free space it fills best. A segment
tree over the amounts of free space finds that sequence in logarithmic time.
Documents longer than a sequence first give full sequences.

Each task packs the rows it reads, so nothing is shuffled, and memory holds one
group of documents and one number per sequence still open.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


#: Splits texts without apostrophes and runs of white space alike, and much faster.
PLAIN_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_NOT_PLAIN = re.compile(r"'|\s\s")
#: White space so long that PATTERN, which tries each end of it, could run out of stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TokenIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, by the rank file of a byte-level BPE vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.full, self.plain, self.unsplit = (tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={
            END_OF_TEXT: len(ranks)}) for pattern in (PATTERN, PLAIN_PATTERN, "(?s).+"))

    def __call__(self, text: str, control: bool = True) -> bytes:
        """``control``: END_OF_TEXT in a text is its own token, not ordinary text."""
        if not _NOT_PLAIN.search(text):
            return self._ids(self.plain, text, control)
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # White space is one piece, but for its last character if a word follows.
            end = space.end() - (space.end() < len(text))
            parts += [self._ids(self.full, text[at:space.start()], control), self._ids(self.unsplit, text[space.start():end], control)]
            at = end
        return b"".join([*parts, self._ids(self.full, text[at:], control)])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str, control: bool) -> bytes:
        ids = encoding.encode_to_numpy(text, allowed_special="all" if control else set(), disallowed_special=())
        return ids.astype("<u4").tobytes()

    def text(self, ids: bytes) -> str:
        return self.full.decode(np.frombuffer(ids, "<u4").tolist())


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file; a Python worker loads it once for all its tasks."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class OpenSequences:
    """Sequences with free space, found by the least space that is enough.

    ``most[n]`` is a segment tree over the amounts of free space: a node is
    true if any sequence below it has that much.
    """

    def __init__(self, length: int) -> None:
        self.size = 1 << length.bit_length()
        self.any = bytearray(2 * self.size)
        self.having: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.having[free].append(sequence)
        node = free + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """The fullest sequence with ``needed`` free, as (free, sequence)."""
        node = needed + self.size
        while not self.any[node]:  # up to the first node on the right that has any
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        free = node - self.size
        sequence = self.having[free].pop()
        if not self.having[free]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return free, sequence


def _packer(tokenizer: str, length: int, end_id: int, group: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, space = token_ids(tokenizer), OpenSequences(length)
        end, names = np.array([end_id], "<u4").tobytes(), ("row", "start", "ids", "doc_tokens", "sequence_id", "offset")
        next_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, group):
                part = batch.slice(at, group)
                out, rest = [], []
                for row, text in enumerate(part.column("text")):
                    ids = encode(text.as_py() or "") + end
                    n = len(ids) // 4
                    for start in range(0, n - length + 1, length):
                        out.append((row, start, ids[4 * start:4 * (start + length)], n, next_id, 0))
                        next_id += 1
                    if n % length:
                        rest.append((row, n - n % length, ids[-4 * (n % length):], n))
                for piece in sorted(rest, key=lambda p: (-len(p[2]), p[0])):
                    needed = len(piece[2]) // 4
                    free, sequence = space.take(needed) or (length, next_id)
                    next_id += sequence == next_id
                    out.append((*piece, sequence, length - free))
                    if free > needed:
                        space.add(free - needed, sequence)
                columns = dict(zip(names, zip(*out)))
                ids = part.column("doc_id").take(pa.array(columns.pop("row")))
                yield pa.record_batch({"doc_id": ids, "ids": pa.array(columns.pop("ids"), pa.binary()),
                                       **{c: pa.array(v, pa.int64()) for c, v in columns.items()}})
    return run


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, group: int = 4096) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text's
    ids are followed by ``end_id``; a null text is empty, and repeated rows are
    packed each. ``tokenizer`` is the rank file of a byte-level BPE vocabulary,
    by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    ``group`` documents are sorted by length at a time.

    Returns one row per piece: ``doc_id, start`` (the document's tokens before
    it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id``
    and ``offset`` (its place in that sequence; pieces leave no gaps).
    """
    tokenizer = tokenizer or default_tokenizer()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _packer(tokenizer, length, end_id, group),
        f"doc_id {id_type}, ids binary, start long, doc_tokens long, sequence_id long, offset long")


def piece_table(docs: DataFrame) -> DataFrame:
    """The packed pieces of ``docs``, each with a checksum in place of its ids."""
    return pack(docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return piece_table(documents(spark, tables_dir))
