"""Packing of training examples into sequences of a fixed token length.

Vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): a sequence has
room for so many tokens, segments and loss-bearing tokens, and of the examples that fit, it
takes the one whose demands point most in the direction of the room that is left. Where
documents may be cut, a sequence that no example fits takes the best one's first tokens.

Every task packs its own rows from a pool of bounded size, so there is no shuffle; one
sequence a task may stay short.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import documents_table

END_OF_TEXT = 1
POOL = 1024
#: How a byte-level BPE vocabulary cuts text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.float64)


class Packer:
    """Places examples that arrive one by one; finished sequences come out in order.

    An example is ``(name, tokens, loss tokens)``. A placed piece is
    ``(sequence, offset, name, start, length)``.
    """

    def __init__(self, limits: Limits, cut: bool, pool: int = POOL):
        self.limits, self.cut, self.pool = limits, cut, pool
        self.names: list = [None] * pool
        self.need = np.zeros((pool, 3))
        self.start = np.zeros(pool, dtype=np.int64)
        self.free = list(range(pool))[::-1]
        self.sequence = 0

    def add(self, name, tokens: int, loss_tokens: int) -> Iterator[tuple]:
        whole = tokens <= self.limits.tokens and loss_tokens <= self.limits.loss_tokens
        if not whole and not self.cut:
            yield None, None, name, 0, tokens
            return
        start, size = 0, min(self.limits.tokens, self.limits.loss_tokens)
        while self.cut and tokens - start >= size:
            yield self.sequence, 0, name, start, size
            self.sequence += 1
            start += size
        if start < tokens or not tokens:
            if not self.free:
                yield from self._fill()
            at = self.free.pop()
            self.names[at], self.start[at] = name, start
            self.need[at] = tokens - start, 1, tokens - start if self.cut else loss_tokens

    def finish(self) -> Iterator[tuple]:
        while len(self.free) < self.pool:
            yield from self._fill()

    def _take(self, at: int) -> None:
        self.names[at] = None
        self.need[at] = 0
        self.free.append(at)

    def _fill(self) -> Iterator[tuple]:
        """Fill one sequence from the pool."""
        full = self.limits.room()
        room, offset = full.copy(), 0
        while True:
            here = self.need[:, 1] > 0
            fits = here & (self.need <= room).all(axis=1)
            best = self.need @ (room / full**2)
            if fits.any():
                at = int(np.argmax(np.where(fits, best, -1)))
                length = int(self.need[at, 0])
                yield self.sequence, offset, self.names[at], int(self.start[at]), length
                room -= self.need[at]
                self._take(at)
            elif self.cut and here.any() and room.min() >= 1:
                at = int(np.argmax(np.where(here, best, -1)))
                length = int(min(room[0], room[2]))
                yield self.sequence, offset, self.names[at], int(self.start[at]), length
                self.start[at] += length
                self.need[at] -= length, 0, length
                room[:] = 0
            else:
                break
            offset += length
        self.sequence += 1


def _first_sequence() -> int:
    """Sequence numbers of different tasks never meet."""
    return TaskContext.get().partitionId() << 32


def pack_examples(examples: DataFrame, id_col: str, tokens_col: str, loss_col: str, limits: Limits = Limits()) -> DataFrame:
    """Place whole examples, such as instructions with answers, under all three limits.

    Returns ``id_col, sequence_id, offset, length``. A null count is 0; an example without
    tokens takes a segment of length 0. An example larger than a sequence is in none: its
    ``sequence_id`` and ``offset`` are null.
    """

    def run(batches):
        packer, first = Packer(limits, cut=False), _first_sequence()

        def table(placed):
            rows = list(placed)
            return pa.RecordBatch.from_arrays([
                pa.array([r[2] for r in rows], kind), *(pa.array([f(r) for r in rows], pa.int64()) for f in (lambda r: None if r[0] is None else first + r[0], lambda r: r[1], lambda r: r[4]))
            ], names=[id_col, "sequence_id", "offset", "length"])

        kind = None
        for batch in batches:
            ids, tokens, loss = batch.columns
            kind = ids.type
            yield table(p for row in zip(ids.to_pylist(), tokens.to_pylist(), loss.to_pylist()) for p in packer.add(*row))
        if kind is not None:
            yield table(packer.finish())

    counts = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(a) for c, a in ((tokens_col, "t"), (loss_col, "l"))]
    kind = examples.schema[id_col].dataType.simpleString()
    return examples.select(id_col, *counts).mapInArrow(run, f"`{id_col}` {kind}, sequence_id long, offset long, length long")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, for the faster ``tiktoken`` library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Tokenizer:
    """Ids of whole texts, as the ``tokenizers`` library gives them."""

    def __init__(self, path: str):
        self.path, self.fast, self.exact = path, load_encoding(path), None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:  # the fast library gives up on very long runs of white space
            self.exact = self.exact or tokenizers.Tokenizer.from_file(self.path)
            return self.exact.encode(text, add_special_tokens=False).ids


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise documents, end each with id 1, and cut and pack them; every token bears loss.

    Returns per piece ``doc_id, start, length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``. A null or empty text is the end id alone. Rows that
    repeat a document are packed one by one. Extra columns are ignored.
    """

    def run(batches):
        tokenizer, first = Tokenizer(tokenizer_path), _first_sequence()
        packer, held = Packer(limits, cut=True), []

        def table():
            columns = list(zip(*held)) or [()] * 7
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def keep(placed):
            for sequence, offset, (doc, ids), start, length in placed:
                held.append((doc, start, length, ids[start : start + length].tobytes(), len(ids), first + sequence, offset))

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                ids = np.array([*ids, END_OF_TEXT], dtype="<u4")
                keep(packer.add((doc, ids), len(ids), len(ids)))
                size += len(ids)
                if size > 500_000:
                    size = 0
                    yield table()
        keep(packer.finish())
        yield table()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(documents_table(spark, tables_dir), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
