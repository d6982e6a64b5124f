"""Encoding to and decoding from sentencepiece ids, one distinct marked word at a time.

A sentencepiece model turns spaces into the marker ``▁``. Where no piece of the vocabulary
goes on from another character to a marker, no merge crosses that border, and a text's
ids are those of its marked words in turn. Each task therefore keeps a table of the distinct
marked words it has met: each is segmented once, and texts look their ids up by position.
The table is emptied when its words take ``TABLE_BYTES``, so its memory is bounded for long words too.

Odd rows: a null text is the empty text, whose ids are the begin and end ids alone.
"""

import os

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import documents_table

MARK = "▁"
#: The table's limit. A word counts with its characters, its ids and ``WORD_COST`` bytes for its place.
TABLE_BYTES, WORD_COST = 64_000_000, 200
SLICE_CHARS = 1_000_000
_MARKED = regex.compile(r" +[^ ]*")


class MarkedWords:
    """Encodes texts exactly as the library does, through a table of distinct words."""

    def __init__(self, model_path: str, limit: int = TABLE_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("a piece of this model crosses white space markers")
        self.limit, self.ids, self.size = limit, {}, 0
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.lone = np.array([self.model.piece_to_id(MARK)], "<u4").tobytes()

    def _words(self, text: str) -> list[str]:
        """Marked words without their first marker, which the model puts before any text."""
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in _MARKED.findall(" " + text)]
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, with begin and end ids, as little-endian unsigned 32-bit."""
        words = [self._words(text) for text in texts]
        new = list(set().union(*words).difference(self.ids))
        if self.size > self.limit:
            self.ids, self.size = {}, 0
            new = list(set().union(*words))
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.ids[word] = np.array(ids, "<u4").tobytes()
            self.size += WORD_COST + 4 * (len(word) + len(ids))
        self.ids[""] = self.lone
        return [b"".join([self.begin, *map(self.ids.__getitem__, w), self.end]) for w in words]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.model.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1)


def _slices(texts: list[str]):
    """Runs of texts of about ``SLICE_CHARS`` together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, decoded``: each whole text's ids and what they decode to."""

    def run(batches):
        table = MarkedWords(model_path)
        for batch in batches:
            at = 0
            for texts in _slices([t or "" for t in batch.column(1).to_pylist()]):
                ids = table.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(table.decode(ids), pa.string())],
                    names=[id_col, "ids", "decoded"],
                )
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of ids, with digests of the ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents_table(spark, tables_dir), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
