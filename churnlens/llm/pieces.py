"""SentencePiece encoding and decoding through a table of distinct chunks.

A chunk is a word with the white-space markers before it. In the models this
works for, no vocabulary piece has a marker after another character, so no
piece can reach from one chunk into the next. Each distinct chunk is therefore
segmented once, and its ids are put back at every position where it stands.

The table lives in the task that reads the documents. It starts afresh when it
holds ``TABLE_CHUNKS`` chunks, which bounds memory and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnlens.llm.common import read_table, tokenizer_file

MARKER = "▁"
CHUNK = re.compile(" *[^ ]+| +")
TABLE_CHUNKS = 500_000
# Texts are handled in portions of about this many characters.
PORTION = 500_000


class ChunkTable:
    """Ids of distinct chunks, stored end to end."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text's ids start and end."""
        if len(self.rows) > TABLE_CHUNKS:
            self.clear()
        # The model puts one marker before every text that isn't empty.
        chunks = [CHUNK.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        new = list(set(chain.from_iterable(chunks)) - self.rows.keys())
        if new:
            found = self.model.encode([chunk[1:] for chunk in new], num_threads=1)
            # A chunk of one marker alone is what is left of a text that ends there.
            found = [ids or [self.model.piece_to_id(MARKER)] for ids in found]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found]))
            self.ids = np.append(self.ids, np.concatenate([np.array(ids, dtype=np.int32) for ids in found]))
        order = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(chunks)), dtype=np.int64)
        sizes = self.starts[order + 1] - self.starts[order]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[order] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum([len(words) for words in chunks])).astype(np.int64)]


def _portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PORTION:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """``id_col`` and ``ids``: each whole text's piece ids, without begin or end ids.

    The ids equal the library's own for the whole text. Null and empty texts
    have no ids. Repeated rows stay. ``model_file`` must be a path that every
    executor has. A model whose pieces can cross a marker raises an error.
    """
    model = SentencePieceProcessor(model_file=model_file)
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size())):
        raise ValueError("this model has pieces that reach across white-space markers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, end in _portions(texts):
                ids, bounds = table.encode(texts[start:end])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], lists], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


class PieceBytes:
    """What every piece stands for, as bytes stored end to end."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        every = range(self.model.get_piece_size())
        self.plain = np.array([not (self.model.is_control(i) or self.model.is_unknown(i)) for i in every])
        byte = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        pieces = [byte(i) if self.model.is_byte(i) else self.model.id_to_piece(i).replace(MARKER, " ").encode() for i in every]
        self.sizes = np.array([len(piece) for piece in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids, as the library gives it."""
        if self.plain[ids].all():
            sizes = self.sizes[ids]
            ends = np.cumsum(sizes)
            data = self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
            try:
                return data.removeprefix(b" ").decode()
            except UnicodeDecodeError:  # ids that cut a character: the library says how they read
                pass
        return self.model.decode(ids.tolist())


def decode(encoded: DataFrame, id_col: str, model_file: str) -> DataFrame:
    """``id_col``, ``ids`` and ``text``: the text that each row's ids stand for (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceBytes(model_file)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy()) if ids.is_valid and len(ids) else "" for ids in batch.column(1)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes the ids again; digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    both = decode(encode(read_table(spark, data_dir, "documents"), "doc_id", "text", model), "doc_id", model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
