"""Packing of tokenised documents into full training sequences.

Only the number of pieces of each length matters for the plan. A fractional
plan of sequence layouts is found for that histogram by multiplicative
weights: each length has a price that rises while its pieces are left behind,
and a knapsack table gives the most valuable layouts at those prices. The
plan is rounded down to whole sequences, and best fit places the few pieces
that rounding leaves. The work and the size of the plan depend on the
sequence length, not on the number of documents.

Every piece then finds its place from its length and its running number among
the pieces of that length, so documents never meet in one task.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.common import read_table, stored, tokenizer_file

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GAP = 100_000

Layout = tuple[tuple[int, int], ...]  # (length, copies) of the pieces in one sequence


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: str, vocabulary_file: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a rank file, with the added tokens of the vocabulary file."""
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(vocabulary_file, encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _encoder(ranks_file: str, vocabulary_file: str):
    """Token ids of a text; both files hold the same vocabulary.

    An added token such as an end-of-text mark is one id wherever a text holds it.
    The rank file's encoder is several times faster, but white space without
    end overflows its splitter, so such texts go through the other one.
    """
    fast = byte_bpe(ranks_file, vocabulary_file)

    def encode(text: str) -> np.ndarray:
        if len(text) >= GAP and re.search(r"\s{%d}" % GAP, text):
            careful = Tokenizer.from_file(vocabulary_file)
            return np.array(careful.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, ranks_file: str, vocabulary_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids.

    A document is its token ids and then ``end_id``; a null text is empty, so
    it is ``end_id`` alone. Longer ones are cut so that every piece but the
    first is full. Returns ``id_col``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_file, vocabulary_file)
        for batch in batches:
            rows, number, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                    start = max(end - capacity, 0) if piece else 0
                    rows.append(row)
                    number.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value and chosen length for every room from 0 to ``capacity``.

    ``lengths`` are in descending order, so equal values take the longest.
    """
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    smallest_first = lengths[::-1]
    for room in range(1, capacity + 1):
        fitting = len(lengths) - np.searchsorted(smallest_first, room, side="right")
        best[room] = best[room - 1]
        if fitting < len(lengths):
            values = prices[fitting:] + best[room - lengths[fitting:]]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], chosen[room] = values[top], fitting + top
    return best, chosen


def fractional_layouts(histogram: dict[int, int], capacity: int, rounds: int = 80, learning: float = 2.0) -> dict[Layout, float]:
    """How often to use which layout, as real numbers that never exceed the histogram.

    Each round prices the lengths, fills one knapsack table, and takes from it
    the best layout around each length that is still left. A layout is used for
    half of what its scarcest length allows, so that later prices can correct it.
    """
    lengths = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[n] for n in lengths], dtype=float)
    left, plan = demand.copy(), defaultdict(float)
    for _ in range(rounds):
        live = left >= 0.5
        if not live.any():
            break
        unmet = left[live] / demand[live]
        prices = lengths[live] * np.exp(learning * (unmet - unmet.mean()) / 100)
        index = np.flatnonzero(live)
        _, chosen = _knapsack(lengths[live], prices, capacity)
        for i in index:
            parts, room = Counter([int(i)]), capacity - lengths[i]
            while room > 0:
                if chosen[room] < 0:
                    room -= 1
                    continue
                item = int(index[chosen[room]])
                parts[item] += 1
                room -= lengths[item]
            uses = min(left[j] / n for j, n in parts.items()) / 2
            if uses >= 0.25:
                plan[tuple((int(lengths[j]), n) for j, n in parts.items())] += uses
                for j, n in parts.items():
                    left[j] -= n * uses
    return dict(plan)


def _best_fit(left: dict[int, int], capacity: int) -> Counter[Layout]:
    """Whole sequences for the pieces in ``left``: longest first, each where it leaves least room."""
    rooms: dict[int, Counter[Layout]] = defaultdict(Counter)
    for length in sorted(left, reverse=True):
        todo = left[length]
        for room in [r for r in sorted(rooms) if r >= length]:
            copies = room // length
            for layout in list(rooms[room]):
                open_here = rooms[room][layout]
                full, rest = divmod(todo, copies)
                for uses, n in ((min(full, open_here), copies), (int(full < open_here and rest > 0), rest)):
                    if uses:
                        rooms[room][layout] -= uses
                        rooms[room - n * length][(*layout, (length, n))] += uses
                        todo -= uses * n
                rooms[room] += Counter()
                if not todo:
                    break
            if not todo:
                break
        full, rest = divmod(todo, capacity // length)
        for uses, n in ((full, capacity // length), (int(rest > 0), rest)):
            if uses:
                rooms[capacity - n * length][((length, n),)] += uses
    return sum(rooms.values(), Counter())


def sequence_plan(histogram: dict[int, int], capacity: int) -> Counter[Layout]:
    """Layouts and how many sequences use each; together they hold exactly the histogram."""
    left = Counter(histogram)
    plan: Counter[Layout] = Counter()
    for _ in range(3):  # what rounding leaves is planned again
        rounded = {layout: int(uses) for layout, uses in fractional_layouts(+left, capacity).items() if uses >= 1}
        for layout, uses in rounded.items():
            left.subtract({length: n * uses for length, n in layout})
        plan.update(rounded)
    return plan + _best_fit(+left, capacity)


def _slots(plan: Counter[Layout]) -> pd.DataFrame:
    """Where the running numbers of each length go: one row per layout and length."""
    rows, taken, sequence = [], Counter(), 0
    for layout, uses in plan.items():
        offset = 0
        for length, copies in layout:
            rows.append((length, taken[length], sequence, copies, offset))
            taken[length] += copies * uses
            offset += copies * length
        sequence += uses
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"]).sort_values(["length", "first"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and a running number per length within the task."""
    seen: Counter[int] = Counter()
    task = TaskContext.get().partitionId()
    for batch in batches:
        lengths = pd.Series(batch.column("__length").to_numpy(zero_copy_only=False))
        running = lengths.groupby(lengths).cumcount() + lengths.map(seen).astype("int64")
        seen.update(lengths.tolist())
        yield batch.append_column("__task", pa.array(np.full(len(lengths), task), pa.int64())).append_column(
            "__running", pa.array(running.to_numpy(), pa.int64())
        )


def pack(items: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset`` in as few sequences as found.

    Lengths are whole numbers from 1 to ``capacity``; others raise an error.
    Every row is placed once, without gaps in a sequence. An empty table gives
    an empty one. Columns of the same names are replaced.
    """
    kept = items.drop("sequence_id", "offset")
    checked = F.when(F.col(length_col).between(1, capacity), F.col(length_col).cast("long")).otherwise(
        F.raise_error(F.lit(f"piece lengths must lie between 1 and {capacity}")).cast("long")
    )
    source = kept.withColumn("__length", checked)
    numbered = stored(
        source.mapInArrow(_numbered, source.schema.simpleString()[len("struct<") : -1] + ",__task:bigint,__running:bigint"), "pieces"
    )
    counts = numbered.groupBy("__length", "__task").count()
    earlier = Window.partitionBy("__length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__length", "__task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    # One row per length, so at most as many as a sequence has tokens.
    histogram = {row["__length"]: row["n"] for row in counts.groupBy("__length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(sequence_plan(histogram, capacity))
    bits = 44
    keys = (slots["length"].to_numpy(dtype="int64") << bits) + slots["first"].to_numpy(dtype="int64")
    first, sequence, copies, offset = (slots[c].to_numpy(dtype="int64") for c in ("first", "sequence", "copies", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, running = length.to_numpy(), number.to_numpy()
        row = np.searchsorted(keys, (size << bits) + running, side="right") - 1
        inside = running - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + inside // copies[row], "offset": offset[row] + inside % copies[row] * size})

    placed = numbered.join(offsets, ["__length", "__task"]).withColumn("__place", place("__length", F.col("__before") + F.col("__running")))
    return placed.select(*(F.col(f"`{c}`") for c in kept.columns), "__place.sequence_id", "__place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
