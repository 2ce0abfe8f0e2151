"""Removal of passages that an earlier document holds.

Texts are cut into short units: at line ends, at punctuation, and after words
chosen by their hash where neither comes for long. From every unit and up to
every unit, the shortest run of units with ``min_words`` words is reduced to a
digest, so together these runs cover any longer passage, wherever in a line
it starts. Whole paragraphs get a digest too, which finds copies with other
line breaks. Only words count: case, white space and punctuation don't. The
earliest place that holds a digest keeps its text; every later one loses it.
The places removed are kept, in characters of the original text.

Most runs stand in one place only. So the digests of the shortest runs are
counted first, and only runs that may repeat are sent with their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from churnlens.llm.common import bitmap, in_bitmap, read_table, stored
from churnlens.llm.shingles import PUNCTUATION, portions, run_hashes, word_spans

# Signs that end a unit, and how many words go by, about, before one ends without any.
_STOPS = np.isin(np.arange(256), list(b"\n.,;:!?|()"))
_UNIT_WORDS = 16
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def _lower(text: str | None) -> str:
    """The text in lower case, if that keeps every character's place."""
    lowered = (text or "").lower()
    return lowered if len(lowered) == len(text or "") else text


def _runs(texts: list[str | None], min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last character (exclusive), digest and opening of every run.

    A run's text ends where the next word starts, so it takes the signs and
    spaces behind it along. Its opening is the digest of the shortest run that
    starts at the same place; only runs with a repeated opening can repeat.
    Copies of a paragraph may have other units, so it is an opening itself.
    """
    raw = [_lower(text).encode() for text in texts]
    data, starts, ends, hashes, counts = word_spans(raw, PUNCTUATION, unspaced=True)
    if not len(starts):
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    owner = np.repeat(np.arange(len(counts)), counts)
    text_end = np.cumsum(counts)
    last = np.arange(1, len(starts) + 1) == text_end[owner]
    after = np.append(starts[1:], len(data))
    seen = np.append(0, np.cumsum(_STOPS[data]))
    line_ends = np.append(0, np.cumsum(data == 10))
    unit = last | (seen[after] > seen[ends]) | (hashes % np.uint64(_UNIT_WORDS) == 0)
    paragraph = last | (line_ends[after] > line_ends[ends] + 1)

    def bounds(closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = np.flatnonzero(closing) + 1
        return np.append(0, end[:-1]), end

    first, end = bounds(unit)
    to = np.minimum(np.searchsorted(end, first + min_words), len(end) - 1)
    since = np.maximum(np.searchsorted(first, end - min_words, side="right") - 1, 0)
    runs = [(first, end[to]), (first[since], end), bounds(paragraph)]
    begin, stop = (np.concatenate(side).astype(np.int64) for side in zip(*runs))
    whole = (stop - begin >= min_words) & (owner[begin] == owner[stop - 1])
    both = np.unique(begin[whole] << 32 | stop[whole])
    begin, stop = both >> 32, both & 0xFFFFFFFF
    is_paragraph = np.isin(both, runs[2][0].astype(np.int64) << 32 | runs[2][1])

    # Bytes to characters, counted from each text's start.
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text_start = np.cumsum([0, *(len(r) + 1 for r in raw)])
    text = owner[begin]
    closes = np.where(last[stop - 1], text_start[text + 1] - 1, after[stop - 1])
    base = characters[text_start[text]]
    # Runs lie by start, then length, so the first one of each start is its opening.
    digests = run_hashes(hashes, begin, stop)
    opens = np.append(True, begin[1:] != begin[:-1])[: len(begin)]
    opening = np.where(is_paragraph, digests, digests[np.flatnonzero(opens)[np.cumsum(opens) - 1]])
    return text, characters[starts[begin]] - base, characters[closes] - base, digests, opening


def _openings(texts: DataFrame, min_words: int) -> DataFrame:
    """Every opening's ``digest`` and how often it occurs, once per digest and portion of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("text").to_pylist()
            for part in portions(values):
                text, start, _, _, opening = _runs(values[part], min_words)
                first = np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (opening[1:] != opening[:-1]))[: len(start)]
                digests, times = np.unique(opening[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(times)], names=["digest", "times"])

    return texts.select("text").mapInArrow(run, "digest long, times long")


def _places(texts: DataFrame, repeated: DataFrame, min_words: int) -> DataFrame:
    """Where runs stand whose digests may be repeated ones."""
    marks = texts.sparkSession.sparkContext.broadcast(bitmap(F.col("digest"), repeated))
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("text").to_pylist()
            for part in portions(values):
                text, start, end, digest, opening = _runs(values[part], min_words)
                kept = np.flatnonzero(in_bitmap(marks.value, opening.view(np.int64)))
                row = pa.array(text[kept] + part.start)
                columns = [batch.column("id").take(row), batch.column("version").take(row), *(pa.array(c[kept]) for c in (start, end, digest.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "version", "start", "end", "digest"])

    return texts.select("id", "version", "text").mapInArrow(run, f"id {kind}, version long, start long, end long, digest long")


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, min_words: int = 20) -> DataFrame:
    """Text to remove, one row per document that has any.

    Columns: ``id``, ``version`` (hash of the text) and ``spans`` (first and
    last character, exclusive), in order and apart. Everything goes that lies in
    a run of units which an earlier place holds too, if the run has
    ``min_words`` words; in scripts without spaces each sign counts as a word.
    Documents rank by id, runs by place, so a passage repeated within one
    document also keeps its first place only. Rows that repeat one id and text
    count as one document. Null texts and null ids have no passages.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")).dropna()
    repeated = _openings(texts, min_words).groupBy("digest").agg(F.sum("times").alias("times")).where("times > 1")
    runs = stored(_places(texts, repeated, min_words), "passages")
    place = F.struct("id", "version", "start", "end")
    first = runs.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    # A run that overlaps its own first place loses only what lies behind that.
    overlaps = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(overlaps, F.greatest("start", F.col("first.end"))).otherwise(F.col("start"))
    return (
        runs.join(first.select("digest", "first"), "digest")
        .where(place != F.col("first"))
        .groupBy("id", "version")
        .agg(_joined(F.sort_array(F.collect_set(F.struct(start.alias("start"), "end")))).alias("spans"))
    )


def _joined(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined into one."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (span["start"] <= last["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    kept = F.filter(spans, lambda span: span["start"] < span["end"])
    return F.aggregate(kept, F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def _to_cut(text: str | None, spans) -> list[tuple[int, int]]:
    """The spans; one that ends the text takes the white space before it along."""
    if text is None or spans is None:
        return []
    cut = [(span["start"], span["end"]) for span in spans]
    if cut and cut[-1][1] == len(text):
        cut[-1] = len(text[: cut[-1][0]].rstrip()), len(text)
    return cut


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("removed", _SPANS)]))
def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Each text without its spans, and the spans taken out."""
    rows = []
    for value, found in zip(text, spans):
        gone = _to_cut(value, found)
        kept = zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), None])
        rows.append((value if not gone else "".join(value[a:b] for a, b in kept), [{"start": a, "end": b} for a, b in gone]))
    return pd.DataFrame(rows, columns=["text", "removed"])


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, removed: str | None = None
) -> DataFrame:
    """``docs`` with every passage removed that an earlier document holds.

    All rows and columns stay. ``removed`` names an extra column with the
    spans taken out, in characters of the original text.
    """
    gone = repeated_passages(docs, id_col, text_col, min_words).select(
        F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("spans").alias("__spans")
    )
    same = (F.col("__id") == docs[id_col]) & (F.col("__version") == F.xxhash64(docs[text_col]))
    # Marked so that a filter on the text left doesn't make Spark cut it twice, with twice the Python workers.
    joined = docs.join(gone, same, "left").withColumn("__cut", _cut.asNondeterministic()(docs[text_col], F.col("__spans")))
    left = [F.col("__cut.text").alias(c) if c == text_col else docs[f"`{c}`"] for c in docs.columns]
    return joined.select(*left, *([F.col("__cut.removed").alias(removed)] if removed else []))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, and where they stood."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, removed="removed").withColumn("n_removed", F.size("removed"))
