"""Stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word continues it. Runs are found from a suffix
array of the text's words. Suffixes that share exactly ``d`` leading words form
an interval; where two of them start ``d`` words apart, that phrase of ``d``
words stands twice in a row and ends there. Only suffixes outside an interval's
largest part need the check, as each such pair has one there. Moving the
doubled phrase back word by word then gives the whole run.

Many texts are handled at once: they lie end to end in one array, sorted by
text first, so that no interval spans two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.shingles import portions, word_hashes

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _group_starts(changes: np.ndarray) -> np.ndarray:
    """For every place the last one, itself included, where ``changes`` is set."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def _ranks(words: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... words that follow every place, text by text.

    Places of one text have equal ranks where these words are equal. The last
    ranks all differ: they are the places' positions in the suffix array.
    """
    order = np.argsort(words, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1]))
    rank = np.empty(len(words), dtype=np.int32)
    rank[order] = _group_starts(new)
    ranks, width = [rank], 1
    same = ~new
    tied = order[same | np.append(same[1:], False)]
    while len(tied):
        rank, after = ranks[-1], tied + width
        following = np.where(after < ends[tied], rank[np.minimum(after, len(words) - 1)] + 1, 0)
        key = rank[tied].astype(np.int64) << 32 | following
        sort = np.argsort(key, kind="stable")
        tied, key = tied[sort], key[sort]
        new = np.append(True, key[1:] != key[:-1])
        old = np.append(True, key[1:] >> 32 != key[:-1] >> 32)
        rank = rank.copy()
        rank[tied] += (_group_starts(new) - _group_starts(old)).astype(np.int32)
        ranks.append(rank)
        same = ~new
        tied = tied[same | np.append(same[1:], False)]
        width *= 2
    return ranks


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words are equal from two places of one text on; ``a`` and ``b`` differ."""
    shared = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        last = np.maximum(a, b) + shared
        open_ = np.flatnonzero(last < ends)
        x, y = a[open_] + shared[open_], b[open_] + shared[open_]
        shared[open_] += (ranks[level][x] == ranks[level][y]) * (1 << level)
    return shared


def _shared_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words are equal just before two places of one text, ``a`` being the first."""
    shared = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        back = shared + (1 << level)
        inside = a - back >= starts
        x, y = np.where(inside, a - back, 0), np.where(inside, b - back, 0)
        shared += (inside & (ranks[level][x] == ranks[level][y])) * (1 << level)
    return shared


def _intervals(shared: np.ndarray, at: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The interval around every border ``at``, and where the part right of the border ends.

    An interval reaches as far as neighbours share at least as many words as
    at the border. Steps of halving length find both ends for all borders.
    """
    levels = [shared]
    while 1 << len(levels) <= longest:
        half = 1 << (len(levels) - 1)
        longer = levels[-1].copy()
        np.minimum(longer[:-half], longer[half:].copy(), out=longer[:-half])
        longer[-half:] = -1
        levels.append(longer)
    depth, left, right, part = shared[at], at.copy(), at + 1, at + 1
    for level in range(len(levels) - 1, -1, -1):
        least, step = levels[level], 1 << level
        back = np.maximum(left - step, 0)
        left = np.where((left >= step) & (least[back] >= depth), back, left)
        right = np.where(least[right] >= depth, right + step, right)
        part = np.where(least[part] > depth, part + step, part)
    return left - 1, right, part


def find_runs(words: np.ndarray, counts: np.ndarray, min_repeats: int = 4, min_length: int = 6) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of all runs, by text, start and period.

    ``words`` holds all texts' words as numbers, end to end, and ``counts`` how
    many each text has. A run repeats its period at least ``min_repeats`` (two
    or more) times and has ``min_length`` words.
    """
    none = (np.zeros(0, dtype=np.int64),) * 4
    if not len(words):
        return none
    owner = np.repeat(np.arange(len(counts), dtype=np.uint16 if len(counts) < 1 << 16 else np.int64), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    starts = ends - np.repeat(counts, counts)
    ranks = _ranks(words, owner, ends)
    place = ranks[-1].astype(np.int64)
    suffixes = np.empty(len(words), dtype=np.int64)
    suffixes[place] = np.arange(len(words))

    # Words shared with the suffix before; -1 keeps texts apart.
    shared = np.full(len(words) + 1, -1, dtype=np.int64)
    inner = np.flatnonzero(owner[suffixes[1:]] == owner[suffixes[:-1]]) + 1
    shared[inner] = _shared(ranks, suffixes[inner - 1], suffixes[inner], ends[suffixes[inner]])
    limit = counts[owner[suffixes]] // min_repeats
    at = np.flatnonzero((shared[:-1] > 0) & (shared[:-1] <= limit))
    left, right, part = _intervals(shared, at, int(counts.max()))
    enough = right - left >= min_repeats  # a run holds its phrase that many times
    at, left, right, part = at[enough], left[enough], right[enough], part[enough]
    if not len(at):
        return none

    # Parts of each interval: one before its first border, one after every border.
    depth = shared[at]
    order = np.lexsort((at, depth, left))
    at, left, right, part, depth = at[order], left[order], right[order], part[order], depth[order]
    first = np.append(True, (left[1:] != left[:-1]) | (depth[1:] != depth[:-1]))
    group = np.cumsum(first) - 1
    part_start, part_end = np.append(left[first], at), np.append(at[first], part)
    interval = np.append(np.flatnonzero(first), np.flatnonzero(first)[group])
    size = part_end - part_start
    order = np.lexsort((size, interval))
    largest = np.append(interval[order][1:] != interval[order][:-1], True)
    rest = order[~largest]
    size, interval = size[rest], np.repeat(interval[rest], size[rest])
    offsets = np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size)
    suffix = suffixes[np.repeat(part_start[rest], size) + offsets]

    # Is the suffix one phrase further on, or one phrase back, in the interval too?
    doubled, period = [], []
    for step, begin in ((1, 0), (-1, -1)):
        other = suffix + step * depth[interval]
        inside = np.flatnonzero((other < ends[suffix]) & (other >= starts[suffix]))
        at_other = place[other[inside]]
        found = inside[(at_other >= left[interval[inside]]) & (at_other < right[interval[inside]])]
        doubled.append(suffix[found] + begin * depth[interval[found]])
        period.append(depth[interval[found]])
    begin, period = np.concatenate(doubled), np.concatenate(period)
    end = begin + 2 * period
    goes_on = (end < ends[begin]) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
    begin, period, end = begin[~goes_on], period[~goes_on], end[~goes_on]
    begin = begin - _shared_before(ranks, begin, begin + period, starts[begin])

    enough = end - begin >= np.maximum(min_length, min_repeats * period)
    begin, period, end = begin[enough], period[enough], end[enough]
    # A run is also found with multiples of its period; the smallest one counts.
    order = np.lexsort((period, end, begin))
    begin, period, end = begin[order], period[order], end[order]
    first = np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[: len(begin)]
    begin, period, end = begin[first], period[first], end[first]
    order = np.lexsort((period, begin))
    begin, period, end = begin[order], period[order], end[order]
    return owner[begin].astype(np.int64), begin - starts[begin], end - begin, period


def _collapsed(raw: bytes, gone: np.ndarray | None) -> str:
    words = raw.split()
    if gone is not None:
        words = [word for word, drop in zip(words, gone.tolist()) if not drop]
    return b" ".join(words).decode()


def repeated_phrases(docs: DataFrame, id_col: str, text_col: str, min_repeats: int = 4, min_length: int = 6) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by spaces and the control characters from tab to
    carriage return; they are equal when all their bytes are. ``runs`` lists
    start (word number from 0), length and period, by start and period.
    ``collapsed`` is the text with single spaces in which every run keeps only
    its first period. Null texts have no runs and stay null; null and repeated
    ids are kept as they are.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in portions(texts):
                raw = [(text or "").encode() for text in texts[part]]
                hashes, counts = word_hashes(raw)
                text, start, length, period = find_runs(hashes, counts, min_repeats, min_length)
                first = np.cumsum(counts) - counts
                change = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(change, first[text] + start + period, 1)
                np.add.at(change, first[text] + start + length, -1)
                gone, with_runs = np.cumsum(change[:-1]) > 0, set(text.tolist())
                collapsed = [
                    None if whole is None else _collapsed(r, gone[first[i] : first[i] + counts[i]] if i in with_runs else None)
                    for i, (whole, r) in enumerate(zip(texts[part], raw))
                ]
                edges = np.append(0, np.cumsum(np.bincount(text, minlength=len(raw))))
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pa.array(collapsed, pa.string())],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    return rows.mapInArrow(run, f"id {kind}, n_words bigint, runs {_RUNS}, collapsed string")


def phrase_report(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with digests of all runs and of the text without them.

    The run with the greatest length for its period leads; equal ones go by
    start, then period. Documents without runs have nulls there.
    """
    found = repeated_phrases(docs, "doc_id", "text")
    # Cross-multiplied, so that no rounding decides between two ratios.
    ahead = lambda a, b: (b["period"].isNull()) | (a["length"] * b["period"] > b["length"] * a["period"])
    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    top = F.aggregate("runs", nothing, lambda best, run: F.when(ahead(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", top).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")).cast("binary"), 256).alias("collapsed_sha256"),
    )
