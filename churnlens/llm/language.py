"""Language identification: known words first, then parts of unknown words.

Every word adds its log frequency in each language. A word that the training
texts don't hold is scored by its character sequences instead: the longest
length of which any sequence is known, from four letters down to one. The
language with the highest sum wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnlens.llm.common import read_table, stored
from churnlens.llm.shingles import portions

LETTERS = re.compile(r"[^\W\d_]+")
PARTS = (4, 3, 2, 1)
UNKNOWN = "und"
# Scores of words seen in a task are kept for reuse, up to this many words.
TABLE_WORDS = 100_000
_RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@dataclass
class LanguageModel:
    """Log frequencies per language; ``known[n]`` holds parts of n letters, ``known[0]`` words.

    Each entry maps words or parts to the rows of one matrix.
    """

    languages: list[str]
    known: dict[int, tuple[dict[str, int], np.ndarray]]

    def score(self, words: list[str]) -> np.ndarray:
        """What each word adds to each language, one row per word.

        Signs such as a raised 2 count as word characters but aren't letters;
        words of such signs alone have no score.
        """
        found = np.zeros((len(words), len(self.languages)))
        rest, seen, places = [], [], []
        index, table = self.known[0]
        for row, word in enumerate(words):
            if not any(map(str.isalpha, word)):
                found[row] = np.nan
            elif (place := index.get(word)) is not None:
                seen.append(row)
                places.append(place)
            else:
                rest.append((row, f"<{word}>"))
        if seen:
            found[seen] = table[places]
        for n in PARTS:
            (index, table), owners, parts, missed = self.known[n], [], [], []
            for row, marked in rest:
                held = [place for i in range(len(marked) - n + 1) if (place := index.get(marked[i : i + n])) is not None]
                if held:
                    owners.append((row, len(held)))
                    parts.extend(held)
                else:
                    missed.append((row, marked))
            if owners:
                rows, sizes = np.array(owners).T
                found[rows] = np.add.reduceat(table[parts], np.cumsum(sizes) - sizes) / sizes[:, None]
            rest = missed
        return found


def fit(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, texts_per_language: int = 5_000, features: int = 30_000) -> LanguageModel:
    """Learns from texts with a language; rows without either are left out.

    The model is fitted on about ``texts_per_language`` texts of each language,
    chosen by a hash of their id, and keeps the ``features`` most frequent
    words and the ``features`` most frequent parts of each length. Both bound
    its size, so it can travel to every task.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.lit(7), id_col).alias("draw")).dropna()
    per_language = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not per_language:
        return LanguageModel([], {n: ({}, np.zeros((0, 0))) for n in (0, *PARTS)})
    share = F.create_map(*(F.lit(x) for lang, n in per_language.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    words = stored(
        drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("feature"))
        .groupBy("lang", "feature")
        .count(),
        "word-counts",
    )
    marked = F.concat(F.lit("<"), "feature", F.lit(">"))
    tables = {0: words}
    for n in PARTS:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(marked) - n + 1, F.lit(1)))
        parts = words.select("lang", "count", F.explode(F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))).alias("feature"))
        tables[n] = parts.where(F.char_length("feature") == n).groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    languages = sorted(per_language)
    return LanguageModel(languages, {n: _log_frequencies(table, languages, features) for n, table in tables.items()})


def _log_frequencies(counts: DataFrame, languages: list[str], features: int) -> tuple[dict[str, int], np.ndarray]:
    wide = counts.groupBy("feature").pivot("lang", languages).agg(F.sum("count"))
    total = sum((F.coalesce(F.col(f"`{lang}`"), F.lit(0)) for lang in languages), F.lit(0))
    top = wide.orderBy(total.desc(), "feature").limit(features).collect()
    table = np.array([[row[lang] or 0 for lang in languages] for row in top], dtype=float).reshape(-1, len(languages)) + 0.5
    return {row["feature"]: place for place, row in enumerate(top)}, np.log(table / table.sum(axis=0))


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Column of ``lang`` and ``score`` (0 to 1, the winner's probability).

    ``und`` with score 0 where a text is null or has no letter, or where the
    model knows no language. Equal sums go to the language first in order.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        rows: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for batch in batches:
            found, texts = [], batch.tolist()
            for part in portions(texts):
                if len(rows) > TABLE_WORDS:
                    rows, table = {}, table[:0]
                words = [LETTERS.findall(text.lower()) if text else [] for text in texts[part]]
                new = list(set(chain.from_iterable(words)) - rows.keys())
                rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                table = np.concatenate([table, model.score(new)])
                for text in words:
                    seen = table[np.fromiter(map(rows.__getitem__, text), dtype=np.int64, count=len(text))]
                    if not model.languages or not len(seen) or np.isnan(seen[:, 0]).all():
                        found.append((UNKNOWN, 0.0))
                        continue
                    total = np.nansum(seen, axis=0)
                    best = int(total.argmax())
                    found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Marked so that a filter on the result doesn't make Spark predict twice.
    return F.pandas_udf(predict, _RESULT).asNondeterministic()(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with one."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
