"""The documents that match each of a set of queries best.

A document's score adds up, over the query's terms it holds, a term weight that
grows with the term's rarity times a part that grows with the term's count and
shrinks with the document's length. All of it is whole-number arithmetic, so
scores are exact and equal everywhere.

Documents are searched in blocks. A block keeps one bitmap per term. For each
query, the bitmaps of its terms give every document's mask of matched terms,
and documents with one mask form a group whose score can't exceed what its
terms reach at most. Groups are scored by falling bound until no bound is left
that could enter the best documents found so far. Each task carries these from
block to block, so later blocks score few groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import read_table
from churnlens.llm.shingles import PUNCTUATION, portions, word_hashes

# Of a document's weight in the score, the share (in percent) that depends on its length.
LENGTH_SHARE = 90
# How slowly repeats of a term saturate, in tenths of an average document.
SATURATION = 8
# Queries that travel to the tasks together, about; more are searched in turn.
QUERIES = 2_000
# Documents, and matches of query terms, that one block holds at most, about.
BLOCK, MATCHES = 8_192, 4_000_000


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([(text or "").encode().lower() for text in texts], PUNCTUATION)


def _matches(vocabulary: np.ndarray, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and count of every match, and all texts' numbers of terms."""
    hashes, counts = _terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    owner = np.repeat(np.arange(len(counts)), counts)[known]
    pairs, times = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, counts


@dataclass
class _Corpus:
    """Counts over all documents: those with a term, all terms, and those that hold each query term."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding], dtype=np.int64)


def _count(texts: DataFrame, vocabulary: np.ndarray) -> _Corpus:
    """One sum per query term and task moves, so the result is as small as the queries."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            values = batch.column("text").to_pylist()
            for part in portions(values):
                _, term, _, counts = _matches(vocabulary, values[part])
                totals[:-2] += np.bincount(term, minlength=len(vocabulary))
                totals[-2:] += (np.count_nonzero(counts), counts.sum())
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["term", "total"])

    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for row in texts.select("text").mapInArrow(run, "term long, total long").groupBy("term").agg(F.sum("total").alias("total")).collect():
        totals[row["term"]] = row["total"]
    return _Corpus(int(totals[-2]), int(totals[-1]), totals[:-2])


class _Block:
    """Documents with their matches, ready to be searched."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, lengths: np.ndarray, corpus: _Corpus, weights: np.ndarray):
        self.ids, self.terms = ids, len(weights)
        norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * corpus.documents) // max(corpus.length, 1)
        times = times.astype(np.int64)
        self.gain = weights[term] * ((1_000_000_000 * times) // (1000 * times + SATURATION * norm[doc]))
        self.pairs = doc * self.terms + term
        self.most = np.zeros(self.terms, dtype=np.int64)
        np.maximum.at(self.most, term, self.gain)
        self.bitmaps = np.zeros((self.terms, -(-len(ids) // 8)), dtype=np.uint8)
        np.bitwise_or.at(self.bitmaps, (term, doc >> 3), (128 >> (doc & 7)).astype(np.uint8))

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.terms + terms
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.gain[at], 0).sum(axis=1)

    def search(self, terms: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, best first) with this block's better documents."""
        terms = terms[self.most[terms] > 0]
        if not len(terms):
            return best
        terms = terms[np.argsort(self.most[terms], kind="stable")]
        most = self.most[terms]
        least = best[0][-1] if len(best[0]) == top else 1
        # Documents that hold only the weakest terms can't reach the best ones.
        needed = np.cumsum(most) >= least
        if not needed.any():
            return best
        holding = np.bitwise_or.reduce(self.bitmaps[terms[needed]], axis=0)
        docs = np.flatnonzero(np.unpackbits(holding, count=len(self.ids)))
        bits = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.ids))[:, docs]
        packed = np.ascontiguousarray(np.packbits(bits, axis=0).T)
        masks, first, group = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
        bound = most @ bits[:, first].astype(np.int64)
        order = np.argsort(-bound, kind="stable")
        place = np.empty(len(masks), dtype=np.int64)
        place[order] = np.arange(len(masks))
        docs, ranked = docs[np.argsort(place[group], kind="stable")], bound[order]
        ends = np.cumsum(np.bincount(place[group], minlength=len(masks)))
        done, start, step = 0, 0, top
        while done < len(masks) and ranked[done] >= least:
            # As many groups as hold the next few documents, each step more of them.
            until = min(int(np.searchsorted(ends, start + step)) + 1, int(np.searchsorted(-ranked, -least, side="right")))
            chosen = docs[start : ends[until - 1]]
            found = self.scores(chosen, terms)
            scores, ids = np.append(best[0], found[found > 0]), np.append(best[1], self.ids[chosen[found > 0]])
            order = np.lexsort((ids, -scores))[:top]
            best = scores[order], ids[order]
            least = best[0][-1] if len(best[0]) == top else 1
            done, start, step = until, ends[until - 1], step * 4
        return best


def _search(texts: DataFrame, queries: list[np.ndarray], vocabulary: np.ndarray, top: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score`` of each task's best documents."""
    corpus = _count(texts, vocabulary)
    shared = texts.sparkSession.sparkContext.broadcast((queries, vocabulary, corpus, corpus.weights()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, vocabulary, corpus, weights = shared.value
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)

        def search(parts: list[tuple]) -> None:
            if parts:
                before = np.cumsum([0, *(len(part[0]) for part in parts)])
                ids, doc, term, times, lengths = (np.concatenate(column) for column in zip(*parts))
                doc = doc + np.repeat(before[:-1], [len(part[1]) for part in parts])
                block = _Block(ids, doc, term, times, lengths, corpus, weights)
                best[:] = [block.search(terms, found, top) for terms, found in zip(queries, best)]

        parts, documents, matches = [], 0, 0
        for batch in batches:
            ids, values = batch.column("id").to_numpy(), batch.column("text").to_pylist()
            for part in portions(values):
                doc, term, times, counts = _matches(vocabulary, values[part])
                parts.append((ids[part], doc, term, times, counts))
                documents, matches = documents + len(counts), matches + len(doc)
                if documents >= BLOCK or matches >= MATCHES:
                    search(parts)
                    parts, documents, matches = [], 0, 0
        search(parts)
        query = np.repeat(np.arange(len(queries)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([np.zeros(0, dtype=np.int64), *column]) for column in zip(*best)) if best else (query, query)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return texts.where("id is not null").mapInArrow(run, "query long, id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text", top: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``top`` best documents.

    Terms are stretches of ASCII letters and digits and of any signs beyond
    ASCII; only A to Z count as lower case. A term counts once per query.
    Equal scores go by the smaller document id, a whole number. Queries without
    a known term have no rows, nor do documents without any of a query's terms.
    Rows that repeat a query's id and text are one query; those with another
    text are a query of their own. Documents without an id count in the
    statistics and are never found.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-asked.count() // QUERIES))
    kind = f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}"
    found = []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == number).orderBy("query_id", "text").collect()
        hashes, counts = _terms([row["text"] for row in rows]) if rows else (np.zeros(0, dtype=np.uint64), [])
        vocabulary, term = np.unique(hashes, return_inverse=True)
        if len(vocabulary):
            terms = [np.unique(part) for part in np.split(term, np.cumsum(counts)[:-1])]
            names = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(rows)], kind)
            # At most about QUERIES names.
            found.append(_search(texts, terms, vocabulary, top).join(F.broadcast(names), "query"))
    if not found:
        return spark.createDataFrame([], f"{kind.split(', ')[1]}, rank int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = [part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) for part in found]
    return reduce(DataFrame.union, ranked).select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test passages in training text."""
    found = best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
