"""Documents that share most of their word shingles, and the groups they form.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``percent``. Candidates come from adaptive multi-match prefixes. All
shingles have one global order, rare ones first, and each document offers a
prefix of its ordered set. The shortest prefix that is safe must share one
shingle with a similar document's; every shingle more in both prefixes raises
by one what a similar pair must share. Each document takes the length whose
estimated candidates cost least. Two sets of known sizes must share more than
the least that either could need, so pairs also count only shingles that stand
early enough in both orders.

Large groups of near copies would still pair every member with every other.
So members are first linked to one leader per shared shingle and merged into
components, a few times over, and the prefix join then only pairs documents of
different components. Every link it reports or skips is exact: skipped pairs
are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import bitmap, in_bitmap, read_table, stored
from churnlens.llm.components import components
from churnlens.llm.shingles import HASH, mixed, portions, shingle_sets

# Shingle frequencies are counted in this many buckets, in rows of CHUNK buckets.
BUCKETS, CHUNK = 1 << 20, 1 << 15
# What checking one candidate costs, in shingles read from an index.
CHECK_COST = 8
LONGEST_MATCH = 32
LEADER_ROUNDS = 6
# The join takes over once it compares at most so many pairs for each posting.
PAIRS = 16
# Leaders are chosen for shingles that at least so many documents hold.
LED = 16
# Prefix shingles that one task checks for repeats.
SHARD = 1_000_000
# Pairs that meet one copy of a document's set.
MEETINGS = 200


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per document with its set's size and 128-bit key, then each task's bucket counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int32)
        task = TaskContext.get().partitionId()
        names = ["id", "n", "key1", "key2", "chunk", "task", "counts"]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in portions(texts):
                values, sizes = shingle_sets(texts[part], words)
                counts += np.bincount((values % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS).astype(np.int32)
                ends = np.append(0, np.cumsum(sizes))
                keys = [np.diff(np.append(np.uint64(0), np.cumsum(v, dtype=np.uint64))[ends]) for v in (values, mixed(values + np.uint64(7)))]
                none = pa.nulls(len(sizes), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(sizes, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), none, none, pa.nulls(len(sizes), pa.binary())],
                    names=names,
                )
        chunks = [compress(row.astype(np.int64).tobytes(), 1) for row in counts.reshape(-1, CHUNK)] if counts.any() else []
        empty = pa.nulls(len(chunks), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(chunks), ids), empty, empty, empty, pa.array(range(len(chunks)), pa.int32()), pa.array([task] * len(chunks), pa.int32()), pa.array(chunks, pa.binary())],
            names=names,
        )

    ids = pa.int64()
    return docs.mapInArrow(run, "id long, n long, key1 long, key2 long, chunk int, task int, counts binary")


def _bucket_counts(partial: DataFrame) -> np.ndarray:
    """The tasks' counts added up: a table of fixed size, whatever the input's."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, dtype=np.int64)
        for packed in rows["counts"]:
            total += np.frombuffer(decompress(packed), dtype=np.int64)
        return pd.DataFrame({"chunk": rows["chunk"][:1], "task": rows["task"][:1] // 256, "counts": [compress(total.tobytes(), 1)]})

    rows = partial
    for group in (F.floor(F.col("task") / 256), F.lit(0)):
        rows = rows.groupBy("chunk", group.alias("part")).applyInPandas(add, "chunk int, task int, counts binary")
    counts = np.zeros((BUCKETS // CHUNK, CHUNK), dtype=np.int64)
    for row in rows.collect():
        counts[row["chunk"]] = np.frombuffer(decompress(row["counts"]), dtype=np.int64)
    return counts.ravel()


def _levels(counts: np.ndarray) -> np.ndarray:
    """How frequent each bucket's shingles can be, as eighths of a power of two.

    What a bucket holds by chance is taken off, so shingles of level 0 are
    ordinary ones and those above it occur in several documents.
    """
    usual = counts.mean()
    return np.minimum(np.ceil(8 * np.log2(1 + np.maximum(counts - usual - 4 * np.sqrt(usual) - 1, 0))), 255).astype(np.uint8)


def _postings(docs: DataFrame, levels: np.ndarray, words: int, percent: int, shards: int) -> DataFrame:
    """``shingle``, ``id``, ``need`` and ``place`` for every prefix shingle that may occur twice.

    ``need`` is how many shared shingles make the document a candidate, and
    ``place`` where the shingle stands in the document's order, from 0. Most
    shingles occur once and can't match, so postings of ordinary shingles are
    first packed by hash and checked shard by shard. Frequent ones need no
    check and are spread by document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    places = np.uint64(40)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        frequency = 2.0 ** (np.arange(256) / 8)
        for batch in batches:
            texts, ids = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            for part in portions(texts):
                values, sizes = shingle_sets(texts[part], words)
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                # Rare first: the level stands above the hash, the text above both.
                level = levels[(values % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
                ordered = np.sort((owner << np.uint64(48)) | (level << places) | (values >> np.uint64(8))) & HASH
                cost = np.append(0.0, np.cumsum(frequency[(ordered >> places).astype(np.int64)]))
                starts = np.cumsum(sizes) - sizes
                # What a document must share with a partner, and with one that isn't smaller.
                overlap, equal = -(-percent * sizes // 100), -(-2 * percent * sizes // (100 + percent))
                need, best = np.zeros(len(sizes), dtype=np.int64), np.full(len(sizes), np.inf)
                for match in range(1, LONGEST_MATCH + 1):
                    allowed = (sizes > 0) & (match <= overlap)
                    read = cost[np.where(allowed, starts + np.minimum(sizes, sizes - equal + match), starts)] - cost[starts]
                    # A candidate is read at least ``match`` times, which bounds their number.
                    estimate = np.where(allowed, read + CHECK_COST * read / match, np.inf)
                    need, best = np.where(estimate < best, match, need), np.minimum(estimate, best)
                length = np.where(sizes > 0, sizes - overlap + need, 0)
                ends = np.append(0, np.cumsum(length))
                shingles = ordered[np.repeat(starts - ends[:-1], length) + np.arange(ends[-1])]
                holder = np.repeat(ids[part], length)
                spread = np.where(shingles >> places > 0, shards + mixed(holder.astype(np.uint64)) % np.uint64(shards), shingles % np.uint64(shards)).astype(np.int64)
                order = np.argsort(spread, kind="stable")
                found, first = np.unique(spread[order], return_index=True)
                place = (np.arange(ends[-1]) - np.repeat(ends[:-1], length)).astype(np.int32)
                columns = [shingles[order].view(np.uint8).reshape(-1, 8)[:, :6], holder[order].astype(np.int64), np.repeat(need, length)[order].astype(np.uint8), place[order]]
                cuts = list(zip(first, np.append(first[1:], len(order))))
                packed = [pa.array([column[a:b].tobytes() for a, b in cuts], pa.binary()) for column in columns]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *packed], names=["shard", "shingles", "ids", "needs", "places"])

    def check(key: tuple, rows: pa.Table) -> pa.Table:
        packed, ids, needs, held = (b"".join(rows.column(name).to_pylist()) for name in ("shingles", "ids", "needs", "places"))
        wide = np.zeros((len(needs), 8), dtype=np.uint8)
        wide[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
        shingles, ids = wide.view(np.int64).ravel(), np.frombuffer(ids, dtype=np.int64)
        order = np.lexsort((ids, shingles))
        again = (shingles[order][1:] == shingles[order][:-1]) & (ids[order][1:] == ids[order][:-1])
        order = order[np.append(True, ~again)[: len(order)]]
        if key[0].as_py() < shards:
            same = np.append(False, shingles[order][1:] == shingles[order][:-1])
            order = order[same | np.append(same[1:], False)]
        columns = (shingles[order], ids[order], np.frombuffer(needs, dtype=np.uint8)[order].astype(np.int32), np.frombuffer(held, dtype=np.int32)[order])
        return pa.table(dict(zip(("shingle", "id", "need", "place"), columns)))

    packed = docs.mapInArrow(offer, "shard long, shingles binary, ids binary, needs binary, places binary")
    return packed.groupBy("shard").applyInArrow(check, "shingle long, id long, need int, place int")


def _sets_of(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` of all documents in ``pairs``, and of few others.

    Texts stay where they are; only the sets move, once, and lie by id.
    """
    spark = docs.sparkSession
    marks = spark.sparkContext.broadcast(bitmap(F.xxhash64("id"), pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(marks.value, batch.column(2).to_numpy())))
            texts = batch.column(1).to_pylist()
            for part in portions(texts):
                values, sizes = shingle_sets(texts[part], words)
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))], names=["id", "shingles"]
                )

    found = docs.withColumn("mark", F.xxhash64("id")).mapInArrow(run, "id long, shingles array<long>")
    return found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").dropDuplicates(["id"])


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough.

    ``b`` may stand in very many pairs. Its set is then repeated, once for
    every ``MEETINGS`` of them, and each copy meets its share.
    """
    pairs = stored(pairs, "candidate-pairs")
    sets = _sets_of(docs, pairs, words).persist(StorageLevel.DISK_ONLY)
    shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEETINGS).cast("int").alias("shares"))
    placed = pairs.join(shares, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("shares")).cast("int").alias("share"))
    right = sets.join(shares.withColumnRenamed("b", "id"), "id").select(
        F.col("id").alias("b"), F.col("shingles").alias("right"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    )
    both = placed.join(right, ["b", "share"]).join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    shared = F.size(F.array_intersect("left", "right"))
    sized = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    links = stored(sized.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b"), "links")
    sets.unpersist()
    return links


def _across(postings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Postings that can still lead from one component to another.

    Shingles of one component only go, and so do documents left with fewer
    shingles than any partner would have to share with them.
    """
    own = postings.withColumn("component", F.col("id")) if groups is None else postings.join(groups, "id", "left")
    labelled = own.withColumn("component", F.coalesce("component", "id"))
    several = (
        labelled.groupBy("shingle")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("need").alias("least"))
        .where("low < high")
    )
    open_postings = labelled.join(several.select("shingle", "least"), "shingle")
    enough = open_postings.groupBy("id").agg(F.count("*").alias("held"), F.min("least").alias("least")).where("held >= least")
    return open_postings.drop("least").join(enough.select("id"), "id", "left_semi")


def _short_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """What a document offers to partners that aren't smaller, which must share more with it."""
    return postings.where(F.col("place") < F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + F.col("need"))


def _pairs_to_come(postings: DataFrame) -> tuple[float, int]:
    """How many pairs of different components a join of the postings makes at most, and their number."""
    sizes = postings.groupBy("shingle", "component").count().withColumn("own", F.col("count").cast("double") ** 2)
    sums = sizes.groupBy("shingle").agg(F.sum("count").alias("count"), F.sum("own").alias("own"))
    pairs, rows = sums.agg(F.sum((F.col("count").cast("double") ** 2 - F.col("own")) / 2), F.sum("count")).first()
    return pairs or 0.0, rows or 0


def _candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different components, how many shingles they share and must share."""
    small = _short_prefixes(postings, percent).select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "need", "place", "component")))
    ordered = F.struct("n", "id") > F.struct("other_n", "other_id")
    least = F.least("need", "other_need")
    # A similar pair shares so much that the shared shingles begin early in both.
    spare = least - F.ceil((F.col("n") + F.col("other_n")) * percent / (100 + percent))
    early = (F.col("place") < F.col("n") + spare) & (F.col("other_place") < F.col("other_n") + spare)
    near_size = F.col("other_n") * 100 >= F.col("n") * percent
    return (
        postings.join(small, "shingle")
        .where((F.col("component") != F.col("other_component")) & ordered & near_size & early)
        .groupBy(F.col("id").alias("a"), F.col("other_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(least).alias("least"))
    )


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every row of ``docs``.

    ``component`` is the smallest id reachable over links, the own id where
    there is none. Ids are whole numbers. Null texts and texts without words
    have no shingles and link with nothing. Rows that repeat an id and text are
    copies and stay; a row without an id takes no part and keeps a null
    component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    first = stored(_sets(texts, words), "shingle-sets")
    sized = first.where("chunk is null").select("id", "n", "key1", "key2")
    counts = _bucket_counts(first.where("chunk is not null").select("chunk", "task", "counts"))
    # Documents with equal sets are one; the smallest id stands for them.
    same = sized.where("n > 0 and id is not null").groupBy("n", "key1", "key2").agg(F.min("id").alias("first"))
    total = sized.agg(F.sum("n")).first()[0] or 0
    shards = max(64, -(-total * (100 - percent) // (100 * SHARD)))
    known = texts.where("id is not null")
    offered = _postings(known, _levels(counts), words, percent, shards)
    postings = stored(offered.join(same.groupBy(F.col("first").alias("id")).agg(F.max("n").alias("n")), "id"), "postings")

    # Made without Python rows, for which executors would keep a second set of Python workers.
    links = spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
    rest, before = stored(_across(postings, None), "open-postings"), float("inf")
    for turn in range(LEADER_ROUNDS):
        to_come, rows = _pairs_to_come(_short_prefixes(rest, percent))
        # Few pairs are left, or the last leaders merged little: the join does the rest.
        # The first leaders always pay, since most groups of copies have one centre.
        if (turn and to_come <= PAIRS * rows) or to_come > before * 0.8:
            break
        before = to_come
        # Copies differ from each other more than from what they were copied from. That text
        # has the fewest rare shingles, so common ones stand first in its order, and it leads.
        # A document meets a leader at only some of the shingles they share: one is enough here.
        leaders = (
            rest.groupBy("shingle")
            .agg(F.min_by(F.struct("id", "component", "n"), F.struct(F.floor(F.col("place") * 16 / F.col("n")), F.xxhash64(F.lit(turn), "id"))).alias("leader"), F.count("*").alias("holders"))
            .where(F.col("holders") >= LED)
        )
        near = F.least("n", "leader.n") * 100 >= F.greatest("n", "leader.n") * percent
        pairs = rest.join(leaders, "shingle").where(near & (F.col("component") != F.col("leader.component"))).select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct()
        links = links.union(_linked(pairs, known, words, percent))
        rest = stored(_across(rest.drop("component"), components(links)), "open-postings")

    pairs = _candidates(rest, percent).where("shared >= least").select("a", "b")
    groups = components(links.union(_linked(pairs, known, words, percent)))
    members = sized.join(same, ["n", "key1", "key2"], "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    return members.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
