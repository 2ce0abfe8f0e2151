"""Removal of runs of lines that an earlier document already holds.

Every line is hashed. Each group of ``gram`` consecutive lines gets a
fingerprint, and so does each long line alone. A fingerprint that an earlier
place holds marks its lines as copies, and the later copies are deleted. A
repeated run is covered by its groups, whichever place held each of them
first, so no match needs to look at the lines around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import UNSPACED, read_table, stored, without_lines


def _fingerprints(docs: DataFrame, gram: int, long_line: int) -> DataFrame:
    """One row per group of lines and per long line: its hash and its line numbers."""
    # Possessive, so that a word is never counted in parts.
    is_long = r"^(?:\s*+(?:[%s]|[^\s%s]++)){%d}" % (UNSPACED, UNSPACED, long_line)
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(
            i.alias("number"), F.xxhash64(line).alias("hash"), (F.trim(line) == "").alias("blank"), line.rlike(is_long).alias("long")
        ),
    )
    split = docs.select("id", F.xxhash64("text").alias("version"), F.filter(lines, lambda line: ~line["blank"]).alias("lines"))
    parts = split.select("id", "version", "lines", F.col("lines.number").alias("numbers"), F.col("lines.hash").alias("hashes"))
    mark = lambda numbers, hashes: F.struct(numbers.alias("lines"), F.xxhash64(hashes).alias("fingerprint"))
    groups = F.transform("lines", lambda _, i: mark(F.slice("numbers", i + 1, gram), F.slice("hashes", i + 1, gram)))
    alone = F.transform(F.filter("lines", lambda line: line["long"]), lambda line: mark(F.array(line["number"]), F.array(line["hash"])))
    marks = F.concat(F.filter(groups, lambda group: F.size(group["lines"]) == gram), alone)
    return parts.select("id", "version", F.explode(marks).alias("mark")).select("id", "version", "mark.lines", "mark.fingerprint")


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, gram: int = 2, long_line: int = 20) -> DataFrame:
    """Line numbers to delete, one row per document that has any.

    Columns: ``id``, ``version`` (hash of the text) and ``lines`` (sorted, from
    0). Documents rank by id; within one, lines rank by place. Every run of at
    least ``gram`` lines that an earlier place holds goes, and so does every
    repeated line of at least ``long_line`` words. Blank lines are skipped when
    comparing and never deleted. Null texts have no lines. Rows that repeat one
    id and text count as one document.
    """
    found = stored(_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gram, long_line), "line-fingerprints")
    place = F.struct("id", "version", "lines")
    earliest = found.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return (
        found.join(earliest.select("fingerprint", "first"), "fingerprint")
        .where(place != F.col("first"))
        .select("id", "version", F.explode("lines").alias("line"))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def drop_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = 2, long_line: int = 20, removed: str | None = None
) -> DataFrame:
    """``docs`` with later copies of repeated line runs and long lines deleted from the text.

    All rows and columns stay; a text that is one whole copy becomes empty, a
    null text stays null. ``removed`` names an extra column with the numbers
    of the deleted lines.
    """
    gone = repeated_lines(docs, id_col, text_col, gram, long_line).select(
        F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("lines").alias("__lines")
    )
    same = F.col("__id").eqNullSafe(docs[id_col]) & (F.col("__version") == F.xxhash64(docs[text_col]))
    # Marked so that a filter on the text left doesn't make Spark cut it twice, with twice the Python workers.
    left = without_lines.asNondeterministic()(F.col(text_col), F.col("__lines"))
    out = docs.join(gone, same, "left").withColumn(text_col, left)
    listed = [F.coalesce("__lines", F.array().cast("array<int>")).alias(removed)] if removed else []
    return out.select(*(F.col(f"`{c}`") for c in docs.columns), *listed)


def line_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated line runs deleted, and which lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs, removed="removed_lines").withColumn("n_removed", F.size("removed_lines"))
