"""Document fingerprints: a Merkle tree over sections and paragraphs.

A section ends at a blank line, a paragraph at a line end. A paragraph's node
is the SHA-256 of its text, a section's the SHA-256 of its paragraphs' nodes,
and the root that of the sections' nodes. Equal texts have equal roots; where
roots differ, the first differing section and paragraph show where an edit
starts. Each paragraph is also hashed in short pieces, so that likeness can
tell a small edit of a long paragraph from another text.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import equal_run, read_table
from churnlens.operators.ordered import row_numbers
from churnlens.session import checkpoint_root

# A paragraph in pieces of up to 48 characters, counted from its start.
PIECE = r"[^\n]{1,48}"


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def merkle_tree(text: Column) -> Column:
    """``sections`` of a text: each its ``node`` and its ``paragraphs``' nodes."""
    paragraphs = lambda section: F.transform(F.split(section, "\n", -1), lambda p: F.sha2(p, 256))
    return F.transform(
        F.transform(F.split(text, "\n\n", -1), paragraphs),
        lambda nodes: F.struct(_node(nodes).alias("node"), nodes.alias("paragraphs")),
    )


def root(tree: Column) -> Column:
    return _node(tree["node"])


def pieces(text: Column) -> Column:
    """Distinct hashes of the text's pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p)))


def likeness(left: Column, right: Column) -> Column:
    """Share of two texts' pieces that both hold, 0 to 1; two texts without any are alike."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(left, right)) / both)


def first_difference(left: Column, right: Column) -> Column:
    """``section`` and ``paragraph`` (from 0) where two trees first differ; null if equal."""
    section = equal_run(left["node"], right["node"])
    inside = lambda tree: F.coalesce(F.get(tree, section)["paragraphs"], F.array().cast("array<string>"))
    return F.when(
        root(left) != root(right),
        F.struct(section.alias("section"), equal_run(inside(left), inside(right)).alias("paragraph")),
    )


def with_next(docs: DataFrame, share: int = 4) -> DataFrame:
    """Each document beside an edited text made from the next one.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``text``, ``n_chars``,
    ``edited`` (the last ``n_chars / share`` characters replaced by the first
    as many of the next document by id; after the last comes the first) and
    ``next_pieces``. A null text counts as empty. Of several rows with one id,
    one text is used; rows without an id take no part. Only ids and lengths
    are put in order. Texts move once, by id, and their first parts once more.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("text")
    ids = texts.groupBy("doc_id").agg(F.min(F.struct(version.alias("version"), F.char_length("text").alias("n_chars"))).alias("of"))
    ranked = row_numbers(ids.select("doc_id", "of.n_chars"), [F.col("doc_id")])
    n = max(ranked.count(), 1)
    before = ranked.select(
        (F.col("rank") % n + 1).alias("rank"), F.col("doc_id").alias("previous"), F.floor(F.col("n_chars") / share).cast("int").alias("wanted")
    )
    links = ranked.join(before, "rank").select("doc_id", "n_chars", "previous", "wanted")
    own = texts.groupBy("doc_id").agg(F.min_by("text", version).alias("text")).join(links, "doc_id")
    given = own.select(
        F.col("previous").alias("doc_id"), F.expr("substring(text, 1, wanted)").alias("start"), pieces(F.col("text")).alias("next_pieces")
    )
    kept = F.expr("substring(text, 1, n_chars - cast(floor(n_chars / %d) as int))" % share)
    return own.join(given, "doc_id").select(
        "doc_id", "text", "n_chars", F.concat(kept, "start").alias("edited"), "next_pieces"
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    ``near_edited`` and ``near_next`` compare the document with its edited
    text and with the next document; ``edit_at`` is where the edit starts.
    """
    texts = with_next(read_table(spark, data_dir, "documents"))
    trees = texts.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("tree"),
        merkle_tree(F.col("edited")).alias("edited_tree"),
        pieces(F.col("text")).alias("own"),
        pieces(F.col("edited")).alias("changed"),
        "next_pieces",
    )
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        root(F.col("tree")).alias("fingerprint"),
        root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_pieces")).alias("near_next"),
        first_difference(F.col("tree"), F.col("edited_tree")).alias("edit_at"),
    )
