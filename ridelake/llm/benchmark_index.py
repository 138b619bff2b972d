"""Benchmark passages inside training texts, found with a positional inverted index.

The index holds one posting (document, position) for every document word that also
occurs in a benchmark item.  A lookup starts from the rarest word of each passage,
whose few postings propose places; the other words' postings, shifted by their
distance in the passage, must then agree.  All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.text import documents
from ridelake.operators.joins import bounded_broadcast
from ridelake.session import written
from ridelake.tables import read_table

PASSAGE_WORDS = 13
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything that is neither an ASCII digit, a lower-case ASCII letter nor beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The term of the posting that closes a text; its position counts the text's words.
END = -1


def terms_of(text: str) -> Column:
    """The words of a text at positions 1, 2, ..., between two empty strings.

    Only A to Z are lower-cased.  ``lower`` does the same on plain ASCII and is fast.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lowered = F.when(F.octet_length(whole) == F.char_length(whole), F.lower(whole)).otherwise(
        F.translate(whole, CAPITALS, CAPITALS.lower()))
    return F.split(F.concat(F.lit(" "), lowered, F.lit(" ")), SEPARATORS)


@dataclass
class PassageIndex:
    """``items``: item, item_id, n_terms, at, term.  ``postings``: row, doc_id, text_hash, term, pos."""

    items: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, benchmark: DataFrame) -> PassageIndex:
    """Index every document word that some benchmark item holds.

    Null texts have no words.  Rows are numbered, so repeated and null ids do no harm.
    """
    words = (benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", terms_of("text").alias("terms"))
             .select("item", "item_id", (F.size("terms") - 2).alias("n_terms"), F.posexplode("terms").alias("at", "word"))
             .where("word != ''"))
    words = written(words, "item-words")
    terms = written(words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    end = benchmark.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).cast("long").alias("term"))
    postings = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                            terms_of("text").alias("terms"))
                .select("row", "doc_id", "text_hash", F.posexplode("terms").alias("pos", "word"))
                .where("word != '' OR pos > 0")
                .join(bounded_broadcast(terms.union(end), name="benchmark words"), "word").drop("word"))
    return PassageIndex(words.join(terms, "word").drop("word"), written(postings, "postings"))


def anchors(index: PassageIndex, size: int = PASSAGE_WORDS) -> DataFrame:
    """The rarest term of every passage of ``size`` words: (``item``, ``at``, ``term``)."""
    found = index.postings.groupBy("term").agg(F.count("*").alias("found"))
    passage = Window.partitionBy("item").orderBy("at").rowsBetween(0, size - 1)
    return (index.items.join(found, "term", "left")
            .withColumn("rarest", F.min(F.struct(F.coalesce("found", F.lit(0)), "at", "term")).over(passage))
            .where(F.col("at") <= F.greatest(F.col("n_terms") - size + 1, F.lit(1)))
            .select("item", "rarest.at", "rarest.term").distinct())


def phrase_matches(index: PassageIndex, size: int = PASSAGE_WORDS) -> DataFrame:
    """Stretches of documents that repeat ``size`` or more words of an item in a row.

    An item with fewer words must occur whole.  Returns ``row``, ``item_id``,
    ``first`` and ``last`` position.
    """
    rarest = written(anchors(index, size), "anchors")
    places = (index.postings.join(bounded_broadcast(rarest, name="rarest words"), "term")
              .select("row", "item", (F.col("pos") - F.col("at")).alias("shift")).distinct())
    wanted = (places.join(index.items, "item")
              .select("row", "item", "item_id", "shift", "at", "term", "n_terms", (F.col("shift") + F.col("at")).alias("pos")))
    agreed = wanted.join(index.postings.select("row", "pos", "term"), ["row", "pos", "term"])
    along = Window.partitionBy("row", "item", "shift").orderBy("at")
    return (agreed.withColumn("stretch", F.col("at") - F.row_number().over(along))
            .groupBy("row", "item", "item_id", "shift", "stretch", "n_terms")
            .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
            .where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(size), "n_terms"))
            .select("row", "item_id", "first", "last"))


def proximity_matches(index: PassageIndex, distance: int, share: float = 0.8) -> DataFrame:
    """Places where most of an item's distinct terms stand near its rarest term, in any order.

    Returns ``row``, ``item_id``, ``pos`` of the rarest term and ``n_near``, the number
    of the item's terms within ``distance`` words, at least ``share`` of them.
    """
    terms = index.items.select("item", "item_id", "term").distinct()
    n_terms = terms.groupBy("item").agg(F.count("*").alias("n_distinct"))
    rarest = anchors(index, 2**31 - 1).join(n_terms, "item")
    places = index.postings.join(rarest, "term").select("row", "item", "n_distinct", F.col("pos").alias("middle"))
    near = places.join(terms, "item").join(index.postings.select("row", "pos", "term"), ["row", "term"])
    return (near.where(F.abs(F.col("pos") - F.col("middle")) <= distance)
            .groupBy("row", "item_id", F.col("middle").alias("pos"), "n_distinct")
            .agg(F.count_distinct("term").alias("n_near"))
            .where(F.col("n_near") >= share * F.col("n_distinct")).drop("n_distinct"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every text repeats benchmark passages.

    Per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside
    a repeated passage), ``item_ids`` (sorted as strings, without nulls) and
    ``contaminated``, true if at least one word in twenty is hit.
    """
    index = build_index(docs, benchmark)
    hits = (phrase_matches(index).groupBy("row")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))).alias("n_hit"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    texts = index.postings.where(F.col("term") == END).select("row", "doc_id", "text_hash", (F.col("pos") - 1).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (texts.join(hits, "row", "left")
            .select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, matched benchmark items and verdict for every document."""
    marked = mark_contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    gone = (mark_contaminated(docs, benchmark).where("contaminated")
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    rows = docs.select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id").eqNullSafe(F.col("gone_id"))
            & (F.xxhash64("document.text") == F.col("gone_hash")))
    return rows.join(gone, same, "left_anti").select("document.*")
