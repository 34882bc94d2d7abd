"""Prepare the documents table for training: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept.  ``run`` applies
them all and returns the place of each document's words in the training
sequences.

In every stage NULL texts count as empty, and columns beyond those of the
documents table are carried along, whatever their names.  Empty tables give
empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.common import Scratch, shielded, word_count
from shelfwatch.llm.lines import drop_repeated_lines
from shelfwatch.llm.mixing import mix_sources
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.queries import plausible_words, table
from shelfwatch.llm.shingle_join import drop_near_copies
from shelfwatch.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model of the labels.

    Rows with equal texts get equal decisions.  Texts without words are scored like any other.
    """
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return shielded(docs, ["doc_id", "text"], lambda d: model.score(d).where("score < 0.5"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share in one of them only.

    All rows stay, also those that lose all their lines; ``n_chars`` follows the text.
    """
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return shielded(docs, ["doc_id", "text", "n_chars"], lambda d: drop_repeated_lines(d).withColumn("n_chars", n_chars))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are alike.

    Documents without words all stay, but for rows that repeat both id and text.
    """
    return drop_near_copies(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target.

    A NULL source is a source of its own.  Repeated rows are drawn one by one.
    """
    def draw(d: DataFrame) -> DataFrame:
        taken = mix_sources(d, word_count(F.col("text")), plausible_words(F.col("text"))).where("times > 0")
        return taken.withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))

    return shielded(docs, ["doc_id", "text", "source"], draw)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all words in training sequences; documents without words get no place."""
    return pack_documents(docs, word_count(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_deduplication", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each result is written once, read by the next stage, and deleted when that one has been written.
    """
    docs, done = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        if done:
            done.delete()
        done = scratch
    return docs
