"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.common import word_count
from shelfwatch.llm.fill_in_middle import fill_in_middle, restore
from shelfwatch.llm.language import fit_languages, read_pieces
from shelfwatch.llm.language_model import fit_language_model
from shelfwatch.llm.lines import drop_repeated_lines
from shelfwatch.llm.mixing import mix_sources
from shelfwatch.llm.near_vectors import near_vectors
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.search import search_documents
from shelfwatch.llm.shingle_join import similar_documents
from shelfwatch.llm.substrings import remove_repeated_substrings
from shelfwatch.llm.top_products import top_products
from shelfwatch.llm.toxicity import ToxicityModel, fit_toxicity
from shelfwatch.llm.url_templates import judge_urls


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and clusters of all embeddings at a cosine of 0.9."""
    return near_vectors(table(spark, root, "embeddings"))


def embedding_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, root, "embeddings")
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that five or more documents share."""
    kept = drop_repeated_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def mean_word_length(text: Column) -> Column:
    """Characters per word, white space included."""
    return F.try_divide(F.char_length(text), word_count(text))


def plausible_words(text: Column) -> Column:
    """A sampling weight: 1 for texts whose words have usual lengths, 0.5 for others."""
    return F.when(mean_word_length(text).between(3, 12), 1.0).otherwise(0.5)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    text = F.col("text")
    mix = mix_sources(table(spark, root, "documents"), word_count(text), plausible_words(text))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(table(spark, root, "documents"), word_count(F.col("text")))


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """A model of the labels, without the fifth of the documents that is held out to test it."""
    return fit_toxicity(table(spark, root, "documents"), table(spark, root, "labels"),
                        F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether the model could have seen its label."""
    scored = toxicity_model(spark, root).score(table(spark, root, "documents").select("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, root, "pages"), allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"])


def document_languages(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned without the third of the documents that is held out to test it.

    ``vocabulary`` is a sentencepiece model file, by default
    ``piece_bpe_32k.model`` in the folder that the environment variable
    TOKENIZER_DIR names.  Any public model with pieces of the languages will do.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not vocabulary and not folder:
        raise ValueError("name a sentencepiece model file, or set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model")
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    pieces = read_pieces(vocabulary or os.path.join(folder, "piece_bpe_32k.model"))
    model = fit_languages(docs, ~held_out, pieces)
    return model.predict(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shingle_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles link at a Jaccard similarity of 0.9."""
    found = similar_documents(table(spark, root, "documents"), words=3, threshold=0.9)
    return found.select("doc_id", "n_shingles", "component_id")


def substring_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    kept = remove_repeated_substrings(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, with digests of the example and of the text restored from it."""
    out = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    digests = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restore(F.col("output"), F.col("form")), 256)}
    return out.withColumns(digests).drop("text", "output")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, by a model that has not seen the tenth of them that is held out to test it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = fit_language_model(docs, ~held_out).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
