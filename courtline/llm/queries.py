"""Named jobs over the documents of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.exact_dedup import exact_duplicates
from courtline.llm.fingerprints import neighbour_fingerprints
from courtline.llm.jaccard_join import linked_documents
from courtline.llm.language_id import identified_languages, language_sample
from courtline.llm.mixing import mixed_sources
from courtline.llm.packing import packed_sequences
from courtline.llm.personal_data import KINDS, count_of, personal_data, spans_text
from courtline.llm.sharding import interleaved_shards
from courtline.llm.tables import read_documents
from courtline.llm.tokens import token_counts
from courtline.llm.toxicity import toxicity_model, toxicity_scores

TOKEN_LIMIT = 1024


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 shards with the corpus's mixture of sources and row counts at most one apart."""
    shards = interleaved_shards(read_documents(spark, data_dir), shards=16)
    return shards.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it is over the length of one sequence."""
    counts = token_counts(read_documents(spark, data_dir), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles with another of the group."""
    return linked_documents(read_documents(spark, data_dir), words=4, percent=85)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    found = personal_data(read_documents(spark, data_dir))
    every = F.array_sort(F.concat("base", "found"))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_text(every).alias("spans"),
        F.size("found").cast("long").alias("n_found"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no language model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    sample = language_sample(docs.where(~held_out()))
    found = identified_languages(docs.select("doc_id", "text"), sample)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixed_sources(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_sequences(read_documents(spark, data_dir), vocabulary(), capacity=TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near they are to an edited text and to the next document."""
    return neighbour_fingerprints(read_documents(spark, data_dir))


def unlabelled(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity_model(docs, labels.where(~unlabelled()))
    return toxicity_scores(docs, model).select("doc_id", unlabelled().alias("held_out"), "score", "predicted")
