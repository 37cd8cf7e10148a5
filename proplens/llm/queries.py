"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplens.llm import alignment, chat, decontaminate, embeddings, licenses, minhash, mixing, quality, search, substrings, token_files, toxicity
from proplens.llm.fitting import in_fold
from proplens.llm.tables import table
from proplens.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of all fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scorer = toxicity.fit_toxicity(docs, labels.where(~in_fold("doc_id", 3, 1)))
    scores = toxicity.toxicity_scores(docs, scorer)
    return scores.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", *items, "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def tokenizer_json(spark: SparkSession, tokenizers: str | None = None) -> str:
    """The tokenizer of the token files, from the folder given or named by TOKENIZER_DIR."""
    return token_files.read_tokenizer(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents by id, read back: each one's place, length and checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_json(spark, tokenizers), path)
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix that weighs sources by the square root of their size."""
    placed = mixing.scheduled(table(spark, folder, "documents"))
    return placed.selectExpr("doc_id", "source", "_slot as slot", "_offset as source_offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier one has, as a checksum."""
    left = substrings.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embeddings.linked_vectors(table(spark, folder, "embeddings"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of all fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scorer = quality.fit_quality(docs, labels.where(~in_fold("doc_id", 4, 2)))
    scores = quality.quality_scores(docs, scorer)
    return scores.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would have to continue it."""
    return chat.perspectives(table(spark, folder, "conversations"))


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with the groups as a checksum."""
    files = [alignment.read_bytes(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)) for name in ALIGNED_TOKENIZERS]
    aligned = alignment.align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the words of each benchmark item."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
