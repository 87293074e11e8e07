"""Corpus jobs: each reads its tables from a folder and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.decontaminate import find_benchmark_items
from shelfprice.llm.language_model import score_texts
from shelfprice.llm.line_dedup import dedup_lines
from shelfprice.llm.middle_fill import fill_in_middle, original_text
from shelfprice.llm.nearest import nearest_vectors
from shelfprice.llm.ngram_join import similar_documents
from shelfprice.llm.personal_data import PATTERNS, find_personal_data
from shelfprice.llm.quality import score_quality
from shelfprice.llm.sentencepiece_codec import encode_texts
from shelfprice.llm.substring_dedup import remove_repeated_passages
from shelfprice.llm.token_alignment import align_tokenizers
from shelfprice.session import run_dir
from shelfprice.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-identical documents for every document."""
    return similar_documents(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold benchmark items."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents with every repeated line left out but its first occurrence."""
    return dedup_lines(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def token_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_texts(read_table(spark, root, "documents"), read_model(model))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether to keep it; ``labels`` tells what is toxic."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select("doc_id", "quality", "keep")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, with a digest of the spans in fixed formats."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_table(spark, root, "documents"))
    fixed = F.filter("found", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *[f"n_{k}" for k in PATTERNS], F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), "n_id")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the corpus."""
    return score_texts(read_table(spark, root, "documents"))


def texts_with_moved_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the
    rearranged text and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, root, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document, how many words go with passages of 50 words that an earlier
    document holds too, and a digest of the words that stay."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"), run_dir(spark, "repeated-passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How two public tokenizers line up in every document, with a digest of the groups.

    ``folder`` holds the tokenizer files; by default it is the one that TOKENIZER_DIR names."""
    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokenizers(read_table(spark, root, "documents"), read("byte_bpe_50k.json"), read("piece_bpe_32k.model"),
                               run_dir(spark, "token-alignment"), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
