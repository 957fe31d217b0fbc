"""Predefined queries that apply each operator to a full table in ``data_dir`` and return per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from fitloom.llm import recipe
from fitloom.llm.divergence import source_divergence
from fitloom.llm.embedding_dedup import embedding_duplicates
from fitloom.llm.exact_dedup import exact_duplicates
from fitloom.llm.fill_in_middle import fill_in_middle, restore_text
from fitloom.llm.language_model import LanguageModel
from fitloom.llm.packing import chunk_documents, pack_chunks
from fitloom.llm.preferences import format_preferences
from fitloom.llm.quality import score_quality
from fitloom.llm.recipe import load
from fitloom.llm.sharding import read_shards, text_size, write_shards
from fitloom.llm.simhash import simhash_groups
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.token_files import read_token_files, write_token_files
from fitloom.llm.tokenization import resolve_tokenizer_path
from fitloom.llm.word_blocks import WordBlocks
from fitloom.workspace import generate_output_path


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for the target mixture, and whether it was sampled."""
    return recipe.compute_mixture_probabilities(load(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on 90% of the corpus."""
    corpus = WordBlocks.of(
        load(spark, data_dir, "documents"), training=~recipe.is_held_out()
    )
    scores = (
        LanguageModel.fit(corpus).score(corpus).withColumn("held_out", ~col("training"))
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior quality given its text and source, and whether it passes the filter."""
    return score_quality(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels"),
        *recipe.site(),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = load(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, recipe.SEQUENCE_LENGTH, recipe.PACKING_END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), recipe.SEQUENCE_LENGTH
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's position, length and checksum."""
    docs = load(spark, data_dir, "documents")
    output = generate_output_path(spark, "tokens")
    write_token_files(
        docs, output, resolve_tokenizer_path(recipe.FILE_TOKENIZER), recipe.FILE_END_ID
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, and whether deduplication keeps it."""
    return embedding_duplicates(load(spark, data_dir, "embeddings"), recipe.MIN_COSINE)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and its near-duplicate group."""
    groups = simhash_groups(
        load(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards of equal row counts, and read back each document's position and checksum."""
    output = generate_output_path(spark, "shards")
    write_shards(load(spark, data_dir, "documents"), output, recipe.N_SHARDS)
    return read_shards(spark, output).select(
        "doc_id",
        text_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, and whether deduplication keeps it."""
    return exact_duplicates(load(spark, data_dir, "documents"))


def preference_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pair in ``preferences`` as a prompt plus chosen and rejected completions with loss masks."""
    return format_preferences(
        load(spark, data_dir, "preferences"),
        resolve_tokenizer_path(recipe.PACKING_TOKENIZER),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words joined by spaces."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents"), recipe.WINDOW_WORDS
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term-frequency divergence from same-language sources, and its ten most distinctive terms."""
    return source_divergence(load(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with hashes of the transformed and restored text."""
    return fill_in_middle(load(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )
