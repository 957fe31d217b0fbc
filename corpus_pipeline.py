"""Build packed training sequences from raw documents: quality filtering, exact and fuzzy dedup, mixing and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return the retained documents with their schema unchanged.

The first stage drops null and blank texts; later stages treat them as empty strings. The second stage deduplicates
repeated rows. Rows with a null id pass the filters but are not packed. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fitloom.jobs.outputs import publish_table
from fitloom.llm import recipe
from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.mixing import filter_sampled_documents
from fitloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from fitloom.llm.quality import drop_low_quality
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.tokenization import resolve_tokenizer_path
from fitloom.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, recipe.load(spark, sf_dir, "labels"), *recipe.site())


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by topic, language and source."""
    return filter_sampled_documents(docs, recipe.compute_mixture_probabilities(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    tokenizer_path = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, recipe.SEQUENCE_LENGTH, recipe.PACKING_END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")), recipe.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    df = recipe.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder in which the table 'sequences' is published"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    publish_table(assemble_sequences(run(spark, args.tables)), args.output, "sequences")


if __name__ == "__main__":
    main()
