"""Write a corpus as token files or shuffled shards, or publish a transform's or report's output under its name."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fitloom.jobs.outputs import publish_table
from fitloom.llm import queries, recipe
from fitloom.llm.fill_in_middle import fill_in_middle
from fitloom.llm.sharding import write_shards
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.token_files import write_token_files
from fitloom.llm.tokenization import resolve_tokenizer_path

_REPORTS = (
    queries.quality_scores,
    queries.exact_groups,
    queries.fingerprint_groups,
    queries.embedding_groups,
    queries.mixing_weights,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.preference_examples,
    queries.source_audit,
)
_TRANSFORMS = (remove_repeated_passages, fill_in_middle)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {query.__name__: query for query in _REPORTS}
    transforms = {transform.__name__: transform for transform in _TRANSFORMS}
    parser = ArgumentParser(prog="python -m fitloom.llm", description=__doc__)
    parser.add_argument("command", choices=["tokens", "shards", *transforms, *reports])
    parser.add_argument("tables", help="the folder of the Parquet tables")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fitloom {args.command}").getOrCreate()
    if args.command in reports:
        publish_table(
            reports[args.command](spark, args.tables), args.output, args.command
        )
    elif args.command in transforms:
        publish_table(
            transforms[args.command](recipe.load(spark, args.tables, "documents")),
            args.output,
            args.command,
        )
    elif args.command == "shards":
        write_shards(
            recipe.load(spark, args.tables, "documents"), args.output, recipe.N_SHARDS
        )
    else:
        docs = recipe.load(spark, args.tables, "documents")
        tokenizer_path = resolve_tokenizer_path(recipe.FILE_TOKENIZER)
        write_token_files(docs, args.output, tokenizer_path, recipe.FILE_END_ID)


if __name__ == "__main__":
    main()
