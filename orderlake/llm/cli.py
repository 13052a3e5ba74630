"""Run one corpus job and store its result as Parquet. Each command has its own --help."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import queries, warc
from orderlake.session import build_session

DATASET_JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.token_length_histogram,
    queries.chat_texts,
    queries.packed_pieces,
    queries.document_shards,
)


def normalise_archives(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Rewrite a folder's .warc.gz files with one gzip member per record, and index them."""
    return warc.normalise_archives(warc.list_archives(spark, folder), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m orderlake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (normalise_archives, *DATASET_JOBS):
        name = job.__name__.replace("_", "-")
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with the job's input"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job is normalise_archives:
        report = normalise_archives(spark, args.data, f"{args.output}/archives")
        report.write.parquet(f"{args.output}/report")
    else:
        args.job(spark, args.data).write.parquet(args.output)
