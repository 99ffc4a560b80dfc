"""Command-line interface for the corpus jobs: `python -m meterline.llm JOB --data FOLDER`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from meterline.llm import jobs
from meterline.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.document_languages,
    jobs.repeated_passages,
    jobs.document_duplicates,
    jobs.embedding_duplicates,
    jobs.benchmark_leaks,
    jobs.source_schedule,
    jobs.document_tokens,
    jobs.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and either preview its result or write it to Parquet."""
    parser = ArgumentParser(
        prog="meterline.llm", description="Training-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
