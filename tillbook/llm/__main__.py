"""Run one of the ready-made corpus jobs and store its result as Parquet."""

import argparse

from tillbook.llm import queries
from tillbook.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.license_findings,
    queries.without_repeated_chunks,
    queries.near_duplicates,
    queries.edited_copies,
    queries.source_mixture,
    queries.token_digests,
)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the job. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
