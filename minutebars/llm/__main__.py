"""Run one text job: ``python -m minutebars.llm <job> <data_dir> [--save FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from minutebars.llm import jobs
from minutebars.session import build_session

JOBS = (
    jobs.suffix_tree_scores,
    jobs.quality_verdicts,
    jobs.jaccard_components,
    jobs.benchmark_leaks,
    jobs.repeated_bytes,
    jobs.url_verdicts,
    jobs.secret_spans,
    jobs.repeated_passages,
    jobs.chat_texts,
    jobs.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="minutebars.llm", description="Run a text job."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the landed tables")
        subparser.add_argument(
            "--save", help="write the result to this new folder; else show it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(
        build_session(f"minutebars {args.job.__name__}"), args.data_dir
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
