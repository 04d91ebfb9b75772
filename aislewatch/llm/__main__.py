"""Command-line interface for the corpus jobs."""

import argparse

from aislewatch.llm import jobs
from aislewatch.session import session_builder

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.benchmark_overlap,
    jobs.source_mix,
    jobs.page_archives,
    jobs.token_stream,
)
_FILE_OUTPUT_JOBS = (jobs.page_archives, jobs.token_stream)


def main(argv: list[str] | None = None) -> None:
    """Run the selected job on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="aislewatch.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument("result", help="a new Parquet folder for the result")
        if job in _FILE_OUTPUT_JOBS:
            job_parser.add_argument(
                "--out-dir", help="a new folder for the files that the job writes"
            )
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result")
    job(session_builder().getOrCreate(), **arguments).write.parquet(result_path)


if __name__ == "__main__":
    main()
