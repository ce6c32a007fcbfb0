"""Run a corpus job over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from seektrail.llm import jobs
from seektrail.llm.frames import store
from seektrail.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.exact_copies,
        jobs.filter_orders,
        jobs.near_copies,
        jobs.nearest_vectors,
        jobs.packed_pieces,
        jobs.quality_scores,
        jobs.repeated_passages,
        jobs.shuffled_shards,
        jobs.source_mix,
        jobs.token_stream,
        jobs.toxicity_scores,
        jobs.vector_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and write or print its report."""
    parser = argparse.ArgumentParser(
        prog="seektrail.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:19}{inspect.getdoc(job)}" for name, job in _JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=_JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the tables")
    parser.add_argument(
        "--output", help="a new folder for the report; without it, rows are shown"
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    options = parser.parse_args(argv)

    report_df = _JOBS[options.job](build_session(options.master), options.data_dir)
    if options.output:
        store(report_df, options.output)
    else:
        report_df.show()
