"""Run one corpus job on a data directory and write its result as a Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hustings.llm import jobs, warc_files
from hustings.session import build_session
from hustings.sources.tables import write_table

_JOBS = (
    jobs.derived_records,
    jobs.quality_scores,
    jobs.host_rule_verdicts,
    jobs.pseudo_likelihood_scores,
    jobs.deduplicated_lines,
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.personal_data_spans,
    jobs.redacted_documents,
    jobs.packed_pieces,
    jobs.training_sequences,
    jobs.shard_assignments,
    jobs.nearest_vectors,
    jobs.training_triples,
    jobs.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="hustings.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument("--input", required=True, help="the data folder")
        job_parser.add_argument(
            "--output", required=True, help="the folder to write the table in"
        )
        job_parser.set_defaults(job=job)
    subparsers.choices["derived_records"].add_argument(
        "--warc", help="a new folder for WARC files"
    )
    subparsers.choices["benchmark_overlap"].add_argument(
        "--index", help="where to keep the index"
    )
    args = parser.parse_args(argv)
    options = {"index_dir": args.index} if "index" in args else {}
    result = args.job(build_session(), args.input, **options)
    output_df = write_table(result, args.output, args.job.__name__)
    if getattr(args, "warc", None):
        warc_files.write_records(output_df, args.warc)
    output_df.show()


if __name__ == "__main__":
    main()
