"""Command-line runner for the path-to-path batch jobs.

    spark-submit quarry/plans/run.py word-count TABLES_DIR OUTPUT_DIR
    spark-submit quarry/plans/run.py pair-count --text FILE_OR_FOLDER... OUTPUT_DIR

``TABLES_DIR`` holds the line tables as ``<name>.parquet``.  With ``--text`` the
job reads text files, and all files below folders.  The job's report
(line counters, output folder) is printed as one JSON line.  Outside local
mode ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from quarry.plans import jobs
from quarry.sources.files import TextFiles

JOBS = {
    "word-count": jobs.word_count_job,
    "pair-count": jobs.pair_count_job,
    "inverted-index": jobs.inverted_index_job,
    "citation-adjacency": jobs.citation_adjacency_job,
    "log-bytes-per-client": jobs.log_bytes_per_client_job,
    "client-totals-sequence-file": jobs.client_totals_sequence_file_job,
    "parsed-access-log": jobs.parsed_access_log_job,
    "log-rejected-lines": jobs.log_rejected_lines_job,
    "citation-rejected-lines": jobs.citation_rejected_lines_job,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--text", action="store_true", help="the inputs are text files or folders of them")
    parser.add_argument("inputs", nargs="+")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    if len(args.inputs) > 1 and not args.text:
        parser.error("several inputs need --text")
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    report = JOBS[args.job](spark, TextFiles(args.inputs) if args.text else args.inputs[0], args.output)
    print(json.dumps(report, default=str))


if __name__ == "__main__":
    main()
