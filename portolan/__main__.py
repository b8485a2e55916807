"""Command-line entry points for the whole programs, for use with ``spark-submit``.

    spark-submit --py-files portolan.zip -m portolan vessel-report LOG OUT1 OUT2 OUT3 OUT4 OUT5
    python -m portolan term-jaccard TOPICS OUTPUT VECTORS [VECTORS ...]
    python -m portolan stem-jaccard TOPICS DICTIONARY OUTPUT VECTORS [VECTORS ...]
    python -m portolan ingest LOG TARGET [--files-per-day N]

The session comes from ``SparkSession.builder.getOrCreate()``, so master, resources and the
shared ``spark.checkpoint.dir`` are whatever the submitting command configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from portolan.plans.feed_quality import ingest_position_log
from portolan.plans.jobs import run_category_stem_jaccard_files, run_category_term_jaccard_files, run_vessel_log_report
from portolan.sources.positions import read_raw_log


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("vessel-report", help="answer the five traffic questions, one CSV folder each")
    v.add_argument("log")
    v.add_argument("outputs", nargs=5, metavar="OUT")
    v.add_argument("--format", choices=["csv", "parquet"], default="csv", help="format of LOG")
    t = sub.add_parser("term-jaccard", help="score categories against terms; (category,term_id,jaccard) lines")
    t.add_argument("topics")
    t.add_argument("output")
    t.add_argument("vectors", nargs="+")
    s = sub.add_parser("stem-jaccard", help="score categories against word stems; (category,stem,jaccard) lines")
    s.add_argument("topics")
    s.add_argument("dictionary")
    s.add_argument("output")
    s.add_argument("vectors", nargs="+")
    i = sub.add_parser("ingest", help="write the typed log partitioned by report day")
    i.add_argument("log")
    i.add_argument("target")
    i.add_argument("--files-per-day", type=int, default=None)
    i.add_argument("--format", choices=["csv", "parquet"], default="csv", help="format of LOG")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"portolan {args.command}").getOrCreate()
    if args.command == "vessel-report":
        rows = run_vessel_log_report(spark, args.log, *args.outputs, fmt=args.format).count()
        print(f"wrote {rows} answer rows")
    elif args.command == "term-jaccard":
        result = run_category_term_jaccard_files(spark, args.topics, args.vectors, args.output)
        print(f"malformed assignment lines dropped: {result.malformed_assignment_lines}")
    elif args.command == "stem-jaccard":
        result = run_category_stem_jaccard_files(spark, args.topics, args.vectors, args.dictionary, args.output)
        print(f"malformed assignment lines dropped: {result.malformed_assignment_lines}")
    elif args.command == "ingest":
        undated = ingest_position_log(read_raw_log(spark, args.log, args.format), args.target, args.files_per_day)
        print(f"rows with no report day: {undated}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
