"""Train the detector, or run it on a stream of log messages until it is stopped.

    python -m logsieve train TABLE DETECTOR
    python -m logsieve detect SOURCE DETECTOR SINK CHECKPOINT

With ``--source-format kafka`` or ``--sink-format es``, SOURCE names a topic and
SINK an index; ``--source-option`` and ``--sink-option`` take the connection as
``name=value``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions.records import POSITION_COLS, TRAINING_SCHEMA, WIRE_SCHEMA
from logsieve.operators.detector import DetectorModel, fit_detector
from logsieve.sources import io
from logsieve.streaming import detection


def arguments(words: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser("logsieve", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    train = jobs.add_parser("train", help="fit a detector on a table and save it")
    train.add_argument("table")
    train.add_argument("detector")
    train.add_argument("--contamination", type=float, default=0.2, help="share of the table's rows to flag")
    detect = jobs.add_parser("detect", help="score messages as they arrive, from the earliest on")
    for name in ("source", "detector", "sink", "checkpoint"):
        detect.add_argument(name)
    for end in ("source", "sink"):
        detect.add_argument(f"--{end}-format", default="parquet")
        detect.add_argument(f"--{end}-option", action="append", default=[], type=lambda o: tuple(o.split("=", 1)), metavar="NAME=VALUE")
    return parser.parse_args(words)


def start_service(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the detector with Spark's default trigger: a pause in arrivals does not end it."""
    model = DetectorModel.load(spark, args.detector)
    if args.source_format == "kafka":
        source = io.read_stream(spark, None, None, "kafka", **{"subscribe": args.source, "startingOffsets": "earliest"} | dict(args.source_option))
    else:
        source = io.read_stream(spark, args.source, WIRE_SCHEMA, args.source_format, **dict(args.source_option))
    return detection.start_detection(source, model, args.sink, args.checkpoint, args.sink_format, POSITION_COLS, trigger={}, **dict(args.sink_option))


def main() -> None:
    args = arguments()
    spark = SparkSession.builder.appName(f"logsieve {args.job}").getOrCreate()
    if args.job == "train":
        table = io.read_table(spark, args.table, TRAINING_SCHEMA)
        fit_detector(table, contamination=args.contamination).save(spark, args.detector)
    else:
        detection.run(start_service(spark, args))


if __name__ == "__main__":
    main()
