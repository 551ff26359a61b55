"""Command line: the statistics stream, the storage service, the replayer, the cleaner.

    python -m wintally.cli stats "120 minutes" "60 minutes" tumbling passenger_count 3 \\
        VendorID trip_distance less --input FOLDER --output FOLDER --checkpoint DIR
    python -m wintally.cli store --input FOLDER --table PATH --checkpoint DIR [--key window-min]
    python -m wintally.cli replay FILES --output FOLDER [--pace 3] [--chunk 1]
    python -m wintally.cli clean FILES OUTPUT [--typed] [--single-file]

Topics are folders of Parquet files with Kafka's columns, or Kafka topics
with ``--kafka SERVERS`` (needs Spark's Kafka connector).  The statistics
stream publishes a full snapshot every trigger (30 seconds by default) to
the output topic and the console, and runs until a sink fails; ``--once``
processes what is there and stops.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .session import new_run_dir, prepare_session
from .sources.replay import as_topic_rows, file_replay_messages
from .sources.result_table import ResultTable, window_min_key_table
from .sources.topics import FolderTopic, KafkaTopic
from .sources.trip_files import clean_inferred, read_trip_csv, write_csv
from .spec import StatsSpec
from .streaming.replay import deliver_chunks, stage_chunks, topic_publisher
from .streaming.sinks import ConsoleSink, TopicSink
from .streaming.stats_stream import start_stats_stream, use_rocksdb_state
from .streaming.store_stream import RejectsTable, start_store_stream


def _topic(args, where: str, name: str):
    if args.kafka:
        return KafkaTopic(args.kafka, name)
    return FolderTopic(where, name)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.trigger}


def stats(spark: SparkSession, args) -> None:
    spec = StatsSpec.from_args(*args.params)
    if args.state == "rocksdb":
        use_rocksdb_state(spark)
    source = _topic(args, args.input, "initial_data")
    sink = _topic(args, args.output, "aggregated_results")
    query = start_stats_stream(spark, source.read_stream(spark, "latest" if args.kafka else "earliest"), spec,
                               args.checkpoint, [TopicSink(sink), ConsoleSink()], _trigger(args))
    query.awaitTermination() if args.once else spark.streams.awaitAnyTermination()


def store(spark: SparkSession, args) -> None:
    source = _topic(args, args.input, "aggregated_results")
    table = window_min_key_table(args.table) if args.key == "window-min" else ResultTable(args.table)
    query = start_store_stream(spark, source.read_stream(spark, "earliest"), table, RejectsTable(args.table + "_rejects"),
                               args.checkpoint, run_id=args.run_id, trigger=_trigger(args))
    query.awaitTermination()


def replay(spark: SparkSession, args) -> None:
    target = _topic(args, args.output, "initial_data")
    messages = as_topic_rows(file_replay_messages(spark, args.files), target.name)
    staged = new_run_dir(spark, "replay-staged")
    chunks = stage_chunks(messages, F.floor(F.col("offset") / args.chunk), staged)
    deliver_chunks(spark, staged, chunks, topic_publisher(target), args.pace)


def clean(spark: SparkSession, args) -> None:
    rows = read_trip_csv(spark, args.files).na.drop(how="any") if args.typed else clean_inferred(spark, args.files)
    write_csv(rows, args.output, single_file=args.single_file)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wintally")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; topics are folders without it")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("stats", help="the windowed statistics stream")
    p.add_argument("params", nargs=8, metavar="ARG",
                   help="window slide kind filter_column threshold group_column measure comparison")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="30 seconds")
    p.add_argument("--once", action="store_true")
    p.add_argument("--state", choices=["rocksdb", "memory"], default="rocksdb",
                   help="where aggregation state lives (RocksDB keeps it off the heap)")
    p = sub.add_parser("store", help="the storage service")
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--key", choices=["natural", "window-min"], default="natural")
    p.add_argument("--run-id", default="1")
    p.add_argument("--trigger", default="1 second")
    p.add_argument("--once", action="store_true")
    p = sub.add_parser("replay", help="publish text files line by line, in order, at a pace")
    p.add_argument("files")
    p.add_argument("--output", required=True)
    p.add_argument("--pace", type=float, default=0.0, help="seconds between chunks")
    p.add_argument("--chunk", type=int, default=100_000, help="lines per chunk")
    p = sub.add_parser("clean", help="drop trip rows with a null or NaN field, write CSV")
    p.add_argument("files")
    p.add_argument("output")
    p.add_argument("--typed", action="store_true", help="use the fixed trip schema instead of inferred types")
    p.add_argument("--single-file", action="store_true")
    args = parser.parse_args(argv)
    spark = prepare_session(SparkSession.builder.appName(f"wintally-{args.command}").getOrCreate())
    {"stats": stats, "store": store, "replay": replay, "clean": clean}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
