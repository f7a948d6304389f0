"""Command line: run one batch job over a tables folder, or the streaming report job.

    python -m shiftboard list
    python -m shiftboard run shift_failure_totals /data/tables --show 20
    python -m shiftboard run failure_pareto /data/tables --out /data/results/pareto
    python -m shiftboard stream /data/log-segments /data/report-job --once --store-from /data/tables
    python -m shiftboard stream tracking-data /data/report-job --kafka broker:9092 --kafka-option failOnDataLoss=false
"""

from __future__ import annotations

import argparse
import sys

from shiftboard.plans import causes, cells, dimensions, generate, quality, rates, store, totals, trends, windows
from shiftboard.session import build_session

BATCH_JOBS = {
    job.__name__: job
    for module in (totals, rates, causes, windows, trends, cells, dimensions, quality, store, generate)
    for job in vars(module).values()
    if callable(job)
    and getattr(job, "__module__", "") == module.__name__
    and not job.__name__.startswith("_")
    and job.__code__.co_varnames[:2] == ("spark", "folder")
    and job.__annotations__.get("return") in ("DataFrame", "'DataFrame'")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftboard", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    stream = sub.add_parser("stream", help="run the streaming report job over a Kafka topic or a folder of log segments")
    stream.add_argument("source", help="folder of Parquet log segments, or the topic with --kafka")
    stream.add_argument("root", help="new folder for the job's tables and checkpoints")
    stream.add_argument("--once", action="store_true", help="process what is there and stop")
    stream.add_argument("--store-from", help="tables folder whose shift_statistics seeds the store")
    stream.add_argument("--state-partitions", type=int, default=None)
    stream.add_argument("--kafka", metavar="SERVERS", help="read the topic from these brokers; needs the Spark Kafka connector")
    stream.add_argument("--starting-offsets", default="earliest", help="where a new job starts in the topic")
    stream.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE", help="further source option; repeatable")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return 0
    spark = build_session(master=args.master)
    if args.command == "run":
        result = BATCH_JOBS[args.job](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0
    from shiftboard.sinks import store as store_sink
    from shiftboard.sources import tables
    from shiftboard.streaming import jobs, sources

    paths = jobs.JobPaths(args.root)
    if args.store_from:
        store_sink.create_statistics(spark, tables.stored_statistics(spark, args.store_from), paths.statistics)
    trigger = jobs.Trigger(available_now=True) if args.once else jobs.Trigger()
    if args.kafka:
        options = dict(option.split("=", 1) for option in args.kafka_option)
        messages = sources.kafka_stream(spark, args.kafka, args.source, args.starting_offsets, **options)
    else:
        messages = sources.segment_stream(spark, args.source)
    jobs.run_report_job(spark, messages, paths, trigger, state_partitions=args.state_partitions)
    return 0


if __name__ == "__main__":
    sys.exit(main())
