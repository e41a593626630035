"""Command line for the standalone jobs.

    spark-submit -m adpulse <job> [options]      (or: python -m adpulse ...)

Jobs that read a topic take either ``--messages PATH`` (message files with
the broker's columns) or ``--bootstrap-servers`` plus repeated
``--kafka-option key=value`` (for example SASL settings). Session settings,
including ``spark.checkpoint.dir``, come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reach
from adpulse.plans import dashboard, files, live, serving, streams
from adpulse.session import apply_scale_defaults
from adpulse.sources.files import stream_path
from adpulse.sources.sinks import run_to_end
from adpulse.sources.tables import CLICK_LOG, IMPRESSION_LOG
from adpulse.sources.topics import Broker
from adpulse.streaming.gate import ClickGate
from adpulse.streaming.jobs import SketchLog


def _broker(args) -> Broker:
    options = dict(opt.split("=", 1) for opt in (args.kafka_option or []))
    return Broker(files=args.messages, bootstrap_servers=args.bootstrap_servers, options=options,
                  max_per_trigger=args.max_per_trigger)


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def _topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--messages", help="message files (Parquet with broker columns)")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--kafka-option", action="append", help="extra Kafka client option key=value")
    p.add_argument("--max-per-trigger", type=int,
                   help="cap on offsets (Kafka) or files (message files) read per micro-batch")
    p.add_argument("--starting-offsets", default="earliest",
                   help="where a first start begins: earliest, or latest (for message files: salted-arrivals only)")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--every", default="1 minute", help="processing-time trigger when not --once")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="adpulse")
    jobs = top.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("batch-view", help="recompute and replace the batch view before a cutoff")
    p.add_argument("--clicks", required=True)
    p.add_argument("--impressions", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--cutoff", required=True)

    p = jobs.add_parser("export", help="replace a Parquet folder with the click history, rows per file capped")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--max-records", type=int, default=100)

    p = jobs.add_parser("top-ads-csv", help="top ads per window from headed click CSV")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--n", type=int, default=2)
    p.add_argument("--size", default="5 minutes")

    p = jobs.add_parser("csv-leaderboard", help="sorted window counts over a folder of arriving CSV files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--size", default="2 minutes")
    p.add_argument("--once", action="store_true")
    p.add_argument("--every", default="1 minute")
    p.add_argument("--max-per-trigger", type=int, help="cap on files read per micro-batch")

    p = jobs.add_parser("reconcile", help="recount the durable click log and compare with live counts")
    p.add_argument("--clicks", required=True)
    p.add_argument("--messages", required=True)
    p.add_argument("--output", required=True)

    p = jobs.add_parser("resume-counts", help="hourly counts of click files added since the last run")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    for name, text in (("click-topic-counts", "minute counts of the browser click topic"),
                       ("impression-sketches", "minute reach sketches from the impression topic"),
                       ("live-counter", "running click totals from the live click topic"),
                       ("salted-arrivals", "arrival counts of the salted click topic"),
                       ("archive-clicks", "append the live click topic to the click history, each click once")):
        p = jobs.add_parser(name, help=text)
        _topic_args(p)
        if name == "live-counter":
            p.add_argument("--compact-every", type=int, default=100, help="micro-batches between compactions")

    p = jobs.add_parser("click-gate", help="admit or refuse the clicks of a growing log, by a growing log of impressions")
    p.add_argument("--clicks", required=True)
    p.add_argument("--impressions", required=True)
    p.add_argument("--key-file", required=True, help="file that holds the key of impression signatures")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true")
    p.add_argument("--every", default="1 minute")

    p = jobs.add_parser("dashboard-tables", help="publish the tables that the dashboard is answered from")
    p.add_argument("--clicks", required=True)
    p.add_argument("--impressions", required=True)
    p.add_argument("--messages", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--cutoff", required=True)

    p = jobs.add_parser("dashboard", help="an advertiser's totals, clicks and reach, from stored tables only")
    p.add_argument("--catalog", required=True)
    p.add_argument("--tables", required=True, help="output of dashboard-tables")
    p.add_argument("--ad", required=True, help="any ad of the advertiser")
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--cutoff", required=True)

    p = jobs.add_parser("live-total", help="one ad's running click total, from what live-counter stored")
    p.add_argument("--output", required=True, help="output of live-counter")
    p.add_argument("--checkpoint", required=True, help="checkpoint of live-counter")
    p.add_argument("--ad", required=True)

    p = jobs.add_parser("range-reach", help="one ad's reach over a range, from what impression-sketches stored")
    p.add_argument("--output", required=True, help="output of impression-sketches")
    p.add_argument("--ad", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    return top


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"adpulse-{args.job}").getOrCreate()
    apply_scale_defaults(spark)
    if args.job == "batch-view":
        serving.refresh_batch_view(spark, args.clicks, args.impressions, args.output, args.cutoff)
    elif args.job == "export":
        files.export_capped(spark, args.input, args.output, args.max_records)
    elif args.job == "top-ads-csv":
        files.csv_top_ads_report(spark, args.input, args.output, args.n, args.size).show(truncate=False)
    elif args.job == "csv-leaderboard":
        files.csv_stream_leaderboard(spark, args.input, args.output, args.checkpoint, args.size, _trigger(args),
                                     args.max_per_trigger)
    elif args.job == "reconcile":
        serving.reconcile_clicks(spark, args.clicks, args.messages, args.output)
    elif args.job == "resume-counts":
        streams.resume_hourly_counts(spark, args.input, args.output)
    elif args.job == "click-topic-counts":
        streams.count_click_topic(spark, _broker(args), args.output, args.checkpoint, trigger=_trigger(args),
                                  starting_offsets=args.starting_offsets)
    elif args.job == "impression-sketches":
        streams.ingest_sketches(spark, _broker(args), args.output, args.checkpoint, trigger=_trigger(args),
                                starting_offsets=args.starting_offsets)
    elif args.job == "live-counter":
        streams.count_live_clicks(spark, _broker(args), args.output, args.checkpoint, trigger=_trigger(args),
                                  starting_offsets=args.starting_offsets,
                                  compact_every=args.compact_every)
    elif args.job == "salted-arrivals":
        streams.count_salted_arrivals(spark, _broker(args), args.output, args.checkpoint, trigger=_trigger(args),
                                      starting_offsets=args.starting_offsets)
    elif args.job == "archive-clicks":
        live.archive_clicks(spark, _broker(args), args.output, args.checkpoint, _trigger(args), args.starting_offsets)
    elif args.job == "click-gate":
        key = spark.read.text(args.key_file, wholetext=True).first()[0].strip()
        clicks, impressions = (spark.readStream.schema(schema).parquet(stream_path(path))
                               for schema, path in ((CLICK_LOG, args.clicks), (IMPRESSION_LOG, args.impressions)))
        run_to_end(ClickGate(spark, args.output, args.checkpoint, key).start(clicks, impressions, _trigger(args)))
    elif args.job == "dashboard-tables":
        dashboard.publish_tables(spark, args.clicks, args.impressions, Broker(files=args.messages), args.output, args.cutoff)
    elif args.job == "dashboard":
        dashboard.answer_dashboard(spark, args.catalog, args.tables, args.ad, args.start, args.end, args.cutoff).show(1000, truncate=False)
    elif args.job == "live-total":
        streams.live_totals(spark, args.output, args.checkpoint).where(F.col("ad_id") == args.ad).show(truncate=False)
    elif args.job == "range-reach":
        sketches = SketchLog(f"{args.output}/sketches").stored(spark)
        reach.range_reach(sketches, args.start, args.end, ad_id=args.ad).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
