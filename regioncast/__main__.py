"""Command line for the batch and streaming jobs.

Run with ``python -m regioncast`` (the session comes from spark-defaults), or
ship the package with ``spark-submit --py-files regioncast.zip`` and submit
this file.  Examples::

    python -m regioncast bootstrap --store hdfs:///warehouse/regioncast \\
        --history /landing/history.parquet --population /landing/population.parquet
    python -m regioncast daily-run --store hdfs:///warehouse/regioncast --latest /landing/latest/
    python -m regioncast forecast --store hdfs:///warehouse/regioncast --out /serving/forecast
    python -m regioncast publish-tables --topic /landing/topic \\
        --history /landing/history.parquet --population /landing/population.parquet
    python -m regioncast publish-latest --topic /landing/topic --latest /landing/latest/
    python -m regioncast ingest --store hdfs:///warehouse/stream --topic /landing/topic --every "1 minute"
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from regioncast.operators import forecast
from regioncast.plans import jobs
from regioncast.sources.store import TableStore
from regioncast.streaming.ingest import MessageIngest
from regioncast.streaming.producer import TopicProducer


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="regioncast", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("bootstrap", "refresh"):
        s = sub.add_parser(name, help=f"{name} stats, regions and age from the raw feeds")
        s.add_argument("--store", required=True)
        s.add_argument("--history", required=True)
        s.add_argument("--population", required=True)
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for name in ("daily-update", "daily-run"):
        s = sub.add_parser(name, help="append the latest-day feed" + (" and refit" if name == "daily-run" else ""))
        s.add_argument("--store", required=True)
        s.add_argument("--latest", required=True)
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("compute-models", help="fit every series over the stored stats")
    s.add_argument("--store", required=True)
    s.add_argument("--run-id", type=int, default=None)
    s = sub.add_parser("forecast", help="write 14-point curves of the stored stats' series")
    s.add_argument("--store", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("publish-tables", help="publish regions, stats and age into the message topic")
    s.add_argument("--topic", required=True)
    s.add_argument("--history", required=True)
    s.add_argument("--population", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("publish-latest", help="publish the latest-day rows, which start a model run")
    s.add_argument("--topic", required=True)
    s.add_argument("--latest", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s = sub.add_parser("ingest", help="consume the message topic into the stream store")
    s.add_argument("--store", required=True)
    s.add_argument("--topic", required=True)
    s.add_argument("--every", default=None, help="processing-time trigger; drain and stop when absent")
    s.add_argument("--missing", action="store_true", help="the topic's rows may hold missing values, as published here")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"regioncast-{args.command}").getOrCreate()
    if args.command == "ingest":
        query = MessageIngest(spark, args.store, missing=args.missing).run(
            args.topic, available_now=args.every is None, processing_time=args.every
        )
        if args.every is not None:
            query.awaitTermination()
        return
    if args.command == "publish-tables":
        TopicProducer(spark, args.topic).publish_tables(args.history, args.population, args.format)
        return
    if args.command == "publish-latest":
        TopicProducer(spark, args.topic).publish_latest(args.latest, args.format)
        return
    store = TableStore(spark, args.store)
    if args.command in ("bootstrap", "refresh"):
        run = jobs.bootstrap_load if args.command == "bootstrap" else jobs.full_refresh
        run(spark, store, args.history, args.population, args.format).show()
    elif args.command == "daily-update":
        print(jobs.daily_update(spark, store, args.latest, args.format).count(), "rows appended")
    elif args.command == "daily-run":
        print(jobs.daily_run(spark, store, args.latest, args.format).count(), "model documents")
    elif args.command == "compute-models":
        print(jobs.compute_models_run(store, args.run_id).count(), "model documents")
    elif args.command == "forecast":
        stats = store.read("stats", keep_partitions=True).drop("batch")
        forecast.forecast_all_series(stats).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
