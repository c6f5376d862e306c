"""Command line entry points.

    python -m cartpulse.cli nightly --data <folder> --as-of 2026-10-20 [--store <folder>]
    python -m cartpulse.cli live --data <folder> [--kafka host:port] [--once]

``nightly`` publishes the four daily reports of the day before ``--as-of``.
``live`` starts every live job with its reporting cadence (host metrics every
5 s, registrations and active users every 10 s, order totals and best sellers
every 30 s, intake every 10 s) and runs until stopped; ``--once`` processes
what the feeds hold and returns.  Feeds are read from the landed feed files,
or from Kafka when ``--kafka`` gives the brokers.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans.daily_reports import nightly_report_run
from .session import build_session
from .sources.feeds import feed_files, kafka_feed, stream_feed
from .sources.tables import scan_dimension
from .streaming import jobs
from .streaming.runner import StreamJob

CADENCE = {"registrations": "10 seconds", "active_users": "10 seconds", "order_totals": "30 seconds",
           "top_products": "30 seconds", "host_metrics": "5 seconds", "intake": "10 seconds"}
TOPICS = {"order_feed": "order_items", "app_feed": "user_login,user_register", "host_feed": "host_metrics"}


def _feed(spark: SparkSession, data_dir: str, name: str, kafka: str | None):
    if kafka:
        return kafka_feed(spark, kafka, TOPICS[name])
    return stream_feed(spark, feed_files(data_dir, name))


def start_live(spark: SparkSession, data_dir: str, kafka: str | None = None, once: bool = False) -> list:
    """Start every live job; returns the running queries."""
    def trigger(job: str):
        return None if once else CADENCE[job]

    source = kafka or data_dir
    prices = scan_dimension(spark, data_dir, "product_prices")
    queries = [
        jobs.run_registrations(spark, StreamJob(spark, "live_registrations", source),
                               _feed(spark, data_dir, "app_feed", kafka), trigger("registrations")),
        jobs.run_active_users(spark, StreamJob(spark, "live_active_users", source),
                              _feed(spark, data_dir, "app_feed", kafka), trigger("active_users")),
        jobs.run_order_totals(spark, StreamJob(spark, "live_order_totals", source),
                              _feed(spark, data_dir, "order_feed", kafka), prices, trigger("order_totals")),
        jobs.run_product_counts(spark, StreamJob(spark, "live_top_products", source),
                                _feed(spark, data_dir, "order_feed", kafka), trigger("top_products")),
        jobs.run_host_metrics(spark, StreamJob(spark, "host_monitor", source),
                              _feed(spark, data_dir, "host_feed", kafka), trigger("host_metrics")),
        jobs.run_intake(spark, StreamJob(spark, "feed_intake", source),
                        [_feed(spark, data_dir, n, kafka) for n in ("order_feed", "app_feed", "host_feed")],
                        trigger("intake")),
    ]
    return queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="publish the daily reports of the day before --as-of")
    nightly.add_argument("--data", required=True)
    nightly.add_argument("--as-of", required=True)
    nightly.add_argument("--store")
    live = sub.add_parser("live", help="run the live jobs")
    live.add_argument("--data", required=True, help="folder with the price list (and landed feeds)")
    live.add_argument("--kafka", help="bootstrap servers; read the feeds from Kafka")
    live.add_argument("--once", action="store_true", help="process what the feeds hold, then stop")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"cartpulse-{args.command}")
    if args.command == "nightly":
        row = nightly_report_run(spark, args.data, args.as_of, args.store).first()
        print(row.asDict() if row else {})
    else:
        queries = start_live(spark, args.data, args.kafka, args.once)
        if args.once:
            for query in queries:
                query.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()  # one job that ends or fails ends the command


if __name__ == "__main__":
    main()
