"""Jobs over events delivered by a log-collection agent (``agent_events``: headers, body).

Events carry no identity, so an event delivered twice is two events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.preview import first_per_group
from rivulet.sources.tables import read_table


# Epoch milliseconds of the years 1 to 9999, which a timestamp can hold.
TIMESTAMP_MILLIS = (-62135596800000, 253402300799999)


def agent_event_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The body of every delivered event; headers dropped."""
    return read_table(spark, base_dir, "agent_events").select("body")


def event_time(headers: str = "headers") -> F.Column:
    """The agent's event time: the ``timestamp`` header as epoch milliseconds, null when missing or bad."""
    millis = F.col(headers).getItem("timestamp").try_cast("bigint")
    return F.when(millis.between(*TIMESTAMP_MILLIS), F.timestamp_millis(millis))


def agent_event_bodies_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` bodies of every one-second batch of events, and whether more exist.

    A batch is the second of the agent's event time; events without a
    usable time form one batch of their own (``batch_start`` null).  Within a
    batch bodies are ordered by event time, then text.
    """
    events = read_table(spark, base_dir, "agent_events").select(event_time().alias("event_time"), "body")
    batched = events.withColumn("batch_start", F.date_trunc("second", "event_time"))
    first = first_per_group(batched, ["batch_start"], [F.col("event_time"), F.col("body")], n)
    return first.select("batch_start", "position", "event_time", "body", "more")


def agent_host_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per sending host and minute of event time, with empty bodies.

    Events without a host header form the group ``host`` null; events without
    a usable time form the minute null, so agents with broken clocks show up.
    """
    events = read_table(spark, base_dir, "agent_events")
    return events.groupBy(
        F.col("headers").getItem("host").alias("host"),
        F.date_trunc("minute", event_time()).alias("minute"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.length("body") == 0, F.lit(1))).alias("empty_bodies"),
    )


# DuckDB SQL stating the results of the bodies.
AGENT_EVENT_BODIES_SQL = "SELECT body FROM agent_events"

AGENT_HOST_ACTIVITY_SQL = """
SELECT headers['host'] AS host,
       date_trunc('minute', make_timestamptz(try_cast(headers['timestamp'] AS BIGINT) * 1000)) AS minute,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE length(body) = 0)::BIGINT AS empty_bodies
FROM agent_events GROUP BY ALL
"""
