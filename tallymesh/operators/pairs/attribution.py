"""Attribute log lines to users with an as-of join to flows on the source address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import log_fields
from tallymesh.operators.pairs.logs import parse_ip_pairs
from tallymesh.plans.running import with_running_maximum


def log_user_attribution(lines: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each valid log line with the ``user_id`` last seen at its source address.

    Each line matches the latest flow that has a user and started at or before ``logged_at``, with
    no lookback limit. Ties go to the larger ``flow_id``, and ``seen_at`` is that flow's start time.
    The user is null if the line has no timestamp or no matching flow. Lines and flows are unioned
    and sorted rather than joined, so a hot key such as a gateway address is spread across as many
    tasks as needed.
    """
    logged_at = log_fields.moment("line", 3).alias("at")
    log_events = parse_ip_pairs(lines).select("line_id", "src_ip", "dst_ip", logged_at)
    user_events = (
        flows.dropna(subset=["src_ip", "started_at", "user_id"])
        .groupBy("src_ip", F.col("started_at").alias("at"))
        .agg(F.max_by("user_id", "flow_id").alias("user_id"))
        .selectExpr("src_ip", "at", "struct(at AS seen_at, user_id) AS sighting")
    )
    timeline = log_events.unionByName(user_events, allowMissingColumns=True)
    sort_keys = ["at", F.isnull("sighting"), "line_id"]
    return (
        with_running_maximum(timeline, ["src_ip"], sort_keys, "sighting", "last")
        .filter("sighting IS NULL")
        .select("line_id", "src_ip", "dst_ip", "at", "last.user_id", "last.seen_at")
        .withColumnRenamed("at", "logged_at")
    )
