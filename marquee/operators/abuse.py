"""Finding senders who flood the public form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.bronze import UNKNOWN_CLIENT


def submission_bursts(posts: DataFrame) -> DataFrame:
    """Per address its posts, sessions, repeated forms and busiest 24 hours.

    A period of 24 hours lies within two calendar days, so the periods that begin on one day are counted
    from that day's posts and the next one's.  No task ever holds more of one address than that."""
    known = posts.where(F.col("submission_ip") != UNKNOWN_CLIENT)
    totals = known.groupBy("submission_ip").agg(
        F.count(F.lit(1)).alias("post_count"), F.count_distinct("session_id").alias("session_count"),
        (F.count(F.lit(1)) - F.count_distinct(F.sha2("raw_form_data", 256))).alias("repeat_count"))
    day = F.to_date("submitted_at")
    dealt = (known.groupBy("submission_ip", "submitted_at").agg(F.count(F.lit(1)).alias("n"))
             .select("submission_ip", "submitted_at", "n", F.explode(F.array(day, F.date_sub(day, 1))).alias("day")))
    counted = dealt.select("submission_ip", "submitted_at", "day", F.expr(
        "sum(n) OVER (PARTITION BY submission_ip, day ORDER BY submitted_at "
        "RANGE BETWEEN CURRENT ROW AND INTERVAL '0 23:59:59.999999' DAY TO SECOND FOLLOWING)").alias("n"))
    by_day = counted.where(F.to_date("submitted_at") == F.col("day"))
    peaks = (by_day.groupBy("submission_ip", "n").agg(F.min("submitted_at").alias("at"))
             .groupBy("submission_ip").agg(F.max("n").alias("peak_count"), F.max_by("at", "n").alias("peak_start")))
    return totals.join(peaks, "submission_ip").select("submission_ip", "post_count", "session_count", "repeat_count", "peak_count", "peak_start")
