"""How counts develop over days and months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # 2^14 registers: a standard error of 0.8%


def status_timeline(versions: DataFrame, issued: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Notices and fines per processing status at the end of each day.

    ``versions`` holds the states notices were in and from when to when,
    ``issued`` (notice_no, issued_at) the time before which a notice doesn't
    count. Each version adds to its status on the day it begins and takes off on
    the day it ends, so days and versions are never paired: the sums of those
    steps, at most one row a day and status, are added up over the days.
    """
    start = F.greatest(F.to_date("valid_from"), F.to_date("issued_at"), F.lit(first_day))
    end = F.least(F.to_date("valid_to"), F.lit(last_day + dt.timedelta(days=1)))
    spans = versions.join(issued.select("notice_no", "issued_at"), "notice_no", "left").select("status", "amount", start.alias("start"), end.alias("end")).where("start < end")
    step = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("n"), (F.coalesce("amount", F.lit(0)) * sign).cast("decimal(18,2)").alias("amount"))
    steps = spans.select("status", F.inline(F.array(step("start", 1), step("end", -1)))).groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    days = Window.partitionBy("status").orderBy("day")
    until = F.coalesce(F.lead("day").over(days), F.lit(last_day + dt.timedelta(days=1)))
    levels = steps.select("status", "day", until.alias("until"), F.sum("n").over(days).alias("notices"), F.sum("amount").over(days).cast("decimal(28,2)").alias("total_amount"))
    standing = levels.where((F.col("notices") > 0) & (F.col("day") < F.col("until")))
    return standing.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "status", "notices", "total_amount")


def offender_reach(curated: DataFrame, months: int = 12) -> DataFrame:
    """Notices, different offenders and different municipalities per state over
    the ``months`` up to each month; a null state covers the whole country.

    Different ones can't be added up over months, so every month keeps a sketch
    of them, and sketches can be united. Their estimates have a standard error
    of 0.8%, so one off by 5% is practically ruled out.
    """
    month = F.trunc("issued_at", "month").alias("month")
    offender = F.when(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull(), F.to_json(F.struct("offender_name", "offender_doc")))
    cells = curated.where("issued_at is not null").groupBy("state", month).agg(
        F.count("*").alias("notices"), F.hll_sketch_agg(offender, SKETCH_SIZE).alias("offenders"),
        F.hll_sketch_agg("municipality_code", SKETCH_SIZE).alias("municipalities"),
    )
    country = cells.withColumn("state", F.lit(None).cast("string"))
    last = F.broadcast(cells.agg(F.max("month").alias("last")))
    every = cells.where("state is not null").unionByName(country)
    ahead = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    windows = every.withColumn("month", ahead).join(last, F.col("month") <= F.col("last"))
    size = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("double").alias(c)
    return windows.groupBy("state", "month").agg(F.sum("notices").alias("notices"), size("offenders"), size("municipalities"))
