"""Published outputs: ad hoc SQL answers and the offender report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import localize as L
from sentinela.functions.documents import mask_document
from sentinela.functions.text import cut_with_ellipsis, title_runs
from sentinela.operators.offenders import OFFENDER
from sentinela.operators.ranking import top_k
from sentinela.operators.reports import TOTAL_TYPE
from sentinela.plans.common import curated, dashboard_notices
from sentinela.sources import sql
from sentinela.sources.tables import fresh_dir

# The sample question the SQL box offers: notices and fines per state in the
# dashboard's default period.
EXAMPLE_QUERY = """
SELECT state, COUNT(*) AS notices, SUM(amount) AS total_amount
FROM notices
WHERE EXTRACT(YEAR FROM issued_at) IN (2024, 2025) AND state IS NOT NULL
GROUP BY state
ORDER BY notices DESC, state
"""


def run_sql(spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY) -> DataFrame:
    """A user's SELECT over the curated notices (view ``notices``)."""
    return sql.run_sql(spark, curated(spark, data_dir, extra=False), query)


def describe_notice_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that a SELECT over the curated notices can use."""
    return sql.describe_view(curated(spark, data_dir, extra=False))


def offender_report(notices: DataFrame, k: int = 10) -> DataFrame:
    """The top offenders by positive fines, ready to publish: names
    title-cased and cut, personal tax ids masked, totals as text."""
    kept = notices.where(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull() & (F.col("amount") > 0))
    totals = kept.groupBy(*OFFENDER).agg(F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"))
    ranked = top_k(totals, k, [F.desc("total_amount"), F.asc("offender_name"), F.asc("offender_doc")])
    return ranked.select(
        "rank",
        title_runs(cut_with_ellipsis("offender_name", 50)).alias("label"),
        mask_document("offender_doc").alias("document"),
        "total_amount",
        L.currency_long("total_amount").alias("total_text"),
    )


def publish_offender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2024-2025 top-10 offender report and read it back."""
    path = fresh_dir(spark, "offender-report")
    offender_report(dashboard_notices(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
