"""Dashboard panels and question-view summaries.

Every report is an aggregate followed, where it ranks, by a top-k. The
partial aggregate runs before the shuffle, so a dominant state, type or
company costs one partial row per map task rather than a skewed reducer.

Dashboard reports read the curated table (stripped text, blanks as null);
question-view reports read the prepared table (stripped text, blanks as '').
The functions accept ``by`` columns to compute one report per group (used to
answer many dashboard requests at once) and an optional ``weight`` column
holding pre-counted notices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.documents import has_cnpj_shape, has_cpf_shape
from sentinela.functions.text import title_runs
from sentinela.operators.ranking import global_positions, number_rows, top_k, total_over

TOTAL_TYPE = "decimal(28,2)"
UNASSESSED = "Sem avaliação feita"
UNASSESSED_CHAT = "Sem avaliação"


def _count(weight: str | None) -> Column:
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def _sum_amount(column: str = "amount") -> Column:
    return F.sum(column).cast(TOTAL_TYPE)


def overview_metrics(df: DataFrame) -> DataFrame:
    """Notice count, total fines (0 when none) and distinct municipality codes."""
    return df.agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(_sum_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
        F.countDistinct("municipality_code").alias("municipalities"),
    )


def coverage_totals(prepared: DataFrame) -> DataFrame:
    """Notice count, distinct states and distinct municipality names, exact."""
    return prepared.agg(
        F.count(F.lit(1)).alias("notices"),
        F.countDistinct("state").alias("states"),
        F.countDistinct("municipality").alias("municipalities"),
    )


def state_counts(df: DataFrame, k: int = 15, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Notices per state (null dropped), the k states with most notices."""
    counts = df.where(F.col("state").isNotNull()).groupBy(*by, "state").agg(_count(weight).alias("notices"))
    ranked = top_k(counts, k, [F.desc("notices"), F.asc("state")], by)
    return ranked.select(*by, "rank", "state", "notices")


def state_shares(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The k states with most rows, each as a percentage of those k."""
    counts = prepared.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("notices"))
    ranked = top_k(counts, k, [F.desc("notices"), F.asc("state")])
    share = F.lit(100.0) * F.col("notices") / total_over("notices")
    return ranked.select("rank", "state", "notices", share.alias("share"))


def municipality_label(name: str = "municipality", state: str = "state") -> Column:
    return F.concat(title_runs(name), F.lit(" ("), F.col(state), F.lit(")"))


def municipality_hotspots(
    df: DataFrame, k: int = 10, by: Sequence[str] = (), weight: str | None = None, by_name: bool = False
) -> DataFrame:
    """The k (code, name, state) groups with most notices, all three present.

    ``by_name`` groups on (name, state) only, for tables without codes;
    namesakes in one state then merge.
    """
    keys = ["municipality", "state"] if by_name else ["municipality_code", "municipality", "state"]
    kept = df.where(F.col("municipality").isNotNull() & F.col("state").isNotNull())
    if not by_name:
        kept = kept.where(F.col("municipality_code").isNotNull())
    counts = kept.groupBy(*by, *keys).agg(_count(weight).alias("notices"))
    ranked = top_k(counts, k, [F.desc("notices")] + [F.asc(c) for c in keys], by)
    return ranked.select(*by, "rank", *keys, municipality_label().alias("label"), "notices")


def municipality_hotspots_by_name(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The k (name, state) pairs with most rows; '' is kept as a value."""
    keys = ["municipality", "state"]
    kept = prepared.where(F.col("municipality").isNotNull() & F.col("state").isNotNull())
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("notices"))
    ranked = top_k(counts, k, [F.desc("notices"), F.asc("municipality"), F.asc("state")])
    return ranked.select("rank", *keys, municipality_label().alias("label"), "notices")


def fines_by_type(df: DataFrame, k: int = 10, by: Sequence[str] = (), amount: str = "amount") -> DataFrame:
    """Total fines per infraction type, zero and negative amounts included."""
    kept = df.where(F.col("infraction_type").isNotNull() & F.col(amount).isNotNull())
    sums = kept.groupBy(*by, "infraction_type").agg(_sum_amount(amount).alias("total_amount"))
    ranked = top_k(sums, k, [F.desc("total_amount"), F.asc("infraction_type")], by)
    return ranked.select(*by, "rank", "infraction_type", title_runs("infraction_type").alias("label"), "total_amount")


def fine_share_by_type(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Top k types by positive fines, as shares of the grand total of all types.

    The grand total and the type count come from a window over the per-type
    sums, an aggregate over a categorical column.
    """
    kept = prepared.where(
        F.col("infraction_type").isNotNull() & (F.col("infraction_type") != "") & (F.col("amount") > 0)
    )
    sums = kept.groupBy("infraction_type").agg(_sum_amount().alias("total_amount"))
    with_totals = sums.select(
        "infraction_type",
        "total_amount",
        total_over("total_amount").cast(TOTAL_TYPE).alias("grand_total"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("type_count"),
    )
    ranked = top_k(with_totals, k, [F.desc("total_amount"), F.asc("infraction_type")])
    share = F.lit(100.0) * F.col("total_amount").cast("double") / F.col("grand_total").cast("double")
    return ranked.select(
        "rank",
        "infraction_type",
        title_runs("infraction_type").alias("label"),
        "total_amount",
        share.alias("share"),
        "grand_total",
        "type_count",
    )


def _severity_order(label: str) -> Column:
    return (
        F.when(F.col("severity") == "Baixa", 0)
        .when(F.col("severity") == "Média", 1)
        .when(F.col("severity") == label, 2)
        .otherwise(3)
    )


def severity_distribution(
    df: DataFrame,
    missing_label: str = UNASSESSED,
    blank_is_missing: bool = False,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count and share per severity, unassessed notices labelled.

    Order: 'Baixa', 'Média', the unassessed label, then the other values by
    count descending and value ascending.
    """
    sev = F.col("severity")
    missing = sev.isNull() | (sev == "") if blank_is_missing else sev.isNull()
    labelled = df.select(*by, F.when(missing, F.lit(missing_label)).otherwise(sev).alias("severity"), *([weight] if weight else []))
    counts = labelled.groupBy(*by, "severity").agg(_count(weight).alias("notices"))
    share = F.lit(100.0) * F.col("notices") / total_over("notices", by)
    order = [_severity_order(missing_label), F.desc("notices"), F.asc("severity")]
    numbered = number_rows(counts.withColumn("share", share), order, by)
    return numbered.select(*by, "position", "severity", "notices", "share")


def status_counts(df: DataFrame, k: int = 10, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Notices per present status, top k, title-cased after grouping."""
    counts = df.where(F.col("status").isNotNull()).groupBy(*by, "status").agg(_count(weight).alias("notices"))
    ranked = top_k(counts, k, [F.desc("notices"), F.asc("status")], by)
    return ranked.select(*by, "rank", "status", title_runs("status").alias("label"), "notices")


def offender_kind_counts(df: DataFrame) -> DataFrame:
    """Notices (not offenders) by document shape: CPF, CNPJ or unidentified."""
    kept = df.where(F.col("offender_name").isNotNull() & F.col("offender_doc").isNotNull() & F.col("amount").isNotNull())
    cpf = has_cpf_shape("offender_doc")
    cnpj = has_cnpj_shape("offender_doc")
    return kept.agg(
        F.count_if(cpf).alias("cpf_notices"),
        F.count_if(~cpf & cnpj).alias("cnpj_notices"),
        F.count_if(~cpf & ~cnpj).alias("unidentified_notices"),
    )


def monthly_counts(df: DataFrame, year: int) -> DataFrame:
    """Notices per month of one year, for the months that have any."""
    return (
        df.where(F.col("year") == int(year))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("notices"))
        .orderBy("month")
    )


def distinct_values(df: DataFrame, column: str, drop_blank: bool = True) -> DataFrame:
    """Sorted distinct non-null values of a column (blanks dropped if asked)."""
    c = F.col(column)
    kept = df.where(c.isNotNull())
    if drop_blank:
        kept = kept.where(F.regexp_replace(c.cast("string"), r"(?U)\s", "") != "")
    values = kept.select(c.alias("value")).distinct()
    return global_positions(values, ["value"]).select("position", "value")


def state_year_matrix(curated: DataFrame) -> DataFrame:
    """Notices and fines per (state, issue year), with each state's share of
    the year's notices; the table behind a state-by-year heat map."""
    kept = curated.where(F.col("state").isNotNull() & F.col("year").isNotNull())
    cells = kept.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(_sum_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
    )
    share = F.lit(100.0) * F.col("notices") / total_over("notices", ["year"])
    return cells.select("state", "year", "notices", "total_amount", share.alias("year_share"))


def municipality_trend(curated: DataFrame) -> DataFrame:
    """Notices and fines per municipality code and issue month, with the
    change in notices from the code's previous month with notices.

    Aggregated per (code, month) first, so the per-code window sees at most
    one row per month even for the busiest municipality.
    """
    kept = curated.where(F.col("municipality_code").isNotNull() & F.col("issued_at").isNotNull())
    monthly = kept.groupBy("municipality_code", "year", "month").agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(_sum_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
    )
    w = Window.partitionBy("municipality_code").orderBy("year", "month")
    previous = F.lag("notices").over(w)
    return monthly.select(
        "municipality_code", "year", "month", "notices", "total_amount",
        previous.alias("previous_notices"),
        (F.col("notices") - previous).alias("change"),
    )


def heat_map_grid(curated: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Notices and fines per map cell, named by its south-west corner.
    Notices without coordinates on the globe are left out."""
    kept = curated.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    corner = lambda c: (F.floor(F.col(c) * cells_per_degree) / cells_per_degree).cast("decimal(5,2)").alias(f"cell_{c}")
    return kept.groupBy(corner("lat"), corner("lon")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(_sum_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
    )


def enforcement_cube(curated: DataFrame) -> DataFrame:
    """Notices, fines and yearly growth in fines per year, split by state, by
    infraction type, by both and by neither. ``by_state`` and ``by_type`` tell
    a subtotal from the group of a null state or type."""
    keys = ["state", "infraction_type"]
    groups = curated.where(F.col("year").isNotNull()).groupingSets(
        [["year"], ["year", "state"], ["year", "infraction_type"], ["year", *keys]], "year", *keys
    ).agg(
        (F.grouping("state") == 0).alias("by_state"),
        (F.grouping("infraction_type") == 0).alias("by_type"),
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(_sum_amount(), F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
    )
    # At most one row per year and group reaches this window.
    w = Window.partitionBy("by_state", "by_type", *keys).orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_amount").over(w))
    growth = F.lit(100.0) * (F.col("total_amount") - previous).cast("double") / previous.cast("double")
    return groups.select(
        "year", "by_state", "state", "by_type", "infraction_type", "notices", "total_amount",
        F.when(previous > 0, growth).alias("amount_growth"),
    )


def type_mix_by_state(curated: DataFrame) -> DataFrame:
    """Each infraction type's share of its state's notices and positive fines."""
    kept = curated.where(F.col("state").isNotNull() & F.col("infraction_type").isNotNull())
    fines = F.sum(F.when(F.col("amount") > 0, F.col("amount"))).cast(TOTAL_TYPE)
    mix = kept.groupBy("state", "infraction_type").agg(
        F.count(F.lit(1)).alias("notices"), F.coalesce(fines, F.lit(0).cast(TOTAL_TYPE)).alias("total_amount")
    )
    all_fines = total_over("total_amount", ["state"]).cast("double")
    return mix.select(
        "state", "infraction_type", "notices",
        (F.lit(100.0) * F.col("notices") / total_over("notices", ["state"])).alias("notice_share"),
        "total_amount",
        F.when(all_fines > 0, F.lit(100.0) * F.col("total_amount").cast("double") / all_fines).alias("fine_share"),
    )
