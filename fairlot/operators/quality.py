"""Read-only data quality checks for rule violations, missing values and duplicates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
)

from fairlot.functions.numbers import percentage
from fairlot.functions.text import null_if_empty
from fairlot.functions.times import utc_date
from fairlot.operators.frames import explode_variants
from fairlot.operators.keys import filter_valid_ids
from fairlot.schemas import SURFACE_COLUMNS

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count below 1 percent.
_SKETCH_BITS = 14


class Rule(NamedTuple):
    """A data quality rule, violated when the SQL predicate ``<column> <violation>`` is true for any of ``columns``."""

    description: str
    columns: tuple[str, ...]
    violation: str


RULES = {
    "precio_positivo": Rule("prices are above 0", ("precio", "precio_usd"), "<= 0"),
    "superficie_positiva": Rule("surfaces are above 0", SURFACE_COLUMNS, "<= 0"),
    "ambientes_minimos": Rule("there is at least one room", ("ambientes",), "< 1"),
}


def violation_counts(curated_df: DataFrame) -> dict[str, Column]:
    """Return an aggregate expression per rule that counts violating rows, ignoring nulls and missing columns."""

    def build_predicate(rule: Rule) -> str:
        return (
            " OR ".join(
                f"{name} {rule.violation}"
                for name in rule.columns
                if name in curated_df.columns
            )
            or "false"
        )

    return {name: count_if(expr(build_predicate(rule))) for name, rule in RULES.items()}


def rule_report(curated_df: DataFrame) -> DataFrame:
    """Compute the count and percentage of violating rows for each rule in a single pass."""
    counts_df = curated_df.agg(
        F.count("*").alias("n_rows"),
        *(count.alias(name) for name, count in violation_counts(curated_df).items()),
    )
    per_rule = explode_variants(
        {
            "regla": name,
            "descripcion": rule.description,
            "registros_invalidos": col(name),
        }
        for name, rule in RULES.items()
    )
    violation_pct = bround(percentage(col("registros_invalidos"), col("n_rows")), 2)
    return counts_df.select(per_rule, "n_rows").withColumn(
        "porcentaje", coalesce(violation_pct, lit(0.0))
    )


def daily_quality(curated_df: DataFrame) -> DataFrame:
    """Count ads, missing USD prices and violations of each rule per UTC scrape date."""
    violations = violation_counts(curated_df)
    return curated_df.groupBy(utc_date("fecha_scrape").alias("scrape_date")).agg(
        F.count("*").alias("n_ads"),
        count_if(isnull("precio_usd")).alias("n_without_usd"),
        violations["precio_positivo"].alias("n_bad_price"),
        violations["superficie_positiva"].alias("n_bad_area"),
        violations["ambientes_minimos"].alias("n_bad_rooms"),
    )


def missing_counts(df: DataFrame) -> dict[str, Column]:
    """Return aggregates counting nulls, empty strings and non-finite numbers in each column except ``line_no``."""
    templates = {"string": "`{}` != ''", "double": "abs(`{}`) < double('inf')"}
    checks = {
        name: templates.get(dtype, "`{}` IS NOT NULL").format(name)
        for name, dtype in df.dtypes
        if name != "line_no"
    }
    return {
        name: expr(f"count(if({check}, NULL, 1))") for name, check in checks.items()
    }


def missing_profile(df: DataFrame) -> DataFrame:
    """Profile each column's data type and its count and percentage of missing values in a single pass."""
    count_exprs = missing_counts(df)
    totals_df = df.agg(
        F.count("*").alias("n_rows"), array(*count_exprs.values()).alias("counts")
    )
    dtypes = dict(df.dtypes)
    return totals_df.select(
        "n_rows", posexplode("counts").alias("position", "n_missing")
    ).select(
        get(lit(list(count_exprs)), "position").alias("column_name"),
        get(lit([dtypes[name] for name in count_exprs]), "position").alias("data_type"),
        "n_rows",
        "n_missing",
        bround(percentage(col("n_missing"), col("n_rows")), 2).alias("missing_pct"),
    )


def duplicate_report(raw_df: DataFrame) -> DataFrame:
    """Return a single-row summary of duplicate ids and duplicate rows, ignoring line number and scrape time.

    Rows are compared by SHA-256 hash to avoid shuffling long descriptions. Empty strings are treated as null.
    """
    content_cols = [
        null_if_empty(name).alias(name)
        for name in raw_df.columns
        if name not in ("line_no", "fecha_scrape")
    ]
    digest = unhex(sha2(to_json(struct(*content_cols)), 256))
    versions_df = raw_df.groupBy(
        null_if_empty("id").alias("id"), digest.alias("digest")
    ).count()
    id_counts_df = versions_df.groupBy("id").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return id_counts_df.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows) FILTER (WHERE id IS NULL), 0) AS missing_ids",
        "count(id) AS distinct_ids",
        "coalesce(sum(n_rows - 1), 0) AS duplicate_ids",
        "coalesce(sum(n_rows - n_versions), 0) AS duplicate_rows",
    )


def expand_overall_and_area(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Emit each row's ``columns`` once with ``dimension`` and ``category`` "all", and once for its area, if any."""
    groups = explode_variants(
        [
            {"dimension": "all", "category": "all"},
            {"dimension": "barrio", "category": col("barrio")},
        ]
    )
    return df.select(groups, *columns).filter("category IS NOT NULL")


def estimated_distinct_ads(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct ids and the duplicate rate, overall and per area, using HyperLogLog to avoid shuffling ids."""
    estimate = hll_sketch_estimate(hll_sketch_agg("id", _SKETCH_BITS))
    grouped = expand_overall_and_area(filter_valid_ids(raw_df), "id").groupBy(
        "dimension", "category"
    )
    counts_df = grouped.agg(
        F.count("*").alias("n_rows"),
        least(estimate, F.count("*")).alias("distinct_ads"),
    )
    return counts_df.withColumn("repeat_share", expr("1 - distinct_ads / n_rows"))
