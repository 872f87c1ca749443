"""Feature engineering: log-transformed target, ordinal encoding by median price, and median imputation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    struct,
    when,
)

from fairlot.functions.numbers import finite
from fairlot.operators.distributions import approx_quantile, medians
from fairlot.operators.frames import create_dataframe, explode_variants, require_columns
from fairlot.operators.keys import MAX_BROADCAST_BYTES, Lookup
from fairlot.operators.ordering import with_row_number
from fairlot.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    ORDINAL_FEATURES,
    INDICATOR_FEATURES,
    NUMERIC_FEATURES,
    TEXT,
    make_schema,
)
from fairlot.workspace import materialize_with_metrics

# Asking prices below this are placeholders rather than real offers.
PRICE_FLOOR = 1000
TARGET = "log_precio_usd"
UNKNOWN_CODE = -1

_CODES_SCHEMA = make_schema(column_name=TEXT, category=TEXT, code=INT)


def filter_valid_prices(ads: DataFrame, min_price: float = PRICE_FLOOR) -> DataFrame:
    """Return the ads with a finite ``precio_usd`` of at least ``min_price``."""
    require_columns(ads, ["precio_usd"])
    return ads.filter((col("precio_usd") >= min_price) & (col("precio_usd") < math.inf))


def prices_by_category(ads: DataFrame) -> DataFrame:
    """Unpivot the ordinal features into ``column_name`` and non-null ``category``, with the ad's price as ``value``."""
    prices = ads.withColumn("value", col("precio_usd"))
    return prices.unpivot(
        "value", list(ORDINAL_FEATURES), "column_name", "category"
    ).filter("category IS NOT NULL")


def _encode_by_median(category_medians: DataFrame) -> DataFrame:
    ranked = with_row_number(
        category_medians, ["column_name"], ["median", "category"], "code"
    )
    return ranked.withColumn("code", expr("int(code - 1)"))


def category_order(ads: DataFrame, exact: bool = True) -> DataFrame:
    """Return ``n``, the ``median`` price and the ordinal ``code`` (0 = cheapest) of each area and property type."""
    return _encode_by_median(
        medians(prices_by_category(ads), ["column_name", "category"], "value", exact)
    )


def approx_fill_values(ads: DataFrame) -> DataFrame:
    """Compute the non-missing count, missing count and approximate median of each numeric feature."""
    values = ads.unpivot([], list(NUMERIC_FEATURES), "column_name", "value").withColumn(
        "value", finite("value")
    )
    return values.groupBy("column_name").agg(
        count("value").alias("n"),
        count_if(isnull("value")).alias("n_missing"),
        approx_quantile("value", 0.5).alias("median_estimate"),
    )


@dataclass(frozen=True)
class Preprocessing:
    """Parameters fitted on training ads: an ordinal code per category and a fill value per numeric feature."""

    codes: Lookup
    fill_values: Mapping[str, float | None]

    @classmethod
    def fit(cls, ads: DataFrame, exact: bool = True) -> Self:
        """Fit on ads with valid prices. All medians, exact or approximate, are computed in a single pass."""
        numeric_values = [
            {"column_name": name, "category": "", "value": finite(name)}
            for name in NUMERIC_FEATURES
        ]
        prices = [
            {"column_name": name, "category": col(name), "value": col("precio_usd")}
            for name in ORDINAL_FEATURES
        ]
        values = ads.select(explode_variants(numeric_values + prices)).filter(
            "category IS NOT NULL"
        )

        is_numeric = col("column_name").isin(*NUMERIC_FEATURES)
        medians_df, metrics = materialize_with_metrics(
            medians(values, ["column_name", "category"], "value", exact),
            fill_values=collect_list(when(is_numeric, struct("column_name", "median"))),
        )
        codes = Lookup.measured(
            _encode_by_median(medians_df.filter(~is_numeric)).select(
                _CODES_SCHEMA.names
            )
        )
        return cls(
            codes, dict.fromkeys(NUMERIC_FEATURES) | dict(metrics["fill_values"])
        )

    @classmethod
    def from_orders(
        cls,
        spark: SparkSession,
        category_orders: Mapping[str, Sequence[str]],
        fill_values: Mapping[str, float | None],
    ) -> Self:
        """Build an instance from each column's categories, cheapest first, and the fill values."""
        codes = [
            {"column_name": name, "category": category, "code": code}
            for name, categories in category_orders.items()
            for code, category in enumerate(categories)
        ]
        n_bytes = sum(len(str(entry).encode()) for entry in codes)
        return cls(
            Lookup(
                create_dataframe(spark, codes, _CODES_SCHEMA),
                n_bytes <= MAX_BROADCAST_BYTES,
            ),
            fill_values,
        )

    def orders(self) -> dict[str, list[str]]:
        """Collect each column's categories, cheapest first. Model exports use this format if the code lookup is small."""
        codes = sorted(self.codes.entries.collect(), key=lambda entry: entry.code)
        return {
            name: [entry.category for entry in codes if entry.column_name == name]
            for name in ORDINAL_FEATURES
        }

    def with_codes(self, ads: DataFrame) -> DataFrame:
        """Add the ordinal-encoded columns. Null and unseen categories get ``UNKNOWN_CODE``."""
        for name, encoded_name in ORDINAL_FEATURES.items():
            column_codes = self.codes.entries.filter(col("column_name") == name)
            column_codes = column_codes.selectExpr(
                f"category AS {name}", f"code AS {encoded_name}"
            )
            ads = replace(self.codes, entries=column_codes).attach(ads, [name])
        return ads.fillna(UNKNOWN_CODE, list(ORDINAL_FEATURES.values()))

    def feature_columns(self, ads: DataFrame) -> dict[str, Column]:
        """Return the expression for each feature, to be evaluated against ``with_codes(ads)``.

        Existing presence indicators are preserved; missing or null ones are derived from the value.
        """
        features = {name: col(name) for name in ORDINAL_FEATURES.values()}
        for name, indicator in INDICATOR_FEATURES.items():
            value = finite(name)
            is_present = isnotnull(value).cast("int")
            features[name] = coalesce(value, lit(self.fill_values[name]))
            features[indicator] = (
                coalesce(indicator, is_present)
                if indicator in ads.columns
                else is_present
            )
        return features

    def matrix(
        self, ads: DataFrame, passthrough_columns: Sequence[str] = ("line_no",)
    ) -> DataFrame:
        """Build the feature matrix for ads with valid prices: ``passthrough_columns``, features, price and log price."""
        features = self.with_codes(ads).withColumns(
            {**self.feature_columns(ads), TARGET: log("precio_usd")}
        )
        return features.select(*passthrough_columns, *FEATURES, "precio_usd", TARGET)

    def as_table(self) -> DataFrame:
        """Serialize the codes and fill values to a DataFrame that ``from_table`` can load."""
        fills = (
            {"column_name": name, "fill_value": value}
            for name, value in self.fill_values.items()
        )
        fills = create_dataframe(
            self.codes.entries.sparkSession,
            fills,
            make_schema(column_name=TEXT, fill_value=DOUBLE),
        )
        return self.codes.entries.unionByName(fills, allowMissingColumns=True)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load an instance from the output of ``as_table``."""
        is_numeric = col("column_name").isin(*NUMERIC_FEATURES)
        fill_values = (
            df.filter(is_numeric)
            .select("column_name", "fill_value")
            .take(len(NUMERIC_FEATURES))
        )
        return cls(
            Lookup.measured(df.filter(~is_numeric).select(_CODES_SCHEMA.names)),
            dict(fill_values),
        )


def check_code_order(ads: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Compute the median price per column and code, flagging medians below that of the previous code.

    Non-monotonic medians indicate model drift. Each window partition holds only one row per code of the model.
    """
    encoded = preprocessing.with_codes(ads).withColumns(
        {name: col(code) for name, code in ORDINAL_FEATURES.items()}
    )
    prices = encoded.unpivot(
        "precio_usd", list(ORDINAL_FEATURES), "column_name", "code"
    )
    code_medians = medians(
        prices, ["column_name", "code"], "precio_usd"
    ).withColumnRenamed("median", "median_usd")
    column_window = Window.partitionBy("column_name")
    known_code_median = when(col("code") != UNKNOWN_CODE, col("median_usd"))
    return (
        code_medians.withColumn(
            "previous_median_usd",
            lag(known_code_median).over(column_window.orderBy("code")),
        )
        .withColumn("falls", expr("(median_usd < previous_median_usd) IS TRUE"))
        .withColumn("monotone", ~bool_or("falls").over(column_window))
    )
