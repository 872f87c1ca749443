"""Opportunity store operations: building records, finding unprocessed ads, and pagination."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    nanvl,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from fairlot.functions.times import to_utc_or_now
from fairlot.operators.frames import create_dataframe
from fairlot.operators.keys import first_per_key, filter_valid_ids
from fairlot.operators.offers import DEFAULT_THRESHOLD_PCT, classify_by_difference
from fairlot.operators.ordering import with_row_number
from fairlot.schemas import INT, OPPORTUNITIES, make_schema

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100
# Pages up to this depth use a per-partition top-N; deeper pages need a distributed sort.
MAX_SHALLOW_DEPTH = 2000


def to_opportunities(
    scored: DataFrame,
    model_version: str,
    run_time: datetime,
    threshold_pct: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Classify scored ads and project them to the store's schema. The result has no NaN or infinite values."""
    audit_columns = {
        "modelo_version": lit(model_version),
        "actualizado_en": lit(to_utc_or_now(run_time)),
    }
    return (
        classify_by_difference(scored, threshold_pct)
        .withColumns(audit_columns)
        .select(OPPORTUNITIES.names)
    )


def get_unprocessed_ads(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first raw row for each id not in ``existing``, with the id's row count as ``n_lines``."""
    deduplicated = first_per_key(
        filter_valid_ids(raw), ["id"], ["line_no"], count_as="n_lines"
    )
    return deduplicated.join(existing.select("id"), "id", "left_anti")


def look_up_ads(store: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return one row per distinct valid id in ``requested_ids``, with the stored columns and a ``found`` flag."""
    ids = filter_valid_ids(requested_ids).select("id").distinct()
    return ids.join(store.withColumn("found", lit(True)), "id", "left").fillna(
        {"found": False}
    )


def _listing_order() -> list[Column | str]:
    return [nanvl("diferencia_porcentual", lit(None)).desc_nulls_last(), "id"]


@dataclass(frozen=True)
class PageRequest:
    """An offset pagination request, optionally filtered by class or area."""

    clasificacion: str | None = None
    barrio: str | None = None
    limit: int = DEFAULT_PAGE_SIZE
    offset: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_PAGE_SIZE:
            raise ValueError(
                f"limit must be between 1 and {MAX_PAGE_SIZE}, not {self.limit}"
            )
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, but is {self.offset}")

    @property
    def filters(self) -> tuple[tuple[str, str], ...]:
        """The active equality filters, as ``(column, value)`` pairs."""
        filter_values = {"clasificacion": self.clasificacion, "barrio": self.barrio}
        return tuple(
            (name, value) for name, value in filter_values.items() if value is not None
        )

    @property
    def depth(self) -> int:
        """The rank of the page's last row."""
        return self.offset + self.limit


def _apply_filters(store: DataFrame, filters: Iterable[tuple[str, str]]) -> DataFrame:
    return reduce(
        DataFrame.where, (col(name) == value for name, value in filters), store
    )


def _rank_top_n(store: DataFrame, depth: int) -> DataFrame:
    order_by = _listing_order()
    if depth > MAX_SHALLOW_DEPTH:
        return with_row_number(store, [], order_by, "rank_no")
    return (
        store.orderBy(order_by)
        .limit(depth)
        .withColumn("rank_no", row_number().over(Window.orderBy(order_by)))
    )


def list_pages(store: DataFrame, requests: Mapping[str, PageRequest]) -> DataFrame:
    """Return the rows of each page with their ``request`` name and ``rank_no``, ranked most undervalued first.

    Requests with the same filters share one scan.
    """
    page_dfs = []
    for filters in dict.fromkeys(request.filters for request in requests.values()):
        group = {
            name: request
            for name, request in requests.items()
            if request.filters == filters
        }
        ranked = _rank_top_n(
            _apply_filters(store, filters),
            max(request.depth for request in group.values()),
        )
        rank = col("rank_no").cast("long")
        request_names = array(
            *(
                when(rank.between(page.offset + 1, page.depth), name)
                for name, page in group.items()
            )
        )
        page_dfs.append(
            ranked.select(
                explode(array_compact(request_names)).alias("request"),
                rank,
                *store.columns,
            )
        )
    return reduce(DataFrame.union, page_dfs)


def list_page(store: DataFrame, **request_kwargs) -> DataFrame:
    """Return one page of the store. Keyword arguments are passed to ``PageRequest``."""
    return list_pages(store, {"page": PageRequest(**request_kwargs)}).drop("request")


class Cursor(NamedTuple):
    """A keyset pagination cursor, which need not match a stored ad. Null and NaN percentages are equal and sort last."""

    percentage: float | None
    id: str

    def text(self) -> str:
        """Serialize the cursor to JSON, such as ``[-12.5, "1040"]``."""
        return json.dumps(self)

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a cursor from its JSON representation."""
        match json.loads(text):
            case [int() | float() | None as percentage, str() as ad_id]:
                return cls(percentage, ad_id)
        raise ValueError(
            f'a cursor is a percentage or null and an id, such as [-12.5, "1040"], not {text}'
        )


class Page(NamedTuple):
    """A page of ads with a 1-based ``row_no``. ``next_cursor`` is the last ad's cursor, or the input cursor if empty."""

    rows: DataFrame
    next_cursor: Cursor | None


def get_page_after(
    store: DataFrame,
    cursor: Cursor | None = None,
    clasificacion: str | None = None,
    barrio: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
) -> Page:
    """Return the next ``limit`` ads after ``cursor``, optionally filtered by class or area.

    The cursor is pushed down as a scan filter and each task returns its top rows, so even deep pages avoid a full
    sort. Ads with a null or NaN percentage are only scanned once the others are exhausted: Parquet statistics do not
    cover NaN, so a predicate that matches it cannot be pushed down.
    """
    filtered = _apply_filters(store, PageRequest(clasificacion, barrio, limit).filters)
    percentage = col("diferencia_porcentual")
    id_after_cursor = col("id") > cursor.id if cursor else lit(True)
    is_pct_missing = percentage.isNull() | percentage.isNaN()
    cursor_pct = cursor.percentage if cursor else math.inf
    if cursor_pct is None or math.isnan(cursor_pct):
        predicates = [is_pct_missing & id_after_cursor]
    else:
        # Adding 0.0 normalizes negative zero, which Parquet orders below positive zero.
        predicates = [
            (percentage <= cursor_pct + 0.0)
            & ((percentage < cursor_pct + 0.0) | id_after_cursor),
            is_pct_missing,
        ]

    ads = []
    for predicate in predicates:
        if remaining := limit - len(ads):
            ads += (
                filtered.filter(predicate)
                .orderBy(_listing_order())
                .limit(remaining)
                .toArrow()
                .to_pylist()
            )
    records = (ad | {"row_no": row_no} for row_no, ad in enumerate(ads, 1))
    page_df = create_dataframe(
        store.sparkSession,
        records,
        StructType([*make_schema(row_no=INT), *store.schema]),
    )
    return Page(
        page_df,
        Cursor(ads[-1]["diferencia_porcentual"], ads[-1]["id"]) if ads else cursor,
    )


def assign_page_numbers(
    store: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute each stored ad's rank and page number overall, within its class and within its area."""
    ranked = store.select("id", "clasificacion", "barrio", "diferencia_porcentual")
    for prefix, group_by in {
        "": [],
        "class_": ["clasificacion"],
        "area_": ["barrio"],
    }.items():
        ranked = with_row_number(ranked, group_by, _listing_order(), "_rank")
        rank = when(isnotnull(group_by[0]), col("_rank")) if group_by else col("_rank")
        ranked = ranked.withColumns(
            {f"{prefix}rank_no": rank, f"{prefix}page_no": ceil(rank / page_size)}
        )
        ranked = ranked.drop("_rank")
    return ranked
