"""Column lists and schemas of the tables that the jobs read and write.

Listing columns keep the Spanish names used by the source site; see the README for a glossary.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DOUBLE_ARRAY = ArrayType(DOUBLE)


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw listing columns, in the order the crawler writes them.
RAW_COLUMNS = (
    "id",
    "link",
    "titulo",
    "descripcion",
    "tipo_propiedad",
    "idtipopropiedad",
    "barrio",
    "sub_barrio",
    "precio",
    "moneda",
    "expensas",
    "superficie_cubierta",
    "superficie_semicubierta",
    "superficie_total",
    "ambientes",
    "dormitorios",
    "banos",
    "cocheras",
    "antiguedad",
    "fecha_scrape",
)
SURFACE_COLUMNS = ("superficie_cubierta", "superficie_semicubierta", "superficie_total")
AD_ATTRIBUTES = (
    *SURFACE_COLUMNS,
    "ambientes",
    "dormitorios",
    "banos",
    "cocheras",
    "antiguedad",
)
RAW_NUMERIC_COLUMNS = ("precio", "expensas", *AD_ATTRIBUTES)

# Model features: six numeric columns, a presence indicator for each, and two ordinal-encoded categoricals.
NUMERIC_FEATURES = (
    "superficie_cubierta",
    "ambientes",
    "dormitorios",
    "banos",
    "antiguedad",
    "expensas_usd",
)
INDICATOR_FEATURES = {
    name: f"{name.removesuffix('_usd')}_informado" for name in NUMERIC_FEATURES
}
ORDINAL_FEATURES = {name: f"{name}_ordinal" for name in ("barrio", "tipo_propiedad")}
FEATURES = (*NUMERIC_FEATURES, *INDICATOR_FEATURES.values(), *ORDINAL_FEATURES.values())

RAW_LISTINGS = make_schema(line_no=LONG, **dict.fromkeys(RAW_COLUMNS, TEXT))

LISTING_PAGES = make_schema(
    page_id=LONG,
    crawl_id=LONG,
    segment=TEXT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)

FETCH_LOG = make_schema(
    fetch_id=LONG,
    crawl_id=LONG,
    segment=TEXT,
    page_no=INT,
    attempt=INT,
    ts=TIMESTAMP,
    http_status=INT,
    n_cards=INT,
    n_new=INT,
    any_feature=BOOLEAN,
)

CRAWL_SEGMENTS = make_schema(segment=TEXT, barrio_slug=TEXT, tipo_slug=TEXT)

FX_HISTORY = make_schema(line_no=LONG, fecha=TEXT, compra=TEXT, venta=TEXT)

FX_REPLIES = make_schema(
    reply_id=LONG, market=TEXT, fecha=TEXT, http_status=INT, body=TEXT
)

LISTING_ARCHIVE = make_schema(
    line_no=LONG,
    **dict.fromkeys(("id", "tipo_propiedad", "barrio", "sub_barrio", "moneda"), TEXT),
    **dict.fromkeys(("precio_usd", "expensas_usd", *AD_ATTRIBUTES), DOUBLE),
    fecha_scrape=TIMESTAMP,
)

_AD_HEADER = dict.fromkeys(("id", "titulo", "link", "barrio", "tipo_propiedad"), TEXT)

SCORED_LISTINGS = make_schema(
    line_no=LONG,
    **_AD_HEADER,
    ambientes=DOUBLE,
    precio_usd=DOUBLE,
    precio_predicho_usd=DOUBLE,
    fecha_prediccion=TEXT,
)

OPPORTUNITIES = make_schema(
    **_AD_HEADER,
    precio_usd=DOUBLE,
    precio_predicho_usd=DOUBLE,
    ratio_precio=DOUBLE,
    diferencia_usd=DOUBLE,
    diferencia_porcentual=DOUBLE,
    clasificacion=TEXT,
    modelo_version=TEXT,
    fecha_prediccion=TEXT,
    actualizado_en=TIMESTAMP,
)

VALUATION_REQUESTS = make_schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    tipo_propiedad=TEXT,
    barrio=TEXT,
    **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
    **dict.fromkeys(INDICATOR_FEATURES.values(), INT),
)

TRAINING_RUNS = make_schema(
    run_id=TEXT,
    experiment=TEXT,
    parent_run_id=TEXT,
    lifecycle=TEXT,
    started_at=TIMESTAMP,
    params=ArrayType(make_schema(param=TEXT, setting=TEXT)),
    metrics=ArrayType(make_schema(metric=TEXT, score=DOUBLE)),
)

TREE_NODE = make_schema(
    tree_no=INT,
    node_no=INT,
    feature_no=INT,
    threshold=DOUBLE,
    below_node=INT,
    other_node=INT,
    leaf=DOUBLE,
    cover=DOUBLE,
    gain=DOUBLE,
)

# ``details`` holds optional training run metadata as JSON; it is null for bundles written without the column.
MODEL_BUNDLES = make_schema(
    bundle_no=LONG,
    tipo_modelo=TEXT,
    fecha_exportacion=TEXT,
    metricas_test=make_schema(rmse_log=DOUBLE, rmse_usd=DOUBLE, r2=DOUBLE),
    features=ArrayType(TEXT),
    barrio_orden=ArrayType(TEXT),
    tipo_propiedad_orden=ArrayType(TEXT),
    imputador=make_schema(**dict.fromkeys(NUMERIC_FEATURES, DOUBLE)),
    base_score=DOUBLE,
    nodes=ArrayType(TREE_NODE),
    details=TEXT,
)

# Schemas by table name. Each table is stored as ``<name>.parquet`` in the data folder.
TABLES = {
    "raw_listings": RAW_LISTINGS,
    "listing_pages": LISTING_PAGES,
    "fetch_log": FETCH_LOG,
    "crawl_segments": CRAWL_SEGMENTS,
    "fx_history": FX_HISTORY,
    "fx_replies": FX_REPLIES,
    "listing_archive": LISTING_ARCHIVE,
    "scored_listings": SCORED_LISTINGS,
    "opportunities": OPPORTUNITIES,
    "valuation_requests": VALUATION_REQUESTS,
    "training_runs": TRAINING_RUNS,
    "model_bundles": MODEL_BUNDLES,
}
