"""Small synthetic inputs shared across test modules."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

from fairlot.plans.rates import RateSources
from fairlot.schemas import (
    FEATURES,
    FX_HISTORY,
    MODEL_BUNDLES,
    NUMERIC_FEATURES,
    TABLES,
    TREE_NODE,
)
from tests.support import write_landing_file

RUN_TIME = datetime(2026, 7, 20, 1, tzinfo=UTC)

# A loft in USD with a whitespace-padded currency and a decimal comma; a country house in ARS, scraped late on the
# previous evening in local time; and a listing with a price but no property details.
RAW_ADS = [
    {
        "line_no": 1,
        "id": "1",
        "tipo_propiedad": "loft",
        "barrio": "Quenal",
        "precio": "318.500",
        "moneda": " Usd",
        "superficie_cubierta": "104,50 m²",
        "banos": "2 baños",
        "cocheras": "sin dato",
        "fecha_scrape": "2026-05-04 08:41",
    },
    {
        "line_no": 2,
        "id": "2",
        "tipo_propiedad": "quinta",
        "barrio": "Irupal",
        "precio": "$&nbsp;85.250.000",
        "moneda": "ARS",
        "expensas": "61.875,00",
        "superficie_cubierta": "1.040 m²",
        "dormitorios": "5",
        "fecha_scrape": "2026-05-03T22:15:00-03:00",
    },
    {
        "line_no": 3,
        "id": "3",
        "precio": "101300",
        "moneda": "USD",
        "fecha_scrape": "2026-05-04",
    },
]


def split(
    tree_no: int, node_no: int, feature: int, threshold: float, cover: float
) -> dict:
    """Build a split node whose children are numbered in binary heap order."""
    values = (
        tree_no,
        node_no,
        feature,
        threshold,
        2 * node_no + 1,
        2 * node_no + 2,
        None,
        cover,
        1.0,
    )
    return dict(zip(TREE_NODE.names, values, strict=True))


def make_leaf(tree_no: int, node_no: int, value: float, cover: float) -> dict:
    """Build a leaf node."""
    return dict.fromkeys(TREE_NODE.names) | {
        "tree_no": tree_no,
        "node_no": node_no,
        "leaf": value,
        "cover": cover,
    }


def bundle(number: int = 1, price: float = 95_000, **overrides) -> dict:
    """Build a model bundle that predicts ``price`` for a covered area below 100 m² and twice that otherwise."""
    return {
        "bundle_no": number,
        "tipo_modelo": "boosted",
        "fecha_exportacion": f"2026-07-{number:02d}T09:00:00+00:00",
        "features": list(FEATURES),
        "barrio_orden": ["Quenal"],
        "tipo_propiedad_orden": [],
        "imputador": dict.fromkeys(NUMERIC_FEATURES, 1.0),
        "base_score": math.log(price),
        "nodes": [
            split(0, 0, 0, 100, 4),
            make_leaf(0, 1, 0, 3),
            make_leaf(0, 2, math.log(2), 1),
        ],
    } | overrides


def write_bundles(base_dir: Path, *bundles: dict) -> str:
    """Append model bundles (bundle 1 by default) to ``base_dir/bundles`` and return that path."""
    return write_landing_file(
        base_dir / "bundles", bundles or [bundle()], MODEL_BUNDLES
    )


def write_rate_history(base_dir: Path) -> RateSources:
    """Write an exchange rate history with 1375 ARS per USD on the scrape date of ``RAW_ADS``."""
    return RateSources(
        write_landing_file(
            base_dir / "history",
            [{"line_no": 1, "fecha": "2026-05-04", "venta": "1375"}],
            FX_HISTORY,
        )
    )


def _make_training_ad(rng: random.Random, index: int) -> dict:
    """Generate a listing priced by size, neighborhood and property type.

    The data is skewed, with a third of the listings in one neighborhood, and some values are missing or invalid.
    """
    neighborhood = 0 if rng.random() < 1 / 3 else rng.randrange(1, 12)
    property_type = rng.choice(["casa", "ph", "ph", "loft"])
    covered_area = rng.randint(25, 220)
    base_price = (
        2000
        * covered_area
        * (0.5 + neighborhood / 6)
        * (1.2 if property_type == "casa" else 1)
    )
    listing = {
        "barrio": f"Barrio {neighborhood}",
        "tipo_propiedad": property_type,
        "precio_usd": round(base_price * rng.lognormvariate(0, 0.1), -3),
        "precio_predicho_usd": base_price,
        "superficie_cubierta": covered_area,
        "ambientes": 1 + covered_area // 60 + rng.randrange(3),
        "dormitorios": rng.randrange(4),
        "antiguedad": 7,
        "expensas_usd": rng.uniform(0, 300),
    }
    for name, value in listing.items():
        if rng.random() < 0.02:
            listing[name] = rng.choice(
                [None, "", " ñ🏠"]
                if isinstance(value, str)
                else [None, math.nan, math.inf, 0]
            )
    return listing | {
        "line_no": 3 * index - 100,
        "id": rng.choice([None, "", "7", *[str(index)] * 5]),
    }


def build_data_folder(data_dir: Path) -> str:
    """Write a training archive, the same listings in scored and raw form, and four bundles; return the directory."""
    rng = random.Random(9)
    listings = [_make_training_ad(rng, index) for index in range(2300)]
    listings += [
        listing | {"line_no": listing["line_no"] + 1} for listing in listings[:100]
    ]
    tables = {
        "listing_archive": listings,
        "scored_listings": listings,
        "raw_listings": [
            {name: listing[name] for name in ("line_no", "id", "barrio")}
            for listing in listings
        ],
        "model_bundles": [bundle(number) for number in (4, 1, 3, 2)],
    }
    for name, rows in tables.items():
        write_landing_file(data_dir / f"{name}.parquet", rows, TABLES[name])
    return str(data_dir)
