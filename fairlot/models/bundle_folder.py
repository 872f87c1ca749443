"""Read and write a bundle as a serving folder of four JSON files, the format used by XGBoost-based services."""

import json
import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from fairlot.models.bundle import ModelBundle
from fairlot.models.xgboost_json import serialize_forest, read_forest
from fairlot.operators.features import Preprocessing
from fairlot.schemas import FEATURES, MODEL_BUNDLES, ORDINAL_FEATURES, NUMERIC_FEATURES
from fairlot.sources import files

# The files of a serving folder; only the metadata file is optional.
MODEL_FILE = "modelo_xgboost.json"
PREPROCESSING_FILE = "preprocesamiento.json"
FEATURES_FILE = "features.json"
METADATA_FILE = "metadata.json"
REQUIRED_FILES = (MODEL_FILE, PREPROCESSING_FILE, FEATURES_FILE)

# Metadata keys that map to dedicated bundle fields, and the model type to use when none is specified.
_KIND = "tipo_modelo"
_EXPORTED_AT = "fecha_exportacion"
_TEST_METRICS = "metricas_xgboost_test"
_DEFAULT_MODEL_TYPE = "modelo"


def is_bundle_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a serving folder, even an incomplete one."""
    return any(files.exists(spark, f"{path}/{name}") for name in REQUIRED_FILES)


def read_bundle_folder(spark: SparkSession, folder: str) -> ModelBundle:
    """Load a bundle from a serving folder. It predicts in single precision to match the model file.

    Raises ``FileNotFoundError`` if a required file is missing, and ``ValueError`` if a file is invalid.
    """
    for name in REQUIRED_FILES:
        files.require_exists(spark, f"{folder}/{name}")

    def read_json(name: str, parser: Callable[[Any], Any]) -> Any:
        try:
            return parser(json.loads(files.read_text(spark, f"{folder}/{name}")))
        except (AttributeError, LookupError, TypeError, ValueError) as error:
            raise ValueError(f"{folder}/{name} is unreadable: {error!r}") from error

    features = read_json(FEATURES_FILE, _validate_features)
    orders, fill_values = read_json(PREPROCESSING_FILE, _parse_preprocessing)
    metadata = (
        read_json(METADATA_FILE, _parse_metadata)
        if files.exists(spark, f"{folder}/{METADATA_FILE}")
        else _parse_metadata({})
    )
    unimputed_features = [name for name, value in fill_values.items() if value is None]
    forest = read_forest(spark, f"{folder}/{MODEL_FILE}", features, unimputed_features)
    return ModelBundle(
        forest,
        Preprocessing.from_orders(spark, orders, fill_values),
        features,
        **metadata,
    )


def _validate_unique_strings(values: Any) -> list[str]:
    if not isinstance(values, list) or len(
        {value for value in values if isinstance(value, str)}
    ) < len(values):
        raise ValueError("expected a list of distinct texts")
    return values


def _validate_features(names: Any) -> list[str]:
    if unknown := set(_validate_unique_strings(names)) - set(FEATURES):
        raise ValueError(f"unknown features {', '.join(sorted(unknown))}")
    return names


def _parse_numbers(raw_values: dict, names: list[str]) -> dict[str, float | None]:
    values = {name: raw_values.get(name) for name in names}
    return {
        name: None if value is None or math.isnan(value) else float(value)
        for name, value in values.items()
    }


def _parse_preprocessing(content: dict) -> tuple[dict, dict]:
    orders = {
        name: _validate_unique_strings(content["ordenes"].get(name, []))
        for name in ORDINAL_FEATURES
    }
    return orders, _parse_numbers(content["imputador"], list(NUMERIC_FEATURES))


def _parse_metadata(metadata: dict) -> dict[str, Any]:
    model_type, exported_at, metrics = (
        metadata.pop(key, None) for key in (_KIND, _EXPORTED_AT, _TEST_METRICS)
    )
    return {
        "kind": _DEFAULT_MODEL_TYPE if model_type is None else str(model_type),
        "exported_at": None if exported_at is None else str(exported_at),
        "test_metrics": metrics
        and _parse_numbers(metrics, MODEL_BUNDLES["metricas_test"].dataType.names),
        "details": metadata or None,
    }


def write_bundle_folder(spark: SparkSession, bundle: ModelBundle, folder: str) -> None:
    """Write a new serving folder atomically. The metadata file is omitted if the bundle has no metadata."""
    if not bundle.preprocessing.codes.small:
        raise ValueError(
            "the bundle has too many categories for a JSON file; save it as a chain of stages instead"
        )
    fill_values = {
        name: value
        for name, value in bundle.preprocessing.fill_values.items()
        if value is not None
    }
    fields = {
        _KIND: bundle.kind,
        _EXPORTED_AT: bundle.exported_at,
        _TEST_METRICS: bundle.test_metrics,
    }
    contents = {
        MODEL_FILE: serialize_forest(bundle.forest, bundle.features),
        PREPROCESSING_FILE: {
            "ordenes": bundle.preprocessing.orders(),
            "imputador": fill_values,
        },
        FEATURES_FILE: list(bundle.features),
    }
    if metadata := {
        **(bundle.details or {}),
        **{key: value for key, value in fields.items() if value is not None},
    }:
        contents[METADATA_FILE] = metadata

    def write_files(staging_dir: str) -> None:
        for name, content in contents.items():
            files.create_text_file(
                spark, f"{staging_dir}/{name}", json.dumps(content, ensure_ascii=False)
            )

    files.create_atomically(spark, folder, write_files)
