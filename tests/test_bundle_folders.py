"""Tests for importing and exporting XGBoost-compatible model serving folders."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from fairlot.models.bundle_folder import (
    METADATA_FILE,
    MODEL_FILE,
    REQUIRED_FILES,
    read_bundle_folder,
)
from fairlot.models.xgboost_json import float32_lower_bounds
from fairlot.plans import exchange
from fairlot.plans.score import load_champion
from fairlot.schemas import LISTING_ARCHIVE
from tests import samples
from tests.support import write_landing_file, records

# Synthetic model. The first tree splits on covered area at 0.1, then barrio code at 1; the second is a single leaf.
SPLIT_TREE = {
    "left_children": [1, -1, 3, -1, -1],
    "right_children": [2, -1, 4, -1, -1],
    "split_indices": [1, 0, 0, 0, 0],
    "split_conditions": [0.1, -1.0, 1, 0.25, 0.5],
    "default_left": [1, 0, 0, 0, 0],
    "sum_hessian": [10, 2, 8, 5, 3],
    "loss_changes": [4, 0, 1, 0, 0],
}
SINGLE_LEAF_TREE = {
    "left_children": [-1],
    "right_children": [-1],
    "split_indices": [0],
    "split_conditions": [2],
}


def write_serving_folder(
    folder: Path,
    trees=(SPLIT_TREE, SINGLE_LEAF_TREE),
    fill: float | None = 50,
    **learner,
) -> str:
    model = {
        "gradient_booster": {"name": "gbtree", "model": {"trees": trees}},
        "learner_model_param": {"base_score": "[9E0]", "num_feature": "2"},
        "objective": {"name": "reg:squarederror"},
    }
    category_orders = {"barrio": ["ñ", "Quenal", "ñ", " quenal"]}
    contents = (
        {"learner": model | learner},
        {"ordenes": category_orders, "imputador": {"superficie_cubierta": fill}},
        ["barrio_ordinal", "superficie_cubierta"],
    )
    folder.mkdir(exist_ok=True)
    for name, content in zip(REQUIRED_FILES, contents, strict=True):
        (folder / name).write_text(
            json.dumps(content, indent=2, ensure_ascii=False), encoding="utf-8"
        )
    return str(folder)


def test_float32_lower_bounds_match_rounding_boundaries():
    thresholds = (
        np.random.default_rng(0)
        .integers(0, 1 << 32, 50_000, np.uint32)
        .view(np.float32)
    )
    thresholds = np.append(
        thresholds[np.isfinite(thresholds)], np.float32([0, 1, -1, 2**-149, np.inf])
    )
    lower_bounds = float32_lower_bounds(thresholds)
    with np.errstate(over="ignore"):
        assert (lower_bounds.astype(np.float32) == thresholds).all()
        assert (
            np.nextafter(lower_bounds, -np.inf).astype(np.float32) < thresholds
        ).all()


def test_serving_folder_scores_listings_in_single_precision(spark, tmp_path):
    # As a double, 0.1 is below the float32 threshold; rounded to float32, it equals the threshold.
    expected_log_prices = {(0.1, "ñ"): 11.5, (0.09999999, "ñ"): 10}
    expected_log_prices |= {
        (1e300, "ñ"): 11.25,
        (None, " quenal"): 11.5,
        (7, None): 11.25,
    }
    listings = [
        {"line_no": line_no, "superficie_cubierta": area, "barrio": barrio}
        for line_no, (area, barrio) in enumerate(expected_log_prices)
    ]
    folder = write_serving_folder(tmp_path / "served")
    curated_path = write_landing_file(tmp_path / "ads", listings, LISTING_ARCHIVE)
    scored_rows = records(
        exchange.value_with_folder(spark, folder, curated_path, f"{tmp_path}/valued"),
        "line_no",
    )
    assert [(row["pred_log"], row["modelo_version"]) for row in scored_rows] == [
        (log_price, "modelo") for log_price in expected_log_prices.values()
    ]


def test_early_stopped_model_ignores_trees_after_best_iteration(spark, tmp_path):
    forest = read_bundle_folder(
        spark, write_serving_folder(tmp_path, attributes={"best_iteration": "0"})
    ).forest
    assert list(forest.predict(np.zeros((1, 2)))) == [8]


def test_export_renumbers_nodes_and_round_trips(spark, tmp_path):
    root = samples.split(5, 0, 0, 70.3, 4) | {"below_node": 9, "other_node": 4}
    bundle = samples.bundle(
        nodes=[samples.make_leaf(5, 9, 0.1, 3), root, samples.make_leaf(5, 4, 0.2, 1)],
        barrio_orden=["ñ "],
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    exchange.export_bundle_folder(
        spark,
        samples.write_bundles(tmp_path, bundle, samples.bundle(2)),
        str(first_dir),
        1,
    )
    (tree,) = json.loads((first_dir / MODEL_FILE).read_text())["learner"][
        "gradient_booster"
    ]["model"]["trees"]
    assert (tree["left_children"], tree["right_children"]) == ([1, -1, -1], [2, -1, -1])
    assert tree["split_conditions"] == np.float32([70.3, 0.1, 0.2]).tolist()

    exchange.import_bundle(spark, str(first_dir), f"{tmp_path}/table")
    exchange.export_bundle_folder(spark, f"{tmp_path}/table", str(second_dir))
    for name in *REQUIRED_FILES, METADATA_FILE:
        assert (first_dir / name).read_bytes() == (second_dir / name).read_bytes()
    with pytest.raises(FileExistsError):
        exchange.export_bundle_folder(spark, f"{tmp_path}/table", str(first_dir))


@pytest.mark.parametrize("name", REQUIRED_FILES)
def test_missing_or_corrupt_file_is_named_in_error(spark, tmp_path, name):
    file = Path(write_serving_folder(tmp_path), name)
    # Deliberately corrupt contents: truncated, empty, and the wrong JSON type.
    for text in file.read_text()[:-9], "", "7":
        file.write_text(text)
        with pytest.raises(ValueError, match=name):
            load_champion(spark, str(tmp_path))
    file.rename(tmp_path / "misplaced")
    with pytest.raises(FileNotFoundError, match=name):
        load_champion(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"objective": {"name": "reg:gamma"}}, "no plain sum"),
        ({"feature_names": ["superficie_cubierta", "barrio_ordinal"]}, "another order"),
        (
            {"trees": [SPLIT_TREE | {"split_type": [0, 0, 1, 0, 0]}]},
            "sets of categories",
        ),
        ({"trees": [SPLIT_TREE | {"right_children": [2, -1, 8, -1, -1]}]}, "not whole"),
        ({"trees": [SPLIT_TREE | {"split_indices": [2, 0, 0, 0, 0]}]}, "not whole"),
        ({"trees": [SPLIT_TREE | {"right_children": [2, -1, 2, -1, -1]}]}, "not whole"),
        ({"fill": math.nan}, "missing values left"),
    ],
)
def test_rejects_unsupported_or_malformed_models(spark, tmp_path, changes, reason):
    with pytest.raises(ValueError, match=reason):
        read_bundle_folder(spark, write_serving_folder(tmp_path, **changes))
