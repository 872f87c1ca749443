"""Read and write forests in XGBoost's JSON model format without depending on XGBoost.

The format stores each tree as parallel arrays in single precision: XGBoost rounds a feature value to float32 before
comparing it. A forest compares doubles, so on read each threshold is replaced by the smallest double that rounds to
it. The forest then takes the same branches, and downstream code needs no XGBoost-specific handling.
"""

from collections.abc import Collection, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    posexplode_outer,
    when,
)

from fairlot.models.forest import Forest

# Objectives whose prediction is the untransformed sum of the base score and the leaf values.
ADDITIVE_OBJECTIVES = (
    "reg:squarederror",
    "reg:absoluteerror",
    "reg:pseudohubererror",
    "reg:quantileerror",
)

_NO_CHILD, _NO_PARENT = -1, 2**31 - 1
_TREE_ARRAYS = {
    "left_children": "int",
    "right_children": "int",
    "split_indices": "long",
    "split_conditions": "float",
    "split_type": "int",
    "default_left": "string",
    "sum_hessian": "double",
    "loss_changes": "double",
}
_MODEL_SCHEMA = f"""learner struct<
    attributes: struct<best_iteration: string>,
    feature_names: array<string>,
    objective: struct<name: string>,
    learner_model_param: struct<base_score: string, num_feature: string, num_target: string>,
    gradient_booster: struct<name: string, model: struct<
        gbtree_model_param: struct<num_parallel_tree: string>,
        trees: array<struct<{", ".join(f"{name}: array<{dtype}>" for name, dtype in _TREE_ARRAYS.items())}>>>>>"""


def _to_float32(values: np.ndarray | float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.asarray(values, float).astype(np.float32)


def float32_lower_bounds(values: np.ndarray) -> np.ndarray:
    """Return the smallest double that rounds to each float32 value."""
    with np.errstate(over="ignore"):
        neighbours = np.stack([np.nextafter(values, np.float32(-np.inf)), values])
    midpoints = neighbours.astype(float).clip(-(2.0**128), 2.0**128).mean(axis=0)
    return np.where(
        _to_float32(midpoints) == values, midpoints, np.nextafter(midpoints, np.inf)
    )


def read_forest(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    unimputed: Collection[str] = (),
) -> Forest:
    """Load a forest from the model file at ``path``, truncated to its best iteration if one is recorded.

    Raises ``ValueError`` if the file is not a valid XGBoost model or a forest cannot reproduce its predictions. A forest
    routes missing values to the right child, which only matters for the ``unimputed`` subset of ``features``.
    """
    learner = (
        spark.read.schema(_MODEL_SCHEMA).json(path, multiLine=True).select("learner.*")
    )
    trees_per_round = "coalesce(try_cast(gradient_booster.model.gbtree_model_param.num_parallel_tree AS int), 1)"
    metadata = learner.selectExpr(
        "gradient_booster.name AS booster",
        "objective.name AS objective",
        "feature_names",
        "try_cast(btrim(learner_model_param.base_score, '[]') AS float) AS base_score",
        "try_cast(learner_model_param.num_feature AS int) AS n_features",
        "coalesce(learner_model_param.num_target, '1') = '1' AS one_target",
        "gradient_booster.model.trees IS NOT NULL AS has_trees",
        f"(try_cast(attributes.best_iteration AS int) + 1) * {trees_per_round} AS n_best_trees",
    ).first()
    _raise_if_invalid(path, _find_model_error(metadata, features))

    nodes = _parse_nodes(learner)
    nodes = (
        nodes.where(col("tree_no") < metadata.n_best_trees)
        if metadata.n_best_trees
        else nodes
    ).toArrow()
    _raise_if_invalid(
        path,
        _find_split_error(nodes.filter(pc.is_null(nodes["leaf"])), features, unimputed),
    )
    adjusted_thresholds = pa.array(
        float32_lower_bounds(nodes["threshold"].to_numpy()), from_pandas=True
    )
    nodes = nodes.set_column(
        nodes.column_names.index("threshold"), "threshold", adjusted_thresholds
    )
    return Forest(
        metadata.base_score, nodes.drop_columns(["by_category", "missing_left"])
    )


def _raise_if_invalid(path: str, error: str | None) -> None:
    if error:
        raise ValueError(f"{path} {error}")


def _find_model_error(metadata: Row | None, features: Sequence[str]) -> str | None:
    if metadata is None or metadata.booster is None:
        return "is not a readable XGBoost model"
    if (
        metadata.booster != "gbtree"
        or metadata.objective not in ADDITIVE_OBJECTIVES
        or not metadata.one_target
    ):
        return f"is no plain sum of trees for one target (booster {metadata.booster}, objective {metadata.objective})"
    if metadata.base_score is None or not metadata.has_trees:
        return "lacks its base score or its trees"
    if metadata.n_features not in (None, len(features)) or (
        metadata.feature_names or list(features)
    ) != list(features):
        return "was trained on other features, or on these in another order"
    return None


def _find_split_error(
    splits: pa.Table, features: Sequence[str], unimputed: Collection[str]
) -> str | None:
    columns = splits.to_pydict()
    children = {
        *zip(
            columns["tree_no"] * 2,
            columns["below_node"] + columns["other_node"],
            strict=True,
        )
    }
    # A node with two parents, or a root with a parent, could create a cycle during traversal.
    is_malformed = len(children) < 2 * len(splits) or any(
        node == 0 for _, node in children
    )
    if is_malformed or not set(columns["feature_no"]) <= set(range(len(features))):
        return "has trees that are not whole"
    if pc.any(splits["by_category"]).as_py():
        return "splits on sets of categories"
    if any(
        features[index] in unimputed
        for index in splits.filter(splits["missing_left"])["feature_no"].to_pylist()
    ):
        return "sends missing values left for a feature that has no fill value"
    return None


def _parse_nodes(learner: DataFrame) -> DataFrame:
    trees = learner.select(
        posexplode("gradient_booster.model.trees").alias("tree_no", "tree")
    )
    zipped = arrays_zip(
        *(coalesce(f"tree.{name}", array()).alias(name) for name in _TREE_ARRAYS)
    )
    nodes = trees.select(
        "tree_no", posexplode_outer(zipped).alias("node_no", "node")
    ).select("*", "node.*")
    is_split = col("left_children") != _NO_CHILD
    return nodes.select(
        "tree_no",
        "node_no",
        when(is_split, col("split_indices").try_cast("int")).alias("feature_no"),
        when(is_split, col("split_conditions")).alias("threshold"),
        when(is_split, col("left_children")).alias("below_node"),
        when(is_split, col("right_children")).alias("other_node"),
        when(~is_split, col("split_conditions").cast("double")).alias("leaf"),
        col("sum_hessian").alias("cover"),
        when(is_split, col("loss_changes")).alias("gain"),
        col("split_type").eqNullSafe(1).alias("by_category"),
        col("default_left").isin("1", "true").alias("missing_left"),
    )


def serialize_forest(forest: Forest, features: Sequence[str]) -> dict[str, Any]:
    """Convert a forest to an XGBoost model dict. Thresholds, leaf values and the base score are rounded to float32."""
    nodes_by_tree = groupby(forest.nodes.to_pylist(), itemgetter("tree_no"))
    trees = [
        _serialize_tree(tree_id, list(nodes), len(features))
        for tree_id, (_, nodes) in enumerate(nodes_by_tree)
    ]
    model = {
        "gbtree_model_param": {"num_parallel_tree": "1", "num_trees": str(len(trees))},
        "iteration_indptr": list(range(len(trees) + 1)),
        "tree_info": [0] * len(trees),
        "trees": trees,
    }
    model_params = {
        "boost_from_average": "1",
        "num_class": "0",
        "num_feature": str(len(features)),
        "num_target": "1",
    }
    learner = {
        "attributes": {},
        "feature_names": list(features),
        "feature_types": ["float"] * len(features),
        "gradient_booster": {"name": "gbtree", "model": model},
        "learner_model_param": {
            "base_score": f"{_to_float32(forest.base_score):.8E}",
            **model_params,
        },
        "objective": {
            "name": "reg:squarederror",
            "reg_loss_param": {"scale_pos_weight": "1"},
        },
    }
    return {"learner": learner, "version": [2, 1, 0]}


def _serialize_tree(tree_id: int, nodes: list[dict], n_features: int) -> dict[str, Any]:
    """Serialize a tree in breadth-first order, since the format requires a right child to directly follow the left."""
    nodes_by_id = {node["node_no"]: node for node in nodes}
    bfs_nodes, parents, left_children = [nodes_by_id[0]], [_NO_PARENT], []
    for index, node in enumerate(bfs_nodes):
        left_children.append(len(bfs_nodes) if node["leaf"] is None else _NO_CHILD)
        if node["leaf"] is None:
            bfs_nodes += (
                nodes_by_id[node["below_node"]],
                nodes_by_id[node["other_node"]],
            )
            parents += index, index
    split_conditions = [
        node["threshold"] if node["leaf"] is None else node["leaf"]
        for node in bfs_nodes
    ]
    tree_params = {
        "num_deleted": 0,
        "num_feature": n_features,
        "num_nodes": len(bfs_nodes),
        "size_leaf_vector": 1,
    }
    return {
        "id": tree_id,
        "tree_param": {name: str(value) for name, value in tree_params.items()},
        "parents": parents,
        "left_children": left_children,
        "right_children": [
            left if left == _NO_CHILD else left + 1 for left in left_children
        ],
        "split_indices": [node["feature_no"] or 0 for node in bfs_nodes],
        "split_conditions": _to_float32(split_conditions).tolist(),
        "base_weights": _to_float32([node["leaf"] or 0 for node in bfs_nodes]).tolist(),
        "sum_hessian": [node["cover"] or 0.0 for node in bfs_nodes],
        "loss_changes": [node["gain"] or 0.0 for node in bfs_nodes],
        **dict.fromkeys(("default_left", "split_type"), [0] * len(bfs_nodes)),
        **dict.fromkeys(
            (
                "categories",
                "categories_nodes",
                "categories_segments",
                "categories_sizes",
            ),
            (),
        ),
    }
