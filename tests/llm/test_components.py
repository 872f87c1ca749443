"""Test connected components and linking within groups that span multiple tiles."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fairlot.llm.components import connected_components
from fairlot.llm.linking import Linker
from tests.llm.corpora import reference_connected_components
from tests.support import records


def collect_components(df) -> dict[int, int]:
    return {row["node"]: row["component"] for row in records(df)}


@pytest.mark.parametrize("edges_per_task", [60, 1000])
def test_resolves_path_star_and_random_graphs_with_and_without_contraction(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((500, leaf) for leaf in range(400, 500)),
    ]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)] * 2
    table = pa.Table.from_pylist(
        [{"left": left, "right": right} for left, right in [*edges, (9000, 9000)]]
    )
    actual = collect_components(
        connected_components(spark.createDataFrame(table), edges_per_task)
    )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_preserves_links_when_group_spans_many_chunks(spark):
    # Nodes are linked if their positions differ by at most 1; the first 40 share the same position.
    positions = [0] * 40 + random.Random(2).choices(range(300), k=110)
    payloads = spark.createDataFrame(pa.table({"node": range(150), "place": positions}))
    members = payloads.select(
        (col("node") >= 140).cast("long").alias("group"), "node", lit(1).alias("load")
    )

    def make_link_predicate(tile):
        assert len(tile) < 70
        tile_positions = tile["place"].to_numpy()
        return (
            lambda row, candidates: abs(
                tile_positions[candidates] - tile_positions[row]
            )
            <= 1
        )

    links = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if abs(positions[a] - positions[b]) <= 1 and not a < 140 <= b
    ]
    actual = collect_components(
        Linker(payloads, make_link_predicate, chunk_load=15).components(members)
    )
    assert actual == reference_connected_components(
        {node for link in links for node in link}, links
    )
