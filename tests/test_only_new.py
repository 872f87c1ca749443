"""Tests that the cost of finding new listings scales with batch size, not with the store or raw table size."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from fairlot.operators import keys
from fairlot.operators.bloom import BloomFilter
from fairlot.sources.table import Table
from tests.support import collect_column


def ids(spark, start: int, stop: int):
    return spark.range(start, stop).select(col("id").cast("string"))


def test_bloom_filter_prunes_stored_ids_before_shuffle_for_large_batch(
    spark, monkeypatch, capsys
):
    observation = Observation()
    original_sift = BloomFilter.sift
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        BloomFilter,
        "sift",
        lambda *args: original_sift(*args).observe(observation, count("*").alias("n")),
    )
    stored_df = ids(spark, 0, 500_000).selectExpr("nullif(id, '7') AS id")
    new_df = keys.exclude_existing_keys(ids(spark, 490_000, 520_000), stored_df, "id")
    assert collect_column(new_df, "id") == [str(i) for i in range(500_000, 520_000)]
    assert 10_000 <= observation.get["n"] < 10_000 + 0.01 * 490_000
    new_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("n_keys", "share_let_through"),
    [(0, 0), (4000, 0.01), (13_000, 0.13), (200_000, 1)],
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, n_keys, share_let_through
):
    bloom = BloomFilter.of(ids(spark, 0, n_keys), "id", n_keys, max_bytes=8192)
    match_counts = (
        bloom.sift(spark.range(-50_000, n_keys), "id")
        .selectExpr("count_if(id >= 0)", "count_if(id < 0)")
        .first()
    )
    assert (8 * bloom.n_words, match_counts[0]) == (8192, n_keys)
    assert match_counts[1] <= share_let_through * 50_000
