"""Small corpora and helpers for the tests. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row id key digest node label words block rate kind found _key _block".split()
)

# Tokenizer edge cases: whitespace variants, contractions, marks, casing rules and special tokens.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u180e",
        "\u200b",
    ),
    *(
        ".",
        ",",
        "...",
        "'",
        "'s",
        "'LL",
        "!?",
        "<",
        "\u0338",
        "\u0301",
        "\0",
        "7",
        "2026",
        "²",
    ),
    *(
        "a",
        "The",
        "word",
        "é",
        "e\u0301",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "ª",
        "×",
        "\u0958",
        "한",
        "漢字",
        "🏠",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
]


def make_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate texts by concatenating random ``EDGE_CASE_FRAGMENTS``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]


def sample_words(rng: random.Random, n_words: int) -> list[str]:
    """Sample words from a skewed distribution in which a few are frequent and most are rare."""
    return [f"w{int(5000 ** rng.random())}" for _ in range(n_words)]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] = (),
    **extra,
) -> DataFrame:
    """Create a three-partition DataFrame of texts, ids (positions by default) and any ``extra`` columns."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], vector_col: str, dtype: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from (id, vector) pairs."""
    schema = pa.schema({"vec_id": pa.int64(), vector_col: pa.list_(dtype)})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` and an operator's ``output_columns``, each filled with its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def kept_clashes(row: dict) -> bool:
    """Return whether the ``CONFLICTING_COLUMNS`` added by ``add_conflicting_columns`` are unchanged."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
