"""Tests for versioned tables, CSV reads and exports, and the shared workspace."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fairlot.operators.frames import create_dataframe
from fairlot.operators.ordering import with_line_numbers
from fairlot.queries.ingestion import raw_csv_round_trip
from fairlot.schemas import LONG, RAW_COLUMNS, RAW_LISTINGS, TEXT, make_schema
from fairlot.sources import csv_files
from fairlot.sources import table as table_module
from fairlot.sources.csv_files import export_csv
from fairlot.sources.inputs import read_input
from fairlot.sources.table import Table
from fairlot.workspace import make_staging_path, get_checkpoint_dir
from tests.support import assert_same_rows, collect_column, write_landing_file, records

KEY_VALUE_SCHEMA = make_schema(id=TEXT, value=LONG)


def make_key_value_df(spark, **values):
    return create_dataframe(
        spark,
        [{"id": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def content(spark, path) -> dict:
    rows = records(Table(spark, str(path)).read())
    assert len(rows) == len({row["id"] for row in rows})
    return {row["id"]: row["value"] for row in rows}


def test_writes_apply_in_order_without_modifying_linked_files(spark, tmp_path):
    expected = {f"k{i}": i for i in range(20)}
    initial_path = write_landing_file(
        tmp_path / "initial",
        [{"id": key, "value": value} for key, value in expected.items()],
        KEY_VALUE_SCHEMA,
    )
    table = Table(spark, str(tmp_path / "table")).create_if_absent(
        KEY_VALUE_SCHEMA, ["id"], initial_path
    )
    assert table.append(make_key_value_df(spark, new=1)) == 1
    expected["new"] = 1
    for updates in (
        {"k1": 100, "new": None},
        {"k1": 200},
        {"a": 1},
        {"k1": 300, "b": 2},
        {"c": 3, "d": 4, "k2": 5},
    ):
        assert table.upsert(make_key_value_df(spark, **updates)) == len(updates)
        expected |= updates
        assert content(spark, table.path) == expected
    table.compact()
    assert (len(table.folders_in_use()), content(spark, table.path)) == (1, expected)
    assert spark.read.parquet(initial_path).count() == 20


def test_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, **{f"k{i}": i for i in range(40)}), ["id"])
    files_before = set(tmp_path.rglob("*.parquet"))
    table.upsert(make_key_value_df(spark, k7=-7))
    assert (
        len(files_before),
        len(set(tmp_path.rglob("*.parquet")) - files_before),
    ) == (table_module.MIN_BUCKETS, 1)
    assert [records(table.get(key)) for key in ("k7", "absent")] == [
        [{"id": "k7", "value": -7}],
        [],
    ]


def test_growing_table_adds_buckets_and_stays_within_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 4)
    monkeypatch.setattr(table_module, "ROWS_PER_BUCKET", 1)
    table = Table(spark, str(tmp_path)).create_if_absent(KEY_VALUE_SCHEMA, ["id"])
    expected = {}
    for batch_no in range(7):
        batch = {f"{batch_no}-{i}": i for i in range(3)}
        table.append(make_key_value_df(spark, **batch))
        expected |= batch
        assert len(table.folders_in_use()) <= 4
    assert content(spark, tmp_path) == expected
    assert (
        len({folder.name for folder in tmp_path.glob("data/*/*=*")})
        > table_module.MIN_BUCKETS
    )
    assert records(table.get("0-2")) == [{"id": "0-2", "value": 2}]


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_upsert_appends_new_keys_and_rewrites_only_folders_with_updated_keys(
    spark, tmp_path
):
    def upsert_and_count_written_rows(**values) -> int:
        files_before = list_parquet_files(tmp_path)
        table.upsert(make_key_value_df(spark, **values))
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path) - files_before
        )

    table = Table(spark, str(tmp_path))
    existing = {f"old{i}": i for i in range(4000)}
    table.replace(make_key_value_df(spark, **existing), ["id"])
    inserts = {f"new{i}": 0 for i in range(200)}
    updates = dict.fromkeys(list(inserts)[::5], 1)
    assert (
        upsert_and_count_written_rows(**inserts),
        upsert_and_count_written_rows(**updates),
    ) == (200, 200)
    assert upsert_and_count_written_rows(old7=-7) == pytest.approx(
        4000 / table_module.MIN_BUCKETS, rel=0.1
    )
    assert content(spark, tmp_path) == existing | inserts | updates | {"old7": -7}


def test_single_partition_upsert_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path
):
    df = spark.range(600).selectExpr("id % 3 AS crawl", "id", "0 AS value")
    table = Table(spark, str(tmp_path)).create_if_absent(
        df.schema, ["crawl", "id"], partition_by="crawl"
    )
    table.upsert(df)
    original_files = {file: file.read_bytes() for file in list_parquet_files(tmp_path)}
    # Corrupt the other partitions' files so that any job that reads them fails.
    for file in original_files.keys() - set(tmp_path.glob("data/*/*=1/*")):
        file.write_bytes(b"garbled")
    assert (
        table.upsert(
            spark.sql("SELECT 1L AS crawl, explode(array(4L, 601L)) AS id, 7 AS value")
        )
        == 2
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path) - original_files.keys()
        )
        == 201
    )
    assert records(table.get(1, 4)) == [{"crawl": 1, "id": 4, "value": 7}]

    for file, original_bytes in original_files.items():
        file.write_bytes(original_bytes)
    assert tuple(table.read().agg(count("*"), F.sum("value")).first()) == (601, 14)
    with pytest.raises(ValueError, match="part of the key"):
        Table(spark, f"{tmp_path}-other").create_if_absent(
            df.schema, ["id"], partition_by="crawl"
        )


def test_replace_partitions_distinguishes_edge_case_partition_values(spark, tmp_path):
    values = [
        None,
        "",
        "_",
        "a",
        "A",
        "007",
        "7",
        "a/b=%{",
        "ñ" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    initial_path = write_landing_file(
        tmp_path / "initial",
        [{"id": key, "value": n} for key in values for n in (1, 2)],
        KEY_VALUE_SCHEMA,
    )
    table = Table(spark, str(tmp_path / "table")).create_if_absent(
        KEY_VALUE_SCHEMA, initial=initial_path, partition_by="id"
    )
    replacements = [{"id": key, "value": 3} for key in (*values[::3], "new")]
    assert (
        table.replace_partitions(
            create_dataframe(spark, replacements, KEY_VALUE_SCHEMA)
        )
        == 5
    )
    assert table.replace_partitions(make_key_value_df(spark)) == 0
    unchanged_rows = [
        {"id": key, "value": n}
        for key in values
        if key not in values[::3]
        for n in (1, 2)
    ]
    assert_same_rows(Table(spark, table.path).read(), replacements + unchanged_rows)


def test_incremental_read_skips_processed_folders(spark, tmp_path):
    initial_path = write_landing_file(
        tmp_path / "initial", [{"id": "linked"}], KEY_VALUE_SCHEMA
    )
    table = Table(spark, str(tmp_path / "table")).create_if_absent(
        KEY_VALUE_SCHEMA, initial=initial_path
    )
    table.append(make_key_value_df(spark, old=1))
    processed_folders = table.folder_marks()
    table.append(make_key_value_df(spark, new=2))
    assert collect_column(table.read(skip=processed_folders), "id") == ["new"]
    write_landing_file(tmp_path / "initial", [{"id": "late"}], KEY_VALUE_SCHEMA)
    assert collect_column(table.read(skip=processed_folders), "id") == [
        "late",
        "linked",
        "new",
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, a=1), ["id"])
    failing_df = spark.range(4).select(
        col("id").cast("string"), expr("if(id = 3, raise_error('stop'), 0) AS value")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert content(spark, tmp_path) == {"a": 1}


def test_reading_uncommitted_table_raises(spark, tmp_path):
    make_key_value_df(spark, a=1).write.parquet(str(tmp_path / "data" / "unfinished"))
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path)).create_if_absent(
        KEY_VALUE_SCHEMA, ["id"]
    )
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(make_key_value_df(spark, a=1))
    with pytest.raises(FileExistsError):
        second_writer.append(make_key_value_df(spark, a=2))
    assert content(spark, tmp_path) == {"a": 1}


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(make_key_value_df(spark, a=1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def make_csv_edge_case_text(rng: random.Random) -> str | None:
    """Return a random string of CSV special characters and edge-case tokens, or occasionally None."""
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        '\\"',
        " ",
        "\t",
        "#",
        "null",
        "\\N",
        "007",
        "ñ🏠",
        "id",
        "'",
    ]
    return (
        None
        if rng.random() < 0.1
        else "".join(rng.choices(tokens, k=rng.randint(0, 4)))
    )


@pytest.fixture
def small_splits(spark):
    """Lower maxPartitionBytes so that each CSV input split holds only a few records."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_csv_records_spanning_split_boundaries(spark, tmp_path, small_splits):
    rng = random.Random(12)
    columns = ("id", "titulo", "descripcion")
    rows = [[make_csv_edge_case_text(rng) for _ in columns] for _ in range(600)]
    rows[100][1] = 'several splits "long",\n\n' * 300
    for filename, file_rows in {
        "a.csv": rows[:400],
        "b.csv": [],
        "c.csv": rows[400:],
    }.items():
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file).writerows([columns, *file_rows, []])
    ads = records(
        read_input(spark, str(tmp_path), RAW_LISTINGS).select("line_no", *columns),
        "line_no",
    )
    assert [list(ad.values()) for ad in ads] == [
        [n, *(text or None for text in row)] for n, row in enumerate(rows, 1)
    ]

    (tmp_path / "stray.csv").write_text('id,titulo\n1,5" wide\n2,6" wide\n')
    assert [
        ad["titulo"]
        for ad in records(read_input(spark, str(tmp_path / "stray.csv")), "id")
    ] == ['5" wide', '6" wide']


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_unescaped_quotes_parse_identically_with_and_without_splits(
    spark, tmp_path, small_splits, end
):
    # Synthetic fields, some with intentionally malformed quoting.
    fields = [
        '5" wide',
        'a""b',
        'c"',
        "plain",
        "",
        '"x"y',
        '"x" y',
        '"a,""b"""',
        '"two\nlines"',
        '"\n,""\n\n,"',
        '""',
    ]
    rng = random.Random(13)
    lines = [
        ",".join([*rng.choices(fields, k=2), rng.choice(fields[:5] + fields[7:])])
        for _ in range(900)
    ]
    lines[50] = '6" wide,"' + "several splits long\n" * 300 + '",7"'
    lines_by_folder = {
        "zone=a": ["id,titulo,barrio", *lines[:500], '1,2,"cut\noff'],
        "zone=b": ['"id",titulo,barrio', *lines[500:], ""],
    }
    for folder, file_lines in lines_by_folder.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "ads.csv").write_text(end.join(file_lines), newline="")
    split_rows = records(
        csv_files.read_csv(spark, str(tmp_path), numbered=True), "line_no"
    )
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(split_rows) == 901
    assert split_rows == records(
        csv_files.read_csv(spark, str(tmp_path), numbered=True), "line_no"
    )
    native_df = with_line_numbers(
        spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    )
    # Spark's native CSV reader normalizes CRLF to LF inside quoted fields.
    assert repr(split_rows).replace(r"\r\n", r"\n") == repr(
        records(native_df, "line_no")
    )


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
def test_read_csv_skips_blank_lines_and_handles_per_file_line_endings(
    spark, tmp_path, small_splits, split_bytes
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "a.csv").write_text(
        '\ufeffid,titulo\r\n1,one\r\n\r\n2,"ends in CR\r"\r\n3\r\n\r\n', newline=""
    )
    (tmp_path / "b.csv").write_text("id,titulo\n\n4,four\n5,", newline="")
    assert [
        tuple(ad.values())
        for ad in records(csv_files.read_csv(spark, str(tmp_path), numbered=True), "id")
    ] == [
        ("1", "one", 1),
        ("2", "ends in CR\r", 2),
        ("3", None, 3),
        ("4", "four", 4),
        ("5", None, 5),
    ]


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 2000)
    # Synthetic data with an intentionally unclosed quote.
    (tmp_path / "open.csv").write_text(
        'id,titulo\n1,"never closed\n' + "2,plain\n" * 1000
    )
    with pytest.raises(ValueError, match="open.csv has a record of 8015 bytes"):
        csv_files.read_csv(spark, str(tmp_path))


def test_one_large_csv_file_among_small_ones_is_read_in_splits(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(
        csv_files,
        "_record_pieces",
        splitter_spy := Mock(wraps=csv_files._record_pieces),
    )
    for i, n_rows in enumerate([1, 1, 1, 3000, 1, 1]):
        (tmp_path / f"{i}.csv").write_text("id\n" + "7\n" * n_rows)
    assert csv_files.read_csv(spark, str(tmp_path)).count() == 3005
    splitter_spy.assert_called_once()
    assert (
        splitter_spy.call_args.args[0]
        .filter("_file LIKE '%/3.csv'")
        .select("_split")
        .distinct()
        .count()
        > 1
    )


def test_csv_round_trip_preserves_data(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        {
            "line_no": line_no,
            **{name: make_csv_edge_case_text(rng) for name in RAW_COLUMNS},
        }
        for line_no in range(-5, 400)
    ]
    rows += [
        {
            "line_no": 400,
            **{name: name for name in RAW_COLUMNS},
            "descripcion": "largo, \n" * 20_000,
        }
    ]
    write_landing_file(tmp_path / "raw_listings.parquet", rows, RAW_LISTINGS)
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(raw_csv_round_trip(spark, str(tmp_path)), expected)


def test_read_input_adds_line_numbers_and_enforces_schema_on_crawler_csv(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('precio,id\n1,007\n2,"two\nlines"\n')
    (tmp_path / "b.csv").write_text("precio,id\n3," + "9" * 100 + "\n")
    ads = read_input(spark, str(tmp_path), RAW_LISTINGS)
    assert ads.columns == RAW_LISTINGS.names
    assert [(ad["line_no"], ad["id"]) for ad in records(ads, "precio")] == [
        (1, "007"),
        (2, "two\nlines"),
        (3, "9" * 100),
    ]
    with pytest.raises(ValueError, match="moneda"):
        read_input(spark, str(tmp_path), RAW_LISTINGS, required=["moneda"])
    with pytest.raises(FileNotFoundError, match="absent"):
        read_input(spark, str(tmp_path / "absent"), RAW_LISTINGS)


def test_exports_are_numbered_and_never_overwritten(spark, tmp_path):
    first_path, second_path = (
        export_csv(make_key_value_df(spark, a=value), str(tmp_path)) for value in (1, 2)
    )
    assert (Path(first_path).name, Path(second_path).name) == ("00000001", "00000002")
    assert export_csv(make_key_value_df(spark, a=3), str(tmp_path), 2) == second_path
    assert records(read_input(spark, second_path, KEY_VALUE_SCHEMA)) == [
        {"id": "a", "value": 2}
    ]


def test_staging_path_is_under_configured_checkpoint_dir(spark):
    assert make_staging_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
