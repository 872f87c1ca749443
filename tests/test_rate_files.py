"""Tests for reading landed JSON responses from the exchange rate service."""

import os

import pytest

from fairlot.plans.rates import RateSources, import_rate_series, load_rate_files
from fairlot.queries.folder import path
from tests.support import assert_same_rows, records, run_stored_sql, read_stored_table

# Synthetic response bodies; the later ones are deliberately invalid.
JSON_BODIES = [
    '{\r\n  "venta": "1200.5",\r\n  "fecha": "2026-05-04", "casa": {"venta": 1}\r\n}\n',
    '[{"fecha": "ñ", "compra": 3, "venta": null}, {}, {"fecha": "ñ", "venta": [1]}]',
    "{}",
    " [ ] ",
    *(
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "[1]",
        "[{}, null]",
        "[[{}]]",
        '[{"venta": 1}',
        "{} {}",
        "<html>",
        "{'venta': 1}",
    ),
]


@pytest.mark.parametrize("layout", ["market={market}/fecha={asked}", "market={market}"])
def test_json_files_and_table_produce_same_rates_and_series(
    spark, tiny_data, tmp_path, layout
):
    for response in read_stored_table(tiny_data, "fx_replies"):
        if response["http_status"] == 200 and response["market"] in (
            "blue",
            "mayorista",
        ):
            partition_dir = (
                tmp_path
                / "landed"
                / layout.format(**response, asked=response["fecha"] or "series")
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            (partition_dir / f"{response['reply_id']}.json").write_text(
                response["body"] or "", encoding="utf-8"
            )
    expected_rates = records(
        RateSources(replies=path(tiny_data, "fx_replies")).daily_rates(spark)
    )
    assert_same_rows(
        RateSources(replies=f"{tmp_path}/landed").daily_rates(spark), expected_rates
    )
    expected_series = [
        entry
        for entry in run_stored_sql(tiny_data, "import_fx_series")
        if entry["market"] == "blue"
    ]
    assert_same_rows(
        import_rate_series(spark, f"{tmp_path}/landed", f"{tmp_path}/history"),
        expected_series,
    )


def test_latest_series_is_selected_by_mtime_for_non_numeric_file_names(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for age, (name, body) in enumerate(
        {"b": "[", "a": '[{"fecha": "2026-05-04", "venta": 2}]', "c": "[{}]"}.items()
    ):
        (tmp_path / "landed" / f"{name}.json").write_text(body)
        os.utime(tmp_path / "landed" / f"{name}.json", (0, 1000 - age))
    (entry,) = records(
        import_rate_series(
            spark, f"{tmp_path}/landed", f"{tmp_path}/history", market="oficial"
        )
    )
    assert (entry["market"], entry["reply_id"], entry["venta"]) == ("oficial", 2, 2)
