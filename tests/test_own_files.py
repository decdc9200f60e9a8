"""Test onboarding of user-supplied files. All data is synthetic, and some lines are deliberately malformed."""

from __future__ import annotations

import gzip
import json

from promolift.cli import main
from promolift.plans.onboarding import rebuild_menus
from promolift.sources.outputs import Outputs
from promolift.sources.own_files import ItemLayout
from tests.frames import collect_multiset, collect_by_key, collect_single_row


def test_onboards_gzipped_files_with_custom_table_names_and_runs_report(
    spark, tmp_path
):
    orders = [
        {"customer_id": customer, "order_total_amount": amount}
        for customer, amount in (("01", 60), ("2;x", 80))
    ]
    files = {
        "food_orders": (
            "pedidos",
            "json",
            "\n".join([*map(json.dumps, orders), "{oops"]),
        ),
        "consumers": ("contas", "csv", "01;pt;2018-01-01T00:00:00Z;true;NA;011;5"),
        "merchants": ("lojas", "csv", "m;NA;true;1;NaN;1;1;z;c;SP;BR"),
        "ab_assignments": (
            "grupos",
            "csv",
            "01;target\n'2;x';control\n3;control\ntoo;many;fields",
        ),
    }
    inputs = {}
    for name, (table_name, file_format, content) in files.items():
        (path := tmp_path / f"{table_name}.{file_format}.gz").write_bytes(
            gzip.compress(content.encode())
        )
        options = (
            {"sep": ";", "quote": "'", "nullValue": "NA"}
            if file_format == "csv"
            else {}
        )
        inputs[name] = {
            "table": table_name,
            "path": str(path),
            "format": file_format,
            "options": options,
        }
    outputs = Outputs(spark, tmp_path / "out")
    for config in (inputs, inputs | {"consumers": {"table": "contas"}}):
        (tmp_path / "inputs.json").write_text(json.dumps(config))
        main(["onboard", str(tmp_path / "inputs.json"), "--output", outputs.folder])

    profile = collect_by_key(
        outputs.table("onboard_result").read(), "table_name", "column_name"
    )
    assert list(profile["grupos", "customer_id"].values())[2:] == [3, 0, 3, 6]
    assert list(profile["lojas", "average_ticket"].values())[2:] == [1, 1, 0, None]
    quarantined_df = (
        outputs.table("ab_assignments_loads").read().dropna(subset="reason")
    )
    assert collect_multiset(quarantined_df, "file_name", "line", "reason") == {
        ("grupos.csv.gz", "too;many;fields", "malformed_csv"): 1
    }

    table_args = [
        f"--table={name}={source['table']}" for name, source in inputs.items()
    ]
    main(["run", "campaign_report", *table_args, "--output", outputs.folder])
    result = collect_single_row(outputs.table("campaign_report_result").read())
    assert (result["control_conversion"], result["revenue"], result["viable"]) == (
        "50.00%",
        "R$80.00",
        True,
    )


def test_rebuild_menus_accepts_items_as_json_string_or_array(spark, tmp_path):
    def make_item(name, quantity, price):
        return {"prato": name, "n": quantity, "preco": {"reais": price}}

    orders = [
        {
            "order_created_at": "2019-01-02T00:00:00Z",
            "items": json.dumps([make_item(" Açaí ", 2, 5), None, make_item("", 1, 1)]),
        },
        {
            "order_created_at": "2019-01-02T00:00:00Z",
            "items": [make_item("AÇAÍ", None, 6.5), make_item("soup", 1, None)],
        },
        {"items": [make_item("açaí", 1, 99)]},
        {"items": None},
        {"items": json.dumps([make_item("açaí", "two", 1)])},
        {"items": '[{"prato": "açaí"}] and more'},
    ]
    (tmp_path / "orders.json").write_text("\n".join(map(json.dumps, orders)))
    layout = ItemLayout(
        "prato string, n int, preco struct<reais: double>", "prato", "n", "preco.reais"
    )
    menus_df = rebuild_menus(
        spark, str(tmp_path / "orders.json"), layout, tmp_path / "out"
    )
    assert set(collect_multiset(menus_df)) == {
        (None, "açaí", 3, 3, 109.0, 6.5),
        (None, "soup", 1, 1, 0.0, None),
    }
    loaded_df = Outputs(spark, tmp_path / "out").table("menu_order_loads").read()
    assert collect_multiset(loaded_df, "reason") == {(None,): 4, ("bad_items",): 2}
