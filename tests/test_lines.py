"""Test parsing of exported JSON and CSV lines. All names, numbers and malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from promolift.plans import loading
from promolift.sources import ingest
from promolift.sources.outputs import VersionedTable
from tests.frames import at, collect_multiset, create_df, collect_by_key, write_inputs

SKIPPED = "skipped"
FIELD_TEXT = st.text(alphabet=" ,\"\\#\t'0aç😀", min_size=1, max_size=6)


def decode(spark, table_name, lines):
    rows = collect_by_key(
        ingest.EXPORT_FORMATS[table_name].decode(
            create_df(spark, "n int, line string", enumerate(lines))
        ),
        "n",
    )
    return [rows.get(n, {"reason": SKIPPED}) for n in range(len(lines))]


def get_rejection_reasons(spark, table_name, lines):
    return {
        line: row["reason"]
        for line, row in zip(lines, decode(spark, table_name, list(lines)))
    }


def test_json_lines_are_accepted_skipped_or_rejected_with_reason(spark):
    expected = {
        None: SKIPPED,
        " \t": SKIPPED,
        ' {"order_id": "", "extra": {"x": [1]}, "cpf": null, "order_created_at": null} ': None,
        '{"order_id": "a", "cpf": "01': "malformed_json",
        '{"order_id": "a"} and more': "malformed_json",
        '{"order_id": "a"},{"order_id": "b"}': "malformed_json",
        '[{"order_id": "a"}]': "malformed_json",
        '{"order_id":"b"}],"x":[1': "malformed_json",
        '{"order_id":"a"}],"closed":true}': "malformed_json",
        '{"order_id":"a"}],"seal":"x"}': "malformed_json",
        '{"order_id":"a"}],"found":[{"order_id":"b"}': "malformed_json",
        "{'order_id': 'a'}": "malformed_json",
        "null": "malformed_json",
        "42": "malformed_json",
        '{"order_id": "a", "order_total_amount": NaN}': "malformed_json",
        '{"order_id": "a", "order_total_amount": "41.9"}': "wrong_type",
        '{"order_id": "a", "order_scheduled": "true"}': "wrong_type",
        '{"order_id": "a", "items": "n/a"}': "wrong_type",
        '{"order_id": "a", "items": [{"quantity": 1.5}]}': "wrong_type",
        '{"order_id": "a", "items": [{"quantity": 3000000000}]}': "wrong_type",
        '{"order_id": "a", "items": [{"name": 7}]}': "bad_items",
        '{"order_id": "a", "cpf": 123}': "bad_cpf",
        '{"order_id": "a", "order_total_amount": 1e999}': "bad_order_total_amount",
        '{"order_id": "a", "order_created_at": "2019-02-31T10:00:00Z"}': "bad_order_created_at",
        '{"order_id": "a", "order_created_at": "2019-02-01T10:00:00"}': "bad_order_created_at",
        '{"order_id": "a", "order_created_at": 1549015200}': "bad_order_created_at",
        '{"ORDER_ID": "a"}': "missing_order_id",
        '{"order_id": null}': "missing_order_id",
    }
    assert get_rejection_reasons(spark, "food_orders", expected) == expected


def test_json_values_round_trip(any_size):
    items = [
        {
            "name": " Açaí \U0001f600",
            "quantity": 2,
            "unit_price": 5.0,
            "note": 'say "hi"\n' * 5_000,
        },
        None,
    ]
    record = {
        "order_id": "007",
        "cpf": "00012",
        "customer_name": "null",
        "items": items,
        "order_total_amount": 10,
    }
    timestamps = {
        "order_created_at": "2019-01-01T21:30-03:00",
        "order_scheduled_date": "2019-01-02T00:30:00.123456Z",
    }
    full_row, minimal_row = decode(
        any_size,
        "food_orders",
        [json.dumps(record | timestamps), '{"order_id": "b", "items": []}'],
    )
    assert {name: full_row[name] for name in record} == record
    assert [full_row[name] for name in timestamps] == [
        at("2019-01-02T00:30"),
        at("2019-01-02T00:30:00.123456"),
    ]
    assert (full_row["reason"], minimal_row["items"], minimal_row["cpf"]) == (
        None,
        [],
        None,
    )


def test_csv_lines_are_accepted_skipped_or_rejected_with_reason(spark):
    expected = {
        "": SKIPPED,
        ",".join(ingest.EXPORT_FORMATS["merchants"].schema.names): SKIPPED,
        "m,,,,,,,,,,": None,
        "m,,,,,,,,,": "malformed_csv",
        "m,,,,,,,,,,,": "malformed_csv",
        'm,,,,,,,,"open,,': "malformed_csv",
        '"",,,,,,,,,,': "missing_id",
        "m,01/02/2019,,,,,,,,,": "bad_created_at",
        "m,,yes,,,,,,,,": "bad_enabled",
        "m,,,2.0,,,,,,,": "bad_price_range",
        "m,,,9999999999,,,,,,,": "bad_price_range",
        'm,,,,"12,5",,,,,,': "bad_average_ticket",
        "m,,,,,Infinity,,,,,": "bad_delivery_time",
        "m,,,,,,12d,,,,": "bad_minimum_order_value",
    }
    assert get_rejection_reasons(spark, "merchants", expected) == expected
    expected_assignments = {
        '"a","target"': None,
        "a,target ": "unknown_is_target",
        "a,": "unknown_is_target",
        ",control": "missing_customer_id",
    }
    assert (
        get_rejection_reasons(spark, "ab_assignments", expected_assignments)
        == expected_assignments
    )


def test_csv_values_are_cast_and_strings_are_preserved(spark):
    (row,) = decode(
        spark,
        "merchants",
        ['m,2019-01-01T00:00:00-03:00,TRUE,"3",NaN,4e1,.5,00120," a, ""b"" ", sp ,'],
    )
    values = [row[name] for name in ingest.EXPORT_FORMATS["merchants"].schema.names]
    assert values == [
        "m",
        at("2019-01-01T03:00"),
        True,
        3,
        None,
        40.0,
        0.5,
        "00120",
        ' a, "b" ',
        " sp ",
        None,
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(FIELD_TEXT, FIELD_TEXT, FIELD_TEXT), min_size=40, max_size=60)
)
def test_csv_writer_output_round_trips(spark, accounts):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(
            (key, "", "", "", name, "", phone) for key, name, phone in accounts
        )
    rows = decode(spark, "consumers", buffer.getvalue().splitlines())
    assert [
        (row["customer_id"], row["customer_name"], row["customer_phone_number"])
        for row in rows
    ] == accounts * 2
    assert {row["reason"] for row in rows} == {None}


def test_ingest_files_publishes_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "one.csv.gz").write_bytes(
        gzip.compress(b"customer_id,is_target\r\na,target\r\na,target\r\n\r\n")
    )
    (input_dir / "two.csv").write_text("customer_id,is_target\nb,control\nc,holdout\n")
    export_format = ingest.EXPORT_FORMATS["ab_assignments"]
    loads_table = VersionedTable(spark, tmp_path / "loads")
    for _ in range(2):
        ingest.ingest_files(
            spark, str(input_dir), export_format, "loaded_arms", loads_table
        )
        assert collect_multiset(spark.table("loaded_arms")) == Counter(
            {("a", "target"): 2, ("b", "control"): 1}
        )
    quarantined_df = spark.read.parquet(
        f"{loads_table.latest().folder}/status={ingest.QUARANTINED}"
    )
    assert list(collect_multiset(quarantined_df, "file_name", "line", "reason")) == [
        ("two.csv", "c,holdout", "unknown_is_target")
    ]


def test_quarantined_feed_line_records_source_file(spark, tmp_path):
    lines = [
        ("monday.json.gz", '{"order_id": "a"}'),
        ("a/tuesday 1.json.gz", '{"order_id":"b"}],"x":[1'),
    ]
    loading.ingest_orders_json(
        spark,
        write_inputs(tmp_path / "data", order_feed=("file_name line", lines)),
        tmp_path,
    )
    quarantined_df = (
        VersionedTable(spark, tmp_path / "food_orders_loads")
        .read()
        .dropna(subset="reason")
    )
    assert list(collect_multiset(quarantined_df, "file_name", "line")) == lines[1:]
