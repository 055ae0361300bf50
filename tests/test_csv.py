"""Tests for CSV ingestion, CSV export and the end-to-end medallion pipeline. The malformed lines are synthetic."""

import csv
import os
from itertools import product
from pathlib import Path

from pyspark.sql import functions as F

from paysieve.functions.csv_text import build_header, split_fields
from paysieve.plans.inputs import Inputs
from paysieve.plans.medallion.bronze import (
    EXPORT_REPORT,
    export_csv_files,
    load_bronze_transactions,
    load_entity,
)
from paysieve.plans.medallion.chain import medallion_run
from paysieve.plans.quality.deliveries import csv_rejection_report
from paysieve.schemas import APP_EVENTS, ENTITIES, TRANSACTIONS, USERS
from paysieve.sources import csv_files
from paysieve.sources.tables import read_table
from paysieve.sql_checks import get_reference_sql
from paysieve.streaming.ingest import CsvIngest, stream_csv_ingest
from tests.builders import (
    to_csv_record,
    event,
    create_df,
    make_csv_line_rows,
    payment,
    user,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb, rows


def write_csv_file(path, entity, records, header=None, line_end="\n"):
    lines = [build_header(entity.schema) if header is None else header]
    lines += [
        record if isinstance(record, str) else to_csv_record(record)
        for record in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(line_end.join(lines), encoding="utf-8", newline="")


def parse_csv_line_reference(line):
    """Parse an RFC 4180 line character by character and return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('",\\\r', repeat=length)
    ]
    lines += ['"' + 'a"",' * 100_000 + '",b', ' "a",é', '"a" ,\u2028']
    parsed = rows(
        create_df(spark, [(line,) for line in lines], "line string"),
        "line",
        split_fields(F.col("line")),
    )
    assert dict(parsed) == {line: parse_csv_line_reference(line) for line in lines}


def test_each_malformed_line_is_quarantined_with_its_reason(spark, data_dir, output):
    valid_line = to_csv_record(payment("t1"))
    header = build_header(TRANSACTIONS.schema)
    reason_by_line = {
        header: "repeated_header",
        valid_line + ",": "wrong_field_count",
        " ": "wrong_field_count",
        valid_line.replace("GBP", '"GBP'): "broken_quoting",
        valid_line.replace("GBP", 'G"BP'): "broken_quoting",
        valid_line.replace("01-12", "02-30"): "bad_created_ts",
        valid_line.replace(",10,", ",1e3,"): "bad_amount",
        valid_line.replace(",10,", ",0.1234567891,"): "bad_amount",
    }
    write_csv_file(
        f"{data_dir}/transactions/a b+c%.csv",
        TRANSACTIONS,
        [valid_line, "", *reason_by_line, ',"",,,"",,,'],
        line_end="\r\n",
    )
    write_csv_file(
        f"{data_dir}/transactions/late/x.csv",
        TRANSACTIONS,
        [valid_line, "id", header],
        header="id",
    )
    write_csv_file(f"{data_dir}/transactions/x.csv", TRANSACTIONS, [header], header="")

    for _ in range(2):
        assert_same_rows(
            rows(load_bronze_transactions(spark, data_dir, output=output)),
            [payment("t1"), (None,) * 8],
        )
    assert_same_rows(
        rows(read_table(spark, output, TRANSACTIONS.rejected_lines)),
        [("a b+c%.csv", line, reason) for line, reason in reason_by_line.items()]
        + [("late/x.csv", line, "wrong_header") for line in (valid_line, "id", header)]
        + [("x.csv", header, "wrong_header")],
    )


def test_skips_only_one_header_when_file_is_split_across_tasks(
    spark, data_dir, output, settings_of
):
    header = build_header(TRANSACTIONS.schema)
    write_csv_file(
        f"{data_dir}/transactions.csv", TRANSACTIONS, [payment("t1"), header] * 200
    )
    with settings_of({"spark.sql.files.maxPartitionBytes": "2000"}):
        assert load_bronze_transactions(spark, data_dir, output=output).count() == 200
    rejected = rows(read_table(spark, output, TRANSACTIONS.rejected_lines))
    assert rejected == [("transactions.csv", header, "repeated_header")] * 200


def test_export_overwrites_previous_output_and_writes_header_in_every_file(
    spark, awkward, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 60)
    for _ in range(2):
        export_csv_files(spark, awkward_dir, output=output)
    for entity in ENTITIES:
        texts = [
            path.read_bytes().decode()
            for path in Path(output, entity.name).glob("*.csv")
        ]
        files = [list(csv.reader(text.splitlines(keepends=True))) for text in texts]
        assert len(files) > 1 and all(records[0] == entity.columns for records in files)
        assert sum(len(records) - 1 for records in files) == len(awkward[entity.bronze])


def test_export_and_load_round_trip_preserves_all_rows(
    spark, sample_dir, data_dir, output
):
    export_csv_files(spark, sample_dir, output=data_dir)
    for entity in ENTITIES:
        original_df = read_table(spark, sample_dir, entity.bronze).replace("", None)
        assert_same_rows(
            rows(load_entity(spark, entity, data_dir, output)), rows(original_df)
        )


def test_rejection_report_matches_load_rejection_counts(spark, awkward_dir):
    report_df = (
        csv_rejection_report(spark, awkward_dir).groupBy("table_name").sum("records")
    )
    metrics = (
        connect_duckdb(awkward_dir).execute(get_reference_sql(medallion_run)).fetchall()
    )
    assert dict(rows(report_df)) == {
        item: value for layer, item, value in metrics if layer == "rejected"
    }


def test_pipeline_resumes_after_interruption_and_rebuilds_on_new_files(
    spark, data_dir, output, stopping
):
    write_csv_file(f"{data_dir}/users.csv", USERS, [user("u1"), user("u2")])
    write_csv_file(
        f"{data_dir}/transactions/1.csv",
        TRANSACTIONS,
        [payment("t1"), payment("t2", amount=0), "cut"],
    )
    write_csv_file(f"{data_dir}/app_events.csv", APP_EVENTS, [event("e1")])

    def run_pipeline():
        metrics = rows(medallion_run(spark, data_dir, output=output, namespace="chain"))
        return {(layer, item): value for layer, item, value in metrics}

    with stopping(TRANSACTIONS.silver):
        run_pipeline()
    bronze_files = set(os.listdir(f"{output}/bronze_transactions.parquet"))
    metrics = run_pipeline()
    assert set(os.listdir(f"{output}/bronze_transactions.parquet")) == bronze_files
    assert [
        metrics[layer, "transactions"] for layer in ("bronze", "rejected", "silver")
    ] == [2, 1, 1]
    assert metrics["gold", "dau:2026-01-10"] == 1

    write_csv_file(
        f"{data_dir}/transactions/2.csv", TRANSACTIONS, [payment("t3", amount=5)]
    )
    assert run_pipeline()["gold", "total_volume_transacted"] == 15
    assert rows(spark.table("chain.gold_total_volume_transacted")) == [(15,)]


def test_csv_stream_ingests_each_file_exactly_once_across_restart(
    spark, data_dir, output, stopping
):
    write_csv_file(
        f"{data_dir}/app_events/1.csv", APP_EVENTS, [event("e1"), event("e1"), "cut"]
    )
    with stopping("bronze_app_events/"):
        stream_csv_ingest(spark, data_dir, output=output)
    write_csv_file(
        f"{data_dir}/app_events/2.csv", APP_EVENTS, [event("e2", page='a,"b"')]
    )
    write_csv_file(
        f"{data_dir}/app_events/3.csv", APP_EVENTS, [event("e3")], header="event_id"
    )

    expected = [(*event("e1"), "1.csv")] * 2 + [(*event("e2", page='a,"b"'), "2.csv")]
    assert_same_rows(rows(stream_csv_ingest(spark, data_dir, output=output)), expected)
    assert_same_rows(
        rows(Inputs(spark, output).events), [record[:-1] for record in expected]
    )
    rejected = rows(
        CsvIngest(spark, output, APP_EVENTS).rejected.read(), "file_name", "reason"
    )
    assert sorted(rejected) == [
        ("1.csv", "wrong_field_count"),
        ("3.csv", "wrong_header"),
    ]


def test_byte_order_mark_invalidates_header_in_files_and_line_tables(spark, tmp_path):
    header = build_header(APP_EVENTS.schema)
    record = to_csv_record(event("e1"))
    bom_lines = ["\ufeff" + header, record]
    files = {
        "plain": [header, record],
        "ended": [header, record, ""],
        "marked": bom_lines,
        "both": [*bom_lines, ""],
    }
    for name, lines in files.items():
        write_csv_file(
            tmp_path / "files/app_events" / name,
            APP_EVENTS,
            lines[1:],
            lines[0],
            line_end="\r\n",
        )
    write_tables(tmp_path / "lines", app_events_csv=make_csv_line_rows(files))

    for source_type in ("files", "lines"):
        assert (
            rows(
                load_entity(
                    spark,
                    APP_EVENTS,
                    str(tmp_path / source_type),
                    str(tmp_path / "out"),
                )
            )
            == [event("e1")] * 2
        )
        rejected = rows(
            read_table(spark, str(tmp_path / "out"), APP_EVENTS.rejected_lines)
        )
        assert sorted(rejected) == [
            ("both", record, "wrong_header"),
            ("marked", record, "wrong_header"),
        ]
    assert sorted(
        rows(stream_csv_ingest(spark, str(tmp_path / "files")), "file_name")
    ) == [("ended",), ("plain",)]


def test_multiline_records_round_trip_and_are_reported(spark, data_dir, output):
    pages = [
        "a\nb",
        "a\r\nb",
        "\r",
        '"\n""',
        "\n\n",
        ' "a" ',
        "\\",
        '\\"',
        " ",
        "\x00",
        "\ufeff",
    ]
    events = [event(f"#{index}", page=page) for index, page in enumerate(pages)] + [
        (None,) * 8
    ]
    write_tables(
        data_dir,
        bronze_users=[user("u1")],
        bronze_transactions=[],
        bronze_app_events=events,
    )
    assert_matches_sql(
        export_csv_files(spark, data_dir, output=output), export_csv_files, data_dir
    )
    report = rows(read_table(spark, output, EXPORT_REPORT))
    assert report == [
        ("users", 1, 0),
        ("transactions", 0, 0),
        ("app_events", len(events), 5),
    ]
