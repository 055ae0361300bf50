from pathlib import Path

import pytest

from paysieve.cli import find_jobs, main
from tests.builders import at, payment, write_tables
from tests.comparing import rows


def test_passes_options_to_job_and_saves_result(spark, data_dir, output):
    write_tables(data_dir, bronze_transactions=[payment("t1")])
    main(["clamp_to_month", data_dir, "--month", "2026-03", "--save", output])
    assert rows(spark.read.parquet(output), "clamped_ts") == [(at("03-01"),)]


def test_prints_result_without_save_option(spark, data_dir, capsys):
    write_tables(data_dir, bronze_transactions=[payment("t1")])
    main(["round_and_cap_amounts", data_dir, "--ceiling", "7"])
    assert "7.00|" in capsys.readouterr().out


def test_rejects_unknown_option(data_dir):
    with pytest.raises(SystemExit):
        main(["anomaly_report", data_dir, "--month", "2026-03"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
