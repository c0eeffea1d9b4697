"""End-to-end CLI tests, from staging input files to writing reports."""

import pytest

from tests.compare import assert_matches_definition, assert_same_rows
from tillwise import cli
from tillwise.catalog import discover_reports, discover_stream_jobs
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS
from tillwise.sources.stored import StoredTable


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_report_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_reports().keys() and all(
        descriptions.values()
    )


def test_describe_prints_report_description_and_options(capsys):
    cli.main(["describe", "channel_peak_hours"])
    output = capsys.readouterr().out
    assert "busiest hours" in output and "top=3" in output


def test_stream_job_names_match_listed_report_names():
    assert discover_stream_jobs().keys() == {
        name for name in discover_reports() if name.startswith("stream_")
    }


def test_run_reads_sales_from_stored_ledger(
    spark, awkward_dir, empty_dir, tmp_path, capsys
):
    cli.main(
        ["run", "revenue_ledger_build", awkward_dir, f"out_dir={tmp_path / 'books'}"]
    )
    command = [
        "run",
        "month_channel_pivot",
        empty_dir,
        "--ledger",
        str(tmp_path / "books"),
    ]
    cli.main([*command, "--parquet", str(tmp_path / "pivot")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "pivot")), "month_channel_pivot", awkward_dir
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main([*command, "--last-month", "2024-12"])
    assert "not 2024-01 to 2024-12" in capsys.readouterr().err


def test_run_writes_report_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        ["run", "session_funnel", awkward_dir, "--parquet", str(tmp_path / "funnel")]
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "funnel")), "session_funnel", awkward_dir
    )


def test_stages_files_and_runs_revenue_close_for_custom_period(spark, tmp_path):
    records = {
        ORDERS: "1,7,2025-01-05 10:00:00,web,shipped",
        ORDER_ITEMS: "1,1,1,2,500,0.1",
    }
    for source, record in records.items():
        (tmp_path / source.feed).write_text(f"{','.join(source.columns)}\n{record}\n")
    feed_args = [f"{source.feed}={tmp_path / source.feed}" for source in records]
    cli.main(["stage", str(tmp_path / "export_lines.parquet"), *feed_args])
    period_args = ["--first-month", "2025-01", "--last-month", "2025-01"]
    job_args = ["csv_revenue_close", str(tmp_path), f"out_dir={tmp_path / 'books'}"]
    cli.main(["run", *job_args, *period_args, "--csv", str(tmp_path / "report")])
    report_df = spark.read.csv(str(tmp_path / "report"), header=True)
    assert_same_rows(report_df, [("2025-01-01", "900.0", "900.0", "0.0", "1")])
    assert (tmp_path / "books" / "ledger").is_dir()


def test_upsert_precedence_follows_staging_order(spark, empty_dir, tmp_path):
    after_args = []
    for status, padding in {"pending": "\n" * 5, "returned": ""}.items():
        (tmp_path / f"{status}.txt").write_text(
            f"{','.join(ORDERS.columns)}\n{padding}1,7,,web,{status}\n"
        )
        cli.main(
            [
                "stage",
                str(tmp_path / status),
                f"orders={tmp_path / status}.txt",
                *after_args,
            ]
        )
        after_args = ["--after", str(tmp_path / status)]
    for status in ("returned", "pending"):
        upsert_command = [
            "run",
            "order_export_upsert",
            empty_dir,
            f"out_dir={tmp_path}",
        ]
        cli.main([*upsert_command, "--table", f"export_lines={tmp_path / status}"])
    assert_same_rows(
        StoredTable(spark, str(tmp_path / ORDERS.name)).read().select("status"),
        [("returned",)],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_report", "data"],
        ["session_funnel", "data", "top=3"],
        ["session_funnel", "data", "--table", "weblogs=/logs"],
        ["session_funnel", "data", "--first-month", "2024-07"],
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert "error:" in capsys.readouterr().err
