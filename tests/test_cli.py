import pytest

from storeferry.cli import main
from storeferry.config import Config
from storeferry.plans import feeds
from tests.builders import day, line, collect_column, write_table


@pytest.fixture
def config_file(tmp_path):
    def write_config(text):
        path = tmp_path / "settings.toml"
        path.write_text(text)
        return str(path)

    return write_config


@pytest.fixture
def command(source_of, warehouse, config_file):
    rows = [line(1, "03-01", "03-09 08:00"), line(2, "03-10")]
    path = source_of(blokk_tet=rows, ccscik=[(1, 1, 1), (2, 1, 1)]).path
    config_path = config_file(
        f"source.path = '{path}'\nwarehouse.path = '{warehouse.folder.path}'"
    )
    return lambda *args: main([*args, "--config", config_path])


def test_daily_sync_followed_by_backfill(command, warehouse, caplog):
    target = warehouse.table(feeds.MAIN_RECEIPTS.target)
    assert command("sync", "--as-of", "2024.3.10") == 0
    assert collect_column(target.read(), "id") == [2]
    assert command("sync", "2024.3.1", "2024.03.05") == 0
    assert collect_column(target.read(), "id") == [1, 2]
    assert "run 2: blokk appended 1 rows" in caplog.text


def test_status_is_read_only(command, warehouse, capsys):
    assert command("status", "--as-of", "2024.3.10") == 0
    assert "behind" in capsys.readouterr().out and not warehouse.folder.exists()


def test_drift_reports_day_missed_by_daily_sync(command, capsys):
    command("sync", "--as-of", "2024.3.10")
    capsys.readouterr()
    assert command("drift") == 0
    stdout = capsys.readouterr().out
    assert "2024-03-01" in stdout and "2024-03-10" not in stdout


def test_resync_backfills_gap_below_cursor(spark, command, warehouse):
    links = warehouse.table(feeds.CATEGORY_LINKS.target)
    links.append(spark.sql("SELECT 2 AS id, 1 AS ccs_id, 1 AS cik_id"))
    assert command("resync") == 0
    assert collect_column(links.read(), "id") == [1, 2]


def test_job_writes_result_to_output_path(spark, command, tmp_path):
    output_path = str(tmp_path / "totals")
    assert command("run", "reports.sales.receipt_totals", "--output", output_path) == 0
    assert collect_column(spark.read.parquet(output_path), "gross") == [100, 100]


def test_job_filters_by_period(command, capsys):
    job = "plans.previews.receipts_in_window"
    assert command("run", job, "--period", "2024.3.10", "2024.3.31") == 0
    stdout = capsys.readouterr().out
    assert "2024-03-10" in stdout and "2024-03-01" not in stdout


def test_printed_result_is_not_truncated(command, capsys):
    job_args = ("run", "plans.marks.window_extents", "--set", "lookback_days=0")
    assert command(*job_args, "--period", "2031.1.1", "2031.12.31") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 367


def test_resync_with_delete_flag_propagates_deletes(spark, command, warehouse):
    links = warehouse.table(feeds.CATEGORY_LINKS.target)
    links.append(spark.sql("SELECT 3 AS id, 1 AS ccs_id, 1 AS cik_id"))
    assert command("resync", "--delete") == 0
    assert collect_column(links.read(), "id") == [1, 2]


def test_config_without_tobacco_site_requires_skip_feeds(config_file):
    main_only = "source.sites.main.url = 'jdbc:x://a'\nwarehouse.path = 'x'\n"
    with pytest.raises(ValueError, match="skip_feeds"):
        Config.load(config_file(main_only))
    enabled_feeds = Config.load(
        config_file(main_only + "source.skip_feeds = ['trafik_blokk']")
    ).feeds
    assert set(feeds.ALL_FEEDS) - set(enabled_feeds) == {feeds.TOBACCO_RECEIPTS}


def test_report_reads_corrected_tables(spark, command, tmp_path):
    corrected_dir = str(tmp_path / "corrected")
    output_path = str(tmp_path / "totals")
    report_args = (
        "run",
        "reports.sales.receipt_totals",
        "--corrected",
        corrected_dir,
        "--output",
        output_path,
    )
    with pytest.raises(FileNotFoundError):
        command(*report_args)
    assert command("correct", corrected_dir, "--as-of", "2024.3.9") == 0
    assert command(*report_args) == 0
    assert collect_column(spark.read.parquet(output_path), "datum") == [day("03-01")]


def test_stream_processes_available_files(spark, command, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "deliveries")
    landing_dir.mkdir()
    write_table(landing_dir / "first.parquet", "blokk_tet", [line(7, "03-01")] * 2)
    assert (
        command(
            "stream",
            "streaming.receipts.append_deliveries",
            str(landing_dir),
            table_path,
        )
        == 0
    )
    assert collect_column(spark.read.parquet(table_path), "trx_id") == [7]


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert "reports.sales.receipt_totals\n    One row per receipt" in stdout
    assert (
        "streaming.logistics.track_logistics" in stdout and "open_source" not in stdout
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("sync 2024.02.30 2024.03.05", "not a day of the calendar"),
        ("sync 2024-03-01 2024.03.05", "YYYY.MM.DD"),
        ("sync 2024.10.1 2024.9.1", "after its end"),
        ("sync 2024.03.01", "both a start and an end"),
        ("status --as-of today", "YYYY.MM.DD"),
        ("run reports.sales.nothing", "no job named"),
        ("run plans.sync.sync", "no job named"),
        (
            "run reports.sales.vat_summary --period 2024.1.1 2024.1.31",
            "takes no period",
        ),
        (
            "run reports.sales.loyalty_cohorts --period 2024.2.1 2024.1.31",
            "after its end",
        ),
        ("run reports.sales.loyalty_cohorts", "needs its period"),
        ("run models.demand.forecast_store_turnover", "needs its period"),
        ("run quality.drift.legacy_differences", "needs its runs"),
        ("run reports.sales.enrich_receipt_lines", "--tables"),
        ("stream reports.sales.vat_summary in out", "no job named"),
    ],
)
def test_invalid_arguments_exit_without_writing(
    command, warehouse, capsys, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        command(*arguments.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
    assert not warehouse.folder.exists()


def test_failed_feed_returns_exit_code_one(spark, config_file, tmp_path, capsys):
    config_path = config_file(
        f"source.path = '{tmp_path}/absent'\nwarehouse.path = '{tmp_path}/bi'"
    )
    assert main(["sync", "--config", config_path]) == 1
    assert "stopped at cikk" in capsys.readouterr().err


def test_database_config_reads_passwords_from_environment(
    spark, config_file, monkeypatch
):
    # The hosts and the password are dummy values.
    config_path = config_file("""
        source.sites.main = { url = "jdbc:x://a", password = "${OFFICE_PASSWORD}", connections = 2 }
        source.sites.trafik = { url = "jdbc:x://b" }
        warehouse = { url = "jdbc:x://c", batch_size = 500 }
        """)
    monkeypatch.delenv("OFFICE_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="OFFICE_PASSWORD is not set"):
        Config.load(config_path)
    monkeypatch.setenv("OFFICE_PASSWORD", "s3$ret")
    main_database = Config.load(config_path).open_source(spark).databases["main"]
    assert (main_database.options, main_database.connections) == (
        {"password": "s3$ret"},
        2,
    )
    assert Config.load(config_path).open_warehouse(spark).database.batch_size == 500


@pytest.mark.parametrize(
    "text",
    [
        "warehouse.path = 'x'",
        "source.path = 'x'",
        "source.sites.main = {}\nwarehouse.path = 'x'",
        "[",
    ],
)
def test_incomplete_config_is_rejected(config_file, text):
    with pytest.raises(ValueError):
        Config.load(config_file(text))
