"""Test streaming jobs against brute-force results with out-of-order data, resends and a crash."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from storeferry.sources.backoffice import open_source
from storeferry.streaming import logistics, monitoring, receipts
from storeferry.streaming.arrivals import LandingZone
from storeferry.views.documents import logistics_days
from tests.builders import (
    day,
    line,
    generate_dirty_tables,
    parse_timestamp,
    rows_of,
    write_table,
)
from tests.comparison import corrupt_files

TABLES = generate_dirty_tables(seed=1)
DELIVERIES = sorted(
    {
        (row["site"], row["trx_id"], row["recorded_at"]): row
        for row in TABLES["blokk_tet"]
    }.values(),
    key=lambda row: row["recorded_at"],
)


class CrashingLanding(LandingZone):
    """Landing zone that fails after applying the second micro-batch but before committing it."""

    def drain(self, schema, output, apply):
        def apply_and_crash(batch_df, batch_no):
            apply(batch_df, batch_no)
            if batch_no == 2:
                raise RuntimeError("power cut")

        super().drain(schema, output, apply_and_crash)


@pytest.fixture
def stream(tmp_path, folder):
    def run_with_recovery(job, table="blokk_tet", resend=True):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        rows = random.Random(2).sample(TABLES[table], len(TABLES[table]))
        for file_no in range(2):
            write_table(landing_dir / f"{file_no}.parquet", table, rows[file_no::3])
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(CrashingLanding(str(landing_dir), files_per_batch=1), folder)
        write_table(landing_dir / "2.parquet", table, rows[2::3])
        if resend:
            write_table(landing_dir / "again.parquet", table, rows[0::3])
        job(LandingZone(str(landing_dir)), folder)
        files_before = sorted(Path(folder.path).rglob("*.parquet"))
        result_df = job(LandingZone(str(landing_dir)), folder)
        assert sorted(Path(folder.path).rglob("*.parquet")) == files_before
        return result_df

    return run_with_recovery


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.items()


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def assert_rows_equal(result_df, expected):
    assert Counter(rows_of(result_df)) == Counter(expected)


def test_deliveries_are_appended_exactly_once(stream):
    result_df = stream(receipts.append_deliveries)
    assert_rows_equal(
        result_df,
        [tuple(row[column] for column in result_df.columns) for row in DELIVERIES],
    )


@pytest.mark.parametrize(
    "job", [receipts.append_deliveries, monitoring.track_hourly_intake]
)
def test_resent_old_row_does_not_scan_unrelated_partitions(tmp_path, folder, job):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    history = [line(n, f"03-{n:02}") for n in range(1, 21)]
    write_table(landing_dir / "history.parquet", "blokk_tet", history)
    job(LandingZone(str(landing_dir)), folder)

    data_files = Path(folder.path).rglob("recorded_on=*/*.parquet")
    unrelated_files = {
        f: f.read_bytes()
        for f in data_files
        if not f.parent.name.endswith(("01", "20"))
    }
    corrupt_files(unrelated_files)
    write_table(
        landing_dir / "today.parquet",
        "blokk_tet",
        [history[0], line(21, None, "03-20 15:00")],
    )
    result_df = job(LandingZone(str(landing_dir)), folder)
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert len(unrelated_files) == 18 and result_df.count() == 21


def test_existing_table_without_checkpoint_is_rejected(spark, tmp_path, folder):
    (folder / "run_no=1").write_parquet(spark.range(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        receipts.append_deliveries(LandingZone(str(tmp_path / "landing")), folder)


def test_older_row_does_not_overwrite_latest_state(stream):
    expected = []
    for key, rows in group_rows(DELIVERIES, "site", "trx_id"):
        first, last = rows[0], rows[-1]
        latest_values = (
            last[column] for column in ("datum", "arukod", "menny", "bteny_ert")
        )
        recorded_range = first["recorded_at"], last["recorded_at"]
        expected.append((*key, *recorded_range, *latest_values, first["bteny_ert"]))
    assert_rows_equal(stream(receipts.track_line_states), expected)


def test_hourly_intake_counts_each_delivery_once(stream):
    rows_with_hour = [
        row | {"hour": row["recorded_at"].replace(minute=0, second=0, microsecond=0)}
        for row in DELIVERIES
    ]
    expected = []
    for key, rows in group_rows(rows_with_hour, "site", "egyseg", "hour"):
        late_count = sum(
            (key[2].date() - sale_date).days > 5
            for sale_date in get_non_null_values(rows, "datum")
        )
        values = get_non_null_values(rows, "bteny_ert")
        gross_total = sum(values) if values else None
        expected.append(
            (
                *key,
                len(rows),
                late_count,
                max(get_non_null_values(rows, "trx_id")),
                gross_total,
            )
        )
    assert_rows_equal(stream(monitoring.track_hourly_intake), expected)


def test_sessions_are_merged_across_micro_batches(stream):
    expected = []
    for till_key, rows in group_rows(DELIVERIES, "site", "egyseg", "pt_gep"):
        times = get_non_null_values(rows, "recorded_at")
        boundaries = [
            n
            for n in range(1, len(rows))
            if times[n] - times[n - 1] > timedelta(hours=1)
        ]
        for start, end in itertools.pairwise(
            [0, *boundaries, len(rows)] if None not in till_key else []
        ):
            oldest_date = min(
                get_non_null_values(rows[start:end], "datum"), default=None
            )
            expected.append(
                (*till_key, times[start], times[end - 1], end - start, oldest_date)
            )
    assert_rows_equal(stream(monitoring.track_till_sessions), expected)


def test_late_row_merges_two_sessions_across_month_boundary(tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batches = [["01-31 23:00", "02-01 01:00", "02-01 02:00:00.000001"], ["02-01 00:00"]]
    for file_no, times in enumerate(batches):
        rows = [line(1, "01-31", recorded_at) for recorded_at in times]
        write_table(landing_dir / f"{file_no}.parquet", "blokk_tet", rows)
        sessions_df = monitoring.track_till_sessions(
            LandingZone(str(landing_dir)), folder
        )
    assert rows_of(
        sessions_df, "first_seen", "last_seen", "row_count", "oldest_datum"
    ) == [
        (
            parse_timestamp("01-31 23:00"),
            parse_timestamp("02-01 01:00"),
            3,
            day("01-31"),
        ),
        (
            parse_timestamp("02-01 02:00:00.000001"),
            parse_timestamp("02-01 02:00:00.000001"),
            1,
            day("01-31"),
        ),
    ]


def test_each_ban_violation_raises_one_alert(spark, stream, messy_dir):
    product_id_by_code = {
        code: product_id for product_id, code, _ in TABLES["cik"] if code is not None
    }
    ban_type_names = {1: " to minors ", 2: None, 10: " to minors "}
    first_ban_ids = {
        (product_id, ban_type): ban_id
        for ban_id, product_id, ban_type in reversed(TABLES["cikuzf"])
    }
    expected = {
        (
            row["site"],
            row["trx_id"],
            product_id,
            ban_type,
            ban_id,
            ban_type_names[ban_type],
        )
        for row in DELIVERIES
        for (product_id, ban_type), ban_id in first_ban_ids.items()
        if (row["menny"] or 0) > 0 and ban_type in ban_type_names
        if row["arukod"] in product_id_by_code
        and product_id == product_id_by_code[row["arukod"]]
    }
    source = open_source(spark, messy_dir)
    alerts_df = stream(partial(receipts.raise_ban_alerts, source=source))
    assert expected
    assert_rows_equal(alerts_df, expected)


def test_streaming_logistics_match_batch_totals(spark, stream, messy_dir):
    source = open_source(spark, messy_dir)
    totals_df = stream(
        partial(logistics.track_logistics, source=source), "bzntetart", resend=False
    )
    assert rows_of(totals_df) == rows_of(logistics_days(source))
