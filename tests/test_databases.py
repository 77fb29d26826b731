from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from storeferry.functions.ids import IdRange
from storeferry.plans import feeds
from storeferry.plans.cursors import Run
from storeferry.plans.previews import read_live_document_lines
from storeferry.plans.sync import read_sync_log, sync
from storeferry.quality.master_checks import audit_foreign_keys
from storeferry.schemas import (
    DATE,
    LONG,
    MONEY,
    SITE_RECEIPTS_SCHEMA,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from storeferry.session import create_small_df
from storeferry.sources.backoffice import CODE_LISTS, DatabaseSource, open_source
from storeferry.sources.jdbc import Database, DatabaseTable
from storeferry.sources.sites import read_sites
from storeferry.sources.tables import TableSpec, TableState
from storeferry.sources.warehouse import DatabaseWarehouse
from tests.builders import (
    EDGE_CASE_TEXTS,
    day,
    documents,
    line,
    rows_of,
    collect_column,
)

IDS_SPEC = TableSpec("loaded_ids", make_schema(id=LONG), tracked=("id",))


def list_tables(database):
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return collect_column(database.scan(query, make_schema(name=STRING)), "name")


def test_partitioned_read_preserves_values(spark, new_database):
    schema = make_schema(
        id=LONG, note=STRING, amount=MONEY, sold=DATE, seen=TIMESTAMP_NTZ
    )
    typed_values = (
        Decimal("-99999999999999.9999"),
        date(2000, 1, 1),
        datetime(2024, 3, 31, 2, 30, 0, 1),
    )
    rows = [(n * n - 50, text, *typed_values) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_small_df(spark, [*rows, rows[0], (None,) * 5], schema)
    database = new_database()
    database.insert(df, "notes")
    for bounds in (None, IdRange(0, 9)):
        scanned_df = database.scan(
            "SELECT * FROM notes", schema, split_by="id", bounds=bounds
        )
        assert scanned_df.rdd.getNumPartitions() == database.connections
        assert rows_of(scanned_df) == rows_of(df)


@pytest.fixture
def jvm_in_tokyo(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Tokyo"))
    yield
    timezone_class.setDefault(original_timezone)


def test_timestamp_ntz_is_preserved_in_non_utc_jvm(spark, new_database, jvm_in_tokyo):
    database = new_database()
    schema = make_schema(seen=TIMESTAMP_NTZ)
    midnight = datetime(2024, 3, 1)
    database.insert(create_small_df(spark, [(midnight,), (None,)], schema), "times")
    database.execute(f"INSERT INTO times VALUES ('{midnight}')")
    scanned_df = database.scan("SELECT * FROM times", schema)
    assert collect_column(scanned_df, "seen") == [None, midnight, midnight]


def test_probe_queries_handle_empty_table(spark, new_database):
    database = new_database()
    database.insert(spark.range(0), "nothing")
    assert database.first_row("SELECT id FROM nothing") is None
    assert database.id_range("SELECT id FROM nothing", "id").is_empty
    assert database.scan(
        "SELECT id FROM nothing", IDS_SPEC.schema, split_by="id"
    ).isEmpty()


@pytest.mark.parametrize("count", [0, 999, 1000, 1001])
def test_append_loads_final_partial_batch(spark, new_database, count):
    table = DatabaseTable(new_database(connections=1), IDS_SPEC)
    assert table.append(spark.range(count)) == count
    assert collect_column(table.read(), "id") == list(range(count))
    assert list_tables(table.database) == (["LOADED_IDS"] if count else [])


def test_append_is_atomic_on_constraint_violation(spark, new_database):
    table = DatabaseTable(new_database(), IDS_SPEC)
    table.database.execute("CREATE TABLE loaded_ids (id BIGINT CHECK (id <> 70))")
    table.append(spark.range(5))
    with pytest.raises(Exception, match="check constraint"):
        table.append(spark.range(5, 100))
    assert table.state().largest == {"id": 4} and table.read().count() == 5


def test_bulk_load_preserves_values_and_keeps_files_only_on_failure(
    spark, new_database, tmp_path
):
    schema = make_schema(
        note=STRING, id=LONG, amount=MONEY, sold=DATE, seen=TIMESTAMP_NTZ, last=STRING
    )
    typed_values = (
        Decimal("-0.0001"),
        date(2000, 1, 1),
        datetime(2024, 3, 1, 2, 30, 0, 1),
    )
    rows = [
        (text, n, *typed_values, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 6]
    df = create_small_df(spark, rows, schema)
    table = DatabaseTable(
        new_database(bulk_folder=str(tmp_path)), TableSpec("notes", schema)
    )
    table.append(df)
    assert not any(tmp_path.iterdir()) and list_tables(table.database) == ["NOTES"]

    table.database.execute("CREATE UNIQUE INDEX once ON notes (id)")
    with pytest.raises(Exception, match="duplicate key"):
        table.append(df)
    assert rows_of(table.read()) == rows_of(df) and any(tmp_path.iterdir())


def test_sync_appends_to_existing_table_using_its_schema(new_database, source_of):
    database = new_database()
    database.execute(
        "CREATE TABLE grill_besz (id INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,"
        " nap DATE, bolt VARCHAR(10), osszeg DOUBLE, mozgas VARCHAR(3))"
    )
    database.execute(
        "INSERT INTO grill_besz VALUES (40, '2024-03-01', '001', 10, '103')"
    )
    warehouse = DatabaseWarehouse(database)
    feed = feeds.GRILL_PURCHASES
    source = source_of(**documents(("03-01 09:00", 1), ("03-02 09:00", 1)))
    sync(source, warehouse, Run(day("03-03")), [feed])
    assert rows_of(warehouse.table(feed.target).read()) == [
        (40, day("03-01"), "001", 10, "103"),
        (41, day("03-02"), "001", 20, "103"),
    ]


def test_task_committing_twice_does_not_duplicate_rows(
    spark, new_database, monkeypatch
):
    original_insert = Database.insert
    retry_batches = [spark.range(3)]

    def insert_with_one_retry(database, df, table):
        original_insert(
            database, df.union(retry_batches.pop()) if retry_batches else df, table
        )

    monkeypatch.setattr(Database, "insert", insert_with_one_retry)
    table = DatabaseTable(new_database(), IDS_SPEC)
    assert table.append(spark.range(10)) == 10
    assert collect_column(table.read(), "id") == list(range(10))


def test_table_state_ignores_similarly_named_table(spark, new_database):
    database = new_database()
    database.insert(spark.range(1), "loadedxids")
    assert DatabaseTable(database, IDS_SPEC).state() == TableState()


def test_table_state_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="not found"):
        DatabaseTable(Database(spark, "jdbc:derby:memory:absent"), IDS_SPEC).state()


def test_repr_hides_password(spark):
    # The password is a dummy value.
    database = Database(spark, "jdbc:x?password=hunter2", {"password": "hunter2"})
    assert "hunter2" not in repr(database)


def test_extract_excludes_lines_inserted_after_probe_query(new_database, source_of):
    source = source_of(**documents(*[("03-01 09:00", 1)] * 5))
    database = new_database()
    database.insert(source.table("bzn").where("id <> 2"), "bzn")
    database.insert(source.table("bzntet").where("id < 5"), "bzntet")
    lines_df = read_live_document_lines(database)
    database.insert(source.table("bzntet").where("id = 5"), "bzntet")
    assert collect_column(lines_df, "id") == [1, 3, 4]


def test_read_sites_unions_database_and_parquet_sources(
    spark, new_database, source_of, folder
):
    source = source_of(blokk_tet=[line(1, "01-01")] * 2)
    receipts_df = source.table("blokk_tet").select(SITE_RECEIPTS_SCHEMA.names)
    database = new_database()
    database.insert(receipts_df, "blokk_tet")
    receipts_df.limit(1).write.parquet(folder.path)
    combined_df = read_sites(spark, {"north": database, "south": folder.path})
    assert rows_of(combined_df, "site", "trx_id") == [
        ("north", 1),
        ("north", 1),
        ("south", 1),
    ]
    assert combined_df.drop("site").distinct().count() == 1


def test_database_sync_matches_file_based_sync(
    spark, new_database, messy_dir, warehouse, tmp_path
):
    today = day("04-30")
    file_source = open_source(spark, messy_dir).recorded_by(today)
    file_source = file_source.where("blokk_tet", "site IN ('main', 'trafik')")
    sites = {"main": new_database(), "trafik": new_database()}
    for site, database in sites.items():
        site_df = file_source.at_site(site).table("blokk_tet")
        database.insert(site_df.select(SITE_RECEIPTS_SCHEMA.names), "blokk_tet")
    for name in SOURCE_SCHEMAS.keys() - {"blokk_tet", "code_lists"}:
        sites["main"].insert(file_source.table(name).drop("recorded_at"), name)
    for name in CODE_LISTS:
        sites["main"].insert(file_source.code_list(name), name)
    # Spark creates text columns that Derby can neither compare nor group.
    code_columns = {
        "bzn": "egyseg_kod",
        "bzntet": "mozgas_minosito_kod",
        "bzntpshis": "kod",
    }
    for table, column in code_columns.items():
        sites["main"].execute(
            f"ALTER TABLE {table} ADD short VARCHAR(20)",
            f"UPDATE {table} SET short = {column}",
            f"ALTER TABLE {table} DROP {column}",
            f"RENAME COLUMN {table}.short TO {column}",
        )
    db_source = DatabaseSource(spark, sites)
    db_warehouse = DatabaseWarehouse(new_database(bulk_folder=str(tmp_path / "bulk")))

    for run in (Run(today), Run.dated("2024.1.1", "2024.4.30", today)):
        sync(file_source, warehouse, run)
        with patch.object(
            Database, "_reader", autospec=True, side_effect=Database._reader
        ) as reader_spy:
            sync(db_source, db_warehouse, run)
        for query in (call.args[1] for call in reader_spy.call_args_list):
            assert "bzntetart" not in query or "SUM(" in query
            assert not ("cikkod" in query or "cikadt" in query) or "p.id" in query
            assert "COUNT(*)" not in query or "FROM stage_" in query
    for feed in feeds.ALL_FEEDS:
        db_rows = rows_of(db_warehouse.table(feed.target).read())
        assert db_rows and db_rows == rows_of(warehouse.table(feed.target).read())
    logs = [
        rows_of(read_sync_log(target).drop("seconds", "rows_total"))
        for target in (db_warehouse, warehouse)
    ]
    assert logs[0] == logs[1]
    assert rows_of(audit_foreign_keys(spark, db_source)) == rows_of(
        audit_foreign_keys(spark, file_source)
    )
