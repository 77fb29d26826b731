"""Streaming receipt jobs: delivery history, latest line states and ban alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.functions.ids import id_block
from storeferry.operators.joins import skew_join
from storeferry.schemas import (
    DATE,
    LINE_KEY,
    LONG,
    MONEY,
    RECEIPTS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from storeferry.sources.backoffice import Source
from storeferry.sources.files import Folder, Snapshot
from storeferry.sources.keyed import KeyedTable
from storeferry.streaming.arrivals import LandingZone, DeduplicatedTable
from storeferry.views.products import get_bans_by_code

_LATEST_VALUE_FIELDS = dict(datum=DATE, arukod=STRING, menny=MONEY, bteny_ert=MONEY)

LINE_STATES_SCHEMA = make_schema(
    site=STRING,
    trx_id=LONG,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    **_LATEST_VALUE_FIELDS,
    first_bteny_ert=MONEY,
)
ALERTS_SCHEMA = make_schema(
    site=STRING, trx_id=LONG, cik_id=LONG, uzf_id=LONG, tiltas_id=LONG, nev=STRING
)


def append_deliveries(landing: LandingZone, output: Folder) -> DataFrame:
    """Append each line delivery exactly once, even if its file is resent, and return the table."""
    table = DeduplicatedTable.of_deliveries(output, RECEIPTS_SCHEMA)
    landing.drain(RECEIPTS_SCHEMA, output, table.append_unseen)
    return table.read()


def track_line_states(landing: LandingZone, output: Folder) -> DataFrame:
    """Upsert each line's latest state and original gross amount, handling out-of-order rows."""
    table = KeyedTable(output, LINE_STATES_SCHEMA, LINE_KEY)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        states_df = batch_df.selectExpr(
            "*",
            "recorded_at AS first_seen",
            "recorded_at AS last_seen",
            "bteny_ert AS first_bteny_ert",
        )
        if table.version() < batch_no:
            table.upsert(_aggregate_line_states(states_df), _merge_line_state, batch_no)

    landing.drain(RECEIPTS_SCHEMA, output, process_batch)
    return table.read()


def raise_ban_alerts(landing: LandingZone, output: Folder, source: Source) -> DataFrame:
    """Append one alert per sale line, product and violated ban type, and return all alerts.

    Resends do not duplicate alerts and corrections do not retract them. Bans are read once per run.
    """
    keys = [*LINE_KEY, "cik_id", "uzf_id"]
    table = DeduplicatedTable(
        output, ALERTS_SCHEMA, keys, ("block", LONG, id_block("trx_id"))
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        sales_df = batch_df.where("menny > 0").select(*LINE_KEY, "arukod")
        with Snapshot(
            skew_join(sales_df, bans.rows, "arukod"), "breaches"
        ) as violations:
            table.append_unseen(violations.rows, batch_no)

    with Snapshot(get_bans_by_code(source), "bans") as bans:
        landing.drain(RECEIPTS_SCHEMA, output, process_batch)
    return table.read()


def _aggregate_line_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy(*LINE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.max_by(column, "last_seen").alias(column)
            for column in _LATEST_VALUE_FIELDS
        ),
        F.min_by("first_bteny_ert", "first_seen").alias("first_bteny_ert"),
    )


def _merge_line_state(new: Column, old: Column) -> Column:
    earliest_state = F.when(new["first_seen"] < old["first_seen"], new).otherwise(old)
    merged_state = F.when(new["last_seen"] > old["last_seen"], new).otherwise(old)
    for name in ("first_seen", "first_bteny_ert"):
        merged_state = merged_state.withField(name, earliest_state[name])
    return merged_state
