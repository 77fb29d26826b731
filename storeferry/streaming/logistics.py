"""Daily logistics totals, updated incrementally as document values arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeferry.functions.ids import IdRange
from storeferry.schemas import DATE, SOURCE_SCHEMAS, TOTAL, make_schema
from storeferry.sources.backoffice import Source
from storeferry.sources.files import Folder
from storeferry.sources.tables import VersionedTable
from storeferry.streaming.arrivals import LandingZone, merge_batch
from storeferry.views import documents

DAILY_LOGISTICS_SCHEMA = make_schema(
    datum=DATE, **dict.fromkeys(documents.LOGISTICS_MEASURES, TOTAL)
)


def track_logistics(landing: LandingZone, output: Folder, source: Source) -> DataFrame:
    """Add incoming ``bzntetart`` rows to the daily totals, with no cutoff for late data.

    Lines and documents are looked up in ``source``, with lines limited to the batch's id range.
    """
    table = VersionedTable(output, DAILY_LOGISTICS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        filtered_source = source.where(
            "bzntet", IdRange.of(batch_df, "bzntet_id").contains("id")
        )
        daily_totals_df = _aggregate_by_day(
            documents.get_logistics_values(filtered_source, batch_df)
        )
        merge_batch(table, daily_totals_df, _aggregate_by_day, batch_no)

    landing.drain(SOURCE_SCHEMAS["bzntetart"], output, process_batch)
    return table.read()


def _aggregate_by_day(measures: DataFrame) -> DataFrame:
    return measures.groupBy("datum").agg(*documents.build_logistics_sums())
