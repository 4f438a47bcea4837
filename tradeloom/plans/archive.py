"""Plans that repair, reconcile and summarise the archive of trade legs."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import archive
from tradeloom.plans.common import PREVIEW_ROWS, save
from tradeloom.sources.tables import read_table
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import new_scratch_path

ANALYST_VIEWS = ("trade_legs", "banks", "symbols", "ccps", "exchanges")

LEGS_BY_BANK_COUNTRY_AND_SUPERVISOR = """
WITH flows AS (
    SELECT party, ccp, count(*) AS legs, sum(volume) AS volume FROM trade_legs GROUP BY party, ccp
), offices AS (
    SELECT swift, min(country) AS country FROM banks GROUP BY swift
)
SELECT offices.country, ccps.authority,
       CAST(sum(legs) AS BIGINT) AS legs, CAST(sum(volume) AS BIGINT) AS volume
FROM flows
LEFT JOIN offices ON offices.swift = flows.party
LEFT JOIN ccps ON ccps.bic_code = flows.ccp
GROUP BY offices.country, ccps.authority
"""


def _read_legs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trade_legs")


def dedupe_archive(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Remove duplicates caused by restarts and resends, and write the archive partitioned by date.

    The source table is not modified. Rows whose wire fields are all null are quarantined.
    """
    out = out or new_scratch_path(spark, "archive")
    legs = _read_legs(spark, tables)
    save(archive.blank_legs(legs), out, "quarantine")
    table = VersionedTable(spark, f"{out}/archive", partition_by=["trade_date"])
    deduplicated = table.write(archive.deduplicate_legs(legs))
    return deduplicated.select(
        "row_id", "arrival_time", "trade_date", "copies", "last_arrival"
    )


def reconcile_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each archived trade has one buy and one sell leg with reciprocal parties."""
    return archive.reconcile_trades(_read_legs(spark, tables))


def repair_misnamed_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Return corrected parties for legs sent with wrong bank names, which distort positions."""
    return archive.find_misnamed_legs(
        read_table(spark, tables, "trade_legs", spread=True)
    )


def net_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily buy and sell volumes and the running net position per bank and instrument."""
    return archive.daily_positions(_read_legs(spark, tables)).drop("legs")


def daily_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily OHLCV bars and a 50-day moving average per instrument from distinct trades."""
    return archive.price_bars(_read_legs(spark, tables))


def daily_turnover_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily turnover per currency, overall and by exchange, country, type and category."""
    return archive.turnover_breakdown(_read_legs(spark, tables))


def ccp_cleared_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Compute turnover per clearing house and currency, and the top institution's share of legs."""
    return archive.cleared_turnover(
        _read_legs(spark, tables), read_table(spark, tables, "ccps")
    )


def off_hours_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Count legs traded before, during and after local trading hours, per exchange and day."""
    exchanges = read_table(spark, tables, "exchanges")
    return archive.trading_hours_counts(_read_legs(spark, tables), exchanges)


def prices_outside_year_range(spark: SparkSession, tables: str) -> DataFrame:
    """Find trades priced outside their symbol's yearly range, which are likely entry errors."""
    return archive.price_breaches(
        _read_legs(spark, tables), read_table(spark, tables, "symbols")
    )


def approx_daily_distincts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of active banks, instruments and bank pairs."""
    return archive.daily_distincts(_read_legs(spark, tables))


def approx_arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate arrival latency per exchange, showing how well arrival batches track trade time."""
    return archive.arrival_delays(_read_legs(spark, tables))


def adhoc_archive_sql(
    spark: SparkSession, tables: str, sql: str = LEGS_BY_BANK_COUNTRY_AND_SUPERVISOR
) -> DataFrame:
    """Run an ad hoc query over the archive and the four reference tables, and show a preview."""
    for name in ANALYST_VIEWS:
        read_table(spark, tables, name).createOrReplaceTempView(name)
    result = spark.sql(sql)
    result.show(PREVIEW_ROWS)
    return result
