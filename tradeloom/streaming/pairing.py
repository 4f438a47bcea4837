"""Confirm trades by matching their buy and sell legs as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.operators.live_trades import (
    PAIR_WITHIN_SECONDS,
    PENDING_LEG_SCHEMA,
    match_new_legs,
    pairable_legs,
)
from tradeloom.sources.stretches import TimeBucketedTable
from tradeloom.streaming.job import Schedule, StreamJob

PAIR_SCHEMA = (
    "buy_message_id bigint, sell_message_id bigint, symbol string, buyer string, seller string, "
    "gap_ms bigint"
)


@dataclass(frozen=True)
class LegPairingJob(StreamJob):
    """Pairs matching buy and sell legs that arrived at most ``within_seconds`` apart.

    Legs are stored in arrival-time buckets. Each micro-batch runs a batch join against the buckets
    around its own legs, so no pair is lost however far a partition lags. A stream-stream join would
    keep all duplicates of a frequently resent leg in one state partition; a batch join lets Spark
    split the skewed key.
    """

    within_seconds: int = PAIR_WITHIN_SECONDS

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build a stateless query that uses the stored legs instead of Spark's state store."""
        return {"pairs": pairable_legs(stream).writeStream.foreachBatch(self._match)}

    def pairs(self) -> DataFrame:
        """Return all pairs matched so far."""
        return self._table("pairs", PAIR_SCHEMA).read_all()

    def _match(self, legs: DataFrame, batch_id: int) -> None:
        table = TimeBucketedTable(
            self.spark, self._path("legs"), self.within_seconds, 1
        )
        batches = table.add(legs, batch_id)
        candidate_batches = {
            batch + offset * table.batch_millis
            for batch in batches
            for offset in (-1, 0, 1)
        }

        def read_legs(batch_ids: range) -> DataFrame | None:
            buckets = map(table.stretch_of, candidate_batches)
            paths = [
                path
                for bucket in buckets
                for path in table.deliveries(bucket, batch_ids)
            ]
            return (
                table.read(paths, PENDING_LEG_SCHEMA, candidate_batches)
                if paths
                else None
            )

        if batches:
            new_legs = read_legs(range(batch_id, batch_id + 1))
            prior_legs = read_legs(range(batch_id))
            self._table("pairs").write(
                match_new_legs(new_legs, prior_legs, self.within_seconds), batch_id
            )
