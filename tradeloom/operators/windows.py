"""Sliding windows over trade time or arrival time, closed based on arrival time.

A window's index is its start time, measured in slides since the epoch, so each message maps to a
contiguous range of indexes. Lateness depends only on the message's own trade and arrival times.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    timestamp_seconds,
    trim,
    unix_micros,
    when,
)

from tradeloom.functions.numbers import floor_div
from tradeloom.functions.text import has_text, tokens
from tradeloom.functions.timestamps import MICROS_PER_SECOND, parse_instant
from tradeloom.operators.relational import compute_once
from tradeloom.operators.tokens import PANE_SECONDS, WINDOW_SECONDS

LATENESS_SECONDS = 60
TIMESTAMP_LENGTH = len("2024-03-19T08:00:00.120Z")
RANGE_SCHEMA = "first bigint, last bigint, token string, occurrences bigint"
SIDE_OUTPUT_FIELDS = {
    "message_id": "bigint",
    "arrival_time": "timestamp",
    "value": "string",
    "reason": "string",
    "first": "bigint",
    "last": "bigint",
}


@dataclass(frozen=True)
class Windows:
    """Window length, slide interval and allowed lateness, in seconds.

    Messages are assigned to windows by trade time, or by arrival time if ``by_arrival`` is set.
    """

    length: int = WINDOW_SECONDS
    slide: int = PANE_SECONDS
    lateness: int = LATENESS_SECONDS
    by_arrival: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.lateness < 0:
            raise ValueError(
                f"{self} needs a slide from 1 to its length, and no negative lateness"
            )

    @property
    def lifetime(self) -> int:
        """Seconds from a window's start until it closes, including allowed lateness."""
        return self.length + self.lateness

    def first_after(self, timestamp: Column, lookback_seconds: int) -> Column:
        """Return the index of the first window starting after ``timestamp - lookback_seconds``."""
        cutoff_micros = unix_micros(timestamp) - lookback_seconds * MICROS_PER_SECOND
        return floor_div(cutoff_micros, self.slide * MICROS_PER_SECOND) + 1

    def first_open(self, epoch_second: int) -> int:
        """Return the index of the first window still open at ``epoch_second``."""
        return (epoch_second - self.lifetime) // self.slide + 1

    def bounds(self, window: Column) -> list[Column]:
        """Return the ``window_start`` and ``window_end`` columns for a window index."""
        offsets = {"window_start": 0, "window_end": self.length}
        return [
            timestamp_seconds(window * self.slide + s).alias(n)
            for n, s in offsets.items()
        ]

    def deadline(self, window: Column) -> Column:
        """Return the arrival time at which a window closes."""
        return timestamp_seconds(window * self.slide + self.lifetime).alias("deadline")


def _trade_time() -> Column:
    raw_time = trim(get(split("value", ",", 3), 1))
    return when(F.length(raw_time) == TIMESTAMP_LENGTH, parse_instant(raw_time))


def assign_windows(
    messages: DataFrame, config: Windows, first_open: int | None
) -> DataFrame:
    """Add the window range (``first`` to ``last``) and ``first_open`` to comma-separated messages.

    If a message misses any of its windows, ``reason`` is ``late``, or ``overtaken`` if it arrived
    on time but was processed after the windows before ``first_open`` had closed. The reason is
    ``no_time`` if a non-empty message's second field is not a millisecond-precision timestamp.
    """
    arrival = col("arrival_time")
    timestamped = compute_once(
        messages, time=arrival if config.by_arrival else _trade_time()
    )
    first_open_on_arrival = config.first_after(arrival, config.lifetime)
    range_columns = {
        "first": config.first_after(col("time"), config.length),
        "last": config.first_after(col("time"), config.slide),
        "first_open": greatest(first_open_on_arrival, lit(first_open)),
    }
    reason = (
        when(col("time").isNull(), when(has_text(col("value")), "no_time"))
        .when(col("first") < first_open_on_arrival, "late")
        .when(col("first") < col("first_open"), "overtaken")
    )
    return timestamped.withColumns(range_columns).withColumn("reason", reason)


def range_counts(messages: DataFrame) -> DataFrame:
    """Count tokens per window range, so only pre-aggregated rows are exploded into windows."""
    in_range = messages.filter(col("first") <= col("last"))
    exploded = in_range.select(
        "first", "last", explode(tokens(col("value"))).alias("token")
    )
    return exploded.groupBy("first", "last", "token").agg(
        count("*").alias("occurrences")
    )


def on_time_counts(windowed: DataFrame) -> DataFrame:
    """Compute ``range_counts`` over only the windows that were still open for each message."""
    return range_counts(windowed.withColumn("first", greatest("first", "first_open")))


def missed_messages(windowed: DataFrame) -> DataFrame:
    """Return messages with a non-null ``reason``, each with the range of windows it missed."""
    last_missed = when(col("last").isNotNull(), least("last", col("first_open") - 1))
    missed = windowed.filter(col("reason").isNotNull()).withColumn("last", last_missed)
    return missed.select(*SIDE_OUTPUT_FIELDS)


def explode_window_ranges(counts: DataFrame) -> DataFrame:
    """Explode the output of ``range_counts`` into one row per ``window`` in each range."""
    window = explode(sequence("first", "last")).alias("window")
    return counts.select(window, "token", "occurrences")
