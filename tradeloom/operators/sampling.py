"""Exact-size sampling, deterministic for a given seed regardless of row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tradeloom.functions.numbers import floor_div, seeded_hash
from tradeloom.operators.relational import top_n_per_key

# The display sample is half a batch, within these bounds; smaller batches are sampled at 75%.
MAX_DRAWS = 130
MIN_HALF_DRAWS = 70


def draw_count(n: Column) -> Column:
    """Return the sample size for ``n`` rows. Not monotonic: 139 rows give 104, but 140 give 70."""
    half = floor_div(n, 2)
    capped = when(half >= MIN_HALF_DRAWS, least(half, lit(MAX_DRAWS)))
    return capped.otherwise(floor_div(n * 3, 4)).cast("int")


def attach_sample(
    group_sizes: DataFrame, df: DataFrame, by: str, key: str, seed: int = 1
) -> DataFrame:
    """Add a ``sample`` array of rows from ``df`` to each ``by`` group in ``group_sizes``.

    Draws are independent and uniform, with replacement. Each picks a random index below the
    group's row count ``n``, and draws with the same index share a row. An index first picked by
    draw i maps to the i-th row ordered by the hash of its unique ``key``. This has the same
    distribution as indexing all rows, but needs only the top ``MAX_DRAWS`` rows per group.
    """
    top_rows = top_n_per_key(df, [by], [seeded_hash(seed, key), key], MAX_DRAWS)
    row = struct(*(name for name in df.columns if name != by)).alias("row")
    candidates = sort_array(collect_list(struct("position", row)))["row"]
    candidates_by_group = top_rows.groupBy(by).agg(candidates.alias("pool"))

    def get_row(random_index: Column) -> Column:
        return element_at("pool", array_position("tickets", random_index).cast("int"))

    draws = F.slice(sequence(lit(1), lit(MAX_DRAWS)), 1, draw_count(col("n")))
    return (
        group_sizes.join(candidates_by_group, by)
        .withColumn(
            "tickets", transform(draws, lambda i: pmod(seeded_hash(seed, by, i), "n"))
        )
        .select(*group_sizes.columns, transform("tickets", get_row).alias("sample"))
    )


def draw_sample(df: DataFrame, by: str, key: str, seed: int = 1) -> DataFrame:
    """Explode ``attach_sample`` into one row per 1-based ``draw``. Scans ``df`` twice."""
    samples = attach_sample(
        df.groupBy(by).agg(count("*").alias("n")), df, by, key, seed
    )
    exploded = samples.select(by, "n", posexplode_outer("sample").alias("index", "row"))
    numbered = exploded.filter(col("index").isNotNull()).withColumn(
        "draw", col("index") + 1
    )
    return numbered.select(by, "draw", "n", "row.*")


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 1) -> DataFrame:
    """Sample up to ``n`` rows without replacement and add their ``position`` in ``key`` order."""
    sampled = df.orderBy(seeded_hash(seed, key), key).limit(n)
    ordered = sort_array(collect_list(struct(key, struct("*").alias("row"))))["row"]
    numbered = sampled.agg(ordered.alias("rows")).select(
        posexplode("rows").alias("index", "row")
    )
    return numbered.select((col("index") + 1).alias("position"), "row.*")
