"""Build a bank directory from the crawled pages of a directory site.

``index`` responses link to each country's first page, ``country`` responses link to further pages
and ``banks`` responses contain a page's bank table.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    try_variant_get,
    when,
)

from tradeloom.functions.json_values import (
    is_json,
    concat_json_values,
    json_type,
    parse_json_object,
    json_text,
)
from tradeloom.functions.numbers import to_number
from tradeloom.operators.relational import compute_once, distinct_keys, last_per_key
from tradeloom.schemas import BANK_FIELDS
from tradeloom.workspace import materialize, new_scratch_path

# The cells that follow the row number in each table row.
BANK_CELLS = ("name", "city", "branch", "swift")


def _parse_result_array(name: str, element_type: str) -> Column:
    fields = {"query": f"struct<results struct<{name} array<{element_type}>>>"}
    return parse_json_object(col("body"), fields)["query"]["results"][name]


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose body is not valid JSON."""
    validated = compute_once(responses, valid=is_json(col("body")))
    return validated.filter(~col("valid")).drop("valid")


def extract_page_links(responses: DataFrame) -> DataFrame:
    """Extract one row per link from the index and country responses.

    Output columns are ``seq``, ``position``, ``kind``, ``country``, ``path`` and ``source``.
    An index link uses its anchor text as the country and is dropped if that is null. A link on a
    country page inherits that page's country.
    """

    def get_attribute(name: str) -> Column:
        return try_variant_get("link", f"$.{name}", "string")

    anchors = responses.filter(col("kind").isin("index", "country")).select(
        "seq",
        "kind",
        "request_key",
        col("path").alias("source"),
        _parse_result_array("a", "variant").alias("links"),
    )
    exploded = anchors.select("*", posexplode_outer("links").alias("position", "link"))
    country = when(col("kind") == "index", get_attribute("content")).otherwise(
        col("request_key")
    )
    links = compute_once(exploded, country=country, path=get_attribute("href"))
    links = links.dropna(subset=["country", "path"])
    return links.select("seq", "position", "kind", "country", "path", "source")


def build_page_list(links: DataFrame) -> DataFrame:
    """Return all index links as ``known`` and the first link to each other path as ``found``."""
    columns = ("seq", "position", "country", "path")
    is_index = col("kind") == "index"
    first_links = links.groupBy("path").agg(
        F.min(struct(*columns)).alias("first"), bool_or(is_index).alias("known")
    )
    found = first_links.filter(~col("known")).select(
        "first.*", lit("found").alias("origin")
    )
    return (
        links.filter(is_index)
        .select(*columns, lit("known").alias("origin"))
        .unionByName(found)
    )


def extract_bank_tables(responses: DataFrame) -> DataFrame:
    """Return ``seq``, ``path`` and the JSON ``rows`` of each response with a bank table."""
    pages = responses.filter(col("kind") == "banks")
    tables = compute_once(pages, rows=_parse_result_array("tr", "string"))
    return tables.filter(col("rows").isNotNull()).select("seq", "path", "rows")


def parse_bank_rows(tables: DataFrame) -> DataFrame:
    """Parse each numbered table row into ``seq``, ``path`` and the ``BANK_CELLS`` columns.

    Header, incomplete and malformed rows are skipped individually. Nested cells are flattened by
    concatenating their text.
    """
    rows = tables.select("seq", "path", explode("rows").alias("row"))
    cells = compute_once(
        rows,
        typed=parse_json_object(col("row"), {"td": "array<variant>"})["td"],
        text=parse_json_object(col("row"), {"td": "array<string>"})["td"],
    )

    def parse_cell(position: int) -> Column:
        text = get("text", position)
        is_nested = json_type(get("typed", position)).isin("struct", "array")
        return when(is_nested, concat_json_values(text, "content")).otherwise(text)

    row_number = regexp_replace(json_text(get("typed", 0)), r"\A([^.]*+)\.", "$1")
    is_data_row = (
        row_number.rlike(r"\A\p{IsWhite_Space}*+\z") | to_number(row_number).isNotNull()
    )
    return cells.filter((size("text") > len(BANK_CELLS)) & is_data_row).select(
        "seq",
        "path",
        *(parse_cell(i).alias(name) for i, name in enumerate(BANK_CELLS, start=1)),
    )


def bank_directory(responses: DataFrame) -> DataFrame:
    """Return the banks from the latest table of each listed page, with that page's country."""
    banks = parse_bank_rows(
        last_per_key(extract_bank_tables(responses), ["path"], "seq")
    )
    return (
        build_page_list(extract_page_links(responses))
        .join(banks, "path")
        .select(*BANK_FIELDS)
    )


def compute_page_depths(responses: DataFrame) -> DataFrame:
    """Return each ``path`` reachable from the index, with its ``depth`` and a ``fetched`` flag.

    Runs a breadth-first search. Each level is written to the shared scratch directory, so the query
    plan does not grow with depth and an executor failure recomputes at most one level.
    """
    spark = responses.sparkSession
    source = when(col("kind") == "country", col("source")).alias("source")
    edges = materialize(
        extract_page_links(responses).select(source, "path").distinct(), "links"
    )
    levels_path = new_scratch_path(spark, "levels")
    frontier = edges.filter(col("source").isNull()).select("path")
    for depth in count():
        frontier.write.parquet(f"{levels_path}/depth={depth}")
        visited = spark.read.schema("path string, depth int").parquet(levels_path)
        current_level = visited.filter(col("depth") == depth).select(
            col("path").alias("source")
        )
        if current_level.isEmpty():
            break
        neighbours = (
            edges.join(current_level, "source", "left_semi").select("path").distinct()
        )
        frontier = neighbours.join(visited, "path", "left_anti")
    fetched = distinct_keys(extract_bank_tables(responses), "path").withColumn(
        "fetched", lit(True)
    )
    return visited.join(fetched, "path", "left").fillna({"fetched": False})
