import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    rows_to_arrow,
    largest_task_share,
    generate_text,
)
from tradeloom.llm import staging, url_filter

EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.org/a",
    "HTTP://Sub.EXAMPLE.org/es/1?x=/en/#y",
    "http://example.org/en/12",
    "http://notexample.org/es/",
    "http://example.org",
    "http://org/?next=ftp://a.com/de/",
    "://com/de/\nÉ",
    "http://É.com:80/fr/" + "é" * 20_000,
]


@pytest.fixture
def shuffling(spark):
    """A session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def salted_shares(monkeypatch) -> dict[str, float]:
    """Disable broadcasts and record the largest task's row share in large joins, by join key."""
    salted_join, max_shares = staging.salted_join, {}

    def salted_join_spy(df, table, key, *args, **kwargs):
        joined_df = salted_join(df, table, key, *args, **kwargs)
        if joined_df.count() > 8 * staging.SLICE_ROWS:
            max_shares[key] = max(max_shares.get(key, 0), largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    for module in (staging, url_filter):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return max_shares


@pytest.fixture(scope="session")
def corpus_tables(spark, data_dir, tmp_path_factory) -> str:
    """The smallest sample of the corpus tables, with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("corpus")
    base_id = 10**12
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 20_000),
    ]
    extra_rows = {
        "documents": [(base_id + i, text) for i, text in enumerate(texts)],
        "labels": [(base_id, 1, 1), (base_id + 3, None, None), (-5, 0, 1)],
        "benchmark": [
            (base_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:6])
        ],
        "pages": [(base_id + i, url) for i, url in enumerate(EDGE_CASE_URLS * 2)],
    }
    for name, schema in SCHEMAS.items():
        sample_rows = pq.read_table(
            data_dir / "sf0.001" / f"{name}.parquet"
        ).to_pylist()
        rows = [tuple(row.values()) for row in sample_rows] + extra_rows[name]
        pq.write_table(rows_to_arrow(rows, schema), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_corpus_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(rows_to_arrow([], schema), tables_dir / f"{name}.parquet")
    return str(tables_dir)
