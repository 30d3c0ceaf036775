"""Helpers for small test corpora. All text is synthetic."""

import os
import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id row key version hash line lines size digest content rank draw _key a.b".split()
)


def make_documents(spark: SparkSession, rows, parts: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame. Text-only rows use their zero-based index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows_with_ids, "doc_id LONG, text STRING").coalesce(
        parts
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def colliding_columns_unchanged(df: DataFrame) -> bool:
    return all(
        row[name] == "mine" for row in df.collect() for name in COLLIDING_COLUMNS
    )


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randint(2, 12) for _ in range(count))
    return ["".join(rng.choices("abcdefghijklmnop", k=length)) for length in lengths]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def query_sample_data(sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark", "conversations"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{sample_folder()}/{name}.parquet'"
            )
        return conn.execute(sql).fetchall()
