"""Synthetic text and small DataFrame helpers for the corpus operator tests."""

import random

import duckdb

from smogcast.llm.inputs import CORPUS_TABLES
from smogcast.session import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu wé ñö".split()


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def documents(spark, rows, **extra_columns):
    """Create a DataFrame of `(doc_id, text)` rows, adding `extra_columns` as string constants."""
    ddl = ", ".join(
        ["doc_id bigint, text string", *(f"{name} string" for name in extra_columns)]
    )
    return create_small_df(
        spark, [(*row, *extra_columns.values()) for row in rows], ddl
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def run_sql(query, data_dir):
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.sql(f"create view {name} as from '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()
