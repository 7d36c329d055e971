"""Helpers for materializing intermediate tables in the shared folder and adding derived columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smogcast.sources.storage import materialize, shared_folder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Save = Callable[[DataFrame], DataFrame]


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, since a written table never needs them."""
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def keep(df: DataFrame) -> DataFrame:
    """Materialize `df` as a session-scoped table that survives executor loss."""
    with _shuffle_file_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Save]:
    """Yield a function like `keep` whose tables are deleted when the context exits."""
    table_ids = count()
    with shared_folder(spark).temporary("smogcast-steps") as folder:

        def save(df: DataFrame) -> DataFrame:
            with _shuffle_file_cleanup(spark):
                return (folder / str(next(table_ids))).save(df)

        yield save


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "computed")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup` where its first column equals `join_key`, and add derived columns.

    `build_fields` receives the matched row's other columns as a struct (null if unmatched) and
    returns the new columns as a struct. Column names in `lookup` never collide with those in `df`.
    """
    key_col = unique_column_name(df, "found_key")
    match_col = unique_column_name(df, "found")
    lookup_key, *value_cols = lookup.columns
    packed = lookup.select(
        col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = df.join(packed, join_key == col(key_col), "left")
    return with_fields(joined, build_fields(col(match_col))).drop(key_col, match_col)
