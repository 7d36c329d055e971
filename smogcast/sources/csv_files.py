"""Read and write observations as CSV.

Two layouts are supported. A *station file* holds one station's `timestamp` and value columns;
these files come from external sources and are validated line by line. A *CSV folder* is written by
this library; it prepends `station_id` and, for newly ingested rows, appends lineage columns.
Line breaks and percent signs in its station IDs are percent-encoded, so every row occupies one line
and large files remain splittable across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from smogcast.functions.numbers import normalize_nans
from smogcast.functions.times import iso_text, parse_wall_time
from smogcast.schema import (
    CALENDAR_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    VALUE_COLUMNS,
    VALUES_DDL,
)
from smogcast.session import create_small_df
from smogcast.sources.storage import Location, materialize

STATION_FILE_COLUMNS = ["timestamp", *VALUE_COLUMNS]
STATION_FILE_DDL = f"timestamp string, {VALUES_DDL}"
TRAINING_DDL = f"station_id string, {STATION_FILE_DDL}"
LIVE_DDL = f"{TRAINING_DDL}, fetched_at timestamp"
HISTORY_DDL = f"{LIVE_DDL}, chunk_start date, pos int"

_INTEGER = r"[+-]?+\d++"
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan)"
_DATA_LINE = (
    rf"^[\d:.T -]++(?:, *+(?:{_INTEGER})?+ *+){{{len(CALENDAR_COLUMNS)}}}"
    rf"(?:, *+(?:{_DECIMAL})?+ *+){{{len(MEASURE_COLUMNS)}}}\z"
)
_ANY_HEADER = r"^ *+timestamp *+(?:,|\z)"
_EXPECTED_HEADER = "^ *+" + " *+, *+".join(STATION_FILE_COLUMNS) + r" *+\z"

# Station IDs are compared exactly, so surrounding whitespace must survive a round trip.
_FOLDER_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Escape sequences for station IDs in a CSV folder. The percent sign must come first.
_ID_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from `STATION_ID.csv` files, adding a `seq` that preserves line order."""
    lines_df = spark.read.text(path).select(
        regexp_replace("_metadata.file_name", r"\.csv(\.\w+)?$", "").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        "value",
    )
    station_id = url_decode(F.replace("file", lit("+"), lit("%2B")))
    sequenced_df = lines_df.orderBy("file", "block", "position").select(
        monotonically_increasing_id().alias("seq"),
        station_id.alias("station_id"),
        col("value").alias("line_text"),
    )
    return materialize(sequenced_df)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse station file lines and assign each a validation `status`.

    The status is `good`, `blank`, `header`, `wrong_header` (schema mismatch) or `bad`.
    """
    line = col("line")
    fields = from_csv(
        regexp_replace(line, "(?i)nan", ""),
        f"{STATION_FILE_DDL}, rejected string",
        {
            "columnNameOfCorruptRecord": "rejected",
            "ignoreLeadingWhiteSpace": "true",
            "ignoreTrailingWhiteSpace": "true",
        },
    )
    parsed_df = (
        lines_df.withColumn("line", regexp_replace("line_text", r"\r\z", ""))
        .withColumn("fields", when(line.rlike(_DATA_LINE), fields))
        .select("seq", "station_id", "line_text", "line", "fields.*")
        .withColumn("ts", parse_wall_time(col("timestamp")))
    )
    has_overflow = greatest(*[F.abs(name) for name in MEASURE_COLUMNS]).eqNullSafe(
        float("inf")
    )
    status = (
        when(col("ts").isNotNull() & col("rejected").isNull() & ~has_overflow, "good")
        .when(line == "", "blank")
        .when(line.rlike(_EXPECTED_HEADER), "header")
        .when(line.rlike(_ANY_HEADER), "wrong_header")
        .otherwise("bad")
    )
    # The explode blocks predicate pushdown on `status`, which would repeat the parsing.
    exploded_status = explode(array(status)).alias("status")
    return parsed_df.select("seq", *KEY, *VALUE_COLUMNS, "line_text", exploded_status)


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the observations from lines that passed validation."""
    return validated_df.where(col("status") == "good").select(
        "seq", *KEY, *VALUE_COLUMNS
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text for review."""
    rejected_df = validated_df.where(col("status").isin("bad", "wrong_header"))
    return rejected_df.select("seq", "station_id", "status", "line_text")


def _encode_station_id(station_id: Column) -> Column:
    for character, escaped in _ID_ESCAPES:
        station_id = F.replace(station_id, lit(character), lit(escaped))
    return station_id


def _decode_station_id(station_id: Column) -> Column:
    for character, escaped in reversed(_ID_ESCAPES):
        station_id = F.replace(station_id, lit(escaped), lit(character))
    return coalesce(station_id, lit(""))


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files, each with a header row and the schema given by `ddl`."""

    location: Location
    ddl: str = TRAINING_DDL

    def replace(self, df: DataFrame, sort_by_key: bool = False) -> None:
        """Overwrite the directory with `df`. Does nothing if `df` is empty."""
        if not df.isEmpty():
            self._write(df.orderBy(KEY) if sort_by_key else df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the directory if needed. Deduplication is left to the merge."""
        self._write(df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        encoded_df = df.withColumns(
            {
                "station_id": _encode_station_id(col("station_id")),
                "timestamp": iso_text(col("ts")),
            }
        )
        writer = encoded_df.select(StructType.fromDDL(self.ddl).names).write
        writer.options(**_FOLDER_OPTIONS).csv(self.location.path, mode=mode)

    def read(self) -> DataFrame:
        """Read the rows, if any. Fails on a header mismatch, malformed line or invalid timestamp."""
        spark = self.location.spark
        if self.location.exists():
            reader = spark.read.schema(self.ddl).options(**_FOLDER_OPTIONS)
            raw_df = reader.options(enforceSchema=False, mode="FAILFAST").csv(
                self.location.path
            )
        else:
            raw_df = create_small_df(spark, [], self.ddl)
        ts = parse_wall_time(col("timestamp"), strict=True)
        parsed_df = raw_df.withColumns(
            {"station_id": _decode_station_id(col("station_id")), "timestamp": ts}
        )
        return normalize_nans(parsed_df.withColumnRenamed("timestamp", "ts"))
