"""Parse the feeds' raw JSON responses into typed DataFrames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, get, posexplode

from smogcast.functions.nested import parse_json_object
from smogcast.functions.times import parse_wall_time
from smogcast.schema import AIR_FIELDS, FETCH_KEY, POLL_KEY, WEATHER_FIELDS

WEATHER_HOURLY = "weather_hourly"
AIR_HOURLY = "air_hourly"
WEATHER_CURRENT = "weather_current"
AIR_CURRENT = "air_current"

FEED_FIELDS = {
    WEATHER_HOURLY: WEATHER_FIELDS,
    AIR_HOURLY: AIR_FIELDS,
    WEATHER_CURRENT: WEATHER_FIELDS,
    AIR_CURRENT: AIR_FIELDS,
}


def parse_hourly_response(body: Column, fields: dict[str, str]) -> Column:
    """Parse into a struct whose `hourly` has arrays for `time` and each field; null if malformed."""
    fields_ddl = ", ".join(f"{field}: array<double>" for field in fields.values())
    return parse_json_object(body, f"hourly: struct<time: array<string>, {fields_ddl}>")


def parse_current_response(body: Column, fields: dict[str, str]) -> Column:
    """Parse into a struct whose `current` has one double per field; null if malformed."""
    fields_ddl = ", ".join(f"{field}: double" for field in fields.values())
    return parse_json_object(body, f"current: struct<{fields_ddl}>")


def extract_measures_at(
    hourly: Column, index: Column, fields: dict[str, str]
) -> list[Column]:
    """Extract each measure at an array index; null where the array is missing or too short."""
    return [get(hourly[field], index).alias(name) for name, field in fields.items()]


def parse_hourly_payloads(payloads_df: DataFrame, feed: str) -> DataFrame:
    """Deduplicate an hourly feed's payloads and add the parsed response as `reply`."""
    deduplicated_df = payloads_df.where(col("feed") == feed).dropDuplicates(FETCH_KEY)
    return deduplicated_df.withColumn(
        "reply", parse_hourly_response(col("body"), FEED_FIELDS[feed])
    )


def scan_hourly(
    payloads_df: DataFrame,
    feed: str,
    station_ids: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Explode an hourly feed's responses into one row per element of the `time` array.

    `station_ids` filters by station, and `start` and `end` select the responses whose chunk
    overlaps that inclusive date range. These filters are pushed down to the file scan.
    """
    if station_ids is not None:
        payloads_df = payloads_df.where(col("station_id").isin(list(station_ids)))
    if start is not None:
        payloads_df = payloads_df.where(col("chunk_end") >= start)
    if end is not None:
        payloads_df = payloads_df.where(col("chunk_start") <= end)
    exploded_df = parse_hourly_payloads(payloads_df, feed).select(
        *FETCH_KEY, "reply", posexplode("reply.hourly.time").alias("pos", "time_text")
    )
    return exploded_df.select(
        *FETCH_KEY,
        "pos",
        "time_text",
        parse_wall_time(col("time_text")).alias("ts"),
        *extract_measures_at(col("reply.hourly"), col("pos"), FEED_FIELDS[feed]),
    )


def scan_current(payloads_df: DataFrame, feed: str) -> DataFrame:
    """Return one row of measures per distinct live feed response whose body is a JSON object."""
    fields = FEED_FIELDS[feed]
    response = explode(
        array_compact(array(parse_current_response(col("body"), fields)))
    )
    return (
        payloads_df.where(col("feed") == feed)
        .select(*POLL_KEY, response.alias("reply"))
        .select(
            *POLL_KEY, *[col(f"reply.current.{f}").alias(m) for m, f in fields.items()]
        )
        .dropDuplicates(POLL_KEY)
    )
