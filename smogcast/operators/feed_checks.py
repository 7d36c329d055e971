"""Data quality checks for feed responses: field coverage, previews and stuck values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    json_object_keys,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
    when,
)

from smogcast.functions.nested import parse_json_object, let, list_length
from smogcast.schema import AIR_FIELDS, FETCH_KEY, READINGS_PER_DAY
from smogcast.sources.payloads import (
    AIR_HOURLY,
    parse_hourly_response,
    extract_measures_at,
)
from smogcast.sources.storage import materialize

PREVIEW_READINGS = 10
PREVIEW_FIELDS = {name: AIR_FIELDS[name] for name in ("aqi", "pm25")}


def summarize_air_replies(
    payloads: DataFrame,
    n_checked: int = READINGS_PER_DAY,
    n_preview: int = PREVIEW_READINGS,
) -> DataFrame:
    """Summarize each distinct hourly air quality response in one row, for checks and previews.

    `distinct_aqi` covers the first `n_checked` readings, and `head` holds the first `n_preview`.
    Response bodies are parsed before deduplication to avoid shuffling them.
    """
    hourly = col("reply.hourly")
    is_object = col("reply").isNotNull()
    aqi_values = F.slice(hourly[AIR_FIELDS["aqi"]], 1, n_checked)
    normalized_aqi = transform(
        aqi_values, lambda aqi: aqi + 0.0
    )  # Normalize -0.0 to 0.0.
    head = [
        F.slice(hourly[x], 1, n_preview).alias(x)
        for x in ("time", *PREVIEW_FIELDS.values())
    ]
    responses = payloads.where(col("feed") == AIR_HOURLY)
    summaries = responses.withColumn(
        "reply", parse_hourly_response(col("body"), AIR_FIELDS)
    ).select(
        *FETCH_KEY,
        is_object.alias("is_object"),
        when(is_object, array_join(json_object_keys("body"), ",")).alias("top_keys"),
        when(is_object, list_length(hourly["time"])).alias("n_hours"),
        when(is_object, list_length(array_distinct(normalized_aqi))).alias(
            "distinct_aqi"
        ),
        struct(*head).alias("head"),
    )
    return summaries.dropDuplicates(FETCH_KEY)


def preview_air_replies(summaries: DataFrame) -> DataFrame:
    """Explode the first readings of each summarized response, keeping their original order."""
    times = posexplode("head.time").alias("pos", "time_text")
    entries = summaries.select(*FETCH_KEY, "head", times)
    measures = extract_measures_at(col("head"), col("pos"), PREVIEW_FIELDS)
    return entries.select(*FETCH_KEY, "pos", "time_text", *measures)


def check_air_replies(summaries: DataFrame) -> DataFrame:
    """Return each response summary with a flag for whether its first AQI values vary."""
    return summaries.drop("head").withColumn("is_varying", col("distinct_aqi") > 1)


def _field_names(body: Column) -> Column:
    """Extract top-level keys and those under `hourly` or `current`; null if not a JSON object."""

    def get_nested_keys(parsed: Column, name: str) -> Column:
        keys = transform(
            map_keys(parsed[name]), lambda key: concat(lit(f"{name}."), key)
        )
        return coalesce(keys, array())

    def get_all_keys(parsed: Column) -> Column:
        keys = [
            json_object_keys(body),
            get_nested_keys(parsed, "hourly"),
            get_nested_keys(parsed, "current"),
        ]
        return when(parsed.isNotNull(), array_distinct(concat(*keys)))

    ddl = "hourly: map<string, string>, current: map<string, string>"
    return let(parse_json_object(body, ddl), get_all_keys)


def count_fields(hourly: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the distinct JSON object responses with and without each field, per feed."""
    payloads = hourly.unionByName(snapshots, allowMissingColumns=True)
    schema_counts = materialize(
        payloads.select(*FETCH_KEY, "feed", _field_names(col("body")).alias("fields"))
        .distinct()
        .groupBy("feed", "fields")
        .count()
    ).where(col("fields").isNotNull())
    totals = schema_counts.groupBy("feed").agg(F.sum("count").alias("n_objects"))
    return (
        schema_counts.withColumn("field", explode("fields"))
        .groupBy("feed", "field")
        .agg(F.sum("count").alias("n_having"))
        .join(totals, "feed")
        .selectExpr("feed", "field", "n_having", "n_objects - n_having as n_lacking")
    )
