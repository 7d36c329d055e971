"""Column helpers for JSON parsing and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    reverse,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once even if referenced repeatedly."""
    return transform(array(value), func)[0]


def parse_json_object(body: Column, fields: str) -> Column:
    """Parse `fields` from `body`, returning null unless it is exactly one complete JSON object.

    `from_json` alone accepts arrays and ignores trailing text. To reject both, the body is wrapped
    in an array and is valid only if the parser reaches a sentinel element right after it. The
    sentinel contains the body's MD5 digest, so the body cannot forge it.
    """
    wrapped = concat(lit("["), body, lit(',{"_seal":"'), md5(body), lit('"}]'))

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1)["_seal"] == md5(body))
        return when(is_valid, get(items, 0))

    schema = f"array<struct<{fields}, _seal: string>>"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def list_length(items: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def last_positions(targets: Column, items: Column) -> Column:
    """Return the last zero-based index in `items` of each element of `targets`, or null if absent.

    Intended for the timestamp arrays of a single response, which span at most a month. The common
    case of identical arrays without duplicates skips the search.
    """
    length = list_length(items)
    is_aligned = (targets == items) & (size(array_distinct(items)) == length)

    def search(reversed_items: Column) -> Column:
        reverse_positions = transform(
            targets, lambda x: array_position(reversed_items, x).cast("int")
        )
        return transform(reverse_positions, lambda pos: when(pos > 0, length - pos))

    identity_positions = transform(targets, lambda _, pos: pos)
    return when(is_aligned, identity_positions).otherwise(let(reverse(items), search))
