"""Column expressions for parsing URLs. All return an empty string if the URL is null or has no `://`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _URL_PATTERN, group_idx), lit("")
    )


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing ASCII letters."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string (after the path, up to `#`), including the leading `?`."""
    return _extract_url_part(url, 3)
