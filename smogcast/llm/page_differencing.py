"""Extract the main text of web pages by diffing them against adjacent pages on the same host.

Pages with adjacent URL paths are assumed to share a template. Each page is paired with the previous
and next page in path order, their text lines are aligned by longest common subsequence, and lines
shared with the neighbours are removed. This step shuffles only line hashes.

Diffing alone would keep boilerplate that varies between pages and remove paragraphs that two
articles have in common. Lines that the markup identifies as boilerplate are therefore removed even
if they are unique, and authored content is kept even if it is shared.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lag,
    lead,
    spark_partition_id,
    struct,
    xxhash64,
)

from smogcast.llm.alignment import common_subsequence
from smogcast.llm.html_lines import (
    ARTICLE,
    HEADING_TAGS,
    PROSE_TAGS,
    Line,
    extract_text_lines,
)
from smogcast.llm.kernels import map_chunks, map_rows
from smogcast.llm.tables import Save, keep, scratch, with_fields, with_lookup
from smogcast.llm.tokens import decode_texts
from smogcast.llm.urls import url_host, url_path

# Outside an article, lines with a higher fraction of link characters are treated as navigation.
MAX_LINK_DENSITY = 0.7


def _page_key() -> Column:
    """Build a key from host and content hash, so duplicate pages are not paired as neighbours."""
    return struct(url_host(col("url")).alias("host"), xxhash64("html").alias("digest"))


def _hash_lines(chunk: pa.RecordBatch) -> dict:
    def hash_page_lines(html: str) -> bytes:
        return b"".join(
            blake2b(line.text.encode(), digest_size=8).digest()
            for line in extract_text_lines(html)
        )

    return {"lines": [hash_page_lines(html) for html in decode_texts(chunk["html"])]}


def _align_page_pairs(chunk: pa.RecordBatch) -> dict:
    """Align each pair of pages and return the matching line indices for both pages."""
    sides = [chunk["before"], chunk["after"]]
    line_hashes = [
        [np.frombuffer(x, np.int64) for x in side.field("lines").to_pylist()]
        for side in sides
    ]
    before_indices, after_indices = zip(*map(common_subsequence, *line_hashes))
    pages = pa.concat_arrays([side.field("page") for side in sides])
    return {
        "page": pages,
        "shared": [indices.tolist() for indices in before_indices + after_indices],
    }


def _pair_adjacent_pages(page_hashes: DataFrame, save: Save) -> DataFrame:
    """Pair each page (`after`) with the previous page (`before`) on its host, in path order.

    Range partitioning spreads large hosts across tasks. Pairs are built within each partition, then
    across partition boundaries using the first and last page of each.
    """
    sort_keys = ["page.host", "path", "page.digest"]
    partitioned = save(
        page_hashes.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )

    def pair_with_previous(df: DataFrame, window: Window) -> DataFrame:
        current_page = struct("range", "page", "lines")
        return df.withColumns(
            {"before": lag(current_page).over(window), "after": current_page}
        )

    range_window = Window.partitionBy("range", "page.host").orderBy(*sort_keys)
    local_pairs = pair_with_previous(partitioned, range_window).withColumn(
        "last", lead("range").over(range_window).isNull()
    )
    host_window = Window.partitionBy("page.host").orderBy(*sort_keys)
    boundary_pairs = pair_with_previous(
        local_pairs.where("before is null or last"), host_window
    ).where("before.range != range")
    return (
        local_pairs.where("before is not null")
        .union(boundary_pairs)
        .select("before", "after")
    )


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the line indices `shared` with each neighbour, for every `page` that has neighbours."""
    keyed_pages = pages.where(url_host(col("url")) != "").select(
        _page_key().alias("page"),
        url_path(col("url")).alias("path"),
        col("html").cast("string"),
    )
    hashed = with_fields(
        keyed_pages, map_rows(_hash_lines, "lines binary", html=col("html"))
    )
    grouped = hashed.where("length(lines) > 0").groupBy("page", "lines")
    with scratch(pages.sparkSession) as save:
        page_hashes = save(grouped.agg(F.min("path").alias("path")))
        schema = "page struct<host: string, digest: bigint>, shared array<int>"
        aligned = map_chunks(
            _pair_adjacent_pages(page_hashes, save), _align_page_pairs, schema
        )
        return keep(aligned.groupBy("page").agg(collect_list("shared").alias("shared")))


def _is_boilerplate(line: Line, content_zone: int) -> bool:
    """Return whether markup identifies a line as boilerplate, given the page's most specific zone."""
    if line.furniture or (line.zone < content_zone and line.tag != "h1"):
        return True
    return (
        line.zone != ARTICLE
        and line.tag not in HEADING_TAGS
        and line.link_share > MAX_LINK_DENSITY
    )


def select_main_lines(
    lines: list[Line], shared_indices: list[list[int]]
) -> tuple[list[str], int]:
    """Return the main content lines and the number of shared template lines removed.

    A neighbour containing every candidate line is a duplicate page. It is ignored because it cannot
    help distinguish template from content.
    """
    content_zone = max((line.zone for line in lines if not line.furniture), default=0)
    candidates = {
        i for i, line in enumerate(lines) if not _is_boilerplate(line, content_zone)
    }
    partial_overlaps = [
        set(indices) for indices in shared_indices if not candidates.issubset(indices)
    ]
    template = set.intersection(*partial_overlaps) if partial_overlaps else set()
    content_slots = {lines[i].slot for i in candidates - template if lines[i].slot[0]}

    def is_content(line: Line) -> bool:
        return (line.zone == ARTICLE) + (line.tag in PROSE_TAGS) + (
            line.slot in content_slots
        ) >= 2

    main_indices = {i for i in candidates if i not in template or is_content(lines[i])}
    return [lines[i].text for i in sorted(main_indices)], len(template - main_indices)


def _extract_chunk(chunk: pa.RecordBatch) -> dict:
    rows = []
    for html, shared_indices in zip(
        decode_texts(chunk["html"]), chunk["shared"].to_pylist()
    ):
        lines = extract_text_lines(html)
        main_lines, n_shared = select_main_lines(lines, shared_indices or [])
        rows.append((main_lines, n_shared, len(lines) - len(main_lines) - n_shared))
    return dict(zip(("lines", "n_shared_lines", "n_furniture_lines"), zip(*rows)))


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Add the main content of each page's full `html` as `lines` and, joined by `separator`, `text`.

    `n_shared_lines` counts lines removed by diffing, and `n_furniture_lines` counts boilerplate lines
    removed by markup alone. Null or empty HTML produces empty text. Pages with no host in their `url`
    or no neighbours are filtered by markup only. Ties on path are broken by content hash, and
    duplicate rows get identical results. Output columns overwrite existing columns of the same name.
    """

    def extract_content(lookup_row: Column) -> Column:
        schema = "lines array<string>, n_shared_lines int, n_furniture_lines int"
        return map_rows(
            _extract_chunk,
            schema,
            html=col("html").cast("string"),
            shared=lookup_row["shared"],
        )

    # Force a sort-merge join: the lookup table has one row per page and compresses so well that
    # file sizes underestimate its in-memory size.
    extracted = with_lookup(
        pages, _page_key(), find_shared_lines(pages).hint("merge"), extract_content
    )
    return extracted.withColumn("text", array_join("lines", separator))
