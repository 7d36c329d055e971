"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A byte is removed if it lies in a window of `min_bytes` bytes that also occurs earlier in the corpus.
A BWT of the whole corpus would not fit in one task, so candidate duplicates are co-located first:

1. Split texts into overlapping blocks. A window's anchor (minimizer) is the minimum hash of its
   n-grams, so equal windows have equal anchors, and windows whose anchor occurs once can be skipped.
2. Pick one of the text regions containing an anchor as its owner. Adjacent windows usually share
   an owner and are shuffled to its group as a single passage.
3. In each task, shard the passages, build each shard's BWT and merge them. Every interval of rows
   with a common prefix of `min_bytes` is a duplicate window; only its first occurrence is kept.
4. Split groups that are too large for one task into parts and deduplicate each part separately.
   The few remaining windows go through these steps again with longer anchors.

Hashes are only used to partition the windows. Equality is always checked on the actual bytes.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from smogcast.llm import bwt
from smogcast.llm.hashing import HASH_MULTIPLIER, counts_to_offsets, expand_runs
from smogcast.llm.kernels import flatten_binary, map_chunks, map_groups, map_rows
from smogcast.llm.tables import keep, scratch, with_fields, with_lookup

_PASSAGE_SCHEMA = "doc_id bigint, digest bigint, start int, content binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# The low bits of an n-gram's rank store its position in the chunk, so ties resolve to the leftmost.
_POSITION_MASK = 2**24 - 1


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length, plus two sizes that bound task memory without affecting results."""

    min_bytes: int = 100
    group_bytes: int = 2**21
    shard_bytes: int = 2**17

    def __post_init__(self):
        if not 0 < 16 * self.min_bytes <= self.group_bytes:
            raise ValueError(
                "min_bytes must be positive and at most a sixteenth of group_bytes"
            )

    @property
    def block_windows(self) -> int:
        """Windows per block, sized so that a split group's part repeating one block shrinks 16x."""
        return self.group_bytes // (16 * self.min_bytes)


def _document_key() -> list[Column]:
    """Return the key columns that order and identify documents, even with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("digest")]


def _split_into_blocks(passages: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Split passages so that each window is fully contained in exactly one block.

    `block` is the block's offset in a global address space where documents are spread out by hash.
    """
    overlap = search.min_bytes - 1
    blocks = passages.where(length("content") > overlap)
    # Spark copies a binary value for every slice it takes, so long texts are split in two passes.
    for stride in (128 * search.block_windows, search.block_windows):
        slices_expr = (
            f"transform(sequence(0, length(content) - {search.min_bytes}, {stride}),"
            f" at -> struct(start + at, substring(content, at + 1, {stride + overlap})))"
        )
        blocks = blocks.selectExpr(
            "doc_id", "digest", f"inline({slices_expr}) as (start, content)"
        )
    doc_offset = shiftrightunsigned(xxhash64("doc_id", "digest"), 2)
    return blocks.withColumn("block", doc_offset + col("start"))


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_words(words: np.ndarray) -> np.ndarray:
    product = words * HASH_MULTIPLIER
    product ^= product >> 29
    return product


def _find_anchor_runs(chunk: pa.RecordBatch, min_bytes: int, anchor_bytes: int) -> dict:
    """Find each block's runs of `n` consecutive windows that share an anchor.

    `site` is the global offset of the first window's anchor. `spread` is the distance from there to
    the last window's anchor, which is nonzero only in repetitive text.
    """
    data, bounds = flatten_binary(chunk["content"])
    size = 8 if anchor_bytes >= 8 else 1
    words = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=(1,)).astype(
        np.uint64
    )
    hashes = _hash_words(
        _sliding_reduce(words, size, anchor_bytes, lambda a, b: _hash_words(a) + b)
    )
    ranks = hashes.view(np.int64) & ~_POSITION_MASK | np.arange(len(hashes))
    min_ranks = _sliding_reduce(ranks, 1, min_bytes - anchor_bytes + 1, np.minimum)

    window_ends = bounds[1:] - min_bytes + 1
    edges = np.zeros(len(data) + 1, bool)
    edges[1 : len(min_ranks)] = min_ranks[1:] != min_ranks[:-1]
    edges[bounds[:-1]] = edges[window_ends] = True
    edges = np.flatnonzero(edges)
    row = np.searchsorted(bounds, edges[:-1], side="right") - 1
    in_block = edges[:-1] < window_ends[row]
    starts = edges[:-1][in_block]
    row = row[in_block]
    n = np.diff(edges)[in_block]
    positions = min_ranks[starts] & _POSITION_MASK
    is_boundary = np.r_[
        True, (np.diff(row) != 0) | (np.diff(hashes[positions]) != 0), True
    ]
    first_idx = np.flatnonzero(is_boundary[:-1])
    last_idx = np.flatnonzero(is_boundary[1:])
    row = row[first_idx]
    return {
        "anchor": hashes[positions[first_idx]].view(np.int64),
        "block": chunk["block"].to_numpy()[row],
        "first": starts[first_idx] - bounds[row],
        "n": np.add.reduceat(n, first_idx),
        "site": chunk["block"].to_numpy()[row] + positions[first_idx] - bounds[row],
        "spread": positions[last_idx] - positions[first_idx],
    }


def _route_candidates(
    blocks: DataFrame, anchor_bytes: int, search: SubstringDedupConfig
) -> DataFrame:
    """Return each block's runs of candidate duplicate windows, with their owner and its part count."""
    kernel = partial(
        _find_anchor_runs, min_bytes=search.min_bytes, anchor_bytes=anchor_bytes
    )
    ddl = "anchor bigint, block bigint, first int, n int, site bigint, spread int"
    runs = map_chunks(blocks.select("block", "content"), kernel, ddl)
    anchors = runs.groupBy("anchor").agg(
        expr("min(site) as least"),
        expr("max(site + spread) as greatest"),
        expr(f"sum(n + {search.min_bytes - 1}) as bytes"),
    )
    owner = expr(f"least div {search.block_windows}")
    repeated_anchors = anchors.where("least < greatest").withColumn("owner", owner)
    owner_bytes = F.sum("bytes").over(Window.partitionBy("owner"))
    owners = repeated_anchors.select(
        "anchor", "owner", ceil(owner_bytes / search.group_bytes).alias("parts")
    )
    routes = sort_array(collect_set(struct("first", "n", "owner", "parts")))
    return runs.join(owners, "anchor").groupBy("block").agg(routes.alias("routes"))


def _extract_passages(chunk: pa.RecordBatch, min_bytes: int) -> dict:
    """Extract the bytes of each block's maximal runs of windows that share an owner."""
    routes, row = (
        chunk["routes"].flatten(),
        chunk["routes"].value_parent_indices().to_numpy(),
    )
    first, n, owner, parts = (field.to_numpy() for field in routes.flatten())
    extends_run = (
        (np.diff(row) == 0)
        & (owner[1:] == owner[:-1])
        & (first[1:] == (first + n)[:-1])
    )
    run_starts = np.flatnonzero(np.r_[True, ~extends_run])
    row, first = row[run_starts], first[run_starts]
    ends = first + np.add.reduceat(n, run_starts) + min_bytes - 1
    contents = chunk["content"].to_pylist()
    return {
        "doc_id": chunk["doc_id"].take(row),
        "digest": chunk["digest"].take(row),
        "start": chunk["start"].to_numpy()[row] + first,
        "content": [contents[i][start:end] for i, start, end in zip(row, first, ends)],
        "owner": owner[run_starts],
        "parts": parts[run_starts],
    }


def _find_repeated_windows(
    shards: list[bwt.Shard], order: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the shard text positions whose window has a duplicate with a lower `order`."""
    merged = bwt.merge([shard.bwt for shard in shards], min_bytes)
    offsets = counts_to_offsets(np.array([len(shard.bwt) for shard in shards]))
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )
    positions = positions[merged.interleave]
    intervals = np.flatnonzero(np.r_[merged.common < min_bytes, True])
    order = order[positions]
    earliest = np.repeat(np.minimum.reduceat(order, intervals[:-1]), np.diff(intervals))
    is_repeated = np.empty(len(order), bool)
    is_repeated[positions] = order > earliest
    return is_repeated


def _detect_chunk_repeats(chunk: pa.RecordBatch, search: SubstringDedupConfig) -> dict:
    """Return the passages' duplicate spans (null content) and unresolved spans (with content)."""
    n_shards = min(max(chunk["content"].nbytes // search.shard_bytes, 2), len(chunk))
    shard_rows = [np.arange(shard, len(chunk), n_shards) for shard in range(n_shards)]
    chunk = chunk.take(np.concatenate(shard_rows))
    doc_id, digest, start = (
        chunk[name].to_numpy() for name in ("doc_id", "digest", "start")
    )
    data, bounds = flatten_binary(chunk["content"])
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
    sizes = np.diff(bounds) + 1
    row, position = expand_runs(sizes)
    split_points = counts_to_offsets(sizes)[
        np.cumsum([len(rows) for rows in shard_rows[:-1]], dtype=np.intp)
    ]
    shards = [bwt.transform(text) for text in np.split(symbols, split_points)]

    doc_rank = np.unique(
        np.stack([doc_id, digest], axis=1), axis=0, return_inverse=True
    )[1].ravel()
    is_repeated = _find_repeated_windows(
        shards, (doc_rank << 32 | start)[row] + position, search.min_bytes
    )
    n_split_windows = np.where(
        chunk["parts"].to_numpy() > 1, sizes - search.min_bytes, 0
    )
    is_pending = ~is_repeated & (position < n_split_windows[row])

    edges = np.concatenate(
        [np.flatnonzero(np.diff(x, prepend=False)) for x in (is_repeated, is_pending)]
    )
    run_starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2] + search.min_bytes - 1
    row = row[run_starts]
    position = position[run_starts]
    spans = zip(bounds[row] + position, lengths, is_pending[run_starts])
    return {
        "doc_id": doc_id[row],
        "digest": digest[row],
        "start": start[row] + position,
        "content": [
            data[offset : offset + n].tobytes() if pending else None
            for offset, n, pending in spans
        ],
        "end": start[row] + position + lengths,
    }


def _detect_repeats(
    blocks: DataFrame, routes: DataFrame, search: SubstringDedupConfig
) -> DataFrame:
    kernel = partial(_extract_passages, min_bytes=search.min_bytes)
    ddl = f"{_PASSAGE_SCHEMA}, owner bigint, parts bigint"
    passages = map_chunks(blocks.join(routes, "block"), kernel, ddl).distinct()
    salt = pmod(xxhash64("doc_id", "digest", "start"), col("parts"))
    salted = passages.withColumn("owner", xxhash64("owner", salt))
    return map_groups(
        salted,
        "owner",
        [],
        partial(_detect_chunk_repeats, search=search),
        f"{_PASSAGE_SCHEMA}, end int",
    )


def find_repeated_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each `document` with duplicates and the byte `spans` covering them. Spans may overlap."""
    content = col("text").cast("binary").alias("content")
    pending = docs.select(*_document_key(), lit(0).alias("start"), content)
    min_bytes = search.min_bytes
    span_dfs = []
    with scratch(docs.sparkSession) as save:
        for anchor_bytes in chain(
            [min_bytes * 8 // 25, min_bytes * 5 // 6], repeat(min_bytes)
        ):
            blocks = _split_into_blocks(pending, search)
            routes = save(_route_candidates(blocks, max(anchor_bytes, 1), search))
            results = save(_detect_repeats(blocks, routes, search))
            span_dfs.append(results.where("content is null"))
            pending = results.where("content is not null")
            if not pending.count():
                break
        by_document = reduce(DataFrame.union, span_dfs).groupBy("doc_id", "digest")
        spans = by_document.agg(collect_list(struct("start", "end")).alias("spans"))
        return keep(spans.select(struct("doc_id", "digest").alias("document"), "spans"))


def _remove_spans(chunk: pa.RecordBatch) -> dict:
    columns = {"removed": [], "kept_bytes": [], "kept_text": []}
    for content, spans in zip(chunk["content"].to_pylist(), chunk["spans"].to_pylist()):
        merged_spans = []
        for span in spans or []:
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        edges = [0, *(edge for span in merged_spans for edge in span.values()), None]
        retained = (
            [content[start:end] for start, end in zip(edges[0::2], edges[1::2])]
            if spans
            else []
        )
        columns["removed"].append(merged_spans)
        columns["kept_bytes"].append(b"".join(retained))
        columns["kept_text"].append(
            "".join(run.decode(errors="ignore") for run in retained)
        )
    return columns


def remove_repeats(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return `docs` with columns holding each `text` after its duplicate windows are removed.

    Texts are compared as UTF-8 bytes, and windows never cross documents. A window is a duplicate if
    it also occurs in a document with a lower `doc_id` or starts earlier in the same one, even if the
    two overlap. Adds or overwrites `n_bytes`, `n_removed`, `removed` (merged byte spans, zero-based,
    end-exclusive), `kept_bytes`, and `kept_text`, which also drops partially removed characters.

    Null text is treated as empty, and texts are never truncated. Rows with a null id sort last.
    Different texts with the same id are ordered by hash; duplicate rows count as one document and
    get the same result.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def remove_matched_spans(match: Column) -> Column:
        content = when(match.isNotNull(), text.cast("binary"))
        ddl = f"removed {_SPANS_TYPE}, kept_bytes binary, kept_text string"
        return map_rows(
            _remove_spans, ddl, content=content, spans=sort_array(match["spans"])
        )

    deduped = with_lookup(
        docs,
        struct(*_document_key()),
        find_repeated_spans(docs, search),
        remove_matched_spans,
    )
    is_unchanged = F.size("removed") == 0
    output_fields = struct(
        octet_length(text).cast("bigint").alias("n_bytes"),
        aggregate(
            "removed", lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start
        ).alias("n_removed"),
        when(is_unchanged, text.cast("binary"))
        .otherwise(col("kept_bytes"))
        .alias("kept_bytes"),
        when(is_unchanged, text).otherwise(col("kept_text")).alias("kept_text"),
    )
    return with_fields(deduped, output_fields)
