"""Near-duplicate detection using Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each document is represented as a sequence of lowercase word shingles, each tagged with its
occurrence index. For each hash function, the shingles with the smallest hashes, taken in text
order, form an LSH bucket key. Collisions therefore depend on shingle content, frequency and order.
Candidate pairs are verified with banded alignment.

To avoid an all-pairs join within each bucket, members are first compared with a pivot, which merges
large duplicate groups in linear time. Members that remain in different clusters are then filtered
pairwise using parity bitmaps, in tiles of bounded size. The best candidate pair for each cluster is
verified first, and the remaining pairs only if they still span two clusters. The resulting clusters
are identical to those from verifying every pair in every bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    min_by,
    mode,
    struct,
    xxhash64,
)

from smogcast.llm.alignment import aligns
from smogcast.llm.bloom import BloomFilter
from smogcast.llm.components import find_component_roots
from smogcast.llm.hashing import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    expand_runs,
    mix64,
    count_occurrences,
)
from smogcast.llm.kernels import (
    split_by_weight,
    flatten_binary,
    map_chunks,
    map_groups,
    matrix_to_list_array,
)
from smogcast.llm.tables import Save, keep, scratch, unique_column_name
from smogcast.llm.tokens import Texts, Windows

_POSITION_MASK = np.uint64(2**32 - 1)
_PAIR_SCHEMA = (
    "slack bigint, doc_id bigint, other_id bigint, node bigint, other_node bigint"
)
_SKETCH_SCHEMA = (
    "doc_id bigint, digest binary, size bigint, bands array<bigint>, parity binary"
)


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Configuration for near-duplicate detection.

    Similarity is the fraction of matching positions in the optimal insertion/deletion alignment of
    two shingle sequences. It equals Jaccard similarity when order is preserved and is lower
    otherwise. A pair with similarity `s` collides with probability approximately
    `1 - (1 - s**samples)**bands`, or 0.9998 at the default threshold. `tile_rows` limits memory per
    task and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 4
    bands: int = 16
    tile_rows: int = 512

    def matches_needed(self, total_size: np.ndarray) -> np.ndarray:
        """Return the minimum aligned shingles for a near-duplicate pair, given its total shingle count."""
        return np.ceil(
            total_size * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(np.int64)


def _band_keys(
    tagged_hashes: np.ndarray, shingles: Windows, settings: OrderMinHashConfig
) -> np.ndarray:
    """Compute one key per document and band by hashing the lowest-ranked shingles in text order."""
    starts = shingles.bounds[:-1]
    positions = shingles.place.astype(np.uint64)
    keys = []
    for multiplier in mix64(np.arange(settings.bands)) | np.uint64(1):
        ranks = tagged_hashes * multiplier & ~_POSITION_MASK | positions
        min_indices = []
        for _ in range(settings.samples):
            min_indices.append(
                starts
                + (np.minimum.reduceat(ranks, starts) & _POSITION_MASK).view(np.int64)
            )
            ranks[min_indices[-1]] |= ~_POSITION_MASK
        key = np.full(len(starts), multiplier)
        for indices in np.sort(min_indices, axis=0):
            key = mix64(key ^ tagged_hashes[indices])
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _parity_bitmaps(tagged_hashes: np.ndarray, shingles: Windows) -> list[bytes]:
    """Build a parity bitmap for each document by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    Lengths are powers of two, so a longer bitmap can be XOR-folded to match a shorter one.
    """
    n_bits = 2 ** np.ceil(np.log2(3 * np.diff(shingles.bounds))).astype(np.int64).clip(
        min=6
    )
    offsets = counts_to_offsets(n_bits)
    bit_indices = offsets[shingles.row] + (
        tagged_hashes.view(np.int64) & (n_bits - 1)[shingles.row]
    )
    packed = np.packbits(
        np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    )
    return [bitmap.tobytes() for bitmap in np.split(packed, offsets[1:-1] // 8)]


def _compute_sketches(chunk: pa.RecordBatch, settings: OrderMinHashConfig) -> dict:
    shingles = Texts.of(chunk["text"]).shingles(settings.shingle_words)
    occurrence_indices, _ = count_occurrences(shingles.hashes, shingles.row)
    tagged_hashes = mix64(
        shingles.hashes + occurrence_indices.view(np.uint64) * HASH_MULTIPLIER
    )
    positional_hashes = mix64(tagged_hashes + shingles.place.view(np.uint64))
    digests = [
        np.add.reduceat(hashes, shingles.bounds[:-1])
        for hashes in (tagged_hashes, positional_hashes)
    ]
    return {
        "doc_id": chunk["doc_id"],
        "digest": [digest.tobytes() for digest in np.stack(digests, axis=1)],
        "size": np.diff(shingles.bounds),
        "bands": matrix_to_list_array(_band_keys(tagged_hashes, shingles, settings)),
        "parity": _parity_bitmaps(tagged_hashes, shingles),
    }


def _verify_chunk(chunk: pa.RecordBatch, settings: OrderMinHashConfig) -> dict:
    sides = [
        Texts.of(chunk[name]).shingles(settings.shingle_words)
        for name in ("text", "other")
    ]
    min_matches = settings.matches_needed(
        sum(np.diff(side.bounds) for side in sides)
    ).tolist()
    sequences = [np.split(side.hashes, side.bounds[1:-1]) for side in sides]
    is_similar = pa.array(map(aligns, *sequences, min_matches), pa.bool_())
    return {name: chunk[name].filter(is_similar) for name in ("node", "other_node")}


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: OrderMinHashConfig
) -> DataFrame:
    """Return (`node`, `other_node`) edges for pairs whose `doc_id` and `other_id` texts align."""
    # Join the pivot's text last to avoid shuffling a copy of it for every pair.
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other"), "other_id"
    )
    text_pairs = text_pairs.select("node", "other_node", "text", "other")
    return map_chunks(
        text_pairs,
        partial(_verify_chunk, settings=settings),
        "node bigint, other_node bigint",
    )


def _id_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"))


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return `key` values shared by multiple documents, with the minimum `doc_id` as `first`.

    Materialize the result before joining: Spark's skew join handling only splits hot keys when
    joining plain tables.
    """
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return groups.where("first < last").drop("last")


def _bucket_members(
    sketches: DataFrame, duplicates: DataFrame, save: Save
) -> DataFrame:
    """Return members of multi-document buckets with each bucket's `first`, excluding exact duplicates."""
    join_keys = ["doc_id", "digest"]
    bucket = explode("bands").alias("bucket")
    buckets = save(
        _find_shared_keys(
            sketches.join(duplicates, join_keys, "left_anti").select("doc_id", bucket),
            "bucket",
        )
    )
    is_shared = BloomFilter(buckets, col("bucket")).passes(col("bucket"))
    entries = (
        sketches.select(*join_keys, bucket)
        .where(is_shared)
        .join(duplicates, join_keys, "left_anti")
    )
    return entries.drop("digest").join(buckets, "bucket")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with the lowest-ID pivot and the most frequent pivot across its buckets."""
    pivots = array_distinct(array(F.min("first"), mode("first", deterministic=True)))
    doc_pivots = (
        members.where("doc_id != first").groupBy("doc_id").agg(pivots.alias("pivots"))
    )
    pairs = doc_pivots.select("doc_id", explode("pivots").alias("other_id"))
    return pairs.selectExpr("*", "doc_id as node", "other_id as other_node")


def _relabel_with_roots(
    rows: DataFrame, roots: DataFrame, column: str = "node"
) -> DataFrame:
    """Replace each node in `column` with the root of its connected component."""
    joined = rows.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def _build_tiles(
    members: DataFrame, sketches: DataFrame, tile_rows: int, save: Save
) -> DataFrame:
    """Split buckets that span multiple clusters into tiles, each a pair of member blocks.

    A bucket's largest cluster gets dedicated blocks, which are never paired with each other.
    """
    cluster_sizes = members.groupBy("bucket", "node").agg(expr("count(*) as n"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("n").alias("total"), F.max(struct("n", "node")).alias("largest")
    )
    mixed_buckets = bucket_stats.where("total > largest.n").selectExpr(
        "bucket",
        "largest.node as main",
        f"ceil((total - largest.n) / {tile_rows}) as outer_blocks",
        f"ceil(largest.n / {tile_rows}) as main_blocks",
    )
    block_members = members.join(save(mixed_buckets), "bucket").selectExpr(
        "doc_id",
        "node",
        "bucket",
        "if(node = main, outer_blocks + pmod(xxhash64(doc_id), main_blocks),"
        " pmod(xxhash64(doc_id), outer_blocks)) as block",
        "if(node = main, outer_blocks, outer_blocks + main_blocks) as n_partners",
    )
    replicated = block_members.join(sketches, "doc_id").withColumn(
        "partner", explode(expr("sequence(0L, n_partners - 1)"))
    )
    return replicated.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) as tile",
        "if(block = partner, node, block) as side",
        *("bucket", "doc_id", "node", "size", "bands", "parity"),
    )


def _iter_tile_pairs(
    tile: np.ndarray, side: np.ndarray, batch_size: int
) -> Iterator[tuple]:
    """Yield batches of about `batch_size` index pairs for rows on different sides of the same tile."""

    def find_run_ends(is_boundary: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(np.r_[True, is_boundary, True])
        return np.repeat(offsets[1:], np.diff(offsets))

    is_new_tile = tile[1:] != tile[:-1]
    side_end = find_run_ends(is_new_tile | (side[1:] != side[:-1]))
    pair_counts = find_run_ends(is_new_tile) - side_end
    for start, end in split_by_weight(pair_counts, batch_size):
        row, offset = expand_runs(pair_counts[start:end])
        yield start + row, side_end[start + row] + offset


def _parity_distances(
    parity: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each row pair's bitmap Hamming distance, a lower bound on its differing shingle count."""
    data, offsets = flatten_binary(parity)
    words, offsets = data.copy().view(np.uint64), offsets // 8
    widths = np.minimum(np.diff(offsets)[left], np.diff(offsets)[right])
    distances = np.zeros(len(left), np.int64)
    for width in np.unique(widths):
        pairs = np.flatnonzero(widths == width)
        is_used = np.zeros(len(parity), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        bitmaps = (
            words[offsets[row] : offsets[row + 1]] for row in np.flatnonzero(is_used)
        )
        folded = np.stack(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
        )
        folded_index = np.cumsum(is_used) - 1
        diff_bits = (
            folded[folded_index[left[pairs]]] ^ folded[folded_index[right[pairs]]]
        )
        distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances


def _filter_candidates(chunk: pa.RecordBatch, settings: OrderMinHashConfig) -> dict:
    """Return cross-cluster pairs that pass the bitmap filter, each only for its first matching band."""
    columns = ("tile", "side", "bucket", "doc_id", "node", "size")
    tile, side, bucket, doc_id, node, size = (
        chunk[name].to_numpy() for name in columns
    )
    bands = chunk["bands"].flatten().to_numpy().reshape(len(tile), -1)
    batches = []
    for left, right in _iter_tile_pairs(
        tile, side, 2**25 // (int(size.max()) + 128) + 1
    ):
        total_size = size[left] + size[right]
        max_distance = total_size - 2 * settings.matches_needed(total_size)
        is_candidate = (node[left] != node[right]) & (
            abs(size[left] - size[right]) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        slack = max_distance[is_candidate] - _parity_distances(
            chunk["parity"], left, right
        )
        left, right, _ = candidates = np.stack([left, right, slack])[:, slack >= 0]
        is_first_band = (
            bands[left, np.argmax(bands[left] == bands[right], axis=1)] == bucket[left]
        )
        batches.append(candidates[:, is_first_band])
    left, right, slack = np.concatenate(batches, axis=1)
    pair_columns = {"doc_id": doc_id[left], "other_id": doc_id[right], "slack": slack}
    return pair_columns | {"node": node[left], "other_node": node[right]}


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Select each cluster's closest (highest `slack`) candidate pair with a lower-ID cluster."""
    best_pair = F.max(struct(*pairs.columns)).alias("pair")
    return pairs.groupBy(greatest("node", "other_node")).agg(best_pair).select("pair.*")


def cluster_near_duplicates(
    docs: DataFrame, settings: OrderMinHashConfig = OrderMinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id` and `kept` for each input row.

    A cluster is a connected component of near duplicates. Its `class_id` is its minimum `doc_id`,
    and `kept` flags that document. Texts shorter than one shingle only match texts with the same
    words, so null, empty and blank texts form a single cluster. Rows with the same ID are treated as
    one document, which can match on any of their texts. Rows with a null ID have no cluster and are
    kept. Texts are never truncated, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    with scratch(docs.sparkSession) as save:
        sketches = save(
            map_chunks(
                texts, partial(_compute_sketches, settings=settings), _SKETCH_SCHEMA
            )
        )
        valid_sketches = sketches.where("doc_id is not null")
        duplicates = valid_sketches.select("doc_id", "digest").join(
            save(_find_shared_keys(valid_sketches, "digest")), "digest"
        )
        duplicates = save(duplicates.where("doc_id != first"))
        members = save(_bucket_members(valid_sketches, duplicates, save))
        is_member = BloomFilter(members, _id_hash()).passes(_id_hash())
        texts = save(
            texts.where(is_member).join(members, "doc_id", "left_semi").distinct()
        )

        edges = _verify_pairs(_pivot_pairs(members), texts, settings).union(
            duplicates.drop("digest")
        )
        root_maps = [find_component_roots(edges, save)]

        clustered = _relabel_with_roots(
            members.selectExpr("bucket", "doc_id", "doc_id as node"), root_maps[0]
        )
        member_sketches = (
            valid_sketches.where(is_member)
            .join(texts, "doc_id", "left_semi")
            .distinct()
        )
        tiles = _build_tiles(
            save(clustered.distinct()), member_sketches, settings.tile_rows, save
        )
        pairs = save(
            map_groups(
                tiles,
                "tile",
                ["side"],
                partial(_filter_candidates, settings=settings),
                _PAIR_SCHEMA,
            )
        )
        root_maps.append(
            find_component_roots(
                _verify_pairs(_select_closest_pairs(pairs), texts, settings), save
            )
        )

        pairs = _relabel_with_roots(
            _relabel_with_roots(pairs, root_maps[1]), root_maps[1], "other_node"
        )
        edges = _verify_pairs(pairs.where("node != other_node"), texts, settings)
        root_maps.append(find_component_roots(edges, save))

        clusters = reduce(
            _relabel_with_roots,
            root_maps,
            sketches.selectExpr("doc_id", "doc_id as node"),
        )
        return keep(
            clusters.selectExpr("doc_id", "node as class_id", "doc_id <=> node as kept")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: OrderMinHashConfig = OrderMinHashConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest-ID document per cluster and all rows with a null ID.

    All columns are preserved. If several rows share a kept ID, the one whose text sorts first is kept.
    """
    clusters = cluster_near_duplicates(docs, settings).where("doc_id is not null")
    duplicate_ids = clusters.groupBy("doc_id", "kept").agg(expr("count(*) as n"))
    duplicate_ids = keep(duplicate_ids.where("not kept or n > 1"))
    maybe_duplicate = BloomFilter(duplicate_ids, _id_hash()).passes(_id_hash())
    false_positives = docs.where(maybe_duplicate).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    unique_docs = docs.where(~maybe_duplicate).union(false_positives)
    if duplicate_ids.where("kept").isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        duplicate_ids.where("kept"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_semi",
    )
    row_col = unique_column_name(docs, "whole_row")
    first_row = min_by(struct("*"), struct("text")).alias(row_col)
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(first_row).select(f"{row_col}.*")
    )
