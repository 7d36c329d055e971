"""Size-limited sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from smogcast.llm.hashing import mix64
from smogcast.llm.kernels import matrix_to_list_array, map_rows
from smogcast.llm.tables import Save, with_fields
from smogcast.llm.tokens import Texts

_NUM_MIN_HASHES = 4


def _min_hashes(chunk: pa.RecordBatch) -> dict:
    shingles = Texts.of(chunk["text"]).shingles(5)
    multipliers = mix64(np.arange(_NUM_MIN_HASHES)) | np.uint64(1)
    min_hashes = [
        np.minimum.reduceat(shingles.hashes * x, shingles.bounds[:-1])
        for x in multipliers
    ]
    return {
        "min_hashes": matrix_to_list_array(np.stack(min_hashes, axis=1).view(np.int64))
    }


def training_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, save: Save
) -> DataFrame:
    """Return up to `max_docs` rows of `docs` with their `label`, sampled by a hash of `doc_id`.

    `labels` must have `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, and
    conflicts resolve to 1. A document that shares a MinHash with an earlier document of the same
    label is dropped, so that heavily duplicated text does not bias the classifier.
    """
    valid_labels = labels.where("doc_id is not null and label in (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    # Pre-filter to about twice the sample size to keep the sort small.
    candidates = valid_labels.where(
        sample_key * valid_labels.count() <= 2 * max_docs + 100
    )
    sampled_labels = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_docs))
    sample = docs.withColumn("text", col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    sample = with_fields(
        sample, map_rows(_min_hashes, "min_hashes array<bigint>", text=col("text"))
    )
    sample = save(sample.withColumn("row_no", monotonically_increasing_id()))

    sort_key = struct("doc_id", "min_hashes", "row_no").alias("order")
    exploded = sample.select("label", sort_key, posexplode("min_hashes"))
    first_per_hash = exploded.groupBy("label", "pos", "col").agg(
        F.min("order")["row_no"].alias("row_no")
    )
    deduped_rows = (
        first_per_hash.groupBy("row_no").count().where(col("count") == _NUM_MIN_HASHES)
    )
    deduped_rows = broadcast(
        save(deduped_rows.select("row_no").orderBy("row_no").limit(max_docs))
    )
    return sample.join(deduped_rows, "row_no", "left_semi").drop("row_no", "min_hashes")
