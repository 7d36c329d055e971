"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. It
returns the `documents` columns and drops any other input columns. Handling of nulls, empty or long
texts and duplicate rows follows the underlying operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from smogcast.llm import mixing, rule_ledger
from smogcast.llm.decontamination import flag_contamination
from smogcast.llm.inputs import DOCUMENT_COLUMNS, read_corpus
from smogcast.llm.order_minhash import drop_near_duplicates
from smogcast.llm.queries import MIXTURE_CONFIG
from smogcast.llm.substring_dedup import remove_repeats
from smogcast.llm.tables import keep, scratch


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    ledger = rule_ledger.with_ledger(docs.select(*DOCUMENT_COLUMNS))
    return ledger.where(rule_ledger.STANDARD_POLICY.keeps()).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster, plus null-ID rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings, update `n_chars` and drop documents left with no words.

    Documents without repeated substrings, including those with null text, pass through unchanged.
    """
    deduped = remove_repeats(docs.select(*DOCUMENT_COLUMNS))
    unchanged = col("n_removed") == 0
    kept_text = col("kept_text")
    updates = {
        "text": when(unchanged, col("text")).otherwise(kept_text),
        "n_chars": when(unchanged, col("n_chars")).otherwise(length(kept_text)),
    }
    return (
        deduped.where(unchanged | kept_text.rlike(r"\S"))
        .withColumns(updates)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    flagged = flag_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark)
    return flagged.where("not contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per document copy in the mixture plan, with a zero-based `copy_no`."""
    mixture_plan = mixing.plan_mixture(docs.select(*DOCUMENT_COLUMNS), **MIXTURE_CONFIG)
    return mixing.explode_copies(mixture_plan).select(*DOCUMENT_COLUMNS, "copy_no")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
