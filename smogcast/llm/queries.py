"""Queries that run each operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    isnull,
    length,
    lit,
    regexp_extract,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from smogcast.llm import chat, mixing, rule_ledger
from smogcast.llm.decontamination import flag_contamination
from smogcast.llm.factorisation_machine import fit_quality, score_quality
from smogcast.llm.inputs import read_corpus
from smogcast.llm.order_minhash import cluster_near_duplicates
from smogcast.llm.page_differencing import extract_main_text
from smogcast.llm.substring_dedup import remove_repeats
from smogcast.llm.tables import keep
from smogcast.llm.toxicity import fit_toxicity, score_toxicity
from smogcast.llm.url_rules import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_url_rules,
)
from smogcast.llm.urls import url_host, url_path

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus, with upsampling capped at 2x.
MIXTURE_CONFIG = {
    "weights": mixing.cyclic_weights([3, 1, 2]),
    "share": 1.5,
    "max_copies": 2,
}
# Documents scoring at or above this threshold are predicted as label 1.
SCORE_THRESHOLD = 0.3
LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that label a URL as bad: gambling, pharmacy, adult and advertising.
ABUSIVE_HOST_WORDS = (
    "casino poker bets betting pills viagra adult porn xxx ads spam".split()
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    result_cols = "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    return flag_contamination(docs, benchmark).select("doc_id", *result_cols)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, including repeats."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = keep(docs.select("doc_id", "source", mixing.word_count().alias("size")))
    mixture_plan = mixing.plan_mixture(doc_sizes, size=col("size"), **MIXTURE_CONFIG)
    return mixture_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~is_held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, is_held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 25% of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    model = fit_toxicity(docs, _training_labels(spark, data_dir, "toxic", is_held_out))
    return _select_predictions(
        score_toxicity(docs, model), is_held_out, "evidence", "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, holding out 20% of the labels.

    The recorded size is the only metadata feature, to avoid bias towards any language or source.
    """
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    labels = _training_labels(spark, data_dir, "quality", is_held_out)
    model = fit_quality(docs, labels, metadata=["floor(log2(n_chars))"])
    return _select_predictions(score_quality(docs, model), is_held_out)


def _materialize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus(spark, data_dir, "documents")
    return keep(rule_ledger.with_ledger(docs).select(*rule_ledger.LEDGER_COLUMNS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics and pass/fail results under the base and standard policies."""
    return rule_ledger.apply_policy(_materialize_ledger(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~rule_ledger.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
        array_join("failed_rules", " ").alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of adding each quality rule to, or removing it from, the standard policy."""
    return rule_ledger.ablations(_materialize_ledger(spark, data_dir))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning counts and SHA-256 digests for each.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_sha256` hashes
    all text under the loss mask. A digest can't be computed from partial results, so the parts of
    each conversation are concatenated first.
    """
    parsed = chat.format_conversations(turns).select(
        *("conv_id", "part", "n_messages"),
        length("text").alias("n_chars"),
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_trained_text(col("text"), col("loss_spans")).alias("loss"),
    )
    sorted_parts = sort_array(
        collect_list(struct(isnull("part"), "part", "turns", "loss"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        flatten(sorted_parts.turns).alias("turns"),
        array_join(sorted_parts.loss, "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        *("formatted_chars", "n_messages"),
    )


def _url_examples(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label a URL as bad if its host has an abusive keyword or its document is toxic or low quality.

    The last number in the URL path is used as the `doc_id` join key. URLs with neither an abusive
    keyword nor a labelled document get a null label.
    """
    url = col("url")
    reversed_id = regexp_extract(reverse(url_path(url)), r"[0-9]+", 0)
    url_doc_ids = pages.select(
        "url", reverse(reversed_id).try_cast("bigint").alias("doc_id")
    )
    is_abusive = url_host(url).rlike(
        f"(?<![a-z])({'|'.join(ABUSIVE_HOST_WORDS)})(?![a-z])"
    )
    is_bad = is_abusive | (col("toxic") == 1) | (col("quality") == 0)
    return url_doc_ids.join(labels, "doc_id", "left").select("url", is_bad.alias("bad"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the listed rules, falling back to rules mined from labels."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_url_rules(
        _url_examples(pages, read_corpus(spark, data_dir, "labels"))
    )
    result_cols = "host", "path", "rule", "verdict", "mined_rule", "confidence"
    return classify_urls(pages, LISTED_URL_RULES, mined_rules).select(
        "page_id", *result_cols
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document counts and a digest of the rest."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages"), separator=" "
    ).select(
        *("page_id", "url", "text"),
        length("text").cast("bigint").alias("n_chars"),
        *("n_shared_lines", "n_furniture_lines"),
    )
