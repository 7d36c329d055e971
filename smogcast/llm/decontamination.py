"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalized to templates: lowercase tokens without punctuation, with numbers, names and
units replaced by typed placeholders. Token windows from the templates are joined on their hashes.
The windows that align a document with an item must then bind the item's slots consistently: each
item value maps to a single document value, and distinct names stay distinct. Otherwise, only windows
that match verbatim count.

A size-capped Bloom filter of the benchmark windows drops nearly all corpus windows before the join.
The benchmark itself can be any size.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from smogcast.llm.bloom import BloomFilter
from smogcast.llm.hashing import HashTable, counts_to_offsets, expand_runs, mix64
from smogcast.llm.kernels import list_array, map_chunks
from smogcast.llm.tables import keep, scratch, with_lookup
from smogcast.llm.tokens import Texts, windows

LITERAL, NUMBER, UNIT, NAME = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen rupee peso usd eur gbp
    percent degree celsius fahrenheit kelvin mph kph watt volt joule calorie acre hectare
""".split()
# Common sentence-initial words, which are not treated as names even when capitalized.
OPENING_WORDS = """
    a an the this that these those each every all some no he she it we you they his her its their
    there what which who whom whose when where why how if then and but or so because since while
    after before in on at to of for from with by as is are was were do does did can will would
    find calculate compute determine solve explain suppose given let assume consider
""".split()


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows span `window` tokens, or the whole item if it is shorter, and need at least `min_literals`
    non-placeholder tokens to match by template. A document contains an item if one alignment covers
    at least `min_tokens` of its tokens, or the coverage of all alignments reaches `min_coverage`.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7


class _Template(NamedTuple):
    """A tokenized batch of texts: token kinds, word hashes and per-text token offsets."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        return np.where(
            self.kinds == LITERAL, self.values, mix64(np.arange(4))[self.kinds]
        )

    def slices(
        self, column: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> pa.Array:
        window, offset = expand_runs(widths)
        return list_array(counts_to_offsets(widths), column[starts[window] + offset])


def _word_kinds() -> HashTable:
    kinds = dict.fromkeys(OPENING_WORDS, LITERAL) | dict.fromkeys(NUMBER_WORDS, NUMBER)
    kinds |= {unit + suffix: UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
    texts = Texts(list(kinds))
    hashes = texts.hasher(fold_case=True)(texts.bounds[:-1], texts.bounds[1:] - 1)
    return HashTable(hashes, np.array(list(kinds.values()), np.int8))


def _canonicalise(column: pa.Array, word_kinds: HashTable) -> _Template:
    texts = Texts.of(column)
    in_token = texts.where(np.strings.isalnum)
    separators = np.flatnonzero(texts.among(".,"))
    is_digit = partial(texts.where, np.strings.isdigit)
    in_token[separators] = is_digit(separators - 1) & is_digit(separators + 1)
    starts, ends, bounds = texts.runs(in_token)
    values = texts.hasher(fold_case=True)(starts, ends)
    is_titlecase = texts.where(np.strings.isupper, starts) & texts.where(
        np.strings.islower, starts + 1
    )
    inferred_kinds = NAME * is_titlecase.astype(np.int8) + NUMBER * is_digit(
        starts
    ).astype(np.int8)
    known_kinds = word_kinds.get(values, default=-1)
    return _Template(
        np.where(known_kinds < 0, inferred_kinds, known_kinds), values, bounds
    )


def _item_windows(
    chunk: pa.RecordBatch,
    word_kinds: HashTable,
    match: TemplateMatchConfig,
    with_names: bool,
) -> dict:
    template = _canonicalise(chunk["text"], word_kinds)
    if not with_names:
        template.kinds[template.kinds == NAME] = LITERAL
    n_tokens = np.diff(template.bounds)
    widths = n_tokens.clip(match.min_literals, match.window)
    ngrams = windows(template.symbols(), template.bounds, widths)
    starts = template.bounds[ngrams.row] + ngrams.place
    widths = widths[ngrams.row]
    literal_cumsum = counts_to_offsets(template.kinds == LITERAL)
    return {
        "hash": ngrams.hashes.view(np.int64),
        "item": chunk["item"].take(ngrams.row),
        "n_tokens": n_tokens[ngrams.row],
        "item_at": ngrams.place,
        "specific": literal_cumsum[starts + widths] - literal_cumsum[starts]
        >= match.min_literals,
        "kinds": template.slices(template.kinds, starts, widths),
        "original": template.slices(template.values.view(np.int64), starts, widths),
    }


def _benchmark_windows(
    items: DataFrame, word_kinds: HashTable, match: TemplateMatchConfig
) -> DataFrame:
    """Build the token windows for each distinct benchmark item.

    Names cannot be detected in an all-lowercase or all-uppercase copy, so each item also gets a
    template without name placeholders.
    """
    by_text = items.groupBy(col("text").cast("string").alias("text"))
    deduped = by_text.agg(F.min(col("item_id").cast("bigint")).alias("id"))
    deduped = deduped.select(
        struct("id", xxhash64("text").alias("digest")).alias("item"), "text"
    )
    schema = (
        "hash bigint, item struct<id: bigint, digest: bigint>, n_tokens int, item_at int,"
        " specific boolean, kinds array<tinyint>, original array<bigint>"
    )
    kernel = partial(_item_windows, word_kinds=word_kinds, match=match)
    cased, uncased = (
        map_chunks(deduped, partial(kernel, with_names=x), schema)
        for x in (True, False)
    )
    return cased.union(uncased).distinct()


def _probe_bloom_filter(
    chunk: pa.RecordBatch, word_kinds: HashTable, bloom: BloomFilter, widths: list[int]
) -> dict:
    """Return the document windows that pass the Bloom filter."""
    template = _canonicalise(chunk["text"], word_kinds)
    symbols = template.symbols()
    candidates = [np.zeros((4, 0), np.int64)]
    for width in widths:
        ngrams = windows(symbols, template.bounds, width)
        hashes = ngrams.hashes.view(np.int64)
        hits = np.flatnonzero(bloom.test(hashes))
        candidates.append(
            [
                hashes[hits],
                ngrams.row[hits],
                ngrams.place[hits],
                np.full(len(hits), width),
            ]
        )
    hashes, row, offset, width = np.concatenate(candidates, axis=1)
    values = template.slices(
        template.values.view(np.int64), template.bounds[row] + offset, width
    )
    return {
        "hash": hashes,
        "digest": chunk["digest"].take(row),
        "text_at": offset,
        "found": values,
    }


def _union(column: Column) -> Column:
    """Aggregate a group's arrays into their set union. Each group here covers one text and one item."""
    return array_distinct(flatten(collect_set(column)))


def _alignments(matches: DataFrame) -> DataFrame:
    """Return the `covered` item token positions for each alignment of an item with a text."""
    positions = expr("sequence(item_at, item_at + size(kinds) - 1)")
    slots = expr(
        f"filter(arrays_zip(kinds, original, found), slot -> slot.kinds != {LITERAL})"
    )
    is_verbatim = col("original") == col("found")
    shift = (col("text_at") - col("item_at")).alias("shift")
    valid_matches = matches.where(col("specific") | is_verbatim)
    aligned = valid_matches.groupBy("digest", "item", "n_tokens", shift).agg(
        _union(positions).alias("by_template"),
        _union(when(is_verbatim, positions)).alias("by_words"),
        _union(slots).alias("slots"),
    )
    names = f"filter(slots, slot -> slot.kinds = {NAME}).found"
    bindings = "array_distinct(arrays_zip(slots.original, slots.found))"
    is_consistent = expr(
        f"size({bindings}) = size(array_distinct(slots.original))"
        f" and size({names}) = size(array_distinct({names}))"
    )
    return aligned.select(
        *("digest", "item", "n_tokens"),
        when(is_consistent, col("by_template"))
        .otherwise(col("by_words"))
        .alias("covered"),
        (is_consistent & expr("slots.original != slots.found")).alias("refilled"),
    )


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    match: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Return one row per distinct text (keyed by its xxhash64 `digest`) and item it contains.

    `coverage` is the fraction of the item's tokens matched, and `reparameterised` is true if the longest
    alignment has different slot values. Items with identical text use their smallest `item_id`.
    """
    spark = docs.sparkSession
    word_kinds = _word_kinds()
    with scratch(spark) as save:
        index = save(_benchmark_windows(benchmark, word_kinds, match))
        (widths,) = index.agg(collect_set(size("kinds"))).first()
        bloom = BloomFilter(index, col("hash"))
        candidates = map_chunks(
            docs.select(xxhash64("text").alias("digest"), col("text").cast("string")),
            partial(
                _probe_bloom_filter, word_kinds=word_kinds, bloom=bloom, widths=widths
            ),
            "hash bigint, digest bigint, text_at int, found array<bigint>",
        )
        by_item = _alignments(candidates.join(index, "hash")).groupBy(
            "digest", "item", "n_tokens"
        )
        overlaps = by_item.agg(
            F.max(struct(size("covered").alias("n"), "refilled")).alias("longest"),
            (size(_union(col("covered"))) / col("n_tokens")).alias("coverage"),
        )
        leaks = overlaps.where(
            f"longest.n >= {match.min_tokens} or coverage >= {match.min_coverage}"
        )
        columns = (
            "item.id as item_id",
            "coverage",
            "longest.refilled as reparameterised",
        )
        return keep(leaks.selectExpr("digest", *columns))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    match: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Add `contaminated`, `n_items` and the highest-coverage match from `find_leaked_items` to `docs`.

    Each row is evaluated on its full `text` only, so IDs may be null or duplicated. Null and empty
    texts are never flagged. Items that are null or shorter than `min_literals` tokens match nothing,
    and an empty benchmark flags nothing. Ties are broken by the smallest `item_id`, which is null for
    uncontaminated documents. The added columns overwrite existing columns with the same name.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    )
    by_text = find_leaked_items(docs, benchmark, match).groupBy("digest")
    leaks = by_text.agg(expr("count(*) as n_items"), best_match.alias("best"))

    def build_contamination_columns(leak: Column) -> Column:
        return struct(
            leak.isNotNull().alias("contaminated"),
            coalesce(leak.n_items, lit(0)).alias("n_items"),
            leak.best.item_id.alias("item_id"),
            coalesce(leak.best.coverage, lit(0.0)).alias("coverage"),
            coalesce(leak.best.reparameterised, lit(False)).alias("reparameterised"),
        )

    return with_lookup(docs, xxhash64("text"), leaks, build_contamination_columns)
