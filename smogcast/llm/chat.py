"""Format conversations as training text with a loss mask, using only Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated. Control strings in the content are escaped, so
text cannot inject a turn boundary and `parse_turns` recovers the input exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    inline,
    instr,
    lag,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

# Each offset lookup scans from the start of the text, so long texts are read in chunks of spans.
_SPANS_PER_CHUNK = 1024


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches `text` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, `body`, the texts joined by `next_turn`, then `end`.

    `reserved` lists additional strings that tokenizers treat as control tokens. Within a role or text,
    `escape` is inserted after the first character of any control string, and is itself doubled.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    next_turn: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "␛"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(x) < 2 or self.escape in x for x in self.controls
        ):
            raise ValueError(
                "Control strings need two or more characters, none of them the escape"
            )
        markers = self.controls[:4]
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        has_nested_marker = sum(a in b for a in markers for b in markers) > len(markers)
        if has_nested_marker or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError("The markers of a template must not overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.next_turn, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        control_patterns = [
            f"{_escape_regex(x[0])}(?={_escape_regex(x[1:])})" for x in self.controls
        ]
        pattern = "|".join([_escape_regex(self.escape), *control_patterns])
        return regexp_replace(text, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into message structs of `role` and `texts`."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = last.withField("texts", array_append(last.texts, turn.text))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        return when(last.role == turn.role, merged).otherwise(
            array_append(messages, new_message)
        )

    empty = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty, add_turn)


def _render_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as ordered `text` segments, each with a `trained` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = concat(
            lit(template.start), template.escaped(message.role), lit(template.body)
        )
        trained = message.role.isin(*template.trained_roles)

        def render_turn(text: Column, index: Column) -> Column:
            marker = when(index == 0, header).otherwise(template.next_turn)
            return array(
                make_segment(marker), make_segment(template.escaped(text), trained)
            )

        segments = flatten(transform(message.texts, render_turn))
        return array_append(segments, make_segment(lit(template.end)))

    return flatten(transform(messages, render_message))


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.at + F.length(segment.text)
        extended = array_append(
            acc.spans, struct(acc.at.alias("start"), end.alias("end"))
        )
        spans = when(segment.trained, extended).otherwise(acc.spans)
        return struct(end.alias("at"), spans.alias("spans"))

    empty = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        segments, struct(lit(0).alias("at"), empty.alias("spans")), add_segment
    ).spans


def _build_fragments(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Split formatted blocks into fragments, each assigned to a `part`, without the final end marker.

    If a block starts by continuing an earlier message, the continuation is stripped of its header
    and assigned to the part where that message began.
    """
    window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
    flagged = blocks.withColumn(
        "continues", lag("last_role").over(window).eqNullSafe(blocks.first_role)
    )
    text = col("text")
    block = col("block")
    continues = col("continues")
    n_started = col("n_messages") - continues.cast("int")
    start_block = F.max(when(n_started > 0, block)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def make_fragment(
        part: Column, n_messages: Column, prefix: str, start: Column, end: Column
    ) -> Column:
        def shift_span(span: Column) -> Column:
            return struct(
                *((span[x] - start + len(prefix)).alias(x) for x in ("start", "end"))
            )

        spans = F.filter("loss_spans", lambda span: span.start.between(start, end))
        return struct(
            part.alias("part"),
            concat(lit(prefix), substr(text, start + 1, end - start)).alias("text"),
            transform(spans, shift_span).alias("loss_spans"),
            n_messages.alias("n_messages"),
        )

    first_body, first_end = (
        instr(text, marker) - 1 for marker in (template.body, template.end)
    )
    main_start = when(continues, first_end + len(template.end)).otherwise(0)
    main_fragment = make_fragment(
        block, n_started, "", main_start, F.length(text) - len(template.end)
    )
    body_start = first_body + len(template.body)
    continuation = make_fragment(
        col("began_in"), lit(0), template.next_turn, body_start, first_end
    )
    fragments = array_compact(
        array(when(continues, continuation), when(n_started > 0, main_fragment))
    )
    return flagged.withColumn("began_in", start_block).select(
        "conv_id", "block", inline(fragments)
    )


def _assemble_parts(fragments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate the fragments of each part and append the final end marker."""
    length, offset = F.length("text"), col("at")
    end_offset = F.sum(length).over(
        Window.partitionBy("conv_id", "part").orderBy(asc_nulls_last("block"))
    )
    spans = transform(
        "loss_spans",
        lambda x: struct(*((x[y] + offset).alias(y) for y in ("start", "end"))),
    )
    sorted_fragments = sort_array(
        collect_list(struct(offset, "text", spans.alias("spans")))
    )
    with_offsets = fragments.withColumn("at", (end_offset - length).cast("int"))
    return with_offsets.groupBy("conv_id", "part").agg(
        concat(array_join(sorted_fragments.text, ""), lit(template.end)).alias("text"),
        flatten(sorted_fragments.spans).alias("loss_spans"),
        F.sum("n_messages").cast("int").alias("n_messages"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Apply the chat template, returning `conv_id`, `part`, `text`, `loss_spans` and `n_messages`.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each loss span
    is a zero-based, end-exclusive code point range covering the text of one trained turn. To keep rows
    small, a new `part` starts at the first role change after every `part_turns` turn numbers. Messages
    are never split, so the parts concatenate to the same text regardless of part size.

    Duplicate rows are kept and nothing is truncated. Null roles and texts become empty strings, and
    ties on `turn` are broken by role, then text. Rows with a null `turn` form a final part with a null
    `part`, and rows with a null `conv_id` are treated as one conversation.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", role.alias("role"), text.alias("text")))
    )
    blocks = turns.groupBy("conv_id", floor(col("turn") / part_turns).alias("block"))
    messages = blocks.agg(_merge_turns(sorted_turns).alias("messages"))
    formatted = messages.withColumn(
        "pieces", _render_segments(col("messages"), template)
    ).select(
        "conv_id",
        "block",
        array_join("pieces.text", "").alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        size("messages").alias("n_messages"),
        element_at("messages", 1).role.alias("first_role"),
        element_at("messages", -1).role.alias("last_role"),
    )
    return _assemble_parts(_build_fragments(formatted, template), template)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of turns with their original `role` and `text`."""

    def parse_message(message: Column) -> Column:
        header, body = (split_part(message, lit(template.body), lit(n)) for n in (1, 2))
        role = template.unescaped(substr(header, lit(len(template.start) + 1))).alias(
            "role"
        )
        texts = split(body, _escape_regex(template.next_turn))
        return transform(
            texts, lambda x: struct(role, template.unescaped(x).alias("text"))
        )

    messages = array_remove(split(text, _escape_regex(template.end)), "")
    return flatten(transform(messages, parse_message))


def extract_trained_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""

    def extract_chunk(first_index: Column) -> Column:
        chunk_spans = F.slice(spans, first_index + 1, _SPANS_PER_CHUNK)
        start = get(spans, first_index).start

        def extract_spans(chunk: Column) -> Column:
            return transform(
                chunk_spans,
                lambda x: substr(chunk, x.start - start + 1, x.end - x.start),
            )

        length = try_element_at(chunk_spans, lit(-1)).end - start
        return flatten(transform(array(substr(text, start + 1, length)), extract_spans))

    chunk_starts = sequence(lit(0), array_size(spans), lit(_SPANS_PER_CHUNK))
    span_texts = flatten(transform(chunk_starts, extract_chunk))
    return template.unescaped(array_join(span_texts, ""))
