"""Format conversations of typed content parts for training, using only built-in DataFrame functions.

Each turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``, where the content is its parts in order, as
rendered by a ``PartVisitor``. A sliced window computes turn offsets, and long conversations are split into segments
at turn boundaries, so they are never collected in a single task.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    ifnull,
    left,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from loadbay.llm.chat_parts import PartVisitor, unescape
from loadbay.operators.sliced_window import SlicedWindow

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers, the role and two newlines.
_FRAME_TOKENS = 5
_OPENING_CHARS = 96
_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
_ATTACHMENTS_TYPE = (
    "array<struct<start: bigint, type: string, uri: string, n_tokens: bigint>>"
)


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_chars: int = 2**18,
) -> DataFrame:
    """Format ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``parts``, into one row per segment.

    Concatenating ``text`` in ``segment`` order gives the full conversation, which is a single row unless it exceeds
    ``segment_chars`` characters. Each row also has ``n_turns``, ``n_tokens`` with all placeholders expanded,
    ``attachments`` in order, and ``loss_spans`` covering the text parts of ``loss_role``. Every ``start`` is a
    zero-based code point offset into the row's own text.

    Turns are ordered by ``turn``, with nulls last and ties broken by role and content. Duplicate rows are kept, and
    a turn is never split, regardless of length. Null roles, parts and texts are treated as empty, and rows with a
    null id form one conversation. Roles are percent-encoded. Other columns are ignored.
    """
    rendered = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        ifnull("role", lit("")).alias("role"),
        xxhash64("parts").alias("parts_hash"),
        _render_turn(col("role"), col("parts"), visitor, loss_role).alias("rendered"),
    )
    # A prefix is enough to assign a turn to a slice. The full content, used for sorting, is derived after the shuffle.
    content = unescape(left("rendered.text", F.length("rendered.text") - len(TURN_END)))
    sort_keys = ["unnumbered", "turn", "role", "opening", "content", "parts_hash"]
    with_offsets = (
        SlicedWindow.over(
            rendered.withColumn("opening", left(content, lit(_OPENING_CHARS))),
            ["conv_id"],
            sort_keys,
        )
        .then(lambda df: df.withColumn("content", content))
        .sum_before("offset", F.length("rendered.text"))
        .rows
    )
    segments = with_offsets.groupBy(
        "conv_id", expr(f"offset DIV {segment_chars} AS segment")
    ).agg(
        sort_array(collect_list(struct("offset", "rendered"))).alias("turns"),
        F.min("offset").alias("offset"),
        count("*").alias("n_turns"),
        F.sum("rendered.n_tokens").alias("n_tokens"),
    )

    def flatten_field(field: str) -> Column:
        def shift_offsets(turn: Column) -> Column:
            shift = turn["offset"] - col("offset")
            return transform(
                turn["rendered"][field],
                lambda item: item.withField("start", item["start"] + shift),
            )

        return flatten(transform("turns", shift_offsets)).alias(field)

    text = array_join("turns.rendered.text", "").alias("text")
    return segments.select(
        "conv_id",
        "segment",
        text,
        "n_turns",
        "n_tokens",
        flatten_field("attachments"),
        flatten_field("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array with the ``role`` and unescaped ``text`` of each turn."""
    pattern = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    roles, contents = (
        regexp_extract_all(text, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        contents,
        lambda role, content: struct(
            url_decode(role).alias("role"), unescape(content).alias("text")
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated in order and unescaped."""
    return unescape(
        array_join(
            transform(
                loss_spans, lambda span: substr(text, span["start"] + 1, span["length"])
            ),
            "",
        )
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse ``format_chats`` output and compute per-conversation digests for validation against the source.

    ``turns_sha256`` hashes the role, newline, text and newline of each of the ``n_turns`` turns, and ``loss_sha256``
    hashes the ``loss_chars`` characters covered by the loss mask. SHA-256 cannot be partially aggregated, so unlike
    formatting, this collects each conversation into one row, which Spark limits to 2 GB.
    """
    parsed = formatted.select(
        "conv_id",
        "segment",
        parse_turns(col("text")).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        F.length("text").alias("n_chars"),
    )
    plain_text = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS plain"
    )
    conversations = parsed.groupBy("conv_id").agg(
        sort_array(collect_list(struct("segment", plain_text, "loss"))).alias(
            "segments"
        ),
        F.sum(size("turns")).alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.plain", ""), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(array_join("segments.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render_turn(
    role: Column, parts: Column, visitor: PartVisitor, loss_role: str
) -> Column:
    """Render one turn as a struct of ``text``, ``n_tokens``, ``attachments`` and ``loss_spans``."""

    def make_turn(
        text: Column, n_tokens: Column, attachments: Column, loss_spans: Column
    ) -> Column:
        fields = {
            "text": text,
            "n_tokens": n_tokens,
            "attachments": attachments,
            "loss_spans": loss_spans,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def append_if(items: Column, condition: Column, **fields: Column) -> Column:
        item = struct(*(value.alias(name) for name, value in fields.items()))
        return when(condition, concat(items, array(item))).otherwise(items)

    def append_part(acc: Column, rendered: Column) -> Column:
        part = rendered["part"]
        text = rendered["flat"]["text"]
        n_tokens = rendered["flat"]["n_tokens"]
        start = F.length(acc["text"]).cast("bigint")
        length = F.length(text).cast("bigint")
        is_text = visitor.is_text(part)
        return make_turn(
            concat(acc["text"], text),
            acc["n_tokens"] + n_tokens,
            append_if(
                acc["attachments"],
                ~is_text,
                start=start,
                type=part["type"],
                uri=part["uri"],
                n_tokens=n_tokens,
            ),
            append_if(
                acc["loss_spans"],
                is_text & (role == loss_role) & (length > 0),
                start=start,
                length=length,
            ),
        )

    header = concat_ws("", lit(TURN_START), url_encode(role), lit("\n"))
    rendered_parts = transform(
        parts,
        lambda part: struct(part.alias("part"), visitor.visit(part).alias("flat")),
    )
    return aggregate(
        coalesce(rendered_parts, array()),
        make_turn(
            header,
            lit(_FRAME_TOKENS).cast("bigint"),
            array().cast(_ATTACHMENTS_TYPE),
            array().cast(_SPANS_TYPE),
        ),
        append_part,
        lambda acc: acc.withField("text", concat(acc["text"], lit(TURN_END))),
    )
