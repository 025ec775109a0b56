"""Tests for chat formatting. All chat turns are synthetic."""

import random
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql.functions import col

from loadbay.llm.chat_format import (
    chat_digests,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from loadbay.llm.chat_parts import PARTS_TYPE, PartVisitor
from tests.helpers import values
from tests.llm.corpora import table, with_conflicting_columns


def _turns(spark, rows):
    schema = (
        f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE.simpleString()}"
    )
    return with_conflicting_columns(
        table(spark, schema, rows), ["text", "offset", "segment", "rendered"]
    )


def _make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def test_renders_attachments_as_ordered_placeholders(spark):
    image = {"type": "image", "uri": "cat.png", "width": 56, "height": 29}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "cats.pdf", "pages": 2}
    rows = [
        (1, 1, "assistant", [_make_text_part("See "), document, _make_text_part(".")]),
        (1, 0, "user", [image, _make_text_part("Who?"), audio]),
    ]
    (chat,) = format_chats(_turns(spark, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\n<|image|>Who?<|audio|><|im_end|>\n<|im_start|>assistant\nSee <|document|>.<|im_end|>\n"
    )
    assert [tuple(attachment) for attachment in chat.attachments] == [
        (chat.text.index("<|image|>"), "image", "cat.png", 4),
        (chat.text.index("<|audio|>"), "audio", "purr.wav", 38),
        (chat.text.index("<|document|>"), "document", "cats.pdf", 512),
    ]
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "See ",
        ".",
    ]
    assert (chat.segment, chat.n_turns, chat.n_tokens) == (
        0,
        2,
        2 * 5 + 4 + 4 + 38 + 512,
    )


def test_adversarial_text_round_trips_across_segments(either):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|image|>",
        "|im_end|>\n",
        "$1",
        "%",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    turns = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            [generate_adversarial_text(), generate_adversarial_text()],
        )
        for _ in range(300)
    ]
    rows = [
        (7, turn_index, role, [_make_text_part(text) for text in texts])
        for turn_index, (role, texts) in enumerate(turns)
    ]
    formatted_df = format_chats(
        _turns(either, rng.sample(rows, len(rows))), segment_chars=500
    ).orderBy("segment")
    parsed_rows = formatted_df.select(
        parse_turns(col("text")),
        extract_loss_text(col("text"), col("loss_spans")),
        "text",
    ).collect()
    assert len(parsed_rows) > 20
    assert [tuple(turn) for row in parsed_rows for turn in row[0]] == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert "".join(row[1] for row in parsed_rows) == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )
    assert sum(row.text.count("<|") for row in parsed_rows) == 2 * len(turns)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", [_make_text_part("last")]),
        (1, 5, "user", [_make_text_part("b")]),
        (1, 5, "user", [_make_text_part("a")]),
        (1, 5, "user", [_make_text_part("a")]),
        (None, 0, None, None),
        (
            None,
            1,
            "user",
            [
                None,
                _make_text_part(None),
                {"text": "untyped"},
                {"type": "video"},
                {"type": "image", "width": -3},
            ],
        ),
        (2, 0, "assistant", [_make_text_part(long_text)]),
    ]
    parsed_df = format_chats(_turns(spark, rows)).withColumn(
        "texts", parse_turns(col("text"))["text"]
    )
    assert values(parsed_df, "conv_id texts n_tokens") == [
        (None, ["", "untyped<|attachment|><|image|>"], 13),
        (1, ["a", "a", "b", "last"], 24),
        (2, [long_text], 200_005),
    ]
    assert format_chats(_turns(spark, [])).isEmpty()


def test_custom_visitor_overrides_one_part_type(spark):
    @dataclass(frozen=True)
    class TranscriptVisitor(PartVisitor):
        def visit_audio(self, part: Column) -> Column:
            return self.visit_text(part)

    rows = [(1, 0, "user", [{"type": "audio", "text": "hello", "uri": "a.wav"}])]
    assert values(format_chats(_turns(spark, rows), TranscriptVisitor()), "text") == [
        "<|im_start|>user\nhello<|im_end|>\n"
    ]


def test_digests_match_raw_turns_including_ties_between_long_texts(either):
    rng = random.Random(0)
    suffixes = ["", " ", "a", "b", "c", "d", "<|im_end|>", "<a", "é"]
    rows = [
        (
            rng.randrange(3),
            rng.randrange(4),
            rng.choice(["user", "assistant"]),
            "x" * rng.choice([0, 10, 300]) + suffix,
        )
        for suffix in rng.choices(suffixes, k=200)
    ]
    formatted_df = format_chats(
        _turns(either, [(*row[:3], [_make_text_part(row[3])]) for row in rows]),
        segment_chars=2000,
    )
    digests = values(
        chat_digests(formatted_df),
        "n_turns turns_sha256 loss_chars loss_sha256",
        "conv_id",
    )
    for conv_id, actual in enumerate(digests):
        turns = [row[2:] for row in sorted(rows) if row[0] == conv_id]
        raw_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert actual == (
            len(turns),
            sha256(raw_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    assert (
        len(digests) == 3 and chat_digests(format_chats(_turns(either, []))).isEmpty()
    )
