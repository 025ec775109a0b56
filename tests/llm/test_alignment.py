"""Test cross-tokenizer alignment against a brute-force reference that tokenizes whole texts and loops over tokens."""

import hashlib
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import queries
from loadbay.llm.alignment import METRICS, align_tokenizers
from loadbay.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from loadbay.llm.token_links import Aligner
from tests.llm.corpora import make_documents_df, generate_text, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  a   b \n c",
    "<|endoftext|> <s> <unk> <0x41>",
    "😀 汉字 é\0",
    "a\xa0 \xa0 b",
    "a▁b c",
]


@pytest.fixture(scope="module")
def pair():
    return (
        ByteLevelTokenizer.from_file(
            queries.tokenizer_path(queries.BYTE_VOCABULARY_FILE)
        ),
        SentencePieceTokenizer.from_file(
            queries.tokenizer_path(queries.VOCABULARY_FILE)
        ),
    )


def _brute_force(pair, texts):
    """Return the expected metrics and alignment groups for each text, and the count of each token id pair."""
    a_model = tokenizers.Tokenizer.from_buffer(pair[0].definition)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=pair[1].definition)

    def get_token_spans(ids, lengths):
        return [
            (token, *bounds)
            for token, bounds in zip(ids, pairwise([0, *accumulate(lengths)]))
        ]

    def align(text):
        pieces = b_model.encode(text or "", out_type=str)
        piece_bytes = [
            (
                bytes([int(p[3:5], 16)])
                if p.startswith("<0x")
                else p.replace("▁", " ").encode()
            )
            for p in pieces
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return [], [], [], []
        encoding = a_model.encode(f" {text}", add_special_tokens=False)
        a = get_token_spans(encoding.ids, map(len, encoding.tokens))
        b = get_token_spans(b_model.encode(text), map(len, piece_bytes))
        tokens_by_byte = [
            [token for token in side for _ in range(token[1], token[2])]
            for side in (a, b)
        ]
        boundaries = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
        groups = [
            "|".join(
                ",".join(str(token[0]) for token in dict.fromkeys(side[start:end]))
                for side in tokens_by_byte
            )
            for start, end in pairwise(boundaries)
        ]
        return (
            a,
            b,
            groups,
            [
                (a_token[0], b_token[0])
                for a_token, b_token in set(zip(*tokens_by_byte))
            ],
        )

    aligned = list(map(align, texts))
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = [
        (len(a), len(b), len(groups), len(links))
        + (
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for a, b, groups, links in aligned
    ]
    return rows, counts


@pytest.mark.parametrize("frequent_pairs", [0, 20, 1_000_000])
def test_metrics_groups_and_pair_counts_match_brute_force(
    strained, pair, frequent_pairs
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "x" * 5000,
        *rng.choices([generate_text(rng, 30) for _ in range(12)], k=40),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    aligned = align_tokenizers(make_documents_df(strained, rows), *pair)

    actual = aligned.per_document(
        aligned.measures(frequent_pairs).join(aligned.groups(), "text_id")
    )

    expected, counts = _brute_force(pair, [text for _, text in rows])
    assert actual.columns == ["doc_id", *METRICS, "groups"]
    assert Counter(map(tuple, actual.collect())) == Counter(
        (row[0], *values) for row, values in zip(rows, expected)
    )
    assert {
        (row.a_id, row.b_id): row["count"] for row in aligned.pair_counts.collect()
    } == counts


def test_duplicate_texts_are_aligned_once_and_counted_per_occurrence(spark, pair):
    aligned = align_tokenizers(
        make_documents_df(spark, ((n, "the") for n in range(500))), *pair
    )
    assert [row.n_copies for row in aligned.texts.rows.collect()] == [500]
    assert [(row["count"], row.is_best) for row in aligned.pair_counts.collect()] == [
        (500, True)
    ]


def test_texts_that_do_not_round_trip_have_no_tokens(spark, pair):
    invalid_documents = spark.sql(
        "VALUES (1L, 'a▁b'), (2L, string(x'61FF')) AS documents(doc_id, text)"
    )
    aligned = align_tokenizers(invalid_documents, *pair)
    assert [row[1:] for row in aligned.per_document(aligned.measures()).collect()] == [
        (0,) * len(METRICS)
    ] * 2


@pytest.fixture(scope="module")
def aligner(pair):
    return Aligner.of(*pair)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sta1.—é汉😀▁", min_size=1),
        min_size=1,
        max_size=20,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(aligner, texts):
    prefixed_texts = pa.array([f" {text}" for text in texts])
    assert aligner.by_words
    assert aligner.align(prefixed_texts) == replace(aligner, by_words=False).align(
        prefixed_texts
    )


def test_query_returns_metrics_and_group_hashes_for_stored_documents(
    spark, pair, data_root
):
    stored = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = {
        doc_id: (
            *metrics,
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for doc_id, (*metrics, groups) in zip(
            stored["doc_id"], _brute_force(pair, stored["text"])[0]
        )
    }
    assert {
        row[0]: row[1:]
        for row in queries.tokenizer_alignment(spark, f"{data_root}/sf0.001").collect()
    } == expected


def test_transferred_embeddings_are_means_weighted_by_link_count(strained, pair):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(random.Random(1), 300)] * 3,
        generate_text(random.Random(2), 300),
    ]
    counts = _brute_force(pair, texts)[1]
    vectors = {
        a_id: [float(a_id), 1.0, None] if a_id % 5 else None for a_id, _ in counts
    }
    aligned = align_tokenizers(make_documents_df(strained, enumerate(texts)), *pair)

    transferred = aligned.carry_embeddings(
        table(strained, "a_id int, embedding array<float>", vectors.items())
    )

    totals = Counter()
    weights = Counter()
    sums = Counter()
    for (a_id, b_id), count in counts.items():
        totals[b_id] += count
        if vectors[a_id]:
            weights[b_id] += count
            sums[b_id] += count * a_id
    assert {
        (row.a_id, row.b_id): row.weight for row in aligned.translations().collect()
    } == {link: count / totals[link[1]] for link, count in counts.items()}
    assert dict(transferred.collect()) == {
        b_id: pytest.approx([sums[b_id] / weights[b_id], 1, None]) for b_id in weights
    }
