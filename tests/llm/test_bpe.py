"""Tests that byte-level BPE via SentencePiece matches tiktoken's token IDs and decodes losslessly."""

import os
import random
from base64 import b64decode
from hashlib import sha256
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.errors import AssaylineError
from assayline.llm.bpe import RANK_FILE, SPLIT_PATTERN, Tokenizer, Vocabulary
from assayline.llm.queries import document_tokens
from tests.llm.corpus import collect_column, make_documents_df, random_text
from tests.support import assert_same_rows, data_folder, frame

EDGE_CASE_TEXTS = [
    "",
    "  leading and trailing \t\r\n ",
    "it's <|endoftext|> <unk> <s> ▁ Ġ Ā",
    "\x00\x1c\x1f\x85\xa0\u2028\ufeff e\u0301 ﬁ ① 😀👩‍👩‍👧 中文",
    "a" * 20_000,
    " " * 5000 + "1234567890" * 500,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" 'sthe\n")),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_first_four_unicode_planes_match_tiktoken_including_unassigned(
    vocabulary, expected_ids
):
    # The apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or number.
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = ["'s".join(batch) for batch in batched(characters, 256)]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_edge_case_and_long_texts_without_truncation(
    spark, vocabulary, expected_ids
):
    texts = [*EDGE_CASE_TEXTS, None, random_text(random.Random(1), 250_000, "bb")]
    tokenizer = Tokenizer(spark, vocabulary)
    df = make_documents_df(spark, texts)
    assert collect_column(df, tokenizer.encode("text")) == [
        expected_ids(text or "") for text in texts
    ]
    assert collect_column(df, tokenizer.decode(tokenizer.encode("text"))) == [
        (text or "").encode() for text in texts
    ]
    assert collect_column(df.limit(0), tokenizer.round_trip("text")) == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = frame(
        spark,
        "doc_id int, ids array<int>",
        enumerate([None, [None], [-1], [0, 50_256], [], [0]]),
    )
    assert collect_column(df, Tokenizer(spark, vocabulary).decode("ids")) == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_lower_rank_merges_first():
    single_bytes = [bytes([byte]) for byte in range(256)]
    assert Vocabulary([*single_bytes, b"bc", b"ab"]).encode(
        pa.array(["abc"])
    ).to_pylist() == [[ord("a"), 256]]
    with pytest.raises(AssaylineError, match="256 bytes"):
        Vocabulary(single_bytes[1:])


def test_document_tokens_hashes_ids_and_decoded_bytes(spark, expected_ids):
    def build_expected_row(row):
        ids = expected_ids(row.text)
        return (
            row.doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), row.text)
            ),
        )

    folder = data_folder("sf0.001")
    assert_same_rows(
        document_tokens(spark, folder),
        map(
            build_expected_row,
            spark.read.parquet(f"{folder}/documents.parquet").collect(),
        ),
    )
