"""Tests for BPE, using the ``tokenizers`` library as the reference implementation."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import bpe, queries
from candlemill.llm.kernels import byte_pairs
from tests.llm.corpus import make_documents, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "aaa",
    "é",
    "12",
    "===",
    "the",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    parts=st.lists(st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=5)))
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, parts):
    text = "".join(parts)
    ids = vocabulary.encoder([text])
    assert ids.to_pylist() == encode_with_reference(library, [text])
    assert byte_pairs.decode(ids, vocabulary.token_bytes).to_pylist() == [text]


def test_pre_tokenization_matches_reference_across_code_points(vocabulary, library):
    for max_code_point, pattern in (
        (0xFFFF, vocabulary.encoder.narrow),
        (0x33FFF, vocabulary.encoder.wide),
    ):
        text = "".join(
            f"a{chr(code)}1{chr(code)}!"
            for code in range(max_code_point + 1)
            if not 0xD800 <= code <= 0xDFFF
        )
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [match.span() for match in pattern.finditer(text)] == expected


def test_merge_batch_matches_merge_piece(vocabulary):
    rng = random.Random(0)
    merges = vocabulary.encoder.merges
    pieces = [
        bytes(rng.choices(b"aaeinst=0", k=rng.randint(1, 70))) for _ in range(500)
    ]
    assert byte_pairs.merge_batch(pieces, merges) == [
        byte_pairs.merge_piece(piece, merges) for piece in pieces
    ]


def test_cache_eviction_does_not_change_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED_BYTES", 0)
    for text in ("some words<|endoftext|>", "some other words<|endoftext|>"):
        assert vocabulary.encoder([text]).to_pylist() == encode_with_reference(
            library, [text]
        )


def test_handles_edge_case_texts_and_column_name_collisions(spark, vocabulary, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 200_001,
        " " * 50_000 + "x",
        "word " * 300_000,
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    for result_df in (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        bpe.round_trip(docs_df, vocabulary),
    ):
        actual = result_df.toArrow().sort_by("doc_id").to_pydict()
        assert actual["ids"] == encode_with_reference(library, texts)
        assert actual["decoded"] == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(limit) for _ in range(20)]
        for limit in (256, 1000, 60_000)
        for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_sequences), (600, None), (601, [None, -1, 50256])],
        "n int, ids array<int>",
    )
    decoded = [row.decoded for row in sorted(bpe.decode(ids_df, vocabulary).collect())]
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "<|endoftext|>",
    ]


def test_sample_corpus_digests_match_reference(spark, corpus_dir, library):
    rows = sorted(queries.read(spark, corpus_dir, "documents").collect())

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(queries.token_digests(spark, corpus_dir).collect()) == [
        (
            row.doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for row, ids in zip(
            rows, encode_with_reference(library, [row.text for row in rows])
        )
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
