"""Byte-level BPE encoding and decoding using a vocabulary file from the ``tokenizers`` library.

Text is pre-tokenized into pieces, and each piece is merged using a segment tree over its pair ranks,
so even a million-byte piece takes O(n log n). Token ids and decoded text match the library's
output when special tokens are neither added nor skipped. No shuffle is required.

Null text encodes to no tokens, and a null list decodes to an empty string. Text is never truncated.
Among pairs of equal rank, the leftmost merges first. Rows are processed independently, and existing
columns with the same names as the output columns are overwritten.
"""

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.kernels import byte_pairs
from candlemill.llm.kernels.texts import map_texts

DEFAULT_FILE = "byte_bpe_50k.json"
DECODE_BATCH_SIZE = 256

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and numbers added in Unicode 16.0. The tokenizers library supports them, but Python before 3.14 does not.
NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class Vocabulary(NamedTuple):
    """The vocabulary data shipped to tasks. Its size is independent of the input data."""

    encoder: byte_pairs.Encoder
    token_bytes: pa.Array


@cache
def split_pattern(last_code: int) -> str:
    """Build the byte-level pre-tokenization regex for code points up to and including ``last_code``."""
    ranges = {
        category: [
            [int(bound, 16) for bound in span.split("-")]
            for span in extra_ranges.split()
        ]
        for category, extra_ranges in (("L", NEW_LETTERS), ("N", NEW_NUMBERS))
    }
    for category, codes in groupby(
        range(last_code + 1), lambda code: unicodedata.category(chr(code))[0]
    ):
        if category in ranges:
            ranges[category].append(list(codes))
    letters, numbers = (
        "".join(
            f"{chr(span[0])}-{chr(span[-1])}"
            for span in ranges[category]
            if span[-1] <= last_code
        )
        for category in "LN"
    )
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITESPACE_CHARS}{letters}{numbers}]+"
        f"|[{WHITESPACE_CHARS}]+(?![^{WHITESPACE_CHARS}])|[{WHITESPACE_CHARS}]+"
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 and up."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte)) if byte in invisible else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, model_options))
        )
        and not any(
            token.get(flag) for token in config["added_tokens"] for flag in token_flags
        )
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local vocabulary file, by default ``$TOKENIZER_DIR/DEFAULT_FILE``. Only the driver needs the file."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
    vocab = config["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = byte_pairs.Merges(
        [vocab[char] for char in alphabet],
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
    )
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in added_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    return Vocabulary(
        byte_pairs.Encoder(
            merges, added_tokens, split_pattern(0xFFFF), split_pattern(sys.maxunicode)
        ),
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Special tokens found in the text are encoded as their ids."""
    return documents.withColumn(
        "ids", map_texts(F.col("text"), vocabulary.encoder, "array<int>")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    token_bytes = vocabulary.token_bytes

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                yield byte_pairs.decode(
                    batch.slice(start, DECODE_BATCH_SIZE), token_bytes
                )

    return encoded.withColumn("decoded", decode_batches("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` so that each task uses one Python worker instead of two."""
    encoder, token_bytes = vocabulary

    def encode_and_decode(texts: list[str]) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, byte_pairs.decode(ids, token_bytes)], ["ids", "decoded"]
        )

    result = map_texts(
        F.col("text"), encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
    return documents.withColumn("ids", result).withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )


def digest_columns() -> list[Column]:
    """Return columns for comparing runs: ``n_tokens`` and SHA-256 digests of comma-joined ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
