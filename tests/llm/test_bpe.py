"""Test BPE encoding and decoding against the tokenizers library, which applies the merges."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from martwright.llm import bpe, queries
from martwright.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted_by_id

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'ll",
    "</w>",
    "aaaa",
    "the",
]
TEXT_FRAGMENTS += [*"   \n\r\t\u00a0\u2003\u3000\x85\x1c\u0301!.1Σİß漢😀"]


def get_model_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def models(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary(get_model_path(request.param)), Tokenizer.from_file(
        get_model_path(request.param)
    )


def assert_tokenizers_match(models, texts: list[str]) -> None:
    vocabulary, tokenizer = models
    expected_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected_ids
    expected_texts = tokenizer.decode_batch(expected_ids, skip_special_tokens=False)
    assert vocabulary.decode(token_ids).to_pylist() == expected_texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference(models, texts):
    assert_tokenizers_match(models, texts)


def test_single_and_concatenated_tokens_match_reference(models):
    tokens = sorted(
        token.removesuffix("</w>").strip("Ġ") for token in models[1].get_vocab()
    )
    rng = random.Random(9)
    concatenated = ["".join(rng.choices(tokens, k=3)) for _ in range(10_000)]
    assert_tokenizers_match(
        models, tokens + concatenated + [c * n for c in "a!.=" for n in range(70)]
    )


def test_edge_case_and_long_texts_match_reference_on_spark(spark, models):
    vocabulary, tokenizer = models
    texts = [*EDGE_CASE_TEXTS, "abc" * 100_000, "many words " * 100_000]
    actual = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    )
    for text, row in zip(texts, actual, strict=True):
        assert (
            row.token_ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark, models):
    vocabulary, tokenizer = models
    rows = [(0, None), (1, [-1, 70, None, 10**6, 71]), (2, [72])]
    token_ids_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    actual = [
        row.decoded
        for row in collect_sorted_by_id(bpe.decode(token_ids_df, vocabulary))
    ]
    assert actual == tokenizer.decode_batch([[], [70, 71], [72]])


def test_rejects_byte_level_model_with_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(get_model_path("byte_bpe_50k"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "model.json"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tmp_path / "model.json")


def test_sample_document_digests_match_reference(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_model_path("word_bpe_49k"))
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.token_digests(spark, sample_dir)),
        strict=True,
    ):
        token_ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        digests = (
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        assert tuple(row) == (doc.doc_id, len(token_ids), *digests)
