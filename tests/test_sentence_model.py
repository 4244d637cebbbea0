"""Tests for the ONNX sentence encoder, using a stub model that only looks up token embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.plans.search.queries import embed_text_pretrained
from martwright.plans.search.sentence_model import MODEL_CONFIG_KEY
from tests.odd_tables import write_tables

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

VOCABULARY = {"[UNK]": 0, "ethics": 1, "filler": 2}
TOKEN_VECTORS = np.random.default_rng(2).normal(size=(3, 384)).astype(np.float32)
FLOAT, INT64 = 1, 7


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, avoiding a dependency on onnx."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number * 8 + 2)
                + encode_varint(len(content))
                + content
            )
    return encoded


def build_embedding_lookup_model() -> bytes:
    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    node = encode_protobuf_message(
        (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    embedding_table = encode_protobuf_message(
        (1, 3), (1, 384), (2, FLOAT), (8, "table"), (9, TOKEN_VECTORS.tobytes())
    )
    io_fields = [
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("tokens", FLOAT)),
    ]
    graph = encode_protobuf_message(
        (1, node), (2, "lookup"), (5, embedding_table), *io_fields
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_configured_model_encodes_texts_without_truncation(spark, tmp_path, configure):
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_embedding_lookup_model())
    configure({MODEL_CONFIG_KEY: str(tmp_path)})

    titles = [None, "ethics", "ethics today", "filler " * 300 + "ethics " * 400] * 8
    rows = [
        {"record_id": record_id, "title": title}
        for record_id, title in enumerate(titles)
    ]
    result_df = embed_text_pretrained(
        spark, write_tables(tmp_path / "data", {"articles": rows})
    )

    sums = np.array([[0, 1, 0], [1, 1, 0], [0, 400, 300]]) @ TOKEN_VECTORS
    expected = [
        np.zeros(384),
        *(sums / np.linalg.norm(sums, axis=1, keepdims=True)),
    ] * 8
    assert np.allclose(
        [vector for _, vector in sorted(result_df.collect())], expected, atol=1e-5
    )
