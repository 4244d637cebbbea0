"""The array helpers that tasks use, against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.parcels import pack, unpack
from martwright.llm.words import BLOCK_BYTES, WordHashes, iter_text_blocks
from tests.llm.texts import runs, split

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \t\r\x0e", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_windows_have_equal_hashes_exactly_if_their_words_are_equal(texts, length):
    expected = [
        (index, start, run)
        for index, text in enumerate(texts)
        for start, run in enumerate(runs(split(text), length))
    ]
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    owners, starts, hashes = WordHashes.between_spaces(sliced).windows(length)
    assert list(zip(owners, starts)) == [place[:2] for place in expected]
    words = [run for *_, run in expected]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.booleans())
def test_packed_numbers_come_back(numbers, in_order):
    values = np.array(sorted(numbers) if in_order else numbers, np.int64)
    assert unpack(pack(values)).view(np.int64).tolist() == values.tolist()


def test_large_batches_are_cut_between_rows():
    texts = ["x" * (BLOCK_BYTES // 2)] * 4 + ["y" * 3 * BLOCK_BYTES, ""]
    blocks = list(iter_text_blocks([pa.record_batch({"text": texts})]))
    assert [len(block) for block in blocks] == [2, 2, 1, 1]
