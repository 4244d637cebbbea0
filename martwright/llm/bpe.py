"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each prefix of a
word therefore has exactly one possible last token: the suffix that is compatible with the last
token of the preceding prefix. An Aho-Corasick automaton finds the candidate suffixes in one pass,
and backtracking through the last tokens yields the ids. Encoding is linear in the word length and
needs no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable, Hashable, Iterator
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from martwright.llm.corpus import text_or_empty, with_temp_column
from martwright.llm.words import is_space, configure_arrow_batch_size, utf8_bytes
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of entries in each per-task cache.
_CACHE_SIZE = 1 << 19
# Code point offset that maps a word's last character to a distinct symbol outside the byte alphabet.
_WORD_END_SHIFT = 0x1000
_SPACING_SAMPLE = "It's  a b.\n\nc \td 12 345"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Null or empty text gives an empty array.

    No special tokens are added, but any that appear in the text are encoded as their ids.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Encoder(vocabulary)) as encoder:
            yield from map(encoder.encode, batches)

    configure_arrow_batch_size(docs.sparkSession)
    docs, ids_col = with_temp_column(docs, token_ids(text_or_empty()))
    return docs.withColumn("token_ids", ids_col).drop(ids_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` text column from ``token_ids``, skipping null and unknown ids."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    configure_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", decoded(F.coalesce("token_ids", F.array())))


class Vocabulary:
    """A byte-level BPE model from a ``tokenizer.json`` file, of a size that no corpus changes.

    The file's own normalizer and splitting pattern cut texts into words; its merges are never run.
    """

    def __init__(self, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        if not self._is_supported(model, added_tokens.values()):
            raise ValueError(
                f"{path} is not a plain byte-level BPE that splits at white space"
            )

        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
        )
        self._ranks = [-1] * vocab_size
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self.spelled = {
            symbols: token for token, symbols in self._read_merges(model).items()
        }

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated symbols as exactly this pair.

        Undoes their merges in reverse rank order. The pair is invalid if, at any step, the tokens
        at the boundary have a merge that takes priority over the one just undone.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie.
                rank_limit = self._ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into independently encoded words, with one character per symbol."""
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [
            self._ended(word) for word, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before whitespace that directly precedes a word, so no word spans two chunks.

        Returns the chunks and their offsets: each text's first chunk index, then the chunk count.
        """
        data, offsets = utf8_bytes(texts)
        can_start_word = ~is_space(np.arange(256, dtype=np.uint8))
        # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
        can_start_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        can_start_word[[token.encode()[0] for token in self.special_ids]] = False
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = is_space(data[:-1]) & can_start_word[data[1:]]
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ), splits.searchsorted(offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids with the tokenizer's decoder, or join the tokens with spaces if it has none."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets -= pc.indices_nonzero(tokens.is_null()).to_numpy().searchsorted(offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _ended(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._word_end else word
        )

    def _read_merges(self, model: dict) -> dict[int, str]:
        """Record the reachable merges and return the symbols of each reachable token, by id."""
        vocab = model["vocab"]
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        symbols_by_id = {vocab[byte]: byte for byte in alphabet}
        symbols_by_id |= {
            vocab[byte + self._word_end]: self._ended(byte) for byte in alphabet
        }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[first]
            right = vocab[second]
            merged = vocab[first + second]
            if (
                left in symbols_by_id
                and right in symbols_by_id
                and self.may_follow(left, right)
            ):
                symbols_by_id[merged] = symbols_by_id[left] + symbols_by_id[right]
                self._halves[merged] = pair = left, right
                self._ranks[merged] = self._merge_ranks[pair] = rank
        return symbols_by_id

    def _is_supported(self, model: dict, added_tokens) -> bool:
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or self._splitter is None
        ):
            return False
        for token in added_tokens:
            space_sensitive = (
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
            )
            if space_sensitive or token.normalized and self._normalizer is not None:
                return False
        chunks, _ = self.chunks(pa.array([_SPACING_SAMPLE]))
        chunked_words = [
            word for chunk in chunks.to_pylist() for word in self.words(chunk)
        ]
        has_all_bytes = model["vocab"].keys() >= set(
            pre_tokenizers.ByteLevel.alphabet()
        )
        return has_all_bytes and chunked_words == self.words(_SPACING_SAMPLE)


class _AutomatonState(dict):
    """An Aho-Corasick state, representing the longest input suffix that is a prefix of a token.

    Maps each symbol to the next state, computing transitions lazily. ``matches`` holds the length
    and id of every token that ends at this state, longest first.
    """

    __slots__ = ("_symbols", "_state_of", "matches")

    def __init__(
        self,
        symbols: str,
        vocab: dict[str, int],
        get_state: Callable[[str], _AutomatonState],
    ):
        self._symbols, self._state_of = symbols, get_state
        self.matches = [
            (len(suffix), vocab[suffix])
            for suffix in _iter_suffixes(symbols)
            if suffix in vocab
        ]

    def __missing__(self, symbol: str) -> _AutomatonState:
        return self.setdefault(symbol, self._state_of(self._symbols + symbol))

    @classmethod
    def start(cls, vocab: dict[str, int]) -> _AutomatonState:
        """Create an automaton for the given tokens and return its initial state."""
        prefixes = {
            symbols[:end] for symbols in vocab for end in range(len(symbols) + 1)
        }

        def get_state(consumed: str) -> _AutomatonState:
            return states[
                next(
                    suffix for suffix in _iter_suffixes(consumed) if suffix in prefixes
                )
            ]

        states = _BoundedCache(lambda symbols: cls(symbols, vocab, get_state))
        return states[""]


class _BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _CACHE_SIZE:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Encoder:
    """A per-task BPE encoder that caches recent chunks, words and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._start = _AutomatonState.start(vocabulary.spelled)
        self._may_follow = _BoundedCache(lambda pair: vocabulary.may_follow(*pair))
        self._word_ids = _BoundedCache(self._encode_word)
        self._chunk_ids = _BoundedCache(self._encode_chunk)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Arrow deduplicates chunks so Python handles each once."""
        chunks, chunk_offsets = self._vocabulary.chunks(texts)
        dict_array = chunks.dictionary_encode()
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._chunk_ids[chunk] for chunk in unique_chunks], pa.large_binary()
        )
        _, byte_offsets, ids = encoded.take(dict_array.indices).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64)[chunk_offsets] // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids or b"", np.int32, offsets[-1])
        )

    def close(self) -> None:
        """Clear the caches eagerly, since the Python worker is reused for other tasks."""
        self._word_ids.clear()
        self._chunk_ids.clear()

    def _encode_chunk(self, chunk: str) -> bytes:
        encoded = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                encoded.append(array("i", [self._vocabulary.special_ids[part]]))
            else:
                encoded += [
                    self._word_ids[word] for word in self._vocabulary.words(part)
                ]
        return b"".join(encoded)

    def _encode_word(self, word: str) -> bytes:
        state, may_follow = self._start, self._may_follow
        # The length and id of the last token of each prefix.
        last_tokens: list[tuple[int, int]] = []
        for end, symbol in enumerate(word):
            state = state[symbol]
            for match in state.matches:
                length, token = match
                if length > end or may_follow[last_tokens[-length][1], token]:
                    last_tokens.append(match)
                    break

        ids, end = array("i"), len(word)
        while end:
            length, token = last_tokens[end - 1]
            ids.append(token)
            end -= length
        ids.reverse()
        return ids.tobytes()


def _iter_suffixes(symbols: str) -> Iterator[str]:
    return (symbols[start:] for start in range(len(symbols) + 1))
