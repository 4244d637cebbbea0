"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from martwright.llm.words import sizes_to_offsets
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROOT_STATE = 0
_SYMBOLS_PER_LANE = 128


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams of a single order. ``prefix`` and ``suffix`` index the (n-1)-grams."""

    prefix: np.ndarray
    suffix: np.ndarray
    last_word: np.ndarray
    count: np.ndarray
    n_followers: np.ndarray


class BackoffAutomaton:
    """Backoff n-gram model with one state per history and one outgoing arc per observed n-gram.

    Weights are log10 probabilities under Witten-Bell interpolation: a history seen ``c`` times with
    ``t`` distinct following words backs off to the next shorter history with weight
    ``t / (c + t)``, which is stored on its failure arc. The root state is the empty history and has
    an arc for every word.
    """

    def __init__(
        self, levels: Sequence[NGrams], unigram_probs: np.ndarray, start_word: int
    ):
        """``levels`` holds unigrams, bigrams and so on; texts are padded with ``start_word``."""
        self._memory = len(levels) - 1
        self._n_words = len(unigram_probs)
        histories = levels[:-1]
        state_offsets = sizes_to_offsets(
            [1, *(len(level.count) for level in histories)]
        )
        self._failure_targets = np.concatenate(
            [
                [_ROOT_STATE],
                *(
                    offset + level.suffix
                    for offset, level in zip(state_offsets, histories)
                ),
            ]
        )
        self._failure_weights = np.log10(
            np.concatenate([[1], *map(_backoff_weights, histories)])
        )

        probs, arcs = unigram_probs, []
        for order, level in enumerate(levels, start=1):
            ngram_ids = np.arange(len(level.count))
            if order > 1:
                probs = _interpolate_probabilities(level, levels[order - 2], probs)
                ngram_ids = ngram_ids[
                    (level.count > 0) & (level.last_word != start_word)
                ]
            sources = state_offsets[order - 1] + level.prefix[ngram_ids]
            if order <= self._memory:
                targets = state_offsets[order] + ngram_ids
            else:
                targets = state_offsets[order - 1] + level.suffix[ngram_ids]
            arcs.append(
                (
                    self._key(sources, level.last_word[ngram_ids]),
                    targets,
                    probs[ngram_ids],
                )
            )

        keys, targets, arc_probs = map(np.concatenate, zip(*arcs))
        if histories:
            padding_idx = np.flatnonzero(histories[-1].last_word == start_word)[0]
            targets[start_word] = state_offsets[self._memory] + padding_idx
        self._arcs = pd.Index(keys)
        self._targets = targets
        self._weights = np.log10(arc_probs)

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word given the words before it.

        The input is split into fixed-size lanes that are processed in vectorized steps. A state
        depends only on the previous n-1 words, so each lane warms up on those to reach the correct
        state before scoring its own words.
        """
        lane_starts = np.arange(0, len(words), _SYMBOLS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.zeros(len(words))
        for step in range(-self._memory, _SYMBOLS_PER_LANE):
            active = np.flatnonzero(
                (lane_starts + step >= 0) & (lane_starts + step < len(words))
            )
            positions = lane_starts[active] + step
            states[active], step_weights = self._advance(
                states[active], words[positions]
            )
            if step >= 0:
                weights[positions] = step_weights
        return weights

    def _advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until each word matches an arc; return the new states and weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            arcs = self._arcs.get_indexer(self._key(current, words[pending]))
            found = arcs >= 0
            weights[pending] += np.where(
                found, self._weights[arcs], self._failure_weights[current]
            )
            states[pending] = np.where(
                found, self._targets[arcs], self._failure_targets[current]
            )
            pending = pending[~found]
        return states, weights

    def _key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self._n_words + words


def _backoff_weights(histories: NGrams) -> np.ndarray:
    """Return the Witten-Bell backoff weight of each history, which is 1 for an unseen history."""
    n_followers = np.maximum(histories.n_followers, 1)
    return n_followers / (histories.count + n_followers)


def _interpolate_probabilities(
    ngrams: NGrams, histories: NGrams, lower_order_probs: np.ndarray
) -> np.ndarray:
    n_followers = np.maximum(histories.n_followers, 1)[ngrams.prefix]
    total = histories.count[ngrams.prefix] + n_followers
    return (ngrams.count + n_followers * lower_order_probs[ngrams.suffix]) / total
