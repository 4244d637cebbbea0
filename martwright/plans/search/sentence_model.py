"""A pretrained transformer sentence model, run on the executors through ONNX Runtime."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np

from martwright.functions.vectors import l2_normalize_rows
from martwright.plans.search.encoders import Encoder, model_encoder
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark config key for the model directory.
MODEL_CONFIG_KEY = "spark.martwright.sentenceModel"

_WINDOW_BATCH_SIZE = 100


class SentenceModel:
    """A text model from a folder with ``model.onnx`` and ``tokenizer.json``.

    The folder must be readable on every executor, for example through ``--archives``, and needs
    the optional packages ``onnxruntime`` and ``tokenizers``. A text's vector is the mean of its
    tokens' vectors. A long text is read in several windows, so none of it is cut off.
    """

    def __init__(self, model_dir: str, window_tokens: int = 256):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(str(Path(model_dir, "tokenizer.json")))
        self._tokenizer.enable_truncation(window_tokens)
        self._tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(
            Path(model_dir, "model.onnx"), options
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        encodings = [
            [enc, *enc.overflowing] for enc in map(self._tokenizer.encode, texts)
        ]
        windows = [window.ids for text_windows in encodings for window in text_windows]
        window_sums = np.concatenate(
            [
                self._token_sums(windows[i : i + _WINDOW_BATCH_SIZE])
                for i in range(0, len(windows), _WINDOW_BATCH_SIZE)
            ]
        )
        offsets = np.cumsum([0, *map(len, encodings[:-1])])
        return l2_normalize_rows(np.add.reduceat(window_sums, offsets))

    def _token_sums(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        attention_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(attention_mask.shape, dtype=np.int64)
        input_ids[attention_mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._network.get_inputs()
        }
        return (self._network.run(None, inputs)[0] * attention_mask[:, :, None]).sum(
            axis=1
        )


def sentence_encoder(model_dir: str) -> Encoder:
    """Create an encoder from the sentence model in ``model_dir``."""
    return model_encoder(partial(SentenceModel, model_dir))
