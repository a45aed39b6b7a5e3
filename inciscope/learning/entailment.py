"""Zero-shot classification with a pretrained entailment model, for use with `BatchScorer`.

The name is the premise and each label fills the hypothesis template. A softmax over the labels'
entailment logits gives their probabilities (Yin, Hay and Roth, EMNLP 2019). A model object stores
only the location of its weights; each Python worker loads them once and caches them across tasks.
"""

import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from types import ModuleType
from typing import Any

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

DEFAULT_MODEL = "valhalla/distilbart-mnli-12-1"

# Pickle this module by value, so executors need the model libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kept_per_worker(load: Callable[[Any], Any]) -> property:
    """Cache a dataclass property per process, shared by all instances with equal fields.

    Every task unpickles its own copy of the model and of this module, so the cache lives in a
    separate worker-local module. Each property caches only the most recent model's value.
    """

    def get_or_load(model: Any) -> Any:
        cache = vars(
            sys.modules.setdefault("inciscope_models", ModuleType("inciscope_models"))
        )
        cache_key = load.__qualname__
        fields = astuple(model)
        if cache_key not in cache or cache[cache_key][0] != fields:
            cache[cache_key] = fields, load(model)
        return cache[cache_key][1]

    return property(get_or_load)


@dataclass
class OnnxEntailment:
    """An exported model: ``model.onnx``, ``tokenizer.json`` and ``config.json`` in one folder.

    ``folder`` is an absolute path or URI that all executors can read. To avoid truncation, a name
    that exceeds the model's input length is split into overlapping windows with averaged logits.
    """

    folder: str
    max_tokens: int = 512

    def __call__(
        self, names: Sequence[str], labels: Sequence[str], template: str
    ) -> np.ndarray:
        pairs = [(name, template.format(label)) for name in names for label in labels]
        encoded = [
            [first, *first.overflowing] for first in self._tokenizer.encode_batch(pairs)
        ]
        windows = [window for pair in encoded for window in pair]
        logits = np.concatenate(
            [
                self._run(windows[i : i + len(pairs)])
                for i in range(0, len(windows), len(pairs))
            ]
        )
        counts = np.array([len(pair) for pair in encoded])
        mean_logits = np.add.reduceat(logits, counts.cumsum() - counts) / counts
        mean_logits = mean_logits.reshape(len(names), len(labels))
        exp_logits = np.exp(mean_logits - mean_logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _run(self, windows: list[Any]) -> np.ndarray:
        max_length = max(map(len, windows))
        for window in windows:
            window.pad(max_length, pad_id=self._config.get("pad_token_id") or 0)
        features = {
            "input_ids": [window.ids for window in windows],
            "attention_mask": [window.attention_mask for window in windows],
            "token_type_ids": [window.type_ids for window in windows],
        }
        inputs = {
            i.name: np.array(features[i.name], np.int64)
            for i in self._session.get_inputs()
        }
        label_to_id = {
            name.lower(): index for name, index in self._config["label2id"].items()
        }
        return self._session.run(None, inputs)[0][:, label_to_id["entailment"]].astype(
            np.float64
        )

    @kept_per_worker
    def _config(self) -> dict[str, Any]:
        return json.loads(self._read("config.json"))

    @kept_per_worker
    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._read("tokenizer.json"))
        tokenizer.no_padding()
        overlap = self.max_tokens // 8
        tokenizer.enable_truncation(
            self.max_tokens, stride=overlap, strategy="only_first"
        )
        return tokenizer

    @kept_per_worker
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        available = onnxruntime.get_available_providers()
        providers = [
            p
            for p in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if p in available
        ]
        return onnxruntime.InferenceSession(
            self._read("model.onnx"), options, providers
        )

    def _read(self, name: str) -> bytes:
        filesystem, path = FileSystem.from_uri(self.folder)
        with filesystem.open_input_file(f"{path}/{name}") as stream:
            return stream.read()


@dataclass
class TransformersEntailment:
    """An entailment model backed by ``transformers``, using a GPU when available."""

    model: str = DEFAULT_MODEL

    def __call__(
        self, names: Sequence[str], labels: Sequence[str], template: str
    ) -> np.ndarray:
        results = self._classifier(
            list(names),
            list(labels),
            hypothesis_template=template,
            batch_size=len(names),
        )
        label_scores = (
            dict(zip(result["labels"], result["scores"])) for result in results
        )
        return np.array(
            [[scores[label] for label in labels] for scores in label_scores]
        )

    @kept_per_worker
    def _classifier(self) -> Callable[..., list[dict[str, Any]]]:
        import torch
        import transformers

        device = "cuda" if torch.cuda.is_available() else "cpu"
        return transformers.pipeline(
            "zero-shot-classification", self.model, device=device
        )
