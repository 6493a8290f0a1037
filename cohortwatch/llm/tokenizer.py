"""A common interface for pretrained tokenizers that can be broadcast to Spark tasks.

No BOS or EOS token is added, truncation and padding are disabled, and special tokens within a text
follow the underlying library's default behaviour.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from cohortwatch.llm.word_memo import BOUNDARY_CHARS, WordCache

ID_LIST_TYPE = pa.list_(pa.uint32())

# Tokenizer steps under which a word's token ids are independent of the surrounding words.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_SPLIT_KEEPING_SPACE = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPLIT_DROPPING_SPACE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_BATCH_SIZE = 512
_END_OF_WORD = -1


class Tokens(NamedTuple):
    """A text's token ids, with each token's starting character offset and word-start flag."""

    ids: np.ndarray
    starts: np.ndarray
    opens_word: np.ndarray


class Tokenizer(ABC):
    """Wraps a vocabulary file's content and builds the underlying tokenizer once per process."""

    # Maximum distance, in characters, at which splitting a text can change where its words and
    # special tokens start.
    reach = 32
    # Whether words are encoded purely by ranked BPE merges of their unnormalised characters.
    only_merges = False

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return type(self), (self._content,)

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text is treated as empty."""

    @abstractmethod
    def encode_with_offsets(self, text: str) -> Tokens:
        """Return the token ids of one text, with character offsets and word-start flags."""


def load_tokenizer(file: str, folder: str | None = None) -> Tokenizer:
    """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    A relative ``file`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
    class_by_suffix = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
    if path.suffix not in class_by_suffix:
        raise ValueError(f"expected a .json or .model vocabulary, got {path.name}")
    return class_by_suffix[path.suffix](path.read_bytes())


class _SentencePieceTokenizer(Tokenizer):
    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = self._library.encode(texts.fill_null("").to_pylist(), num_threads=1)
        return pa.array(ids, ID_LIST_TYPE)

    def encode_with_offsets(self, text: str) -> Tokens:
        encoding = self._library.encode(text, out_type="offset_mapping")
        return Tokens(
            np.array(encoding["ids"], np.int64),
            np.array([start for start, _ in encoding["offsets"]], np.int64),
            np.array(
                [piece[0] == "▁" != piece[-1] for piece in encoding["pieces"]], bool
            ),
        )


class _JsonTokenizer(Tokenizer):
    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.reach += max((len(token["content"]) for token in added_tokens), default=0)
        self.only_merges = (
            model.get("type") == "BPE"
            and config["normalizer"] is None
            and not (model.get("ignore_merges") or model.get("fuse_unk"))
        )
        self._wordwise = _is_wordwise(config)
        self._divider = _divider(config)
        steps = list(_steps(config))
        self._lowers = {"type": "Lowercase"} in steps
        self._space = (
            ""
            if any(_matches_any(step, _SPLIT_DROPPING_SPACE) for step in steps)
            else "Ġ"
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._wordwise:
            return self._memo.encode(texts)
        return pa.array(self._ids(texts.fill_null("").to_pylist()), ID_LIST_TYPE)

    def encode_with_offsets(self, text: str) -> Tokens:
        encoding = self._library.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoding.ids, np.int64),
            np.array([start for start, _ in encoding.offsets], np.int64),
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1) != 0,
        )

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            yield self._library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        batches = (
            words[i : i + _BATCH_SIZE] for i in range(0, len(words), _BATCH_SIZE)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ended_ids, batches)), np.int64)
        end_indices = np.flatnonzero(ids == _END_OF_WORD)
        return np.delete(ids, end_indices), np.diff(end_indices, prepend=-1) - 1

    def _ended_ids(self, words: list[str]) -> list[int]:
        """Encode ``words``, appending ``_END_OF_WORD`` after each.

        Words made of ASCII letters are passed directly to the model.
        """
        plain_matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            self._divided_ids(
                [w for w, is_plain in zip(words, plain_matches) if not is_plain]
            )
        )
        ids, tokenize = [], self._library.model.tokenize
        for word, is_plain in zip(words, plain_matches):
            if is_plain:
                normalised = (word.lower() if self._lowers else word).replace(
                    " ", self._space
                )
                ids += [token.id for token in tokenize(normalised)]
            else:
                ids += iter(fallback_ids.__next__, _END_OF_WORD)
            ids.append(_END_OF_WORD)
        return ids

    def _divided_ids(self, words: list[str]) -> list[int]:
        """Encode ``words`` in one call using a separator, appending ``_END_OF_WORD`` after each.

        Falls back to one call per word if there is no usable separator or a word contains it.
        """
        if self._divider is not None:
            joined_ids, separator_ids = self._ids(
                [self._divider.join([*words, ""]), self._divider]
            )
            ids = np.array(joined_ids, np.int64)
            if len(separator_ids) == 1 and np.count_nonzero(
                ids == separator_ids
            ) == len(words):
                return np.where(ids == separator_ids, _END_OF_WORD, ids).tolist()
        return [
            token_id for ids in self._ids(words) for token_id in (*ids, _END_OF_WORD)
        ]


def _steps(config: dict) -> Iterator[dict]:
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            yield from config[stage].get(sequence_key, [config[stage]])


def _matches_any(step: dict, *patterns: dict) -> bool:
    return any(pattern.items() <= step.items() for pattern in patterns)


def _is_wordwise(config: dict) -> bool:
    """Check whether per-word encoding via ``WordCache`` always matches full-text encoding."""
    splitters = (_SPLIT_KEEPING_SPACE, _SPLIT_DROPPING_SPACE)
    added_tokens = config["added_tokens"]
    return (
        all(_matches_any(step, *_WORDWISE_STEPS, *splitters) for step in _steps(config))
        and any(_matches_any(step, *splitters) for step in _steps(config))
        and sum(step["type"] == "ByteLevel" for step in _steps(config)) == 1
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            t["content"].isalpha() or BOUNDARY_CHARS.intersection(t["content"])
            for t in added_tokens
        )
    )


def _divider(config: dict) -> str | None:
    """Return a short, rare separator whose two sides are encoded independently, or None."""
    if any(_matches_any(step, _SPLIT_DROPPING_SPACE) for step in _steps(config)):
        return " \x7f "
    special_tokens = (
        t for t in config["added_tokens"] if not (t["normalized"] or t["single_word"])
    )
    return next((token["content"] for token in special_tokens), None)
