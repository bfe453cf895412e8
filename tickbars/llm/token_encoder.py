"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickbars.llm.words import WordCache, Words, concat_runs

_PROBE_TEXT = " Two  words,\tthen\r\nit's a new line: 12 3 "
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 1_000_000

# Control character inserted as a standalone word to delimit the words in a batch.
_SEPARATOR = "\x01"


class TokenEncoder:
    """Encodes texts without the tokenizer's special tokens and appends ``end_id`` to each.

    Set ``by_words`` for a tokenizer that drops whitespace and never merges across it. Each
    distinct word is then tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_words: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo = WordCache(_MAX_CACHED_WORDS) if by_words else None
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = "<u2" if max_id < 1 << 16 else "<u4"
        if by_words and not self._ignores_white_space():
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot go word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        # Spark allocates one core per task, so disable the tokenizer's thread pool by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._memo:
            words = Words.split(texts)
            packed = self._memo.look_up(words.distinct, self._encode_words)
            ids, offsets = words.replace(packed, self.dtype)
        else:
            ids, offsets = concat_runs(list(map(self._ids, texts.to_pylist())))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, or individually if a batch can't be split on the separator."""
        sep_ids, packed = self._ids(_SEPARATOR), []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids(f" {_SEPARATOR} ".join([*batch, ""]))
            ends = np.flatnonzero(ids == sep_ids).tolist() if len(sep_ids) == 1 else []
            if len(ends) == len(batch):
                packed += [
                    ids[prev + 1 : end].tobytes() for prev, end in pairwise([-1, *ends])
                ]
            else:
                packed += [self._ids(word).tobytes() for word in batch]
        return packed

    def _ignores_white_space(self) -> bool:
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()])
        return np.array_equal(self._ids(_PROBE_TEXT), per_word_ids)
