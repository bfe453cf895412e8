"""Linear support vector machines over hashed byte n-grams."""

import re
from functools import reduce
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 14
N_FEATURES = 1 << FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 18
_EPOCHS = 6

# An odd 32-bit multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


class Features(NamedTuple):
    """An L2-normalised sparse vector, with its nonzero indices in ``places``."""

    places: np.ndarray
    values: np.ndarray


def tokenize_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, treating ASCII non-letters as delimiters."""
    return text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()


def gram_features(words: list[bytes]) -> Features:
    """Return the square roots of the relative frequencies of hashed 1- to 4-byte n-grams."""
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    chunk_starts = range(0, len(data), _CHUNK_BYTES)
    counts = reduce(np.add, (_count_ngrams(data[start:]) for start in chunk_starts))
    indices = np.flatnonzero(counts > 0)
    return Features(
        indices, np.sqrt(counts[indices] / counts[indices].sum(), dtype=np.float32)
    )


def fit_log_odds(
    examples: list[Features],
    labels: np.ndarray,
    is_calibration: np.ndarray,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit weights whose dot product with a feature vector is the log odds of the positive class.

    The calibration examples are held out from SVM training and then used for Platt scaling.
    """
    train_idx = np.flatnonzero(~is_calibration)
    weights = _fit_svm([examples[i] for i in train_idx], labels[train_idx], cost)
    calib_idx = np.flatnonzero(is_calibration) if is_calibration.any() else train_idx
    margins = [
        weights[examples[i].places] @ examples[i].values * labels[i] for i in calib_idx
    ]
    return weights * _fit_platt_scale(np.array(margins))


def _count_ngrams(data: np.ndarray) -> np.ndarray:
    """Count the hashed n-grams that start within the first ``_CHUNK_BYTES`` bytes."""
    ngrams = [data[:_CHUNK_BYTES].astype(np.uint32)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        next_bytes = data[length : length + _CHUNK_BYTES]
        ngrams.append(ngrams[-1][: len(next_bytes)] << 8 | next_bytes)
    hashed = np.concatenate(ngrams) * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
    return np.bincount(hashed, minlength=N_FEATURES)


def _fit_svm(examples: list[Features], labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss by coordinate descent on the dual (Hsieh et al., 2008)."""
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    diagonal = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label, dual = examples[i], float(labels[i]), duals[i]
            gradient = label * float(weights[indices] @ values) - 1 + diagonal * dual
            duals[i] = max(dual - gradient / (1 + diagonal), 0.0)
            if duals[i] != dual:
                weights[indices] += (duals[i] - dual) * label * values
    return weights


def _fit_platt_scale(margins: np.ndarray) -> float:
    """Grid-search the logistic slope that best fits the margins, using Platt's soft targets."""
    slopes = np.geomspace(0.25, 32, 43)
    target = (len(margins) + 1) / (len(margins) + 2)
    logits = slopes[:, None] * margins
    losses = target * np.logaddexp(0, -logits) + (1 - target) * np.logaddexp(0, logits)
    return float(slopes[losses.sum(1).argmin()])
