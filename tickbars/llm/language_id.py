"""Hierarchical language identification: predict the family, then the language within it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import (
    add_computed_columns,
    broadcast_with_code,
    sanitize_text,
)
from tickbars.llm.linear_svm import (
    N_FEATURES,
    Features,
    fit_log_odds,
    gram_features,
    tokenize_words,
)
from tickbars.operators.ordering import top_per_group
from tickbars.session import get_shuffle_partitions

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language is its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_SVMS = 2_000
_EXCERPT_WORDS = (1, 3, 10)
_CALIBRATION_STRIDE = 8

ClassPair = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one weight column per pair of classes in ``options``."""

    options: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[str, float]:
        """Return the most likely class and its probability, using pairwise coupling."""
        margins = features.values @ self.weights.take(features.places, 0)
        inverse_probs = [1.0] * len(self.options)
        pairwise_odds = np.exp(margins.clip(-40, 40)).tolist()
        for (i, j), odds in zip(
            combinations(range(len(inverse_probs)), 2), pairwise_odds
        ):
            inverse_probs[i] += 1 / odds
            inverse_probs[j] += odds
        min_inverse_prob, prediction = min(zip(inverse_probs, self.options))
        return prediction, 1 / min_inverse_prob


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier combined with one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str | None]:
        """Return the predicted language, its probability and its family."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        features = gram_features(tokenize_words(text))
        family, family_prob = self.families.decide(features)
        language, conditional_prob = self.languages[family].decide(features)
        return language, family_prob * conditional_prob, family


def fit_language_identifier(
    labelled: DataFrame,
    texts_per_language: int = 1_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on ``text, lang``, with one SVM per pair of families or of languages in a family.

    The SVMs are fitted in parallel on at most ``texts_per_language`` distinct texts per language,
    sampled by hash. Each full text is augmented with a few short excerpts so that short texts are
    recognised. Rows with a null language or no letters are ignored.
    """
    df = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53)
    stats = df.groupBy("lang").agg(F.approx_count_distinct("draw"), F.min("draw"))
    stats = stats.limit(_MAX_SVMS + 2).collect()

    members = _group_by_family([lang for lang, _, _ in stats], families)
    class_sets = [
        list(members.values()),
        *([(lang,) for lang in langs] for langs in members.values()),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if len(class_pairs) > _MAX_SVMS:
        raise ValueError(
            f"{len(stats)} languages need too many machines; group them in families"
        )
    cutoffs = {
        lang: max(min_hash, 1.25 * texts_per_language / n)
        for lang, n, min_hash in stats
    }
    svms = (
        _fit_svms(_sample_per_language(df, cutoffs, texts_per_language), class_pairs)
        if class_pairs
        else {}
    )

    def stack_weights(classes: list[tuple[str, ...]]) -> np.ndarray:
        columns = [svms[pair] for pair in combinations(classes, 2)]
        return np.array(columns, np.float32).reshape(-1, N_FEATURES).T.copy()

    family_weights, *lang_weights = map(stack_weights, class_sets)
    languages = {
        name: OneVsOneClassifier(members[name], w)
        for name, w in zip(members, lang_weights)
    }
    return LanguageIdentifier(
        OneVsOneClassifier(tuple(members), family_weights), languages
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``lang_family``, using only the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no trained languages. Ties are broken alphabetically. No shuffle is required.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict(texts: pa.Array) -> zip:
        return zip(*map(broadcast_model.value.predict, texts.to_pylist()))

    prediction_schema = "lang_pred string, score double, lang_family string"
    return add_computed_columns(docs, sanitize_text(text), prediction_schema, predict)


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    """Group the given languages by family, sorting both alphabetically."""
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    members: dict[str, tuple[str, ...]] = {}
    for family, lang in sorted(
        (family_by_lang.get(lang, lang), lang) for lang in languages
    ):
        members[family] = (*members.get(family, ()), lang)
    return members


def _sample_per_language(
    df: DataFrame, cutoffs: Mapping[str, float], size: int
) -> DataFrame:
    sampled_df = df.filter(F.col("draw") <= _lookup_by_language(cutoffs)).distinct()
    return top_per_group(sampled_df, ["lang"], ["draw"], size)


def _fit_svms(
    sample_df: DataFrame, class_pairs: list[ClassPair]
) -> dict[ClassPair, np.ndarray]:
    def fit(key: tuple, texts: pa.Table) -> pa.Table:
        positive, _ = class_pairs[key[0].as_py()]
        examples, labels, is_calibration = [], [], []
        rng = np.random.default_rng(0)
        for row in texts.sort_by(
            [("lang", "ascending"), ("position", "ascending")]
        ).to_pylist():
            augmented = _augment_with_excerpts(tokenize_words(row["text"]), rng)
            examples += map(gram_features, augmented)
            labels += [1 if row["lang"] in positive else -1] * len(augmented)
            is_calibration += [row["position"] % _CALIBRATION_STRIDE == 0] * len(
                augmented
            )
        weights = fit_log_odds(examples, np.array(labels), np.array(is_calibration))
        return pa.table({"machine": pa.array([key[0]]), "weights": [weights]})

    svm_ids_by_lang: dict[str, list[int]] = {}
    for svm_id, (positive, negative) in enumerate(class_pairs):
        for lang in (*positive, *negative):
            svm_ids_by_lang.setdefault(lang, []).append(svm_id)
    train_df = sample_df.withColumn(
        "machine", F.explode(_lookup_by_language(svm_ids_by_lang))
    )
    partitioned_df = train_df.repartition(
        get_shuffle_partitions(sample_df.sparkSession), "machine"
    )
    fitted_df = partitioned_df.groupBy("machine").applyInArrow(
        fit, "machine int, weights array<float>"
    )
    svm_ids, weights = fitted_df.toArrow().columns
    return {
        class_pairs[svm_id]: w
        for svm_id, w in zip(svm_ids.to_pylist(), weights.to_numpy())
    }


def _augment_with_excerpts(
    words: list[bytes], rng: np.random.Generator
) -> list[list[bytes]]:
    lengths = [length for length in _EXCERPT_WORDS if length < len(words)]
    starts = [rng.integers(len(words) - length + 1) for length in lengths]
    return [
        words,
        *(words[start : start + length] for start, length in zip(starts, lengths)),
    ]


def _lookup_by_language(values: Mapping[str, object]) -> Column:
    return F.create_map(*(F.lit(part) for entry in values.items() for part in entry))[
        F.col("lang")
    ]
