"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM for two related
languages is trained on only that pair, so its weights focus on the features that distinguish them. Each SVM is
fitted in a separate task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, pmod, when, xxhash64

from zoneload.llm.linear import fit, compute_margins, sigmoid, squared_hinge_loss
from zoneload.llm.text import text_or_empty, with_struct_fields
from zoneload.llm.tokens import (
    byte_lengths,
    iter_chunk_slices,
    encode_utf8,
    to_struct_array,
)
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.ranking import top_k_per_group
from zoneload.operators.reuse import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused with each other.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_REG_PARAM = 0.1
# Scales margins so that confidence is 0.5 on the decision boundary and 0.95 at the edge of the SVM margin.
_SIGMOID_SCALE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier with one ``weights`` column per pair of classes (``entrants``). Positive margins favour the first."""

    entrants: Sequence[str]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and its minimum pairwise confidence, which also breaks ties."""
        votes, min_confidence = (
            np.full((len(features), len(self.entrants)), initial)
            for initial in (0.0, 1.0)
        )
        confidences = sigmoid(_SIGMOID_SCALE * compute_margins(features, self.weights))
        for pair, confidence in zip(
            combinations(range(len(self.entrants)), 2), confidences.T
        ):
            for class_index, class_confidence in zip(
                pair, (confidence, 1 - confidence)
            ):
                votes[:, class_index] += class_confidence > 0.5
                min_confidence[:, class_index] = np.minimum(
                    min_confidence[:, class_index], class_confidence
                )
        predicted = np.argmax(2 * votes + min_confidence, axis=1)
        return (
            np.array(self.entrants, object)[predicted],
            min_confidence[np.arange(len(features)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Each family is keyed by its first language."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = _extract_features(texts)
            families, family_scores = self.between.play(features)
            for family in set(families):
                mask = (families == family) & (byte_lengths(texts) > 0)
                languages[mask], scores[mask] = self.within[family].play(features[mask])
            scores *= family_scores
        return to_struct_array(
            {"lang_pred": pa.array(languages, pa.string()), "score": scores}
        )


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    *,
    examples_per_side: int = 400,
    max_machines: int = 1000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Each SVM is fitted on at most ``examples_per_side`` distinct full texts per class. A family's examples are sampled
    evenly across its languages. ``doc_id`` is used only for sampling. Rows with a null language or no letters are
    ignored. A language not listed in ``families`` is treated as its own family.

    The model is sent to every task, at 64 kB per SVM. Raises ``ValueError`` if more than ``max_machines`` SVMs are
    needed; grouping languages into families reduces that number.
    """
    examples_df = materialize(_sample_training_examples(labelled_df, examples_per_side))
    # Each language after the first needs at least one SVM, so this many rows are enough to check the limit.
    languages = sorted(
        row.lang
        for row in examples_df.filter(col("draw") == 1)
        .select("lang")
        .take(max_machines + 2)
    )
    family_by_language = {
        language: sorted(set(group) & set(languages))
        for group in families.values()
        for language in group
    }
    members = {
        group[0]: group
        for group in (
            family_by_language.get(language, [language]) for language in languages
        )
    }
    class_groups = [
        list(members.values()),
        *([[language] for language in group] for group in members.values()),
    ]
    pair_groups = [list(combinations(classes, 2)) for classes in class_groups]
    if sum(map(len, pair_groups)) > max_machines:
        raise ValueError(
            f"these languages need more than max_machines = {max_machines} machines"
        )
    weights = _fit_pairwise_classifiers(
        examples_df,
        [pair for pairs in pair_groups for pair in pairs],
        examples_per_side,
    )
    family_weights, *language_weights = np.split(
        weights, np.cumsum([len(pairs) for pairs in pair_groups])[:-1], axis=1
    )
    language_classifiers = map(OneVsOneClassifier, members.values(), language_weights)
    return LanguageModel(
        OneVsOneClassifier(list(members), family_weights),
        dict(zip(members, language_classifiers)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only each row's full ``text``. Does not shuffle.

    Returns ``und`` with score 0 for text that is null or has no letters, and for all rows if the model has no
    languages. Ties go to the language that sorts first. Ids may be null or duplicated. Other columns are preserved
    unless an output column replaces them.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        sizes = byte_lengths(texts) + _N_FEATURES
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in iter_chunk_slices(sizes)]
        )

    prediction = arrow_udf(predict_batch, "lang_pred string, score double")(
        when(_has_letter(), text_or_empty())
    )
    return with_struct_fields(docs, prediction)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed byte n-gram frequencies, giving unit L2 norm regardless of text length."""
    counts = np.zeros((len(texts), _N_FEATURES))
    for row, text in zip(counts, encode_utf8(pc.utf8_lower(texts))):
        ngrams = byte_values = np.frombuffer(b" " + text + b" ", np.uint8).astype(
            np.uint32
        )
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            row += np.bincount(
                ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS),
                minlength=_N_FEATURES,
            )
            ngrams = ngrams[:-1] << 8 | byte_values[length:]
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _sample_training_examples(
    labelled_df: DataFrame, max_per_language: int
) -> DataFrame:
    """Sample distinct texts for each language, with the sample rank in ``draw``.

    Rows are downsampled during the scan to a small multiple of the sample size, so shuffle volume does not depend
    on a language's share of the corpus.
    """
    valid_df = labelled_df.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    counts_df = materialize(valid_df.groupBy("lang").count())
    size_bytes = counts_df.agg(F.sum(octet_length("lang") + 16)).first()[0] or 0
    sampled_df = (
        valid_df.join(broadcast_if_small(counts_df, size_bytes), "lang")
        .filter(pmod(xxhash64("doc_id", "text"), col("count")) < 2 * max_per_language)
        .filter(_has_letter())
        .select("lang", "text")
        .distinct()
    )
    return top_k_per_group(
        sampled_df, ["lang"], [xxhash64("text")], max_per_language, "draw"
    )


def _fit_pairwise_classifiers(
    examples_df: DataFrame,
    class_pairs: Sequence[Sequence[Sequence[str]]],
    max_per_class: int,
) -> np.ndarray:
    """Fit an SVM for each class pair and return one weight column per pair. Each class is a list of languages."""

    def fit_svm(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        features = np.zeros((2 * max_per_class, _N_FEATURES))
        labels = np.zeros(2 * max_per_class)
        for batch in batches:
            for chunk in iter_chunk_slices(byte_lengths(batch["text"]) + _N_FEATURES):
                chunk_labels, positions = (
                    batch[name][chunk].to_numpy() for name in ("sign", "position")
                )
                # Give each example a fixed row index so that sums are deterministic regardless of input order.
                row_indices = 2 * (positions - 1) + (chunk_labels > 0)
                features[row_indices], labels[row_indices] = (
                    _extract_features(batch["text"][chunk]),
                    chunk_labels,
                )
        n_rows = np.flatnonzero(labels)[-1] + 1
        weights = fit(
            features[:n_rows], labels[:n_rows], squared_hinge_loss, _REG_PARAM
        )
        yield pa.RecordBatch.from_pylist(
            [{"contest": key[0].as_py(), "weights": weights}]
        )

    if not class_pairs:
        return np.empty((_N_FEATURES + 1, 0))
    label_rows = [
        (pair_id, label, language)
        for pair_id, pair in enumerate(class_pairs)
        for label, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    labels_df = examples_df.sparkSession.createDataFrame(
        label_rows, "contest int, sign int, lang string"
    )
    training_df = examples_df.join(
        broadcast_if_small(labels_df, 64 * len(label_rows)), "lang"
    )
    weights_table = (
        top_k_per_group(
            training_df, ["contest", "sign"], ["draw", "lang"], max_per_class
        )
        .repartitionById(len(class_pairs), "contest")
        .groupBy("contest")
        .applyInArrow(fit_svm, "contest long, weights array<double>")
        .toArrow()
        .sort_by("contest")
    )
    return np.column_stack(weights_table["weights"].to_numpy())
