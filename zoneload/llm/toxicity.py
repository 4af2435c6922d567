"""Toxicity scoring with a classifier chain (Read et al., 2009).

Each category has a logistic regression over the text features and the probabilities of the preceding categories.
Training uses out-of-fold predictions for those probabilities, so a later model learns how reliable they are
on unseen text rather than on their own training data.

A text's terms are its words and their prefixes, which serve as language-independent stems. Spark counts terms
by class for feature selection, and all folds are fitted in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from zoneload.llm.linear import (
    SparseMatrix,
    fit,
    logistic_loss,
    compute_margins,
    sigmoid,
)
from zoneload.llm.text import (
    ALPHANUMERIC_WORD_PATTERN,
    text_or_empty,
    with_struct_fields,
)
from zoneload.llm.tokens import (
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    group_values_by_row,
    mix_bits,
    to_struct_array,
)
from zoneload.operators.joins import broadcast_if_small
from zoneload.operators.ranking import first_per_group, top_k_per_group
from zoneload.operators.reuse import materialize

_TERM_HASH_BUCKETS = 1 << 22
_PREFIX_BYTES = (4, 6)
_REG_PARAM = 0.1
# Evidence is a z-score (standard deviations above chance). A model with few strong terms also uses the best weak ones.
_STRONG_EVIDENCE = 4.0
_WEAK_EVIDENCE = 1.0
_FEWEST_TERMS = 16


def _count_hashed_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> pa.StructArray:
    """Return each text's ``n_words``, distinct hashed ``terms`` and their ``counts``, limited to ``vocabulary`` if given."""
    in_vocabulary = np.zeros(_TERM_HASH_BUCKETS, np.bool_)
    results = []
    in_vocabulary[slice(None) if vocabulary is None else vocabulary] = True
    for chunk in iter_chunk_slices(byte_lengths(texts)):
        words = TokenizedTexts(pc.utf8_lower(texts[chunk]), ALPHANUMERIC_WORD_PATTERN)
        prefix_masks = [
            words.ends - words.starts >= n_bytes for n_bytes in _PREFIX_BYTES
        ]
        prefix_hashes = (
            mix_bits(~words.openings(n_bytes)[mask])
            for n_bytes, mask in zip(_PREFIX_BYTES, prefix_masks)
        )
        terms = np.concatenate([words.hashes(), *prefix_hashes]).view(np.int64) & (
            _TERM_HASH_BUCKETS - 1
        )
        rows = np.concatenate(
            [words.rows, *(words.rows[mask] for mask in prefix_masks)]
        )
        row_term_keys, counts = np.unique(
            (rows * _TERM_HASH_BUCKETS + terms)[in_vocabulary[terms]],
            return_counts=True,
        )
        rows, terms = np.divmod(row_term_keys, _TERM_HASH_BUCKETS)
        terms, counts = (
            group_values_by_row(rows, values.astype(np.int32), len(words.counts))
            for values in (terms, counts)
        )
        results.append(
            to_struct_array({"n_words": words.counts, "terms": terms, "counts": counts})
        )
    return pa.concat_arrays(results)


def _bag_of_words_column(vocabulary: np.ndarray | None = None) -> Column:
    def count_terms(texts: pa.Array) -> pa.Array:
        return _count_hashed_terms(texts, vocabulary)

    return arrow_udf(count_terms, "n_words long, terms array<int>, counts array<int>")(
        "text"
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """The model for one category. ``weights`` covers its sorted ``terms``, the preceding categories and the intercept."""

    category: str
    terms: np.ndarray
    log_ratios: np.ndarray
    weights: np.ndarray | None = None

    def features(
        self, bags_of_words: pa.StructArray, previous_probs: np.ndarray
    ) -> SparseMatrix:
        """Build the feature matrix: the term features followed by ``previous_probs``.

        Term features are sublinear term counts scaled by their log-count ratios (Wang and Manning, 2012). They are
        down-weighted in long texts, where a term is more likely to occur by chance.
        """
        n_words, terms, counts = bags_of_words.flatten()
        in_vocabulary = np.isin(terms.flatten(), self.terms)
        rows = np.repeat(np.arange(len(bags_of_words)), terms.value_lengths())[
            in_vocabulary
        ]
        columns = np.searchsorted(self.terms, terms.flatten().to_numpy()[in_vocabulary])
        length_norms = (1 + n_words.to_numpy() / 100) ** 0.25
        values = (
            np.log1p(counts.flatten().to_numpy()[in_vocabulary])
            * self.log_ratios[columns]
            / length_norms[rows]
        )
        prob_rows, prob_columns = (
            index.ravel() for index in np.indices(previous_probs.shape)
        )
        return SparseMatrix(
            np.append(rows, prob_rows),
            np.append(columns, len(self.terms) + prob_columns),
            np.append(values, previous_probs),
            (len(previous_probs), len(self.terms) + previous_probs.shape[1]),
        )


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 20_000,
    folds: int = 3,
    max_terms: int = 1000,
) -> list[CategoryClassifier]:
    """Fit a classifier chain over ``categories``, which are 0/1 or boolean columns of ``labels``, in that order.

    Training uses the full texts of at most ``max_examples`` labelled ids, sampled by hash, and each model keeps up
    to ``max_terms`` of the most predictive terms. Null labels are ignored for their category, as are rows with a
    null id. Identical texts are deduplicated, and conflicting labels resolve to positive. An id with several texts
    contributes only one. A category with no examples predicts a probability of 0.5 for every text.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, categories, max_examples, folds)
    )
    untrained = _select_features(examples, categories, folds, max_terms)
    chain: list[CategoryClassifier] = []
    out_of_fold_probs: list[dict[int, float]] = []
    for category_index in range(len(categories)):
        classifier, probabilities = _fit_category_classifier(
            examples, category_index, untrained[category_index], out_of_fold_probs
        )
        chain.append(classifier)
        out_of_fold_probs.append(probabilities)
    return chain


def score_toxicity(
    docs: DataFrame,
    chain: Sequence[CategoryClassifier],
    thresholds: Mapping[str, float],
) -> DataFrame:
    """Add ``p_<category>`` for each classifier, and a ``rejected`` flag set if any exceeds its entry in ``thresholds``.

    Each row is scored independently on its full text, without a shuffle, so ids may be null or duplicated. Text that
    is null or has no words gets probability 0. Existing columns pass through unless a new one has the same name.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = dict(
            zip(
                (classifier.category for classifier in chain),
                _predict_probabilities(chain, texts).T,
            )
        )
        rejected = np.zeros(len(texts), np.bool_)
        for category, threshold in thresholds.items():
            rejected |= scores[category] > threshold
        return to_struct_array(
            {f"p_{category}": values for category, values in scores.items()}
            | {"rejected": rejected}
        )

    if unknown := set(thresholds) - {classifier.category for classifier in chain}:
        raise ValueError(f"the chain has no category {', '.join(sorted(unknown))}")
    schema = (
        "".join(f"`p_{classifier.category}` double, " for classifier in chain)
        + "rejected boolean"
    )
    return with_struct_fields(docs, arrow_udf(score_batch, schema)(text_or_empty()))


def _concat_terms(classifiers: Sequence[CategoryClassifier]) -> np.ndarray:
    return np.concatenate([classifier.terms for classifier in classifiers])


def _predict_probabilities(
    chain: Sequence[CategoryClassifier], texts: pa.Array
) -> np.ndarray:
    bags_of_words = _count_hashed_terms(texts, _concat_terms(chain))
    probabilities = np.empty((len(texts), 0))
    for classifier in chain:
        probabilities = np.column_stack(
            [
                probabilities,
                sigmoid(
                    compute_margins(
                        classifier.features(bags_of_words, probabilities),
                        classifier.weights,
                    )
                ),
            ]
        )
    return probabilities * (bags_of_words.field("n_words").to_numpy() > 0)[:, None]


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    folds: int,
) -> DataFrame:
    """Sample distinct texts with their hash, fold and per-category ``signs`` (1 positive, -1 negative, 0 unlabelled)."""
    label_columns = [
        f"label_{category_index}" for category_index in range(len(categories))
    ]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    sampled_labels = (
        labels.select(
            "doc_id", *(labels[category].cast("boolean") for category in categories)
        )
        .toDF("doc_id", *label_columns)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_columns)
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(
        broadcast_if_small(sampled_labels, 8 * max_examples * (len(label_columns) + 2)),
        "doc_id",
    )
    text_hash = xxhash64("text")
    signs = array(
        *(coalesce(2.0 * col(name).cast("int") - 1, lit(0.0)) for name in label_columns)
    )
    return (
        first_per_group(labelled, ["doc_id"], [text_hash])
        .groupBy("text")
        .agg(*label_aggs)
        .select(
            "text",
            text_hash.alias("example"),
            pmod(text_hash, lit(folds)).alias("fold"),
            signs.alias("signs"),
        )
    )


def _select_features(
    examples: DataFrame, categories: Sequence[str], folds: int, max_terms: int
) -> list[list[CategoryClassifier]]:
    """Return untrained classifiers by category and held-out fold, each with terms selected on the other folds.

    An extra, empty fold comes last. Its classifier uses all examples and is the one included in the final chain.
    """
    model_keys = list(product(range(len(categories)), range(folds + 1)))

    doc_freq_aggs = {
        f"{name}_{model_id}": count_if(
            (col("signs")[category_index] == sign) & (col("fold") != held_out)
        )
        for model_id, (category_index, held_out) in enumerate(model_keys)
        for name, sign in (("positive", 1), ("negative", -1))
    }
    doc_freqs = materialize(
        examples.select(
            "fold", "signs", explode(_bag_of_words_column()["terms"]).alias("term")
        )
        .groupBy("term")
        .agg(*(count.alias(name) for name, count in doc_freq_aggs.items()))
    )
    totals = doc_freqs.agg(*(F.sum(name).alias(name) for name in doc_freq_aggs)).first()

    def score_terms(model_id: int) -> Column:
        n_positive = col(f"positive_{model_id}")
        n_negative = col(f"negative_{model_id}")
        total_positive, total_negative = (
            1 + (totals[f"{name}_{model_id}"] or 0) for name in ("positive", "negative")
        )
        base_rate = total_positive / (total_positive + total_negative)
        doc_freq = n_positive + n_negative
        z_score = (n_positive - base_rate * doc_freq) / sqrt(
            (doc_freq + 4) * base_rate * (1 - base_rate)
        )
        log_ratio = log(
            (n_positive / base_rate + 2) / (n_negative / (1 - base_rate) + 2)
        )
        return struct(
            lit(model_id).alias("model"),
            z_score.alias("evidence"),
            log_ratio.alias("log_ratio"),
        )

    term_scores = inline(array(*map(score_terms, range(len(model_keys)))))
    candidates = doc_freqs.select("term", term_scores).filter(
        col("evidence") >= _WEAK_EVIDENCE
    )
    selected_terms = (
        top_k_per_group(candidates, ["model"], [desc("evidence"), "term"], max_terms)
        .filter(
            (col("evidence") >= _STRONG_EVIDENCE) | (col("position") <= _FEWEST_TERMS)
        )
        .toArrow()
        .sort_by("term")
    )
    classifiers: list[list[CategoryClassifier]] = [[] for _ in categories]
    for model_id, (category_index, _) in enumerate(model_keys):
        model_terms = selected_terms.filter(pc.equal(selected_terms["model"], model_id))
        classifiers[category_index].append(
            CategoryClassifier(
                categories[category_index],
                model_terms["term"].to_numpy(),
                model_terms["log_ratio"].to_numpy(),
            )
        )
    return classifiers


def _fit_category_classifier(
    examples: DataFrame,
    category_index: int,
    fold_classifiers: Sequence[CategoryClassifier],
    out_of_fold_probs: Sequence[Mapping[int, float]],
) -> tuple[CategoryClassifier, dict[int, float]]:
    """Return the category's classifier fitted on all examples, and each example's out-of-fold probability."""

    def fit_fold(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("example")
        held_out = rows["held_out"][0].as_py()
        example_ids = rows["example"].to_numpy()
        previous_probs = np.array(
            [
                [category_probs[example_id] for category_probs in out_of_fold_probs]
                for example_id in example_ids.tolist()
            ]
        )
        features = fold_classifiers[held_out].features(
            rows["bag"].combine_chunks(), previous_probs
        )
        is_held_out = rows["fold"].to_numpy() == held_out
        weights = fit(
            features,
            np.where(is_held_out, 0, rows["sign"].to_numpy()),
            logistic_loss,
            _REG_PARAM,
        )
        held_out_probs = sigmoid(compute_margins(features, weights))[is_held_out]
        result = {
            "held_out": held_out,
            "weights": weights,
            "examples": example_ids[is_held_out],
            "chances": held_out_probs,
        }
        return pa.Table.from_pylist([result])

    bag_of_words = _bag_of_words_column(_concat_terms(fold_classifiers))
    fold_results = (
        examples.select(
            "example",
            "fold",
            col("signs")[category_index].alias("sign"),
            bag_of_words.alias("bag"),
        )
        .withColumn("held_out", explode(lit(list(range(len(fold_classifiers))))))
        .repartitionById(len(fold_classifiers), "held_out")
        .groupBy("held_out")
        .applyInArrow(
            fit_fold,
            "held_out long, weights array<double>, examples array<long>, chances array<double>",
        )
        .collect()
    )
    classifier = fold_classifiers[-1]
    weights = (
        max(fold_results).weights
        if fold_results
        else np.zeros(len(classifier.terms) + category_index + 1)
    )
    probabilities = {
        example_id: p
        for fold in fold_results
        for example_id, p in zip(fold.examples, fold.chances)
    }
    return replace(classifier, weights=np.array(weights)), probabilities
