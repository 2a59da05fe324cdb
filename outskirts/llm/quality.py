"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses page metadata. In each round, both score all unlabelled
documents, and each adds its most confident predictions to the other's training set as pseudo-labels. The final score
sums their calibrated log-odds, so an uninformative view contributes little.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import Batches
from outskirts.llm.ids import deduplicate_by_id
from outskirts.llm.logistic import LinearScore, fit_calibrated, prior_log_odds, sigmoid
from outskirts.llm.minhash import MinHashConfig, near_duplicates
from outskirts.llm.quality_views import (
    VIEWS,
    extract_feature_views,
    select_marker_words,
    view_matrix,
)
from outskirts.llm.work import build_id_lookup, materialize

_PSEUDO_LABEL_SCHEMA = (
    "doc_id long, pupil string, label long, margin double, view binary"
)
_RANKING_SALTS = 256
# Looser than for corpus deduplication: texts this similar are not independent samples for word statistics.
_NEAR_DUPLICATE_CONFIG = MinHashConfig(
    shingle_words=3, percent=60, band_rows=4, miss_rate=1e-3
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training holds at most ``max_labelled`` + ``exchanges`` * ``lessons`` rows per view.

    ``max_labelled`` caps a deterministic sample of the labels, and ``exchanges`` is the number of rounds. In each
    round, a view produces up to ``lessons`` pseudo-labels with a probability of at least ``confidence``, in proportion
    to the class distribution. ``categories`` lists the categorical columns of the metadata view.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    lessons: int = 500
    confidence: float = 0.95
    categories: tuple[str, ...] = ("source", "lang")

    def __post_init__(self) -> None:
        if min(self.max_labelled, self.lessons) < 1 or not 0.5 < self.confidence < 1:
            raise ConfigurationError(
                "sizes must be positive, and confidence between 0.5 and 1"
            )


class CoTrainedModel(NamedTuple):
    """A calibrated classifier per view, the prior log-odds, and the number of pseudo-labels each view received."""

    views: Mapping[str, LinearScore]
    prior: float
    received: Mapping[str, int]

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return positive-class probabilities, assuming the views are conditionally independent given the label."""
        evidence = (
            model.log_odds(view_matrix(batch[view])) - self.prior
            for view, model in self.views.items()
        )
        return sigmoid(sum(evidence, np.full(len(batch), self.prior))).round(9)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``quality_score`` and ``toxic_score`` probabilities and a ``kept`` flag for each ``doc_id``.

    ``labels`` has the 0/1 columns ``quality`` and ``toxic`` for a subset of ids; null means unlabelled. A document
    is kept if ``quality_score`` >= 0.5 and ``toxic_score`` <= 0.5. Texts that are null or have no words score 0 and
    are rejected. A label with a single class gives all documents its smoothed prior, so without any labels every
    document with words is kept.

    Null metadata is a separate category. Duplicate ids are scored on the text that sorts last. Rows with a null id
    are dropped, other columns are ignored, and empty input returns no rows. Texts are never truncated. Conflicting
    labels resolve to 1, and ties in confidence are broken by id.
    """
    features, models = co_train(docs, labels, ("quality", "toxic"), config)

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            has_words = batch["has_words"].to_numpy(zero_copy_only=False)
            scores = {
                name: model.probabilities(batch) * has_words
                for name, model in models.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    return (
        features.mapInArrow(score_batches, "doc_id long, quality double, toxic double")
        .toDF("doc_id", "quality_score", "toxic_score")
        .withColumn(
            "kept", (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= 0.5)
        )
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged."""
    rejected = build_id_lookup(
        score_quality(docs, labels, config).filter(~F.col("kept")).select("doc_id"),
        "rejected",
    )
    return docs.dropna(subset="doc_id").join(rejected, "doc_id", "anti")


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> tuple[DataFrame, dict[str, CoTrainedModel]]:
    """Return both feature views of every document and a co-trained model for each of ``label_cols``."""
    docs = deduplicate_by_id(docs.select("doc_id", "text", *config.categories))
    valid_labels = [
        F.when(F.col(name).cast("int").isin(0, 1), F.col(name).cast("int"))
        for name in label_cols
    ]
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    labels = labels.agg(
        *(F.max(label).alias(name) for label, name in zip(valid_labels, label_cols))
    ).dropna("all", subset=label_cols)
    # The limit is what makes this side safe to broadcast.
    shuffled_labels = labels.join(docs.select("doc_id"), "doc_id", "semi").orderBy(
        F.xxhash64("doc_id")
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(shuffled_labels.limit(config.max_labelled)), "doc_id"
    )
    sample = _deduplicate_sample(materialize(sample, "labelled-sample"), label_cols)

    views = extract_feature_views(
        docs, select_marker_words(sample, label_cols), config.categories
    )
    features = materialize(views.join(labels, "doc_id", "left"), "document-views")
    nonempty_docs = features.filter("has_words")
    training_docs = nonempty_docs.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "semi"
    )
    matrices, targets_by_label = _collect_examples(training_docs, label_cols)
    models = {}
    for name, targets in targets_by_label.items():
        is_labelled, unlabelled = ~np.isnan(targets), nonempty_docs.filter(
            F.col(name).isNull()
        ).select("doc_id", *VIEWS)
        models[name] = _exchange_pseudo_labels(
            {view: matrices[view][is_labelled] for view in VIEWS},
            targets[is_labelled],
            unlabelled,
            config,
        )
    return features.drop(*label_cols), models


def _deduplicate_sample(sample: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, so that repeated texts do not bias marker word selection.

    Near duplicates with different labels are kept separately, since the few words that differ are discriminative.
    """
    groups = (
        near_duplicates(sample, _NEAR_DUPLICATE_CONFIG)
        .select("doc_id", "component_id")
        .join(sample.drop("text"), "doc_id")
    )
    representatives = groups.groupBy("component_id", *label_cols).agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(
        build_id_lookup(representatives.select("doc_id"), "distinct-examples"),
        "doc_id",
        "semi",
    )


def _collect_examples(
    training_docs: DataFrame, label_cols: Sequence[str]
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Collect a feature matrix per view and a target vector per label (NaN if unlabelled), ordered by id."""
    examples = training_docs.toArrow()
    order = np.argsort(examples["doc_id"].to_numpy())
    matrices = {
        view: np.vstack(
            [*map(view_matrix, filter(len, examples[view].chunks))] or [[]]
        )[order]
        for view in VIEWS
    }
    return matrices, {
        name: examples[name].to_numpy().astype(float)[order] for name in label_cols
    }


def _exchange_pseudo_labels(
    matrices: dict[str, np.ndarray],
    targets: np.ndarray,
    unlabelled: DataFrame,
    config: CoTrainingConfig,
) -> CoTrainedModel:
    prior = prior_log_odds(targets)
    if len(set(targets)) < 2:
        return CoTrainedModel({}, prior, {})
    labels = dict.fromkeys(VIEWS, targets)
    pseudo_labelled_ids = dict.fromkeys(VIEWS, np.zeros(0, np.int64))
    classifiers = {
        view: fit_calibrated(matrices[view], targets, len(targets)) for view in VIEWS
    }
    quotas = [
        max(round(config.lessons * fraction), 1)
        for fraction in (1 - targets.mean(), targets.mean())
    ]
    for _ in range(config.exchanges):
        pseudo_labels = _select_pseudo_labels(
            unlabelled,
            dict(classifiers),
            dict(pseudo_labelled_ids),
            quotas,
            config.confidence,
        )
        for view in VIEWS:
            if len(
                new_examples := pseudo_labels.filter(
                    pseudo_labels["pupil"].to_numpy() == view
                )
            ):
                matrices[view] = np.vstack(
                    [matrices[view], view_matrix(new_examples["view"].combine_chunks())]
                )
                labels[view] = np.append(labels[view], new_examples["label"].to_numpy())
                pseudo_labelled_ids[view] = np.append(
                    pseudo_labelled_ids[view], new_examples["doc_id"].to_numpy()
                )
                classifiers[view] = fit_calibrated(
                    matrices[view], labels[view], len(targets)
                )
    return CoTrainedModel(
        classifiers,
        prior,
        {view: len(ids) for view, ids in pseudo_labelled_ids.items()},
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, LinearScore],
    pseudo_labelled_ids: Mapping[str, np.ndarray],
    quotas: Sequence[int],
    min_confidence: float,
) -> pa.Table:
    """For each view and class, select the other view's most confident predictions across the whole corpus."""
    min_margin = np.log(min_confidence / (1 - min_confidence))

    def select_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["doc_id"].to_numpy()
            for teacher, student in (VIEWS, VIEWS[::-1]):
                log_odds = classifiers[teacher].log_odds(view_matrix(batch[teacher]))
                is_new = ~np.isin(ids, pseudo_labelled_ids[student])
                for label, margin in enumerate((-log_odds.round(6), log_odds.round(6))):
                    eligible = np.flatnonzero((margin >= min_margin) & is_new)
                    top_k = eligible[
                        np.lexsort((ids[eligible], -margin[eligible]))[: quotas[label]]
                    ]
                    metadata = {
                        "pupil": pa.repeat(student, len(top_k)),
                        "label": pa.repeat(label, len(top_k)),
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": ids[top_k],
                            **metadata,
                            "margin": margin[top_k],
                            "view": batch[student].take(top_k),
                        }
                    )

    # Rank within salted partitions first to avoid shuffling all candidates to a single task.
    salt = F.pmod(F.xxhash64("doc_id"), _RANKING_SALTS)
    order = (F.desc("margin"), "doc_id")
    rank = F.row_number().over(
        Window.partitionBy("pupil", "label", salt).orderBy(*order)
    )
    candidates = unlabelled.mapInArrow(
        select_candidates, _PSEUDO_LABEL_SCHEMA
    ).withColumn("rank", rank)
    top_candidates = materialize(
        candidates.filter(F.col("rank") <= max(quotas)), "lessons"
    )
    selections = [
        top_candidates.filter((F.col("pupil") == student) & (F.col("label") == label))
        .orderBy(*order)
        .limit(quota)
        for student in VIEWS
        for label, quota in enumerate(quotas)
    ]
    return reduce(DataFrame.union, selections).toArrow().sort_by("doc_id")
