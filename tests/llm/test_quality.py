"""Tests for the co-trained quality and toxicity classifiers. The junk text and insults are synthetic."""

from random import Random

import numpy as np
import pytest

from outskirts.llm.logistic import fit_calibrated, sigmoid
from outskirts.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_rejected,
    score_quality,
)
from outskirts.llm.queries import document_quality
from outskirts.session import create_small_dataframe
from outskirts.sources.tables import table
from tests.brute_force import read
from tests.llm.made_up import make_adversarial_df, junk, prose, with_replaced_words
from tests.toy import collect_sorted_tuples


def make_corpus_df(spark, rows):
    return make_adversarial_df(
        create_small_dataframe(
            spark, rows, "doc_id long, text string, source string, lang string"
        )
    )


def labels(spark, rows):
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "doc_id long, quality int, toxic int")
    )


@pytest.mark.parametrize("signal", [0, 2])
def test_probabilities_are_calibrated_on_held_out_rows_despite_overfitting(signal):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_600, 60))
    targets = (rng.random(len(features)) < sigmoid(signal * features[:, 0] - 1)).astype(
        int
    )
    probabilities = sigmoid(
        fit_calibrated(features[:600], targets[:600], 600).log_odds(features[600:])
    )
    for quartile in np.array_split(np.argsort(probabilities), 4):
        assert probabilities[quartile].mean() == pytest.approx(
            targets[600:][quartile].mean(), abs=0.07
        )


def test_text_view_learns_unlabelled_junk_type_from_metadata_pseudo_labels(spark):
    def make_numeric_junk():
        return " ".join(
            f"{word} {rng.randrange(10**6)}" for word in prose(rng, 60).split(" ")
        )

    rng = Random(2)
    rows = [
        (prose(rng, 60), "news") if n % 2 else (prose(rng, 60).upper(), "farm")
        for n in range(120)
    ]
    rows += [
        (prose(rng, 60), "news") if n % 2 else (make_numeric_junk(), "farm")
        for n in range(400)
    ]
    rows += [
        (prose(rng, 60) if n % 2 else make_numeric_junk(), "unknown") for n in range(40)
    ]
    docs_df = make_corpus_df(
        spark, [(doc_id, *row, "en") for doc_id, row in enumerate(rows)]
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2, 0) for doc_id in range(120)])

    def compute_accuracy(exchanges):
        views_df, models = co_train(
            docs_df,
            labels_df,
            ["quality"],
            CoTrainingConfig(exchanges=exchanges, lessons=100),
        )
        pseudo_label_counts = models["quality"].received
        # Initially the text view is only confident about good pages, so it produces half as many pseudo-labels.
        assert (
            pseudo_label_counts["text_view"],
            pseudo_label_counts["metadata_view"],
        ) == ((200, 150) if exchanges else (0, 0))
        (eval_batch,) = (
            views_df.filter("doc_id >= 520").toArrow().combine_chunks().to_batches()
        )
        return np.mean(
            (models["quality"].probabilities(eval_batch) > 0.5)
            == eval_batch["doc_id"].to_numpy() % 2
        )

    assert compute_accuracy(0) < 0.8 and compute_accuracy(2) == 1


def test_handles_edge_case_documents_and_labels(spark):
    rng = Random(3)
    cases = [
        (prose, "", 1, 0),
        (prose, "", 1, 0),
        (junk, "", 0, 0),
        (prose, " You grobble!", 1, 1),
    ] * 75
    texts = [make_text(rng, 80) + insult for make_text, insult, *_ in cases] + [
        prose(rng, 60_000),
        None,
        "",
        "?",
    ]
    rows = [
        (doc_id, text, rng.choice(["a", None]), None)
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [(n, *case[2:]) for n, case in enumerate(cases[:200])]
    label_rows += [
        label_rows[0],
        (200, None, 0),
        (201, 1, None),
        (202, 7, None),
        (301, 1, 0),
        (999, 0, 1),
        (None, 0, 1),
    ]
    docs_df = make_corpus_df(spark, [*rows, rows[0], (None, rows[0][1], "a", "en")])
    predictions = collect_sorted_tuples(
        score_quality(
            docs_df,
            labels(spark, label_rows),
            CoTrainingConfig(max_labelled=150, exchanges=1, lessons=20),
        )
    )
    assert [is_kept for *_, is_kept in predictions] == [
        True,
        True,
        False,
        False,
    ] * 75 + [True, False, False, False]
    assert predictions[-3:] == [(doc_id, 0.0, 0.0, False) for doc_id in (301, 302, 303)]


def test_detects_every_term_in_large_toxic_vocabulary(spark):
    rng = Random(4)
    suffixes = [
        f"grobble{n % 800:04d}" if n % 4 == 0 else f"welcome{n:04d}"
        for n in range(8800)
    ]
    docs_df = make_corpus_df(
        spark,
        [
            (n, f"{prose(rng, 30)} {suffix}", "a", "en")
            for n, suffix in enumerate(suffixes)
        ],
    )
    labels_df = labels(spark, [(n, 1, int(n % 4 == 0)) for n in range(8000)])
    predictions = collect_sorted_tuples(
        score_quality(docs_df, labels_df, CoTrainingConfig(exchanges=0)).filter(
            "doc_id >= 8000"
        ),
        "doc_id",
        "kept",
    )
    assert predictions == [(n, n % 4 != 0) for n in range(8000, 8800)]


def test_near_duplicate_toxic_examples_count_once(spark):
    rng = Random(5)
    insults = {"en": "grobble", "de": "grummbatz", "ru": "гробль"}
    cases = [(lang, toxic) for lang in insults for toxic in (1, 0, 0, 0)] * 40
    texts = [
        prose(rng, 80, lang) + f" {insults[lang]}" * toxic for lang, toxic in cases
    ]
    toxic_text = f"{prose(rng, 600)} grobble"
    texts += [
        toxic_text,
        *(with_replaced_words(rng, toxic_text, 1 + n % 15) for n in range(300)),
    ]
    docs_df = make_corpus_df(
        spark, [(doc_id, text, "a", None) for doc_id, text in enumerate(texts)]
    )

    def score_held_out(n_duplicates):
        label_rows = [(n, 1, cases[n][1]) for n in range(360)] + [
            (480 + n, 1, 1) for n in range(1 + n_duplicates)
        ]
        return collect_sorted_tuples(
            score_quality(
                docs_df, labels(spark, label_rows), CoTrainingConfig(exchanges=0)
            )
        )[360:480]

    scores_with_duplicates = score_held_out(300)
    assert [is_kept for *_, is_kept in scores_with_duplicates] == [
        not toxic for _, toxic in cases[360:]
    ]
    assert np.allclose(scores_with_duplicates, score_held_out(0))


def test_handles_empty_labels_and_empty_corpus(spark):
    docs_df = make_corpus_df(
        spark, [(1, "some words", "a", "en"), (2, None, "a", "en")]
    )
    assert (
        drop_rejected(docs_df, labels(spark, [])).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    assert score_quality(
        make_corpus_df(spark, []), labels(spark, [(1, 1, 0), (2, 0, 1)])
    ).isEmpty()


def test_held_out_accuracy_on_sample_documents(spark, larger_dir, tmp_path):
    table(spark, larger_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, larger_dir, "labels").filter("doc_id % 3 != 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    predictions = {
        row.doc_id: row for row in document_quality(spark, str(tmp_path)).collect()
    }
    held_out = [row for row in read(larger_dir, "labels") if row["doc_id"] % 3 == 0]
    assert len(predictions) == len(read(larger_dir, "documents"))
    for label_col, min_accuracy in (("quality", 0.97), ("toxic", 0.95)):
        assert (
            np.mean(
                [
                    (predictions[row["doc_id"]][f"{label_col}_score"] > 0.5)
                    == row[label_col]
                    for row in held_out
                ]
            )
            >= min_accuracy
        )
