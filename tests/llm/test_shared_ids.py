"""Tests for rows with duplicate IDs but different content. All texts are synthetic."""

from random import Random

import pytest

from outskirts.llm.embedding_dedup import find_embedding_duplicates
from outskirts.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from outskirts.llm.minhash import drop_near_duplicates, near_duplicates
from outskirts.llm.quality import score_quality
from outskirts.session import create_small_dataframe
from tests.llm.made_up import make_adversarial_df, prose
from tests.toy import collect_sorted_tuples


@pytest.fixture(params=[1, -1], ids=["forwards", "backwards"])
def table(request, spark):
    """Return a DataFrame factory, parametrized over original and reversed row order."""
    return lambda rows, schema="doc_id long, text string": make_adversarial_df(
        create_small_dataframe(spark, rows[:: request.param], schema)
    )


def test_line_dedup_does_not_mix_texts_with_same_id(table):
    docs_df = table(
        [
            (1, "Menu"),
            (2, "Menu\nDraft"),
            (2, "Unique\nText"),
            (2, None),
            (3, "Draft\nText"),
        ]
    )
    assert collect_sorted_tuples(drop_duplicate_lines(docs_df), "doc_id", "text") == [
        (1, "Menu"),
        (2, "Unique\nText"),
        (3, "Draft"),
    ]
    assert collect_sorted_tuples(
        find_duplicate_lines(docs_df), "doc_id", "line_no"
    ) == [(3, 1)]


def test_shared_id_does_not_link_dissimilar_documents(table):
    min_text, max_text = (f"{prefix} {prose(Random(prefix), 50)}" for prefix in "az")
    docs_df = table([(1, min_text), (1, max_text), (2, min_text), (3, max_text)])
    assert collect_sorted_tuples(
        near_duplicates(docs_df), "doc_id", "component_id"
    ) == [(1, 1), (2, 2), (3, 1)]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df), "doc_id", "text") == [
        (1, max_text),
        (2, min_text),
    ]


def test_embedding_dedup_uses_last_sorted_vector_per_id(table):
    rows = [
        (1, [0.0, 1.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [0.0, 1.0]),
        (3, [1.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        table(rows, "vec_id long, embedding array<double>")
    )
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_quality_scoring_uses_text_kept_by_deduplication(spark, table):
    rows = [
        (1, None, "web", "en"),
        (1, "some words", "web", "en"),
        (2, "42", "web", "en"),
        (2, "???", "web", "en"),
    ]
    docs_df = table(rows, "doc_id long, text string, source string, lang string")
    scores_df = score_quality(
        docs_df,
        create_small_dataframe(spark, [], "doc_id long, quality int, toxic int"),
    )
    assert collect_sorted_tuples(scores_df, "doc_id", "kept") == [(1, True), (2, False)]
