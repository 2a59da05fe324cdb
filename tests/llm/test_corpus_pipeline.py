"""End-to-end tests of the corpus pipeline on a synthetic corpus with injected edge cases."""

from random import Random
from textwrap import fill

import numpy as np
import pytest

import corpus_pipeline
from outskirts.llm.work import materialize
from outskirts.session import create_small_dataframe
from outskirts.sources.tables import table
from tests.llm.made_up import (
    make_adversarial_df,
    junk,
    prose,
    with_replaced_words,
    words,
)
from tests.toy import collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        make_adversarial_df(
            create_small_dataframe(spark, tables.get(name, []), schema)
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, plain_ids):
    rng = Random(1)
    texts = {
        n: junk(rng, 80) if n < 30 else prose(rng, 120).replace("\n", " ")
        for n in range(100)
    }
    benchmark_text = " ".join(words(rng, 25))
    boilerplate = "Subscribe to the letter of this site and hear from us."
    clean_texts = dict(texts) | {40: f"{texts[40]}\n{boilerplate}"}
    texts = clean_texts | {
        41: f"{boilerplate[:-1]}!\n{texts[41]}",
        42: f"{texts[42]} {with_replaced_words(rng, benchmark_text, 2)}",
    }
    texts |= {
        100: texts[50],
        101: with_replaced_words(rng, texts[51], 1),
        102: None,
        103: "",
        None: texts[52],
    }
    # A near-duplicate with different line breaks can only be detected at the document level.
    texts[104] = fill(with_replaced_words(rng, texts[53], 1), 200)
    rows = [
        (doc_id, text, rng.choice(["en", None]), "web", None)
        for doc_id, text in texts.items()
    ]
    label_rows = [(n, int(n >= 30), 0) for n in range(0, 100, 2)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[60]],
        labels=label_rows,
        benchmark=[(1, benchmark_text)],
    )

    docs_df, remaining_ids = table(spark, data_dir, "documents"), set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{*range(30), 102, 103, None}, {100, 101}, {104}, {42}]
    ):
        input_df, docs_df, remaining_ids = (
            docs_df,
            materialize(stage(spark, docs_df, data_dir), name),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, name
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (n, clean_texts[n], len(clean_texts[n])) for n in sorted(remaining_ids)
    ]

    pieces = collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    )
    expected = [(n, [*plain_ids(clean_texts[n]), 2]) for n in sorted(remaining_ids)]
    assert [
        (doc_id, np.frombuffer(token_ids, "<u4").tolist())
        for doc_id, token_ids in pieces
    ] == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", [3, 3, 4, 5]),
        ("line_dedup", [3, 5]),
        ("minhash_near_dedup", [1, 2, 3, 5]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, *[5] * 25]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    rows = [
        (None, "orphan"),
        (1, None),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (4, "twin"),
        (5, "long " * 100_000),
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, data_dir, "documents"), data_dir
    )
    assert collect_sorted_tuples(result_df, "doc_id") == list(zip(expected))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
