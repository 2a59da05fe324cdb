import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from outskirts.llm import decontamination
from outskirts.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from outskirts.llm.queries import benchmark_overlaps
from outskirts.session import create_small_dataframe
from tests.brute_force import read
from tests.llm.made_up import make_adversarial_df, documents, prose, words
from tests.toy import collect_sorted_tuples

BENCHMARK_TOKENS = [f"item{number}" for number in range(20)]


def benchmark(spark, *rows):
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def get_hash_windows(text):
    hashes = [hash(word) for word in re.findall(r"[^\W_]+", text.lower())]
    return (
        sliding_window_view(hashes, 13) if len(hashes) >= 13 else np.zeros((0, 13), int)
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(16, 3), OverlapRule(8, 0)])
def test_masks_cover_all_allowed_substitutions(rule):
    for positions in combinations(range(rule.window), rule.substitutions):
        assert not rule.masks(rule.window)[:, list(positions)].any(axis=1).all()


@pytest.mark.parametrize("filter_bits_log2", [28, 6])
def test_overlap_allows_at_most_two_substitutions_at_any_position(
    spark, monkeypatch, filter_bits_log2
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS_LOG2", filter_bits_log2)
    rng = Random(1)
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    passages = [
        [
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_TOKENS[:13])
        ]
        for positions in cases
    ]
    docs_df = documents(
        spark,
        enumerate(
            " ".join(words(rng, 5) + passage + words(rng, 5)) for passage in passages
        ),
    )
    assert collect_sorted_tuples(
        find_overlaps(docs_df, benchmark(spark, (7, " ".join(BENCHMARK_TOKENS[:13]))))
    ) == [
        (doc_id, 7, 5, 18, not positions)
        for doc_id, positions in enumerate(cases)
        if len(positions) <= 2
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_text = " ".join(BENCHMARK_TOKENS)
    short_text = "s1 s2 s3 s4 s5 s6 s7 s8 s9"
    too_short_text = "t1 t2 t3"
    invalid_items = [(4, too_short_text), (5, None), (6, ""), (None, "x " * 20)]
    benchmark_df = benchmark(
        spark,
        (1, item_text),
        (1, item_text),
        (2, item_text),
        (3, short_text),
        *invalid_items,
    )
    rows = [
        (1, ",\n«".join(BENCHMARK_TOKENS).upper()),
        (
            2,
            f"{' '.join(words(Random(2), 200_000))} {item_text} gap {short_text.replace('s5', 'other')}",
        ),
        *(
            (3, " ".join(BENCHMARK_TOKENS[:10])),
            (4, " ".join(BENCHMARK_TOKENS[10:])),
            (5, too_short_text),
            (6, "x " * 20),
            (7, None),
            (8, ""),
        ),
    ]
    docs_df = (
        documents(spark, [*rows, rows[0], rows[2], (None, item_text)])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_sorted_tuples(contamination_report(docs_df, benchmark_df)) == [
        (1, True, [1, 2], [(0, 20, 1, True), (0, 20, 2, True)]),
        (
            2,
            True,
            [1, 2, 3],
            [
                (200_000, 200_020, 1, True),
                (200_000, 200_020, 2, True),
                (200_021, 200_030, 3, False),
            ],
        ),
        *((doc_id, False, [], []) for doc_id in range(3, 9)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (3,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_reports_every_overlapping_benchmark_item(spark):
    item_tokens = [
        BENCHMARK_TOKENS,
        BENCHMARK_TOKENS,
        BENCHMARK_TOKENS[3:18],
        [*BENCHMARK_TOKENS[:6], "other", *BENCHMARK_TOKENS[7:14]],
    ]
    benchmark_df = benchmark(spark, *enumerate(map(" ".join, item_tokens), start=1))
    assert collect_sorted_tuples(
        contamination_report(
            documents(spark, [(1, " ".join(BENCHMARK_TOKENS))]), benchmark_df
        )
    ) == [
        (
            1,
            True,
            [1, 2, 3, 4],
            [(0, 14, 4, False), (0, 20, 1, True), (0, 20, 2, True), (3, 18, 3, True)],
        )
    ]


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    benchmark_windows = np.vstack(
        [get_hash_windows(row["text"]) for row in read(sample_dir, "benchmark")]
    )
    expected = [
        (
            row["doc_id"],
            any(
                ((window != benchmark_windows).sum(axis=1) <= 2).any()
                for window in get_hash_windows(row["text"])
            ),
        )
        for row in read(sample_dir, "documents")
    ]
    assert 0 < sum(contaminated for _, contaminated in expected) < 20
    assert collect_sorted_tuples(
        benchmark_overlaps(spark, sample_dir), "doc_id", "contaminated"
    ) == sorted(expected)


def test_empty_tables(spark):
    text = prose(Random(3), 50)
    assert collect_sorted_tuples(
        contamination_report(documents(spark, [(1, text)]), benchmark(spark))
    ) == [(1, False, [], [])]
    assert contamination_report(
        documents(spark, []), benchmark(spark, (1, text))
    ).isEmpty()
