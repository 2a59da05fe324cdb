import re
import string
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from outskirts.errors import ConfigurationError
from outskirts.llm.buckets import BlockLimit
from outskirts.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    compute_min_max_signatures,
    near_duplicates,
    compute_shingle_sets,
)
from outskirts.llm.queries import near_duplicate_documents
from tests.brute_force import read
from tests.llm.made_up import (
    documents,
    prose,
    find_connected_components,
    with_replaced_words,
)
from tests.toy import collect_sorted_tuples

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force(rows, size, percent):
    shingle_sets = {
        doc_id: get_shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_numbered_text(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    ("size", "percent", "limit"),
    [(3, 85, BlockLimit()), (5, 80, BlockLimit(rows=8, crowd=2))],
)
def test_duplicate_clusters_match_brute_force(spark, size, percent, limit):
    rng = Random(1)
    base_text = prose(rng, 200)
    long_text = prose(rng, 30_000)
    texts = [with_replaced_words(rng, base_text, rng.randrange(9)) for _ in range(60)]
    texts += [prose(rng, 80) for _ in range(30)] + [
        long_text,
        with_replaced_words(rng, long_text, 100),
    ]
    texts += [make_numbered_text(5 * step, 5 * step + 100) for step in range(12)]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE\r\n",
        "one two",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
        "a " * 99,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-5), (0, texts[5]), (None, base_text)]
    result_df = near_duplicates(
        documents(spark, rows), MinHashConfig(size, percent), limit
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows, size, percent)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark, monkeypatch):
    monkeypatch.setattr("outskirts.llm.work.MAX_BROADCAST_IDS", 0)
    rows = [
        (1, make_numbered_text(0, 104)),
        (2, make_numbered_text(0, 84)),
        (3, make_numbered_text(200, 304)),
        (4, make_numbered_text(200, 283)),
        (5, None),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "text")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (1, 3, 4, 5)
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_equal_length_minhash():
    texts = [
        make_numbered_text(100 * pair + shift, 100 * pair + shift + 4)
        for pair in range(2000)
        for shift in (0, 1)
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 1)
    min_max, min_only = (
        compute_min_max_signatures(*shingle_sets, 32),
        compute_min_max_signatures(*shingle_sets, 64)[:, :64],
    )
    min_max, min_only = (
        (signatures[::2] == signatures[1::2]).mean(axis=1)
        for signatures in (min_max, min_only)
    )
    assert min_max.mean() == pytest.approx(3 / 5, abs=0.01)
    assert min_max.var() < min_only.var()


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read(sample_dir, "documents")]
    assert collect_sorted_tuples(
        near_duplicate_documents(spark, sample_dir)
    ) == brute_force(rows, 3, 85)


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_invalid_config():
    assert MinHashConfig(percent=100).permutations == 6
    with pytest.raises(ConfigurationError):
        MinHashConfig(percent=0)
