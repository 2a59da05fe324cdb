"""The token rollup under changes, repeated deliveries and a crash that is made up for the test."""

from collections import Counter
from random import Random

import pytest

from outskirts.errors import ConfigurationError
from outskirts.llm.token_counts import COUNT_SCHEMA, TokenRollup, count_tokens
from outskirts.session import create_small_dataframe
from outskirts.sources.storage import StorageFolder
from tests.llm.made_up import make_adversarial_df, prose
from tests.toy import get_file_mtimes, collect_sorted_tuples


def counts(spark, *rows):
    return make_adversarial_df(create_small_dataframe(spark, rows, COUNT_SCHEMA))


def ids(spark, *doc_ids):
    return create_small_dataframe(spark, zip(doc_ids), "doc_id long")


def test_totals_handle_edge_case_documents(spark, tmp_path, vocabulary, plain_ids):
    long_text = prose(Random(1), 60_000)
    rows = [
        (1, "web", "en", long_text),
        (2, "web", "en", None),
        (3, None, None, ""),
        (None, "web", "en", "orphan"),
    ]
    docs_df = create_small_dataframe(
        spark, [*rows, rows[0]], "doc_id long, source string, lang string, text string"
    )
    rollup = TokenRollup(spark, str(tmp_path))
    assert (
        rollup.commit("nothing", count_tokens(docs_df.limit(0), vocabulary))
        and rollup.totals().isEmpty()
    )
    rollup.commit("all", count_tokens(make_adversarial_df(docs_df), vocabulary))
    version = vocabulary.version
    assert collect_sorted_tuples(rollup.totals()) == [
        (None, None, version, 1, 0),
        ("web", "en", version, 2, len(plain_ids(long_text))),
    ]


@pytest.mark.parametrize(("fold_every", "folds"), [(32, 0), (2, 2)])
def test_incremental_totals_match_full_recompute_after_each_batch(
    spark, tmp_path, fold_every, folds
):
    rng, corpus = Random(2), {}
    for batch in range(5):
        deleted_ids = rng.choices(range(25), k=6)
        upserts = {
            (rng.randrange(20), version): (
                rng.choice(["a", None]),
                rng.choice("xy"),
                rng.randrange(3),
            )
            for version in ["v1", "v2"] * 8
        }
        upserts_df = counts(
            spark,
            *((doc_id, *row, version) for (doc_id, version), row in upserts.items()),
        )
        assert TokenRollup(spark, str(tmp_path), fold_every).commit(
            f"batch-{batch}", upserts_df, ids(spark, *deleted_ids, None)
        )

        corpus = {
            key: row for key, row in corpus.items() if key[0] not in deleted_ids
        } | upserts
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, n_tokens) in corpus.items():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += n_tokens
        totals = collect_sorted_tuples(TokenRollup(spark, str(tmp_path)).totals())
        assert Counter(totals) == Counter(
            (*group, doc_counts[group], token_counts[group]) for group in doc_counts
        )
    assert len(StorageFolder(spark, str(tmp_path)).names("balances")) == folds


def test_compacted_batch_is_not_reread_or_reapplied(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path), fold_every=1)
    first_batch_df = counts(spark, (1, "a", "x", 10, "v"))
    rollup.commit("first", first_batch_df)
    compacted_deltas = list(tmp_path.glob("deltas/*/*.parquet"))
    rollup.commit("second", counts(spark, (2, "a", "x", 5, "v")))
    for path in compacted_deltas:
        path.write_text("damage that is made up for the test")
    assert compacted_deltas and not rollup.commit("first", first_batch_df)
    rollup.commit("revision", counts(spark, (1, "a", "x", 7, "v")))
    assert collect_sorted_tuples(rollup.totals()) == [("a", "x", "v", 2, 12)]


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("stopped before the marker")

    rollup = TokenRollup(spark, str(tmp_path))
    first_batch_df = counts(spark, (1, "a", "x", 10, "v"), (1, "a", "x", 9, "v"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StorageFolder, "add_text", simulate_crash)
        rollup.commit("first", first_batch_df)
    assert rollup.totals().isEmpty()

    assert rollup.commit("first", first_batch_df) and collect_sorted_tuples(
        rollup.totals()
    ) == [("a", "x", "v", 1, 10)]
    assert rollup.commit("takedown", deletes=ids(spark, 1))
    mtimes_before_replay = get_file_mtimes(tmp_path)
    assert not rollup.commit("first", first_batch_df)
    assert (
        rollup.totals().isEmpty() and get_file_mtimes(tmp_path) == mtimes_before_replay
    )
    with pytest.raises(ConfigurationError, match="batch id"):
        rollup.commit("../up")
