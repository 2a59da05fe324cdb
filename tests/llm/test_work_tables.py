import pytest

from outskirts.llm.work import materialize, materialize_step
from outskirts.sources.storage import StorageFolder
from tests.toy import collect_sorted_tuples


def exists(table):
    return StorageFolder(table.sparkSession, table.inputFiles()[0]).has("")


def test_step_deletes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(4), "input")
    intermediate_dfs = []

    def run_inner_step():
        intermediate_dfs.append(materialize(input_df.filter("id > 0"), "first"))
        return intermediate_dfs[0].filter("id > 1")

    def run_outer_step():
        intermediate_dfs.append(materialize_step(run_inner_step, "second"))
        assert list(map(exists, intermediate_dfs)) == [False, True]
        return intermediate_dfs[1].filter("id > 2")

    result_df = materialize_step(run_outer_step, "result")
    assert not any(map(exists, intermediate_dfs))
    assert (
        collect_sorted_tuples(materialize_step(lambda: result_df, "copy"))
        == collect_sorted_tuples(result_df)
        == [(3,)]
        and input_df.count() == 4
    )


def test_failed_step_retains_intermediate_tables(spark):
    intermediate_dfs = []

    def run_failing_step():
        intermediate_dfs.append(materialize(spark.range(2), "first"))
        raise OSError("a failure that is made up for the test")

    with pytest.raises(OSError):
        materialize_step(run_failing_step, "result")
    materialize_step(lambda: spark.range(1), "next")
    assert intermediate_dfs[0].count() == 2
