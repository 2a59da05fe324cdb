import pytest

from outskirts.llm.__main__ import main


def test_query_writes_output(spark, sample_dir, tmp_path):
    main(
        ["page_texts", "--data", sample_dir, "--output", str(tmp_path / "texts")], spark
    )
    assert spark.read.parquet(str(tmp_path / "texts")).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_documents" in capsys.readouterr().out
