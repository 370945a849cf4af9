import pytest

from tallyworks.llm import __main__ as command_line
from tests.llm.corpora import make_documents
from tests.support import values


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out


def test_query_writes_files_and_result_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    make_documents(spark, ["a", "bc"]).write.parquet(f"{tmp_path}/documents.parquet")
    output_args = ["--output", f"{tmp_path}/index", "--files-dir", f"{tmp_path}/shards"]
    command_line.main(["shuffled_shards", "--data", str(tmp_path), *output_args])
    assert values(spark.read.parquet(f"{tmp_path}/index"), "size") == [2, 3]
    assert values(spark.read.parquet(f"{tmp_path}/shards"), "text") == ["a", "bc"]
