import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyworks import workspace
from tallyworks.session import run_in_parallel, temporary_settings


def make_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_session_without_shared_dir(master))


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_local_mode_reuses_one_temp_dir(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert (
        to_local_path(shared_dir).is_dir()
        and workspace.get_shared_dir(spark) == shared_dir
    )


def test_cleanup_on_error_deletes_only_scratch_tables(spark):
    materialized_df = workspace.stored(spark.range(3))
    with pytest.raises(KeyError), workspace.scratch_tables(
        spark, "doomed"
    ) as materialize:
        assert materialize(spark.range(5)).count() == 5
        raise KeyError
    assert not list(to_local_path(workspace.get_shared_dir(spark)).glob("doomed-*"))
    assert materialized_df.count() == 3


def test_shutdown_leaves_only_preexisting_files_in_shared_dir(tmp_path):
    (tmp_path / "theirs").write_text("not the library's")
    settings = {"spark.checkpoint.dir": str(tmp_path), "spark.ui.enabled": "false"}
    script = (
        "from tallyworks import session, workspace\n"
        f"spark = session.build_session({settings})\n"
        "assert workspace.stored(workspace.checkpoint(spark.range(9))).count() == 9"
    )
    # The JVM inherits the output pipes, so capturing output also waits for it to shut down.
    repo_root = Path(workspace.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["theirs"]


def test_unpersists_cached_dataframe_on_error(spark):
    with pytest.raises(KeyError), workspace.cached(spark.range(5)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_temporary_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_parallel_actions_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "finance")
    results = run_in_parallel(
        spark, lambda x: (x, context.getLocalProperty("team")), [2, 1]
    )
    context.setLocalProperty("team", None)
    assert results == [(2, "finance"), (1, "finance")]
