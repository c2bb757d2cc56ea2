from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, assert_true, col, lit, repeat, struct

from measurelake.operators import sizing
from measurelake.storage import files
from measurelake.storage.commits import Commits
from measurelake.storage.workspace import (
    SHARED_FOLDER_SETTING,
    Workspace,
    get_shared_folder,
)
from tests.rows import to_sorted_tuples


def test_workspace_is_under_shared_folder(spark):
    shared_folder = files.qualify_path(spark, spark.conf.get(SHARED_FOLDER_SETTING))
    assert Workspace(spark, "test").path("x").startswith(f"{shared_folder}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", ".", "../other", "a/../.."])
def test_remove_rejects_paths_not_inside_workspace(spark, name):
    with pytest.raises(ValueError, match="not inside"):
        Workspace(spark, "test").remove(name)


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomic(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first"


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    def open_commits() -> Commits:
        return Commits(spark, str(tmp_path), spark.range(1).schema)

    open_commits().write(0, spark.range(1))
    with pytest.raises(PySparkException):
        open_commits().write(
            1, spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    for attempt in (5, 6):
        open_commits().write(1, spark.range(attempt, attempt + 1))
    assert to_sorted_tuples(open_commits().read_all()) == [(0,), (5,)]
    assert [
        to_sorted_tuples(open_commits().read_last(before)) for before in range(3)
    ] == [[], [(0,)], [(5,)]]


def test_is_small_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1_000)
    long_string = repeat(lit("x"), 600)
    assert sizing.is_small(spark.range(100))
    for column in (long_string, struct(long_string.alias("inner")), array(long_string)):
        assert not sizing.is_small(spark.range(2).select(column.alias("wide")))
