import pytest

from tallyworks.sinks import releases
from tallyworks.sinks.appended_table import AppendOnlyTable
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sources import filesystem
from tests.support import values


def test_failed_release_is_not_visible_to_readers(spark, tmp_path):
    output_dir = str(tmp_path)
    with releases.publish(spark, output_dir) as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), releases.publish(
        spark, output_dir
    ) as release:
        release.write_all({"numbers": spark.range(2), "broken": lambda: 1 / 0})
    assert releases.get_latest_release(spark, output_dir).read("numbers").count() == 1

    with releases.publish(spark, output_dir) as release:
        release.write("numbers", spark.range(3))
    assert releases.get_latest_release(spark, output_dir).read("numbers").count() == 3
    assert AppendOnlyTable(spark, output_dir, "numbers").read().count() == 4


def test_publish_rejects_release_older_than_latest(spark, tmp_path):
    output_dir = str(tmp_path)
    with releases.publish(spark, output_dir, 10):
        pass
    with pytest.raises(ValueError, match="release 10"), releases.publish(
        spark, output_dir, 9
    ):
        pass


def test_upsert_writes_deltas_until_max_change_sets_is_exceeded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2)
    expected, snapshot_written = {}, []
    for version, ids in enumerate([[1, 2, None], [2, 3], [3, None], [4], [1], []]):
        changes = dict.fromkeys(ids, version)
        with releases.publish(spark, str(tmp_path)) as release:
            table.upsert(
                release, spark.createDataFrame(changes.items(), "id int, version int")
            )
        expected |= changes
        snapshot_written.append(release.has("table.snapshot"))
        stored = values(table.read())
        assert (dict(stored), len(stored)) == (expected, len(expected))
    assert snapshot_written == [True, False, False, True, False, False]


def test_latest_release_listing_cost_does_not_grow_with_release_count(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "odd [name]")
    original_names_descending = filesystem.names_descending
    listed_names, listing_counts = [], {}

    def spy_names_descending(*args):
        listed_names.extend(names := list(original_names_descending(*args)))
        return names

    for release_number in range(1, 201):
        with releases.publish(spark, output_dir):
            pass
        if release_number in (20, 200):
            with monkeypatch.context() as patch:
                patch.setattr(filesystem, "names_descending", spy_names_descending)
                assert (
                    releases.get_latest_release_number(spark, output_dir)
                    == release_number
                )
            listing_counts[release_number] = len(listed_names)
            listed_names.clear()
    assert listing_counts[200] <= listing_counts[20]
    earlier_releases = releases.iter_published_releases(spark, output_dir, up_to=102)
    assert [release.number for release in earlier_releases] == list(range(102, 0, -1))


def test_append_only_table_compacts_without_data_loss(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "numbers", fan_in=3)
    for number in range(1, 14):
        with releases.publish(spark, str(tmp_path)) as release:
            release.write(
                "numbers", table.with_earlier(release, spark.range(number, number + 1))
            )
        assert values(table.read()) == list(range(1, number + 1))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
