from pathlib import Path

from pagesieve.sources import state
from pagesieve.sources.state import CommitLog, VersionedTable, latest_by
from tests.helpers import to_multiset, frame

SCHEMA = "key int, value int"


def test_all_versions_remain_readable_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "ROLL_UP", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, latest_by(["key"]))
    snapshots = [{}]
    for version in range(1, 8):
        changes = {version % 3: version, 100 + version: 0}
        table.write(version, frame(spark, changes.items(), SCHEMA))
        snapshots.append(snapshots[-1] | changes)

    for version, expected in enumerate(snapshots):
        assert to_multiset(table.read(version)) == to_multiset(expected.items())
    folders = {Path(file).parent.name for file in table.read(7).inputFiles()}
    assert folders == {"versions-1-4", "versions-5-6", "versions-7-7"}
    assert to_multiset(table.changes_of(4)) == to_multiset([(1, 4), (104, 0)])
    assert to_multiset(
        table.read(7, keys=frame(spark, [(2,)], "key int"))
    ) == to_multiset([(2, 5)])


def test_rewriting_a_version_overwrites_its_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "ROLL_UP", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version, value in [(1, 10), (2, 99), (2, 20)]:
        table.write(version, frame(spark, [(0, value)], SCHEMA))
    assert to_multiset(table.read(2)) == to_multiset([(0, 10), (0, 20)])


def test_commit_log_accepts_arbitrary_batch_names(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for name in (0, "2025/03/03", "2025/03/04 12:00", ".."):
        assert not commit_log.has(name)
        commit_log.commit(name)
        assert commit_log.has(name)
    assert commit_log.version == 4
