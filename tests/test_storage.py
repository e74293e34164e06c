"""Test that table writes and releases are idempotent and recover from interruption at any point."""

import pytest

from staycourse.errors import PrivacyViolationError
from staycourse.runtime import create_local_df
from staycourse.sources.files import HadoopFileSystem
from staycourse.sources.releases import ACCESS_TIERS, ReleaseStore
from staycourse.sources.reports import to_report_json
from staycourse.sources.tables import AppendTable, KeyedTable, Table
from staycourse.sources.workspace import Workspace
from tests.support import assert_same_rows


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(2))
    spark.range(9).write.parquet(str(tmp_path / "000000001.full.stopped"))
    assert table.read().count() == 2
    assert table.write(spark.range(0)).rows == 0 == table.read().count()


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for load_id in ("first", "second", "first"):
        table.append(spark.range(3), load_id)
    assert (table.read().count(), table.read_load("second").count()) == (6, 3)


def test_upsert_precedence_overrides_load_order_and_survives_compaction(
    spark, tmp_path
):
    def make_df(*rows):
        return create_local_df(spark, rows, "k int, day int, v string")

    table = KeyedTable(spark, str(tmp_path), ["k"], precedence=["day"])
    table.upsert(make_df((1, 5, "new"), (2, None, "old"), (3, 1, None)), "base")
    table.upsert(
        make_df((1, 4, "stale"), (2, 1, None), (3, 2, None), (4, 1, "added")), "change"
    )
    expected = [
        (1, 5, "new", "unchanged"),
        (2, 1, None, "updated"),
        (3, 2, None, "unchanged"),
    ]
    expected.append((4, 1, "added", "inserted"))
    table.compact()
    assert_same_rows(table.read_with_actions("base", ["v"]).collect(), expected)
    assert_same_rows(table.read().collect(), [row[:3] for row in expected])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1


@pytest.fixture
def releases(spark, tmp_path):
    with Workspace(spark, tmp_path).stage("publish") as stage:
        yield ReleaseStore(stage)


def get_current_row_counts(releases):
    return {part.rows for part in releases.current().values()}


@pytest.mark.parametrize("moves_before_the_stop", [1, 2, 4])
def test_interrupted_promotion_is_atomic_and_completed_on_recovery(
    spark, tmp_path, releases, monkeypatch, moves_before_the_stop
):
    releases.promote(releases.stage(dict.fromkeys(ACCESS_TIERS, spark.range(1))))
    candidate = releases.stage(dict.fromkeys(ACCESS_TIERS, spark.range(2)))
    remaining_moves = iter(range(moves_before_the_stop))
    original_move = HadoopFileSystem.move

    def move_until_interrupted(self, source, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "move", move_until_interrupted)
        releases.promote(candidate)
    assert get_current_row_counts(releases) == {1}
    releases.recover()
    assert get_current_row_counts(releases) == {2} and not list(
        tmp_path.glob("staging-*")
    )


def test_recovery_discards_unvalidated_candidate(spark, tmp_path, releases):
    releases.stage(dict.fromkeys(ACCESS_TIERS, spark.range(1)))
    releases.recover()
    assert not releases.current() and not list(tmp_path.glob("staging-*"))


def test_stage_and_export_reject_direct_identifiers(spark, releases):
    with pytest.raises(PrivacyViolationError):
        releases.stage({"model_ready": spark.range(1).toDF("ID_Student")})
    with pytest.raises(PrivacyViolationError):
        releases.export("early_leavers", spark.range(1).toDF("id_student"))


def test_report_json_rounds_floats_and_converts_nan_to_null():
    assert (
        "".join(to_report_json({"a": [1 / 3, float("nan"), -1e-9]}).split())
        == '{"a":[0.333333,null,0.0]}'
    )
