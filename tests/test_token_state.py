"""Token snapshots published as a pair, and token counts kept from changed rows. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from sellerkpi.operators.token_state import apply_token_changes, start_token_state, token_state_counts
from sellerkpi.operators.tokens import active_token_snapshot, inactive_token_snapshot, status_counts
from sellerkpi.plans.token_pair import publish_token_pair
from sellerkpi.session import new_work_dir
from sellerkpi.sources.tables import SourceSet

from fixtures import golden_frames


def test_a_stopped_run_leaves_both_old_snapshots(spark):
    frames = golden_frames(spark)
    tokens, work = frames["auth_tokens"], new_work_dir(spark, "pair")
    db = "pair_" + work.rsplit("-", 1)[-1]
    publish = lambda rows, day, **more: publish_token_pair(
        spark, SourceSet.from_frames(spark, {"auth_tokens": rows}), day, work, db, **more)
    see = lambda: [sorted(map(tuple, spark.table(f"{db}.{n}_mws_tokens").collect()), key=str) for n in ("active", "inactive")]
    want = lambda rows, day: (tuple(active_token_snapshot(rows, day).first()), tuple(inactive_token_snapshot(rows, day).first()))

    def stop(status):
        raise InterruptedError(status)

    few = tokens.where("token_id not in (1, 8)")
    publish(few, "2024-02-29")
    publish(few, "2024-03-01")
    old, other = want(few, "2024-03-01"), want(few, "2024-02-29")
    assert see() == [sorted(pair, key=str) for pair in zip(old, other)]
    with pytest.raises(InterruptedError):
        publish(tokens, "2024-03-01", on_written=stop)
    assert see() == [sorted(pair, key=str) for pair in zip(old, other)]
    publish(tokens, "2024-03-01")
    assert see() == [sorted(pair, key=str) for pair in zip(want(tokens, "2024-03-01"), other)]


def test_counts_from_changes_equal_a_full_count(spark):
    tokens, folder = golden_frames(spark)["auth_tokens"], new_work_dir(spark, "changes")
    start_token_state(tokens.where("token_id <> 9"), folder)
    changes = tokens.where("token_id in (1, 4, 5, 7, 9)").withColumns({
        "deleted": F.col("token_id") == 4, "status": F.col("token_id") != 1, "auth_token": F.lit("z")})
    after = tokens.where("token_id not in (1, 4, 5, 7, 9)").unionByName(changes.where("not deleted").drop("deleted"))
    for _ in range(2):
        apply_token_changes(spark, folder, 1, changes)
        assert token_state_counts(spark, folder, 1).collect() == status_counts(after).collect()
    assert token_state_counts(spark, folder, 0).collect() == status_counts(tokens.where("token_id <> 9")).collect()
    gone = after.where("status").withColumn("deleted", F.lit(True))
    apply_token_changes(spark, folder, 2, gone)
    assert token_state_counts(spark, folder, 2).collect() == status_counts(after.where("not status")).collect()
