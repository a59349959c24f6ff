"""Several passes over a feed: every pass tests the same records, and a stopped run goes on."""

from __future__ import annotations

from kiln.operators import network
from kiln.streaming.feed_passes import train_in_passes


def test_a_stopped_run_ends_like_an_uninterrupted_one(spark, sf_small, tmp_path):
    source = f"{sf_small}/feed_records.parquet"
    first = train_in_passes(spark, source, str(tmp_path / "a"), epochs=3, stop_after=1)
    assert {r.epoch for r in first.collect()} == {1}
    resumed = train_in_passes(spark, source, str(tmp_path / "a"), epochs=3).collect()
    straight = train_in_passes(spark, source, str(tmp_path / "b"), epochs=3).collect()
    assert sorted(resumed) == sorted(straight)
    ids = [{r.record_id for r in straight if r.epoch == epoch} for epoch in (1, 2, 3)]
    assert ids[0] and ids[0] == ids[1] == ids[2] and len(straight) == 3 * len(ids[0])
    assert network.read_weights(spark, str(tmp_path / "a" / "weights")).count() == 784 * 128 + 128 + 128 * 10 + 10
