"""Test that streaming results match a full batch run, regardless of arrival order, batching and restarts."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saletide.operators import upserts
from saletide.plans.job import Job
from saletide.plans.streams import snapshot_table
from saletide.sources.changes import INITIAL_BATCH, ChangeTable
from saletide.streaming import collector, prices
from saletide.streaming.episodes import EpisodeStore
from saletide.streaming.landing import read_lookups_stream, read_updates_stream
from tests.compare import assert_tables_equal, run_reference_query
from tests.market import (
    OTHER_SHOP,
    UPDATES_ARROW_SCHEMA,
    make_price_change,
    history,
    message,
)


def remove_last_commit(table_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(table_dir.glob("progress/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(
            commit_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        (commit_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_stream_with_restarts(source_path: str, tmp_path, start_queries) -> None:
    """Stream a table as three files: simulate a crash after two, resume, then run again with no new input."""
    source_table = pq.read_table(source_path)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for run, parts in enumerate(([0, 1], [2], [])):
        for part in parts:
            pq.write_table(
                source_table.take(list(range(part, source_table.num_rows, 3))),
                landing_dir / f"{part}.parquet",
            )
        for query in start_queries(str(landing_dir)):
            query.awaitTermination()
        if run == 0:
            remove_last_commit(tmp_path / "table")


def test_episode_stream_matches_batch_after_restarts(spark, rough_dir, tmp_path):
    store = EpisodeStore(spark, str(tmp_path / "table"))
    history_df = Job(spark, rough_dir).history
    source_path = f"{rough_dir}/price_updates.parquet"
    run_stream_with_restarts(
        source_path,
        tmp_path,
        lambda path: [store.start(history_df, read_updates_stream(spark, path, 1))],
    )
    assert_tables_equal(
        store.read().toArrow(), run_reference_query(rough_dir, "updated_sale_episodes")
    )
    snapshot_df = snapshot_table(spark, store.folder, "sale_episodes")
    assert_tables_equal(
        snapshot_df.toArrow(), run_reference_query(rough_dir, "updated_sale_episodes")
    )


def test_collector_stream_matches_batch_after_restarts(spark, rough_dir, tmp_path):
    table_dir = str(tmp_path / "table")
    ledger = Job(spark, rough_dir).ledger
    source_path = f"{rough_dir}/api_lookups.parquet"
    run_stream_with_restarts(
        source_path,
        tmp_path,
        lambda path: collector.start_collector(
            read_lookups_stream(spark, path, 1), ledger, table_dir
        ),
    )
    assert_tables_equal(
        collector.read_collection_summary(spark, table_dir).toArrow(),
        run_reference_query(rough_dir, "collected_lookups"),
    )


def make_updates_batch(spark, *messages: dict):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(messages), UPDATES_ARROW_SCHEMA)
    )


def test_late_update_does_not_restore_deleted_price_and_writes_are_incremental(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    table_dir = tmp_path / "table"
    unrelated_updates = [
        message(100 + day, 0, make_price_change(date(2024, 1, 1) + timedelta(day)))
        for day in range(50)
    ]
    make_updates_batch(spark, *unrelated_updates).write.parquet(landing_dir)
    for update_no, (hour, price, active_count) in enumerate(
        [(5, 20.0, 1), (7, -1.0, 0), (6, 10.0, 0), (8, 5.0, 1)], 1
    ):
        make_updates_batch(
            spark, message(update_no, hour, make_price_change(None, price=price))
        ).write.parquet(landing_dir, "append")
        prices.start_clean_prices(
            read_updates_stream(spark, landing_dir), str(table_dir)
        ).awaitTermination()
        assert (
            prices.read_clean_prices(spark, str(table_dir)).count() == 50 + active_count
        )
        assert count_stored_rows(table_dir) == 50 + update_no


def test_first_primary_shop_price_removes_episodes_from_other_shops(spark, tmp_path):
    store = EpisodeStore(spark, str(tmp_path))
    store.seed(
        spark.createDataFrame(
            history([make_price_change("2024-01-01", 50, **OTHER_SHOP)])
        )
    )
    assert store.read().count() == 1
    store.add(
        make_updates_batch(spark, message(1, 0, make_price_change("2026-04-01"))), 0
    )
    assert store.read().isEmpty()


def test_batch_reads_only_day_shards_of_updated_games(spark, tmp_path):
    store = EpisodeStore(spark, str(tmp_path))
    store.seed(
        spark.createDataFrame(
            history(
                [
                    make_price_change("2024-01-01", 50, str(app_id))
                    for app_id in range(20)
                ]
            )
        )
    )
    target_shard = store.days.read().filter("app_id = '1'").first().shard
    for file in tmp_path.glob("days/changes/*/*/part-*"):
        if file.parent.name != f"shard={target_shard}":
            file.write_text("This damage is made up for the test.")
    store.add(
        make_updates_batch(spark, message(1, 0, make_price_change("2024-01-11"))), 0
    )
    assert {
        row.app_id: row.duration_days
        for row in store.read().filter("not is_open").collect()
    } == {"1": 10}


def count_stored_rows(table_dir) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.rglob("part-*.parquet")
    )


def test_upsert_write_size_is_proportional_to_batch_size(spark, tmp_path):
    years = range(2012, 2027)
    history_rows = [
        make_price_change(date(year, 1, 1) + timedelta(day))
        for year in years
        for day in range(100)
    ]
    table = upserts.stored_history(spark, str(tmp_path))
    table.write(
        upserts.initial_prices(spark.createDataFrame(history(history_rows))),
        INITIAL_BATCH,
    )
    updates_df = make_updates_batch(
        spark,
        *[message(year, 0, make_price_change(f"{year}-01-01", 50)) for year in years],
    )
    table.write(upserts.to_change_records(updates_df), 0)
    assert count_stored_rows(tmp_path) == 1500 + 15
    table.write_snapshot()
    assert dict(table.read().groupBy("change_type").count().collect()) == {
        "kept": 1485,
        "updated": 15,
    }


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_change_table_handles_failures_and_replays_and_resumes_from_snapshot(
    spark, tmp_path
):
    def make_batch(n_rows):
        return spark.range(n_rows, numPartitions=1).withColumn(
            "n", F.lit(1).cast("long")
        )

    table = ChangeTable(spark, str(tmp_path), "id long, n long", summed)
    assert table.last_batch() is None and table.read().isEmpty()
    table.write(make_batch(100), INITIAL_BATCH)
    initial_files = set(table.read().inputFiles())
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            make_batch(1).withColumn(
                "n", F.raise_error("made-up failure").cast("long")
            ),
            batch_id=0,
        )
    assert set(table.read().inputFiles()) == initial_files

    for batch_id in (0, 0, 1, 2):
        table.write(make_batch(2), batch_id)
    assert count_stored_rows(tmp_path) == 100 + 3 * 2
    for _ in range(2):
        table.write_snapshot()
    for superseded_file in tmp_path.glob("changes/*/part-*"):
        superseded_file.write_text("This damage is made up for the test.")
    for batch_id in (2, 3):
        table.write(make_batch(2), batch_id)
    assert (
        dict(table.read().collect()) == dict.fromkeys(range(100), 1) | {0: 5, 1: 5}
        and table.last_batch() == 3
    )
