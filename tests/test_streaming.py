"""Test that each streaming job matches its batch equivalent after a crash, restart and micro-batch replay."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.streaming import DataStreamWriter

from tabcluster import food
from tabcluster.operators import joins
from tabcluster.operators.scaling import vector_statistics
from tabcluster.operators.versions import VersionColumns, get_latest_updates
from tabcluster.operators.words import count_words, explode_lines
from tabcluster.queries import inputs
from tabcluster.sources.delimited import read_tsv
from tabcluster.streaming import clusters, feeds, monitors, products
from tabcluster.streaming.sinks import run_available_now
from tests import awkward, brute_force
from tests.support import assert_same_table, to_sorted_rows


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a job after it writes its first micro-batch but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def set_failing_sink(writer, sink):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    def run(build_writer, checkpoint_dir):
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="InterruptedError"
        ):
            patcher.setattr(DataStreamWriter, "foreachBatch", set_failing_sink)
            run_available_now(build_writer(), checkpoint_dir)

    return run


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, crash_after_writing):
    """Return a runner that streams a table to a job in two halves, with a crash and restart after the first."""

    def run(table_name, job):
        arrow_table = pq.read_table(inputs.table_path(awkward_dir, table_name))
        input_dir = tmp_path / "in"
        checkpoint_dir = tmp_path / "state"
        input_dir.mkdir()

        def build_writer():
            return job(
                feeds.read_parquet_stream(
                    spark, str(input_dir), food.TABLE_SCHEMAS[table_name]
                )
            )

        pq.write_table(
            arrow_table[: len(arrow_table) // 2], input_dir / "first.parquet"
        )
        crash_after_writing(build_writer, str(checkpoint_dir))
        pq.write_table(
            arrow_table[len(arrow_table) // 2 :], input_dir / "second.parquet"
        )
        run_available_now(build_writer(), str(checkpoint_dir))
        return inputs.read_table(spark, awkward_dir, table_name)

    return run


def distinct_updates(folder: str) -> list[dict]:
    return list(
        {
            row["update_id"]: row
            for row in brute_force.table(folder, "product_updates")
        }.values()
    )


def test_each_export_file_is_appended_once(
    spark, warehouse, tmp_path, crash_after_writing
):
    input_dir = tmp_path / "in"
    checkpoint_dir = str(tmp_path / "state")

    def build_writer():
        return products.ingest_exports(
            feeds.read_export_stream(spark, str(input_dir), files_per_batch=1),
            warehouse,
            "landed",
        )

    awkward.write_export(input_dir / "a 1.tsv", awkward.make_product_rows(9, seed=1))
    crash_after_writing(build_writer, checkpoint_dir)
    awkward.write_export(input_dir / "b.tsv", awkward.make_product_rows(5, seed=2))
    awkward.write_export(input_dir / "header.tsv", [])
    run_available_now(build_writer(), checkpoint_dir)
    ingested_df = warehouse.read("data", "landed")
    assert Counter(row.file_name for row in ingested_df.collect()) == {
        "a 1.tsv": 9,
        "b.tsv": 5,
    }
    assert_same_table(
        ingested_df.drop("file_name"), read_tsv(spark, str(input_dir)).toArrow()
    )


def test_upserts_keep_latest_update(warehouse, replay):
    updates_df = replay(
        "product_updates",
        lambda stream: products.upsert_products(stream, warehouse, "latest"),
    )
    assert to_sorted_rows(warehouse.read("data", "latest")) == to_sorted_rows(
        get_latest_updates(updates_df, VersionColumns())
    )


def test_missing_values_per_day(awkward_dir, warehouse, replay):
    replay(
        "product_updates",
        lambda stream: monitors.track_missing_values(stream, warehouse, "gaps"),
    )
    missing_flags = defaultdict(list)
    for row in distinct_updates(awkward_dir):
        for column in food.DATA_COLUMNS:
            missing_flags[row["received_at"].date(), column].append(
                brute_force.is_missing(row[column])
            )
    expected = [
        (*key, len(flags), sum(flags), 2 * sum(flags) > len(flags))
        for key, flags in missing_flags.items()
    ]
    assert sorted(warehouse.read("reports", "gaps").collect()) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [500, joins.BROADCAST_BYTES])
def test_unseen_categories(
    spark, awkward_dir, warehouse, replay, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(monitors, "COMMON_CATEGORIES", 3)
    reference_df = inputs.products(spark, awkward_dir)
    replay(
        "product_updates",
        lambda stream: monitors.track_unseen_categories(
            stream, warehouse, "unseen", reference_df
        ),
    )
    unseen_rows = [
        row for row in distinct_updates(awkward_dir) if row["pnns_groups_2"] == "new 2"
    ]
    first_seen = (
        min(row["update_id"] for row in unseen_rows),
        min(row["received_at"] for row in unseen_rows).date(),
    )
    assert warehouse.read("reports", "unseen").collect() == [
        ("pnns_groups_2", "new 2", len(unseen_rows), *first_seen)
    ]


def test_running_statistics(spark, awkward_dir, warehouse, replay):
    replay(
        "nutrient_panels",
        lambda stream: monitors.track_reading_statistics(stream, warehouse, "scaler"),
    )
    expected_df = vector_statistics(
        inputs.read_valid_panels(spark, awkward_dir), "readings"
    )
    assert_same_table(
        warehouse.read("reports", "scaler").toDF(*expected_df.columns),
        expected_df.toArrow(),
    )


def test_running_word_counts(spark, warehouse, replay):
    texts_df = replay(
        "label_texts",
        lambda stream: monitors.track_word_counts(stream, warehouse, "words"),
    )
    assert to_sorted_rows(spark.table("reports.words")) == to_sorted_rows(
        count_words(explode_lines(texts_df, "body"))
    )


def test_late_panels_are_aggregated_by_event_date(
    spark, awkward_dir, warehouse, replay
):
    centres = inputs.centre_sets(spark, awkward_dir)["k4"]
    replay(
        "nutrient_panels",
        lambda stream: clusters.track_daily_clusters(
            stream, warehouse, "daily", centres
        ),
    )
    rows_by_day_and_centre = defaultdict(list)
    for row in (
        inputs.labelled_panels(spark, awkward_dir)
        .where("measured_at IS NOT NULL")
        .collect()
    ):
        rows_by_day_and_centre[row.measured_at.date(), row.centre_id].append(row)
    result = {row[:2]: row[2:] for row in warehouse.read("reports", "daily").collect()}
    assert result.keys() == rows_by_day_and_centre.keys()
    for key, rows in rows_by_day_and_centre.items():
        late_count = sum(
            row.received_at - row.measured_at > timedelta(hours=24) for row in rows
        )
        assert result[key] == (
            len(rows),
            pytest.approx(np.mean([row.sq_distance for row in rows])),
            late_count,
        )


def test_running_centres_count_each_vector_exactly_once(
    spark, awkward_dir, replay, tmp_path
):
    initial_centres = inputs.centre_sets(spark, awkward_dir)["k6"]
    model_path = str(tmp_path / "model")
    replay(
        "nutrient_panels",
        lambda stream: clusters.update_centres(stream, initial_centres, model_path),
    )
    model, (_, vectors) = clusters.RunningCentres.load(
        spark, model_path
    ), brute_force.load_panels(awkward_dir)
    is_empty_cluster = model.absorbed == 0
    assert model.absorbed.sum() == len(vectors) and is_empty_cluster.any()
    assert_allclose(model.absorbed @ model.centres.coordinates, vectors.sum(axis=0))
    assert_allclose(
        model.centres.coordinates[is_empty_cluster],
        initial_centres.coordinates[is_empty_cluster],
    )
