"""Tests for the sort and shuffle volume of the more expensive jobs, using synthetic order lines."""

import pytest

from loadbay import workspace
from loadbay.jobs.publish import write_manifests
from loadbay.models.anomalies import detect_anomalous_orders
from loadbay.operators import sliced_window
from loadbay.plans.manifests import manifests_with_notes
from loadbay.sinks.store import Store
from loadbay.streaming import shipments
from tests.costs import stages_run
from tests.helpers import make_lines_df, values

N_ORDERS = 600
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def lines(spark):
    """Return lines for four-product orders across ten recipients. Order 0 has 100 times the usual quantity."""
    rows = (
        {
            "order_id": str(order),
            "recipient": f"Client {order % 10}",
            "sku": sku,
            "product_name": "paine",
            "qty": (cases := 1 if order else 100),
            "weight_g": 4000 * cases,
        }
        for order in range(N_ORDERS)
        for sku in "ABCD"
    )
    return workspace.stage(make_lines_df(spark.newSession(), rows).coalesce(1), "lines")


def test_anomaly_detection_shuffles_few_rows_per_order(lines):
    with stages_run(lines.sparkSession) as stages:
        anomalies_df = workspace.checkpoint(detect_anomalous_orders(lines))
    assert values(anomalies_df, "order_id reasons") == [("0", "cases_high")]
    assert sum(stage.rows_shuffled for stage in stages) < 17 * N_ORDERS


def test_small_tasks_preserves_lower_limits_and_restores_session_config(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_BYTES_SETTING, "8m")
    with pytest.raises(ConnectionError), workspace.small_tasks(session):
        with workspace.small_tasks(session):
            assert session.conf.get(ADVISORY_PARTITION_BYTES_SETTING) == "8m"
        assert int(session.conf.get(MAX_PARTITION_BYTES_SETTING)) == 16 * 1024 * 1024
        raise ConnectionError
    assert (
        session.conf.get(MAX_PARTITION_BYTES_SETTING, None),
        session.conf.get(ADVISORY_PARTITION_BYTES_SETTING),
    ) == (None, "8m")


def test_shipments_are_aggregated_in_small_tasks(lines, monkeypatch):
    partition_limits = []

    def checkpoint_spy(df):
        partition_limits.append(df.sparkSession.conf.get(MAX_PARTITION_BYTES_SETTING))
        return workspace.checkpoint(df)

    monkeypatch.setattr(sliced_window, "checkpoint", checkpoint_spy)
    assert manifests_with_notes(lines).count() == N_ORDERS
    assert partition_limits == [str(16 * 1024 * 1024)]


def test_manifests_shuffle_fewer_bytes_as_text_than_as_columns(lines, tmp_path):
    manifests_df = workspace.stage(manifests_with_notes(lines), "manifests")
    with stages_run(lines.sparkSession) as column_stages:
        manifests_df.drop("order_id").repartition("source_file").write.format(
            "noop"
        ).mode("append").save()
    with stages_run(lines.sparkSession) as text_stages:
        write_manifests(manifests_df, str(tmp_path), "7", longest=N_ORDERS)
    assert 0 < text_stages[0].bytes_shuffled < column_stages[0].bytes_shuffled


def test_release_shuffles_non_duplicate_orders_only_twice(lines, tmp_path):
    store = Store(lines.sparkSession, str(tmp_path))
    with stages_run(lines.sparkSession) as stages, store.load() as load:
        shipments._update_releases(lines, load)
    assert (
        values(shipments.get_release_decisions(store), "status")
        == ["released"] * N_ORDERS
    )
    assert sum(stage.rows_shuffled for stage in stages) < 2.5 * N_ORDERS


def test_release_prunes_unused_columns(lines, tmp_path):
    spark = lines.sparkSession
    lines.write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/in")
    guarded_df = stream_df.selectExpr(
        "* EXCEPT (address)", "string(raise_error('read ' || order_id)) AS address"
    )
    shipments.release_orders_once(guarded_df, f"{tmp_path}/out").awaitTermination()
    assert (
        shipments.get_release_decisions(Store(spark, f"{tmp_path}/out")).count()
        == N_ORDERS
    )
