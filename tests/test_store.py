import pytest
from pyspark.errors import SparkRuntimeException

from loadbay.sinks import store as store_module
from loadbay.sinks.store import KeyFilter, Store, Table
from loadbay.sinks.tables import read_table, save_table
from tests.helpers import get_modification_times, stop, values

STOCK = Table("stock", "product string, cases bigint", key=("product",))
EVENTS = Table("events", STOCK.schema)


def _make_stock_df(spark, **cases):
    return spark.createDataFrame(list(cases.items()), STOCK.schema)


def test_replace_writes_only_inserts_updates_and_deletes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for snapshot in (
        {"a": 1, "b": 2, "c": 3, "n": None},
        {"a": 1, "b": None, "d": 4, "n": None},
    ):
        with store.load() as load:
            changes_df = load.replace(
                STOCK, store.current(STOCK), _make_stock_df(spark, **snapshot)
            )
        assert dict(store.current(STOCK).collect()) == snapshot
    assert values(changes_df, "product") == ["b", "c", "d"]


def test_load_is_atomic_across_tables_and_can_be_retried(spark, tmp_path):
    def run_load(before_commit, **cases):
        with Store(spark, str(tmp_path)).load() as load:
            load.upsert(STOCK, _make_stock_df(spark, **cases))
            load.append(EVENTS, _make_stock_df(spark, **cases))
            before_commit()

    run_load(dict, a=1)
    with pytest.raises(ConnectionError):
        run_load(stop, a=2, b=2)
    assert values(Store(spark, str(tmp_path)).current(STOCK), "product cases") == [
        ("a", 1)
    ]
    run_load(dict, c=3)
    store = Store(spark, str(tmp_path))
    assert values(store.current(STOCK), "product cases") == [("a", 1), ("c", 3)]
    assert values(store.appended(EVENTS), "load product") == [(0, "a"), (2, "c")]


def test_tiered_compaction_merges_loads_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    store = Store(spark, str(tmp_path))
    for n, products in enumerate(["abcde", "abcd", "abcf", "abf", "af", "aef", "ae"]):
        snapshot = dict.fromkeys(products, 1) | {"changing": n}
        with store.load() as load:
            load.replace(STOCK, store.current(STOCK), _make_stock_df(spark, **snapshot))
        assert dict(store.current(STOCK).collect()) == snapshot
    assert {uri.split("/")[-2] for uri in store.current(STOCK).inputFiles()} == {
        "load=3",
        "load=5",
        "load=6",
    }
    assert values(store.scan(STOCK, [5]), "product") == ["b", "changing", "e"]


def test_lookup_accepts_only_key_columns(either, tmp_path):
    store = Store(either, str(tmp_path))
    with store.load() as load:
        load.upsert(STOCK, _make_stock_df(either, a=1, b=2, c=3))
    lookup_df = _make_stock_df(either, a=0, c=0, z=0)
    assert values(
        store.current(STOCK, KeyFilter(lookup_df, "product")), "product cases"
    ) == [("a", 1), ("c", 3)]
    with pytest.raises(ValueError, match="looked up only by"):
        store.current(STOCK, KeyFilter(lookup_df, "cases"))


def test_stale_writer_fails_without_modifying_store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stale_store = Store(spark, str(tmp_path))
    with store.load() as load:
        load.upsert(STOCK, _make_stock_df(spark, a=1))
    with pytest.raises(RuntimeError, match="Another job"), stale_store.load() as load:
        load.upsert(STOCK, _make_stock_df(spark, a=2))
    assert values(store.current(STOCK), "cases") == [1]


def test_save_table_replaces_atomically_without_modifying_existing_files(
    spark, tmp_path
):
    save_table(spark.range(3), str(tmp_path), "numbers")
    initial_mtimes = get_modification_times(tmp_path)
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        save_table(
            spark.range(1).selectExpr("bigint(raise_error('on purpose')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert values(read_table(spark, str(tmp_path), "numbers"), "id") == [0, 1, 2]
    save_table(spark.range(7, 8), str(tmp_path), "numbers")
    assert values(read_table(spark, str(tmp_path), "numbers"), "id") == [7]
    assert initial_mtimes.items() <= get_modification_times(tmp_path).items()
