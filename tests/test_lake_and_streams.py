"""Lake layout, incremental export, the warehouse data tests, and streams equal to batch."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.operators import quality, stock, warehouse
from larder.plans import warehouse_jobs
from larder.sources.tables import Tables
from tests.conftest import data_root


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_scan_lake_reads_legacy_files_without_tenant(spark):
    df = warehouse_jobs.scan_lake(spark, data_root("odd"))
    t = Tables(spark, data_root("odd"))
    assert df.count() == t.ledger().count()
    legacy = df.where(F.col("organization_id").isNull()).count()
    assert legacy == t.ledger().where(F.col("organization_id").isNull()).count()


def test_export_runs_cover_every_row_once(spark):
    runs = {r["run"]: r for r in warehouse_jobs.export_incremental(spark, data_root("sf0.001")).collect()}
    total = Tables(spark, data_root("sf0.001")).ledger().count()
    assert runs[1]["mode"] == "full" and runs[2]["mode"] == "incremental"
    assert runs[1]["rows_exported"] + runs[2]["rows_exported"] == total
    assert runs[3]["rows_exported"] == 0 and not runs[3]["checkpoint_updated"]


def test_data_tests_find_planted_faults(spark):
    t = Tables(spark, data_root("sf0.001"))
    fact = warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)
    planted = fact.limit(3).withColumn("quantity", F.lit(None).cast("bigint"))
    results = {r["test_name"]: r["failures"]
               for r in quality.run_data_tests(fact.unionByName(planted), warehouse.dim_products(t.products)).collect()}
    assert results["not_null_quantity"] >= 3
    assert results["unique_event_id"] >= 3


def test_update_state_equals_replay(spark):
    t = Tables(spark, data_root("odd"))
    ledger = t.ledger().where(F.col("organization_id").isNotNull() & F.col("quantity").isNotNull())
    first, rest = ledger.where(F.col("id") % 2 == 0), ledger.where(F.col("id") % 2 == 1)
    folded = stock.update_state(stock.replay_state(first), rest)
    assert sorted(folded.collect()) == sorted(stock.replay_state(ledger).collect())


def _split_table(spark, root: str, name: str, parts: int, order: str) -> str:
    """Copy a stored table into ``parts`` files in ``order`` so a stream reads several batches."""
    out = os.path.join(_fresh(), name)
    rows = spark.read.parquet(f"{root}/{name}.parquet").orderBy(order).collect()
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    size = (len(rows) + parts - 1) // parts
    os.makedirs(out)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{out}/part{i:03d}")
        for f in glob.glob(f"{out}/part{i:03d}/*.parquet"):
            os.rename(f, f"{out}/{i:03d}.parquet")
    return out


def _stream(spark, path: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_feature_store_rebuilds_one_tenant_only(spark):
    from pyspark.sql import functions as F

    from larder.operators import features as feat

    t = Tables(spark, data_root("sf0.001"))
    fact = warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)
    rolled = feat.rolling_demand(feat.daily_features(fact))
    store = os.path.join(_fresh(), "features")
    first = sorted(feat.feature_store(spark, rolled, t.organizations, store).collect())
    # Rebuild tenant 1 from changed rows: its stored rows are replaced, others stay.
    changed = rolled.withColumn("units_sold", F.col("units_sold") + 1000)
    feat.feature_store(spark, changed, t.organizations, store, organization_id=1)
    after = feat.read_feature_store(spark, store).collect()
    assert sorted(r for r in after if r["organization_id"] != 1) == [
        r for r in first if r["organization_id"] != 1
    ]
    tenant1 = [r for r in after if r["organization_id"] == 1]
    assert tenant1 and all(r["units_sold"] >= 1000 for r in tenant1)
    assert len(tenant1) == len([r for r in first if r["organization_id"] == 1])
    pruned = feat.read_feature_store(spark, store, organization_id=2)
    assert pruned.where("organization_id <> 2").count() == 0
