"""Results stay exact when one key holds a third of all rows and adaptive execution splits it."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality, sales
from salesmart.sources.tables import load_tables

from sql_check import assert_same_rows, duckdb_over

FORCE_SPLITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def hot_tables(spark, data_root, workdir):
    """The sf0.01 tables with a third of all order lines moved to one product."""
    tables = load_tables(spark, os.path.join(data_root, "sf0.01"))
    hot = (tables["products"].join(tables["category_translations"], "product_category_name")
           .select("product_id").orderBy("product_id").first()[0])
    items = tables["order_items"].withColumn(
        "product_id",
        F.when(F.abs(F.xxhash64("order_id", "order_item_id")) % 3 == 0, F.lit(hot))
        .otherwise(F.col("product_id")),
    )
    folder = os.path.join(workdir, "hot")
    for name, df in {**tables, "order_items": items}.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture()
def forced_splits(spark):
    before = {k: spark.conf.get(k, None) for k in FORCE_SPLITS}
    for k, v in FORCE_SPLITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_weekly_sales_with_a_hot_product(spark, hot_tables, forced_splits):
    tables = load_tables(spark, hot_tables)
    con = duckdb_over(hot_tables)
    assert_same_rows(sales.weekly_sales_from(tables).collect(),
                     con.execute(sales.WEEKLY_SALES_SQL).fetchall(), rel=1e-7, abs_=1e-7)
    facts = sales.sales_facts(tables["purchase_orders"], tables["order_items"],
                              tables["products"], tables["category_translations"],
                              tables["customers"])
    assert_same_rows(facts.collect(), con.execute(sales.SALES_FACTS_SQL).fetchall(),
                     rel=1e-7, abs_=1e-7)


def test_a_copy_group_holding_a_third_of_rows(spark, data_root, forced_splits):
    orders = load_tables(spark, os.path.join(data_root, "sf0.01"))["purchase_orders"]
    copy = orders.where(F.col("order_status") == "delivered").limit(1)
    n = orders.count() // 2
    heavy = orders.unionByName(
        copy.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_k"))
    valid, quarantined = quality.validate_orders(heavy)
    repeats = quarantined.where(F.col("reason") == "repeated_row")
    assert repeats.join(copy.select("order_id"), "order_id").count() >= n
    assert valid.count() + quarantined.count() == heavy.count()


def test_adaptive_execution_splits_the_hot_product(spark, data_root, forced_splits):
    tables = load_tables(spark, os.path.join(data_root, "sf0.1"))
    hot = (tables["products"].join(tables["category_translations"], "product_category_name")
           .select("product_id").orderBy("product_id").first()[0])
    items = tables["order_items"].withColumn(
        "product_id",
        F.when(F.abs(F.xxhash64("order_id", "order_item_id")) % 3 == 0, F.lit(hot))
        .otherwise(F.col("product_id")),
    )
    facts = sales.sales_facts(tables["purchase_orders"], items, tables["products"],
                              tables["category_translations"], tables["customers"])
    rows = facts.collect()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [product_id" in plan
    hot_rows = [r for r in rows if r.product_id == hot]
    assert len(hot_rows) > len(rows) / 4
