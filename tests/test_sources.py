import os

import pytest
from pyspark.errors import AnalysisException

from salesmart.schemas import WEEK, schema_of, weekly_sales_schema
from salesmart.sources import csv as csv_io
from salesmart.sources.tables import load_tables, read_table, table_row_counts

from made_up_tables import EDGE_EXPECTED


def _write(path, text, bom=False):
    with open(path, "wb") as f:
        if bom:
            f.write(b"\xef\xbb\xbf")
        f.write(text.encode("utf-8"))


def test_typed_csv_binds_by_position(spark, workdir):
    path = os.path.join(workdir, "customers.csv")
    # Made-up rows: a BOM, swapped header names, a zip prefix with a leading zero, a quoted line
    # break, a short row, a long row and no final newline.
    _write(path, (
        "customer_state,customer_city,x,y,z\n"
        'c1,u1,01234,"porto\nitago",PE\n'
        "c2,u2,55555\n"
        "c3,u3,77777,recife,PE,extra"
    ), bom=True)
    rows = csv_io.read_csv_table(spark, path, "customers", multiLine="true").orderBy(
        "customer_id").collect()
    assert [r.customer_id for r in rows] == ["c1", "c2", "c3"]
    assert rows[0].customer_zip_code_prefix == "01234"
    assert rows[0].customer_city == "porto\nitago"
    assert rows[1].customer_city is None and rows[1].customer_state is None
    assert rows[2].customer_state == "PE"


def test_unparsable_number_becomes_null(spark, workdir):
    path = os.path.join(workdir, "items.csv")
    _write(path, "h1,h2,h3,h4,h5,h6,h7\no1,x,p1,s1,2024-01-01 10:00:00,abc,1.5\n")
    row = csv_io.read_csv_table(spark, path, "order_items").first()
    assert row.order_item_id is None and row.price is None and row.freight_value == 1.5


def test_payments_keep_amount_text(spark, workdir):
    path = os.path.join(workdir, "payments.csv")
    # Made-up amounts in the odd forms the payments export carries.
    _write(path, 'a,b,c,d,e\no1,1,voucher,1,"12,50"\no1,2,boleto,1,N/A\no2,1,boleto,1,""\n'
                 "o3,1,boleto,1,\n")
    rows = csv_io.scan_payments_csv(spark, path).orderBy("order_id", "payment_sequential").collect()
    assert [r.payment_value for r in rows] == ["12,50", "N/A", "", None]


def test_missing_location_fails(spark, workdir):
    with pytest.raises(AnalysisException):
        read_table(spark, os.path.join(workdir, "absent"), "purchase_orders")
    with pytest.raises(AnalysisException):
        csv_io.read_csv_table(spark, os.path.join(workdir, "absent.csv"),
                              "purchase_orders").count()


def test_untyped_scan_infers_and_reads_text(spark, workdir):
    path = os.path.join(workdir, "sellers.csv")
    _write(path, "seller_id,seller_zip_code_prefix\ns1,01234\n")
    inferred = csv_io.scan_untyped_csv(spark, path, infer=True)
    text = csv_io.scan_untyped_csv(spark, path, infer=False)
    assert dict(inferred.dtypes)["seller_zip_code_prefix"] == "int"
    assert text.first().seller_zip_code_prefix == "01234"


def test_untyped_scan_keeps_line_breaks_inside_fields(spark, workdir):
    path = os.path.join(workdir, "reviews")
    message = "chegou bem\r\nmas tarde\n\n, \"sim\""
    rows = [("r1", "o1", 4, None, message, None, None), ("r2", "o2", 5, "", "ok", None, None)]
    reviews = spark.createDataFrame(rows, schema_of("reviews"))
    csv_io.write_csv_table(reviews, path)
    found = csv_io.scan_untyped_csv(spark, path, infer=True, multi_line=True)
    assert dict(found.dtypes)["review_score"] == "int"
    assert {(r.review_id, r.review_comment_message) for r in found.collect()} == {
        ("r1", message), ("r2", "ok")}


def test_row_counts_and_declared_schema(spark, small_tables):
    tables = load_tables(spark, small_tables)
    counts = {r.table_name: r.rows for r in table_row_counts(tables).collect()}
    assert set(counts) == set(tables)
    assert counts["category_translations"] == 42
    assert tables["order_items"].dtypes[1] == ("order_item_id", "int")


def _weekly_frame(spark):
    return spark.createDataFrame(EDGE_EXPECTED, weekly_sales_schema())


def test_csv_write_keeps_null_empty_and_spaces(spark, workdir):
    from salesmart.plans.exports import same_multiset

    # Made-up text values: empty versus NULL, padding, quotes, a comma, line breaks and an emoji.
    rows = [("r1", "o1", 5, None, "", None, None), ("r2", "o1", 1, " a ", 'say "hi", ok', None,
            None), ("r3", "o2", None, "x", "line\r\nbreak \U0001F600", None, None)]
    df = spark.createDataFrame(rows, "review_id STRING, order_id STRING, review_score INT, "
                               "review_comment_title STRING, review_comment_message STRING, "
                               "review_creation_date TIMESTAMP_NTZ, "
                               "review_answer_timestamp TIMESTAMP_NTZ")
    path = os.path.join(workdir, "reviews")
    csv_io.write_csv_table(df, path)
    back = csv_io.read_csv_table(spark, path, "reviews")
    assert same_multiset(df, back).first().same_rows


def test_csv_round_trip_reads_each_file_once_and_counts_odd_rows(spark, workdir):
    from salesmart.plans.exports import csv_round_trip, same_multiset
    from salesmart.schemas import schema_of

    # Made-up sellers: a repeated row, a row without any value, and an empty text.
    rows = [("s1", "01001", "recife", "PE")] * 2 + [(None,) * 4, ("s2", "", None, "BA")]
    sellers = spark.createDataFrame(rows, schema_of("sellers"))
    empty = spark.createDataFrame([], schema_of("customers"))
    got = csv_round_trip(spark, {"sellers": sellers, "customers": empty}, workdir)
    assert sorted(map(tuple, got.collect())) == [("customers", 0, 0, True), ("sellers", 4, 4, True)]
    assert [t for _, t in got.dtypes] == ["string", "bigint", "bigint", "boolean"]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" csv") == 2 and "scalar-subquery" not in plan
    fewer = same_multiset(sellers, sellers.distinct()).first()
    assert (fewer.same_rows, fewer.surplus) == (False, 1)


def test_job_files_are_sorted_in_series_order(spark, small_tables, workdir):
    import pyarrow.parquet as pq

    from salesmart.plans.job import weekly_sales_job
    from salesmart.schemas import SERIES_ORDER

    out = os.path.join(workdir, "job")
    weekly_sales_job(spark, small_tables, out)
    checked = 0
    for folder in sorted(os.listdir(out)):
        if not folder.startswith(WEEK):
            continue
        for name in os.listdir(os.path.join(out, folder)):
            if not name.endswith(".parquet"):
                continue
            rows = pq.read_table(os.path.join(out, folder, name)).to_pylist()
            keys = [tuple((r[c] is not None, r[c] or "") for c in SERIES_ORDER if c != WEEK)
                    for r in rows]
            assert keys == sorted(keys)
            checked += 1
    assert checked > 0


def test_command_line_runner_stores_a_job_result(spark, small_tables, workdir):
    from salesmart.plans import run

    assert {"weekly_sales", "partition_skew", "csv_round_trip"} <= set(run.job_names())
    out = os.path.join(workdir, "skew")
    run.main(["partition_skew", small_tables, out])
    stored = spark.read.parquet(out)
    assert stored.count() == 4 and "skew" in stored.columns


def test_job_entry_point_writes_week_folders(spark, small_tables, workdir):
    from salesmart.plans import job

    out = os.path.join(workdir, "weekly")
    job.main(["--input", small_tables, "--output", out])
    assert any(f.startswith(f"{WEEK}=") for f in os.listdir(out))
    again = os.path.join(workdir, "by_category")
    job.main(["--input", small_tables, "--output", again,
              "--partition-by", "product_category_name_english"])
    assert any(f.startswith("product_category_name_english=") for f in os.listdir(again))


def test_a_large_orders_file_is_read_by_several_tasks(spark, workdir):
    path = os.path.join(workdir, "purchase_orders.csv")
    row = "o,c,delivered,2024-01-01 10:00:00,,,,2024-01-09 00:00:00\n"
    _write(path, "a,b,c,d,e,f,g,h\n" + row * 200_000)
    orders = csv_io.read_csv_table(spark, path, "purchase_orders")
    assert orders.rdd.getNumPartitions() > 1
    assert orders.count() == 200_000
