"""Every job runs on raw tables that hold no rows and returns an empty or zero-count result."""

import os

import pytest

from salesmart.plans import catalog
from salesmart.plans.run import job_names
from salesmart.schemas import RAW_TABLES, SIDE_COLUMNS, schema_of


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in (*RAW_TABLES, *SIDE_COLUMNS):
        spark.createDataFrame([], schema_of(table)).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder


# Reports that keep one row per table, relation, stage, key set or grouping even without data.
FIXED_ROWS = {
    "load_tables": 5, "null_profile": 52, "duplicate_row_report": 9,
    "referential_integrity_report": 9, "dedupe_raw_tables": 9, "csv_round_trip": 9,
    "stage_row_counts": 6, "partition_skew": 4, "group_size_summary": 2,
    "approx_partition_skew": 1,
}
@pytest.mark.parametrize("name", job_names())
def test_job_on_empty_tables(spark, empty_tables, name):
    rows = getattr(catalog, name)(spark, empty_tables).collect()
    assert len(rows) == FIXED_ROWS.get(name, 0)
