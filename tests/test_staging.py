"""Staged extracts are replaced batch by batch."""

import datetime as dt

from stockbook.sources.staging import Staging, scratch_folder

FIRST, SECOND, THIRD = (dt.date(2026, 1, d) for d in (5, 6, 7))
SCHEMA = "drop_date date, line_no int, sku string"


def at(hour):
    return dt.datetime(2026, 1, 8, hour)


def test_batches_are_replaced_and_cleared(spark):
    staging = Staging(spark, scratch_folder(spark))
    staging.land("sales", spark.createDataFrame([(FIRST, 1, "A"), (SECOND, 1, "B"), (SECOND, 2, "C"), (THIRD, 1, "D"), (None, 1, "E")], SCHEMA), at(1), "drop_date")
    staging.land("sales", spark.createDataFrame([(SECOND, 1, "F")], SCHEMA), at(2), "drop_date")
    staging.land("sales", spark.createDataFrame([], SCHEMA), at(3), "drop_date", batches=[THIRD])
    got = {(r.drop_date, r.sku, r.loaded_at) for r in staging.read("sales", "drop_date").collect()}
    assert got == {(FIRST, "A", at(1)), (SECOND, "F", at(2)), (None, "E", at(1))}


def test_an_extract_without_batches_is_replaced_whole(spark):
    staging = Staging(spark, scratch_folder(spark))
    staging.land("catalog", spark.createDataFrame([("A",), ("B",)], "sku string"), at(1))
    staging.land("catalog", spark.createDataFrame([("C",)], "sku string"), at(2))
    assert [r.sku for r in staging.read("catalog").collect()] == ["C"]
    staging.land("catalog", spark.createDataFrame([], "sku string"), at(3))
    assert staging.read("catalog").columns == ["sku", "loaded_at"] and staging.read("catalog").count() == 0


def test_a_landing_without_its_batch_list_is_not_seen(spark):
    folder = scratch_folder(spark)
    staging = Staging(spark, folder)
    staging.land("sales", spark.createDataFrame([(FIRST, 1, "A")], SCHEMA), at(1), "drop_date")
    # What a landing leaves that stopped after its rows.
    spark.createDataFrame([(FIRST, 1, "B")], SCHEMA).selectExpr("*", "timestamp_ntz'2026-01-08 02:00:00' as loaded_at").write.parquet(f"{folder}/rows/sales/landing=landing-x")
    assert [r.sku for r in staging.read("sales", "drop_date").collect()] == ["A"]
