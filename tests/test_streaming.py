"""Delivery landing: new files are landed once, and a rerun skips files already landed."""

import os
import uuid

from pyspark.sql import functions as F

from weightwise.session import work_root
from weightwise.streaming.deliveries import land_deliveries


def test_landing_is_incremental_and_exact(spark, medium_dir):
    root = f"{work_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    ledger = spark.read.parquet(os.path.join(medium_dir, "ce_expenditures.parquet"))
    quarters = sorted(r.file_qtr for r in ledger.select("file_qtr").distinct().collect())
    first, second = quarters[:3], quarters[3:6]
    for q in first:
        ledger.where(F.col("file_qtr") == q).write.parquet(f"{landing}/q{q}")
    landed = land_deliveries(spark, landing, "ce_expenditures", out, ckpt)
    assert landed.count() == ledger.where(F.col("file_qtr").isin(first)).count()
    for q in second:
        ledger.where(F.col("file_qtr") == q).write.parquet(f"{landing}/q{q}")
    landed = land_deliveries(spark, landing, "ce_expenditures", out, ckpt)
    expected = ledger.where(F.col("file_qtr").isin(first + second))
    assert landed.count() == expected.count()
    assert landed.select(*expected.columns).exceptAll(expected).count() == 0
    again = land_deliveries(spark, landing, "ce_expenditures", out, ckpt)
    assert again.count() == expected.count()
