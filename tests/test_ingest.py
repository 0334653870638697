"""Landing the timing export on a schedule: CSV with a header, nothing twice across polls and restarts."""

import glob

from pyspark.sql import functions as F

from lapwise.config import POLLER_HEADER
from lapwise.sources import tables, timing_export
from lapwise.streaming import ingest

from .conftest import rows_of


def test_polls_land_each_record_once(spark, data_root, scratch):
    records = tables.read_timing_records(spark, f"{data_root}/sf0.001")
    records.where(F.col("id") % 2 == 0).write.parquet(f"{scratch}/export/a")
    stream = spark.readStream.schema(tables.TIMING_RECORDS_SCHEMA).option(
        "recursiveFileLookup", "true").parquet(f"{scratch}/export")
    paths = (f"{scratch}/landing", f"{scratch}/records", f"{scratch}/ck")
    first = ingest.timing_record_ingest(stream, *paths, interval="1 second", duration_s=15).count()
    assert first > 0
    # The whole export arrives again, repeats included; only records not landed before are added.
    records.write.parquet(f"{scratch}/export/b")
    landed = ingest.timing_record_ingest(stream, *paths)
    expected = timing_export.canonical_passings(records)
    assert rows_of(landed) == rows_of(expected)
    assert landed.select(*tables.RECORD_FIELDS).distinct().count() == landed.count()
    files = glob.glob(f"{scratch}/landing/batch_id=*/part-*.csv")
    assert files
    for path in files:
        with open(path, encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == ",".join(POLLER_HEADER)
    csv_rows = spark.read.option("header", True).csv(f"{scratch}/landing")
    assert csv_rows.count() == landed.count()
