"""Tables stored as folders, CSV fields of any length, registries that do not exist yet, and resumed jobs."""

from pyspark.sql import functions as F

from lapwise.functions.parsing import parse_decimal
from lapwise.plans import jobs
from lapwise.sources import recording_csv, tables

from .conftest import rows_of


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    tables.read_passings(spark, source).repartition(3).write.parquet(f"{scratch}/passings.parquet")
    assert rows_of(jobs.stream_running_extremes(spark, scratch)) == rows_of(jobs.stream_running_extremes(spark, source))


def test_a_stream_job_resumes_in_its_folder(spark, data_root, scratch):
    source = tables.read_passings(spark, f"{data_root}/sf0.001")
    half = source.agg(F.percentile("seq", 0.5)).first()[0]
    source.where(F.col("seq") > half).write.parquet(f"{scratch}/passings.parquet")
    names = tables.read_names(spark, f"{data_root}/sf0.001").where("transponder_id is null")
    names.write.parquet(f"{scratch}/transponder_names.parquet")
    jobs.stream_new_transponders(spark, scratch, f"{scratch}/state")
    source.where(F.col("seq") <= half).write.mode("append").parquet(f"{scratch}/passings.parquet")
    found = jobs.stream_new_transponders(spark, scratch, f"{scratch}/state")
    # The older half arrives last; the smallest seq counts all the same.
    expected = source.where("trim(transponder_id) != ''").groupBy("transponder_id").agg(F.min("seq"))
    assert rows_of(found.select("transponder_id", "first_seq")) == rows_of(expected)


def test_registration_without_a_registry(spark, data_root, scratch):
    tables.read_passings(spark, f"{data_root}/sf0.001").write.parquet(f"{scratch}/passings.parquet")
    registered = jobs.transponder_registration(spark, scratch)
    assert registered.count() > 0
    assert registered.where("not is_new or name is null").count() == 0


def test_csv_fields(spark):
    long = "x" * 100_000
    lines = [(",L01,,5", ","), (";L01;;5", ";"), (f'a,"{long},""q""",b', ","), ("", ","), ("a,", ",")]
    fields = spark.createDataFrame(lines, "line string, delimiter string").select(
        recording_csv.split_fields("line", "delimiter")).collect()
    assert [row[0] for row in fields] == [
        ["", "L01", "", "5"], ["", "L01", "", "5"], ["a", f'{long},"q"', "b"], [""], ["a", ""]]


def test_numbers_followed_by_control_characters_are_null_or_parsed(spark):
    texts = spark.createDataFrame([("20\u0085",), (" 20.5 ",), ("x",), (None,)], "t string")
    assert [row[0] for row in texts.select(parse_decimal("t")).collect()][1:] == [20.5, None, None]
