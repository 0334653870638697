"""The name registry: who is unnamed, and registering them without renaming anyone."""

from pyspark.sql import functions as F

from lapwise.functions.pseudonym import FIRST_NAMES, pseudonym
from lapwise.operators import registry
from lapwise.plans import jobs
from lapwise.sources import tables

from .golden import passing, passings_of


def test_registration_keeps_existing_rows_and_adds_each_new_id_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    names = tables.read_names(spark, data_dir)
    after = jobs.transponder_registration(spark, data_dir)
    existing = {r.transponder_id: r.name for r in names.collect()}
    rows = after.collect()
    assert len({r.transponder_id for r in rows}) == len(rows)
    for r in rows:
        if r.transponder_id in existing:
            assert not r.is_new and r.name == existing[r.transponder_id]
        else:
            assert r.is_new and r.name in FIRST_NAMES
    unregistered = {r.transponder_id for r in jobs.unregistered_transponders(spark, data_dir).collect()}
    assert {r.transponder_id for r in rows if r.is_new} == unregistered


def test_registering_again_adds_nothing(spark):
    # Made-up riders; " 7" is a different id from "7" because ids compare as exact text.
    passings = passings_of(spark, [passing(1, "r", "7", "L01", "1", "20"),
                                   passing(2, "r", " 7", "L01", "2", "20"),
                                   passing(3, "r", "  ", "L01", "3", "20")])
    empty = spark.createDataFrame([], tables.REGISTRY_SCHEMA)
    first = registry.register_transponders(passings, empty)
    assert sorted(r.transponder_id for r in first.collect()) == [" 7", "7"]
    second = registry.register_transponders(passings, first.drop("is_new"))
    assert second.where("is_new").count() == 0


def test_pseudonym_is_deterministic(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("transponder_id"))
    a = {r.transponder_id: r.n for r in df.select("transponder_id", pseudonym("transponder_id").alias("n")).collect()}
    b = {r.transponder_id: r.n for r in df.select("transponder_id", pseudonym("transponder_id").alias("n")).collect()}
    assert a == b and all(a.values()) and len(set(a.values())) > 10
