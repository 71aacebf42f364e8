import math

from pyspark.sql import functions as F

from ingestflow.operators import faults
from ingestflow.plans import faults as jobs
from ingestflow.storage import read_table


def _within(changed, eligible, rate):
    if eligible == 0:
        return changed == 0
    tol = 4 * math.sqrt(rate * (1 - rate) / eligible) + 1 / eligible
    return abs(changed / eligible - rate) <= tol


def test_inject_nulls_bound_and_laws(spark, sf001):
    rows = jobs.inject_nulls_report(spark, sf001).collect()
    df = read_table(spark, sf001, "encounters")
    assert {r["column_name"] for r in rows} == {"patient_id", "provider_id"}
    for r in rows:
        assert r["rows"] == df.count()
        assert r["eligible"] == df.filter(F.col(r["column_name"]).isNotNull()).count()
        assert _within(r["nulled"], r["eligible"], 0.05)


def test_injection_independent_of_partitioning(spark, sf001):
    df = read_table(spark, sf001, "encounters")
    a = faults.inject_nulls(df, ["patient_id"], 0.3, seed=7)
    b = faults.inject_nulls(df.repartition(5).orderBy(F.rand(3)), ["patient_id"], 0.3, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rate_zero_and_one(spark, sf001):
    df = read_table(spark, sf001, "encounters")
    assert faults.inject_nulls(df, ["patient_id"], 0.0).filter("patient_id IS NULL").count() == \
        df.filter("patient_id IS NULL").count()
    assert faults.inject_nulls(df, ["patient_id"], 1.0).filter("patient_id IS NOT NULL").count() == 0
    flipped = faults.inject_negatives(df, ["payer_coverage"], 1.0)
    assert flipped.filter("payer_coverage > 0").count() == df.filter("payer_coverage < 0").count()


def test_negatives_keep_other_columns_and_magnitudes(spark, sf001):
    df = read_table(spark, sf001, "claims_transactions")
    neg = faults.inject_negatives(df, ["payments", "amount"], 0.05, seed=1)
    assert neg.count() == df.count()
    key = [c for c in df.columns if c not in ("payments", "amount")]
    a = df.select(*key, F.abs("payments"), F.abs("amount"))
    b = neg.select(*key, F.abs("payments"), F.abs("amount"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for r in jobs.inject_negatives_report(spark, sf001).collect():
        assert _within(r["negated"], r["eligible"], 0.05)


def test_rows_without_copies_stay_where_they_are(spark):
    rows = spark.range(0, 1000, 1, 5).withColumn("at", F.spark_partition_id())
    numbered = faults.number_copies(rows)
    assert numbered.where(F.spark_partition_id() != F.col("at")).count() == 0
    assert numbered.where("_copy = 1").count() == 1000


def test_copies_are_numbered_however_many_rows_have_some(spark, monkeypatch):
    # made-up rows: one text comes three times, NULL twice
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,), ("a",), (None,)], "name string")
    expected = {("a", 1), ("a", 2), ("a", 3), ("b", 1), (None, 1), (None, 2)}
    for most in (faults.MOST_REPEATED, 1):
        monkeypatch.setattr(faults, "MOST_REPEATED", most)
        found = [tuple(r) for r in faults.number_copies(rows).collect()]
        assert len(found) == 6 and set(found) == expected


def test_bad_data_injection_rates_and_copies(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    rep = jobs.bad_data_injection(spark, sf001, out=out).collect()
    assert rep
    for r in rep:
        assert 0.01 <= r["rate"] <= 0.05
        assert r["changed"] <= r["eligible"] <= r["rows"]
    pat = read_table(spark, sf001, "patients")
    copy = spark.read.parquet(f"{out}/patients")
    assert pat.exceptAll(copy).count() == 0 and copy.exceptAll(pat).count() == 0
    assert (tmp_path / "run" / "data_quality_output" / "SUCCESS.txt").exists()


def test_equal_rows_change_on_their_own(spark):
    rows = spark.createDataFrame([("p", 2.0)] * 2000 + [("q", None)], "who string, cost double")
    bad = faults.corrupt(rows, nulls=["who"], negatives=["cost"], rate=0.3, seed=5)
    nulled, negated, both = bad.agg(F.expr("count_if(who IS NULL)"), F.expr("count_if(cost < 0)"),
                                        F.expr("count_if(who IS NULL AND cost < 0)")).first()
    assert bad.columns == ["who", "cost"] and bad.count() == 2001
    assert _within(nulled, 2001, 0.3) and _within(negated, 2000, 0.3) and _within(both, 2000, 0.09)


def test_drill_tells_what_the_rules_catch(spark, request):
    for folder in ("sf001", "odd"):
        rows = {(r.dataset, r.column_name): r for r in jobs.fault_drill(spark, request.getfixturevalue(folder)).collect()}
        assert len(rows) == 6
        for r in rows.values():
            slack = 1 / math.sqrt(r.eligible)
            assert 0.01 - slack <= r.changed / r.eligible <= 0.05 + slack
            if r.fault == "null":
                assert r.action == "drop" and r.failed_after == r.failed_before + r.changed
            elif r.action:
                assert abs(r.failed_after - r.failed_before) <= r.changed
        assert rows["encounters", "payer_coverage"].failed_after is None
        assert rows["medications", "total_cost"].failed_after > rows["medications", "total_cost"].failed_before
