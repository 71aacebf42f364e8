"""Properties against brute force: SCD1 for any batching and order, complementary quality splits."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestflow.operators.cdc import current_rows
from ingestflow.operators.quality import quarantine_split
from tests.test_streaming import SCHEMA, SPEC

ROW = st.tuples(st.sampled_from(["e1", "e2", "e3", None]), st.sampled_from(["p1", "p2", None]),
                st.one_of(st.none(), st.integers(-5, 5)), st.integers(1, 4), st.integers(1, 3))


def _rows(spec_rows):
    out = []
    for key, patient, cost, day, ingest in spec_rows:
        t = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        meta = (f"/landing/visits/f{day}.csv", f"f{day}.csv", 1, 0, 1, t)
        out.append((meta, dt.datetime(2024, 2, ingest, tzinfo=dt.timezone.utc), key, patient, cost))
    return out


def brute_force(rows):
    """Newest version per key by (file time, file path, ingest time, row), NULL lowest, valid rows only."""
    def sort_key(r):
        meta, ingest, key, patient, cost = r
        return (meta[5], meta[0], ingest, (key is not None, key or ""), (patient is not None, patient or ""),
                (cost is not None, cost if cost is not None else 0))
    best = {}
    for r in rows:
        if r[3] is None:
            continue
        if r[2] not in best or sort_key(r) > sort_key(best[r[2]]):
            best[r[2]] = r
    return {(r[2], r[3], r[4]) for r in best.values()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=12), st.integers(1, 4), st.integers(0, 1000))
def test_current_rows_match_brute_force(spark, rows, parts, seed):
    data = _rows(rows)
    df = spark.createDataFrame(data, SCHEMA).repartition(parts).orderBy(F.rand(seed))
    got = {tuple(r) for r in current_rows(df, SPEC).collect()}
    assert got == brute_force(data)
    valid, rejected = quarantine_split(df, SPEC.rules)
    assert valid.count() + rejected.count() == len(data)
    assert rejected.filter("patient IS NOT NULL").count() == 0


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'xé1')), max_size=6)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=8), st.booleans())
def test_positional_parse_matches_python_csv(spark, records, crlf):
    import csv
    import io

    from pyspark.sql import types as T

    from ingestflow.operators.parse import parse_stage
    from ingestflow.specs import Column as SpecColumn
    from ingestflow.specs import TableSpec

    spec = TableSpec(name="t", columns=tuple(SpecColumn(f"c{i}", T.StringType()) for i in range(4)))
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue() + ("\r" if crlf else ""))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r["i"]: tuple(r)[1:] for r in parse_stage(df, spec, keep=("i",)).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line.rstrip("\r")])) if line.rstrip("\r") else []
        want = (want + [None] * 4)[:4]
        assert got[i] == tuple(v if v != "" else None for v in want), (line, got[i])
