"""Parsing, CSV export round trips, clustered writes and SQL functions on small inputs."""

from pyspark.sql import functions as F

from ingestflow.functions.requests import register_functions
from ingestflow.operators.parse import field_count, parse_stage
from ingestflow.plans import pipelines
from ingestflow.sources.sinks import clustered_write
from ingestflow.specs import bundled_spec
from ingestflow.storage import read_table


def test_parse_stage_edge_cases(spark):
    spec = bundled_spec("conditions")
    # made-up condition lines for the test
    lines = ['2024-01-05,,p1,e1,SNOMED,0042,"Fever, high"',       # quoted comma, leading-zero code
             '2024-02-30,2024-03-01,p2,e2,SNOMED,7,"say ""hi"""\r',  # impossible date, doubled quote, CRLF
             '2024-01-05,,p3',                                      # too few fields
             '2024-01-05,,p4,e4,S,1,d,extra,more',                  # too many fields
             '',                                                     # blank line
             ' 2024-01-05 ,,  p5 ,e5,S,1,d']                         # padded values
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = parse_stage(df, spec, keep=()).collect()
    assert got[0]["condition_code"] == "0042" and got[0]["code_description"] == "Fever, high"
    assert got[1]["condition_start_date"] is None and got[1]["code_description"] == 'say "hi"'
    assert got[2]["patient_id"] == "p3" and got[2]["encounter_id"] is None
    assert got[3]["code_description"] == "d"
    assert all(v is None for v in got[4])
    assert got[5]["patient_id"] == "  p5 "
    counts = [r[0] for r in df.select(field_count(F.regexp_replace("value", "\r$", ""))).collect()]
    assert counts == [7, 7, 3, 9, 1, 7]


def test_csv_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    report = {r["entity"]: r for r in pipelines.run_csv_export(spark, sf001, out=out).collect()}
    from ingestflow.sources.sinks import read_exported_csv

    (run,) = [d for d in (tmp_path / "export").iterdir()]
    for entity in ("encounters", "claims_transactions", "patients"):
        spec = bundled_spec(entity)
        src = read_table(spark, sf001, entity).select(*spec.column_names)
        back = read_exported_csv(spark, str(run / entity), spec.schema)
        assert report[entity]["rows_written"] == src.count()
        assert report[entity]["header"] == ",".join(spec.column_names)
        assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_clustered_write_keeps_files_together(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "raw_lines")
    path = str(tmp_path / "clustered")
    clustered_write(lines, path, ["file_metadata.file_path"])
    back = spark.read.parquet(path).withColumn("part", F.input_file_name())
    spread = back.groupBy("file_metadata.file_path").agg(F.countDistinct("part").alias("n")).agg(F.max("n")).first()[0]
    files = lines.select("file_metadata.file_path").distinct().count()
    parts = back.select("part").distinct().count()
    assert back.count() == lines.count()
    assert spread <= 2 and parts <= files + 8


def test_sql_functions_with_named_arguments(spark):
    register_functions(spark, tables="catalog/tables")
    r = spark.sql("""SELECT api_get(resource => 'jobs', endpoint => 'https://h.example/api', path_parameters => array('a', NULL, 'b'),
                                    query_parameters => array(), body => '{"b": 1, "a": [1, 2]}') AS g,
                            api_get_table(endpoint => 'https://h.example/api', full_name => 'main.s.t',
                                          query_parameters => array('x=1', 'y=2')) AS t,
                            api_delete(endpoint => 'e', resource => 'r', path_parameters => NULL,
                                       query_parameters => NULL, body => '{bad') AS d""").first()
    assert r["g"]["method"] == "GET" and r["g"]["path"] == "https://h.example/api/jobs/a/b?"
    assert r["g"]["json"] == '{"b":1,"a":[1,2]}'
    assert r["t"]["path"] == "https://h.example/api/catalog/tables/main.s.t?x=1&y=2"
    assert r["d"]["path"] == "e/r" and r["d"]["json"] is None
