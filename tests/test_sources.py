"""Round trips through delimited files: header repair, padding, quoting, dates, amounts."""

import csv
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cohortlake.plans import etl
from cohortlake.schemas import RAW_VOCABULARY_SCHEMAS
from cohortlake.sources import extracts as ext
from cohortlake.sources import records, sinks
from cohortlake.sources import vocabulary as vocab_src


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_dedupe_header_strips_quotes_and_keeps_first():
    assert ext.dedupe_header(['"Id"', "NAME", "id", '"NAME"', "X"]) == [(0, "Id"), (1, "NAME"), (4, "X")]


def test_delimited_extract_pads_short_rows_and_keeps_quoted_commas(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # made-up patient rows for the test
    write_text(f"{d}/patients.csv",
               '"Id","BIRTHDATE","GENDER","GENDER","CITY"\n'
               'p1,1950-02-28,F,x,"Springfield, North"\n'
               'p2,not-a-date,M\n')
    df = ext.conform_extract(ext.read_delimited(spark, f"{d}/patients.csv"), "patients")
    rows = {r["Id"]: r for r in df.collect()}
    assert rows["p1"]["CITY"] == "Springfield, North" and rows["p1"]["GENDER"] == "F"
    assert str(rows["p1"]["BIRTHDATE"]) == "1950-02-28"
    assert rows["p2"]["BIRTHDATE"] is None and rows["p2"]["CITY"] is None
    assert df.count() == 2


def test_load_staging_requires_patients_and_skips_missing_extracts(spark):
    d = tempfile.mkdtemp(prefix="stage-")
    write_text(f"{d}/patients.csv", "Id,BIRTHDATE\np1,1950-01-01\n")
    tables = etl.load_staging(spark, f"file:{d}", fmt="csv")
    assert set(tables) == {"patients"}
    empty = tempfile.mkdtemp(prefix="stage-empty-")
    try:
        etl.load_staging(spark, f"file:{empty}", fmt="csv")
        raise AssertionError("a missing patients extract must fail")
    except ext.LoadError:
        pass


def test_vocabulary_tsv_keeps_leading_quotes_and_rejects_bad_dates(spark):
    d = tempfile.mkdtemp(prefix="tsv-")
    cols = [f.name for f in RAW_VOCABULARY_SCHEMAS["concept"].fields]
    lines = ["\t".join(cols),
             "\t".join(["1", '"Quoted name', "D", "SNOMED", "C", "S", "111", "20200101", "20991231", ""]),
             "\t".join(["2", "Bad date", "D", "SNOMED", "C", "S", "222", "20230230", "20991231", ""]),
             "\t".join(["3", "Short row", "D", "SNOMED"])]
    write_text(f"{d}/concept.csv", "\n".join(lines) + "\n")
    raw = vocab_src.read_vocabulary_text(spark, f"{d}/concept.csv", "concept")
    assert raw.count() == 3
    loaded, rejected = vocab_src.conform_vocabulary(raw, "concept")
    assert [r["concept_name"] for r in loaded.collect()] == ['"Quoted name']
    assert sorted(r["concept_id"] for r in rejected.collect()) == [2, 3]


def test_amounts_out_of_range_become_null_without_rejecting(spark):
    rows = [(1, 2, "12.5", 9, "20200101", "20991231"), (1, 3, "1" + "0" * 40, 9, "20200101", "20991231"),
            (1, 4, "", 9, "20200101", "20991231"), (1, 5, "abc", 9, "20200101", "20991231")]
    df = spark.createDataFrame(rows, RAW_VOCABULARY_SCHEMAS["drug_strength"])
    loaded, rejected = vocab_src.conform_vocabulary(df, "drug_strength")
    assert rejected.count() == 0
    got = {r["ingredient_concept_id"]: r["amount_value"] for r in loaded.collect()}
    assert float(got[2]) == 12.5 and got[3] is None and got[4] is None and got[5] is None


def test_results_csv_has_header_when_empty_and_writes_na(spark):
    d = tempfile.mkdtemp(prefix="res-")
    schema = "person_id bigint, marker string, value double"
    sinks.write_results_csv(spark.createDataFrame([], schema), f"{d}/empty.csv")
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(f"{d}/empty.csv/part-*")))
    assert text.strip() == "person_id,marker,value"
    sinks.write_results_csv(spark.createDataFrame([(1, None, 2.0)], schema), f"{d}/one.csv")
    back = sinks.read_results_csv(spark, f"{d}/one.csv", schema)
    assert back.collect()[0]["marker"] is None
    raw = spark.read.text(f"{d}/one.csv").where(F.col("value").contains("NA")).count()
    assert raw == 1


def test_merge_batches_aligns_columns_by_name(spark):
    a = spark.createDataFrame([("p1", "F")], "Id string, GENDER string")
    b = spark.createDataFrame([("M", "p2")], "GENDER string, Id string")
    merged = ext.merge_batches([{"patients": a}, {"patients": b, "extra": a}])
    assert sorted(tuple(r) for r in merged["patients"].collect()) == [("p1", "F"), ("p2", "M")]
    assert merged["extra"].count() == 1


def test_vocabulary_folder_skips_missing_files(spark):
    d = tempfile.mkdtemp(prefix="vocab-")
    cols = [f.name for f in RAW_VOCABULARY_SCHEMAS["concept_ancestor"].fields]
    write_text(f"{d}/CONCEPT_ANCESTOR.csv", "\t".join(cols) + "\n1\t2\t1\t1\n")
    tables = vocab_src.read_vocabulary_folder(spark, f"file:{d}")
    assert set(tables) == {"concept_ancestor"}
    assert tables["concept_ancestor"].first()["descendant_concept_id"] == 2


def test_read_batches_merges_folders_and_skips_missing(spark):
    a, b = tempfile.mkdtemp(prefix="batch-a-"), tempfile.mkdtemp(prefix="batch-b-")
    write_text(f"{a}/patients.csv", "Id,GENDER\np1,F\n")
    write_text(f"{b}/patients.csv", "GENDER,Id\nF,p1\n")
    write_text(f"{b}/conditions.csv", "PATIENT,CODE\np1,x\n")
    merged = ext.read_batches(spark, [f"file:{a}", f"file:{b}"], ["patients", "conditions"])
    assert sorted(tuple(r) for r in merged["patients"].collect()) == [("p1", "F"), ("p1", "F")]
    assert merged["conditions"].count() == 1


def test_records_span_lines_and_blocks(spark):
    """Random files read in tiny blocks give the records that the csv module reads."""
    rng = random.Random(2)
    folder = tempfile.mkdtemp(prefix="records-")
    expected = Counter()
    for number in range(3):
        rows = [[rng.choice(["", "a", "b,c", 'say "x"', "two\nlines", "\n\n\n" * 40, '"', "é\r\n", " z "]) + str(k)
                 for _ in range(rng.randint(1, 3))] for k in range(60)]
        with open(f"{folder}/{number}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=["\n", "\r\n"][number % 2])
            writer.writerows([["first\nheader", "B"], *rows])
        expected.update(map(tuple, rows))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("64b", "1000b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b")
            got = records.read_fields(spark, folder).collect()
            assert all(r.complete for r in got) and Counter(tuple(r.fields) for r in got) == expected
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_fields_keep_null_and_empty_text_apart():
    assert records.split_fields('a,,"",") ""x"" ,y",') == ["a", None, "", ') "x" ,y', None]
    assert records.split_fields("a,,b") == ["a", None, "b"] and records.split_fields('""') == [""]


def test_damaged_records_are_set_aside_with_their_reason(spark):
    folder = tempfile.mkdtemp(prefix="damaged-")
    # made-up condition records
    write_text(f"{folder}/conditions.csv",
               'START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n2010-01-01,,p1,,1,"two\nlines"\n2010-01-02,,p2\n'
               'unknown,,p3,,1,x\n2010-01-03,,p4,,1,x,\n\n2010-01-04,,p5,,1,"open\n')
    loaded = etl.load_records(spark, f"{folder}/conditions.csv", "conditions", f"{folder}/out")
    assert sorted((r.PATIENT, r.ENCOUNTER, r.DESCRIPTION) for r in loaded.collect()) == [("p1", None, "two\nlines"), ("p2", None, None)]
    rejected = {tuple(r) for r in spark.read.parquet(f"{folder}/out/rejected").collect()}
    assert rejected == {("unknown,,p3,,1,x", "START is no date"), ("2010-01-03,,p4,,1,x,", "more than 6 fields"),
                        ('2010-01-04,,p5,,1,"open', "a quote is never closed")}
    assert tuple(spark.read.parquet(f"{folder}/out/report").first()) == (5, 2, 3)
