"""Generic column, join, window, source and sink helpers on small rows built here (all made up)."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from tables import d

from lifemart.functions.columns import (
    argmax_column,
    band_column,
    conform_schema,
    filter_codes,
    filter_patterns,
    filter_period,
    indicator_columns,
    normalize_columns,
    recode_column,
    stamp_period,
    unwrap_record,
)
from lifemart.operators.joins import (
    attach_features,
    attach_in_steps,
    decode_lookup,
    flag_exists,
    join_extreme_rows,
    join_interval,
    join_roles,
    union_all,
    union_distinct,
)
from lifemart.operators.ranking import sorted_lookup
from lifemart.operators.windows import running_min, sequence_events, state_transitions
from lifemart.sources.files import scan_csv_header, scan_latest_dated_file, sql_over_views, write_table
from lifemart.sources.snapshots import scan_csv_typed


def test_normalize_and_conform(spark):
    df = spark.createDataFrame([(1, "x", 2)], "TBL_ID long, TBL_NAME string, Junk int")
    out = normalize_columns(df, strip=["tbl_"], rename={"name": "label"}, drop=["junk"])
    assert out.columns == ["id", "label"]
    schema = StructType([StructField("id", LongType()), StructField("label", StringType()), StructField("on", DateType())])
    conformed = conform_schema(out, schema)
    assert conformed.schema == schema and conformed.collect()[0].on is None


def test_unwrap_record(spark):
    df = spark.sql("SELECT named_struct('a', 1, 'b', NULL) AS rec")
    out = unwrap_record(df, "rec")
    assert out.columns == ["a", "b"] and dict(out.dtypes)["b"] == "string"


def test_filters(spark):
    df = spark.createDataFrame([("A", "Verbal note", d("2001-04-30")), ("B", "ok", d("2200-01-01")), (None, "TEMP", d("2000-01-01"))],
                               "code string, txt string, on date")
    assert filter_codes(df, "code", include=["A", "B"], exclude=["B"]).count() == 1
    assert filter_codes(df, "code", exclude=["A"], keep_null=True).count() == 2
    assert filter_patterns(df, "txt", ["%verbal%", "temp%"], case_insensitive=True).count() == 2
    assert filter_period(df, "on", "2001-04-30", back_months=12, sentinel="2200-01-01").count() == 1


def test_column_builders(spark):
    df = spark.createDataFrame([("1", 5.0, 1.0, 2.0), ("9", 25.0, 3.0, 3.0)], "code string, v double, a double, b double")
    out = indicator_columns(df, "code", {"is_one": ["1"]}).select(
        "is_one",
        band_column(F.col("v"), [0, 10, 20, 30], ["low", "mid", "high"]).alias("band"),
        recode_column(F.col("code"), {"1": "one"}, "other").alias("label"),
        argmax_column(["a", "b"]).alias("top"),
    )
    assert [tuple(r) for r in out.collect()] == [(1, "low", "one", "b"), (0, "high", "other", "a")]
    stamped = stamp_period(df, "2001-04-15").select("month_end", "month_end_3", "period_key").first()
    assert (stamped.month_end, stamped.month_end_3, stamped.period_key) == (d("2001-04-30"), d("2001-01-31"), "200104")


def test_joins(spark):
    facts = spark.createDataFrame([(1, "x1", d("2001-01-10")), (2, "x2", d("2001-05-01"))], "k long, code string, at date")
    codes = spark.createDataFrame([("d1", "x1", "one"), ("d2", "x1", "uno")], "domain string, code string, description string")
    assert [r.label for r in decode_lookup(facts, codes, "d1", F.col("code"), "label").orderBy("k").collect()] == ["one", None]
    spans = spark.createDataFrame([(1, d("2001-01-01"), None), (2, d("2001-01-01"), d("2001-02-01"))], "k long, lo date, hi date")
    assert [r.k for r in join_interval(facts, spans, "k", "at", "lo", "hi").collect()] == [1]
    vals = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, None)], "k long, v int")
    assert join_extreme_rows(vals, "k", "v").count() == 2
    assert [r.has for r in flag_exists(facts, spans.where("k = 2"), "k", "k", "has").orderBy("k").collect()] == [0, 1]
    agents = spark.createDataFrame([(7, "AG"), (8, "BK")], "agent_id long, channel string")
    pols = spark.createDataFrame([(1, 7, 8)], "policy_id long, writer_id long, servicer_id long")
    roles = join_roles(pols, agents, "agent_id", {"writer_id": "writer", "servicer_id": "servicer"}, ["channel"]).first()
    assert (roles.writer_channel, roles.servicer_channel) == ("AG", "BK")
    a = spark.createDataFrame([(1, "x")], "k long, s string")
    b = spark.createDataFrame([(1,)], "k long")
    assert union_all([a, a, b]).count() == 3 and union_distinct([a, a, b]).count() == 2


def test_blocks_attached_in_steps(spark):
    spine = spark.createDataFrame([(1,), (1,), (4,), (None,)], "k long")
    blocks = [spark.range(i).select(F.col("id").alias("k"), F.lit(i).alias(f"b{i}")) for i in range(1, 6)]
    stepped, whole = attach_in_steps(spine, blocks, "k", at_once=2), attach_features(spine, blocks, "k")
    assert stepped.columns == whole.columns
    assert sorted(map(str, stepped.collect())) == sorted(map(str, whole.collect()))


def test_windows(spark):
    df = spark.createDataFrame([(1, 1, 5, "L"), (1, 2, 3, "I"), (1, 3, 4, "L")], "k long, t int, v int, s string")
    seq = sequence_events(df, "k", [F.col("t")])
    assert [r.is_first for r in seq.orderBy("t").collect()] == [1, 0, 0]
    assert [r.m for r in running_min(df, "k", [F.col("t")], "v", "m").orderBy("t").collect()] == [5, 3, 3]
    tr = state_transitions(df, "k", [F.col("t")], "s", "t").orderBy("t").collect()
    assert [(r.prev_s, r.prev_t) for r in tr] == [(None, None), ("L", 1), ("I", 2)]
    top = sorted_lookup(df, F.col("k") == 1, [F.col("v").desc()], 2).collect()
    assert [r.v for r in top] == [5, 4]


def test_files_and_tables(spark, scratch):
    folder = os.path.join(scratch, "feeds")
    os.makedirs(folder)
    # Made-up score files with a month in the name; the one after the reporting month must be skipped.
    for name, rows in (("scores_202102.csv", "1,0.1\n"), ("scores_202103.csv", "1,0.2\n2,0.3\n"),
                       ("scores_202105.csv", "1,0.9\n"), ("scores.csv", "1,0.5\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("id,score\n" + rows)
    latest = scan_latest_dated_file(spark, os.path.join(folder, "*.csv"), "2021-04-30")
    assert sorted((r.id, r.score) for r in latest.collect()) == [("1", "0.2"), ("2", "0.3")]
    assert scan_csv_header(spark, os.path.join(folder, "scores_202103.csv")).count() == 2
    typed = scan_csv_typed(spark, os.path.join(folder, "scores_202103.csv"), "id long, score double")
    assert typed.count() == 2
    with open(os.path.join(folder, "bad.csv"), "w") as fh:
        fh.write("id,score\n1,0.1\n2,high\n")  # made up: a value that is no number
    assert [r.id for r in scan_csv_typed(spark, os.path.join(folder, "bad.csv"), "id long, score double").select("id").collect()] == [1]
    got = sql_over_views(spark, {"s": typed}, "SELECT count(*) AS n FROM s WHERE score > :x", {"x": 0.25}).first().n
    assert got == 1
    out = os.path.join(scratch, "orc")
    df = spark.createDataFrame([(d("2001-01-31"), 1)], "image_date date, k long")
    write_table(df, out)
    write_table(df, out)
    assert spark.read.orc(out).count() == 1
