from datetime import datetime

from pyspark.sql import functions as F

from docflow.functions import scalar as X
from docflow.operators import query as Q
from docflow.operators.updates import patch_by_key, replace_element, update_where


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first().x


def test_dates(spark):
    a, b = F.lit("2023-12-31 23:00:00").cast("timestamp"), F.lit("2024-01-01 01:00:00").cast("timestamp")
    assert one(spark, X.date_diff(a, b, "year")) == 1
    assert one(spark, X.date_diff(a, b, "day")) == 1
    assert one(spark, X.date_diff(a, b, "hour")) == 2
    assert one(spark, X.find_date(F.lit("# met 5/10/24 and 1/2/2023"))) == datetime(2024, 5, 10, 11, 59)
    assert one(spark, X.find_date(F.lit("# 13/45/24 bad"))) is None
    assert one(spark, X.find_date(F.lit("no date"))) is None
    assert one(spark, X.parse_timestamp(F.lit("2024-06-14T10:47:15.126Z"))) == datetime(2024, 6, 14, 10, 47, 15, 126000)
    assert one(spark, X.decode_epoch_micros(F.lit(1718708380511452))) == datetime(2024, 6, 18, 10, 59, 40, 511000)


def test_strings_and_versions(spark):
    assert one(spark, X.bump_version(F.lit("1.9"))) == "1.10"
    assert one(spark, X.shift_id(F.lit("M-100"), -50)) == "M-50"
    assert one(spark, X.clean_keys(F.lit("a.b:c@d,e"))) == "a_b-cde"
    assert one(spark, X.clean_counter(F.lit("12*"))) == 12
    assert one(spark, X.derive_sku(F.lit("Big Blue Widget"), F.lit(7), F.lit(42))) == ("BigBlueWidget_42", "Bi-7-42")
    assert one(spark, X.percent(F.lit(1), F.lit(8), 2)) == 12.5
    assert one(spark, X.strip(F.lit("\t x y \n"))) == "x y"


def test_maps_and_arrays(spark):
    a = F.create_map(F.lit("k"), F.lit(1), F.lit("j"), F.lit(2))
    b = F.create_map(F.lit("k"), F.lit(9))
    assert one(spark, X.merge_objects(a, b)) == {"j": 2, "k": 9}
    none = F.lit(None).cast("map<string,int>")
    assert one(spark, X.merge_objects(a, none)) == {"k": 1, "j": 2} and one(spark, X.merge_objects(none, b)) == {"k": 9}
    assert one(spark, X.merge_objects(none, none)) is None
    arr = F.array(F.lit(1), F.lit(1), F.lit(2))
    assert one(spark, Q.add_to_set(arr, F.array(F.lit(2), F.lit(3)))) == [1, 1, 2, 3]
    assert one(spark, X.zip_object(F.array(F.lit("a")), F.array(F.lit(1)))) == {"a": 1}


def test_query_helpers(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, s string")
    assert sorted(r.id for r in df.filter(Q.ne("s", "a")).collect()) == [1, 3]
    arr = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, a array<int>")
    assert arr.transform(lambda d: Q.unwind(d, "a")).count() == 2
    assert arr.transform(lambda d: Q.unwind(d, "a", keep_empty=True, index="i")).count() == 4
    assert Q.matches("s", "^ab").__repr__().find("startswith") >= 0
    d = one(spark, Q.geo_distance_m(F.lit(-87.6298), F.lit(41.8781 + 0.001), -87.6298, 41.8781))
    assert abs(d - 111.3) < 0.5


def test_updates(spark):
    t = spark.createDataFrame([(1, "a", 5), (2, "b", None)], "k int, v string, n int")
    out = {r.k: r for r in update_where(t, F.col("k") == 1, set={"v": "z"}, inc={"n": 1}).collect()}
    assert out[1].v == "z" and out[1].n == 6 and out[2].v == "b"
    feed = spark.createDataFrame([(1, "x"), (1, "y"), (9, "q")], "k int, tag string")
    arr = t.withColumn("tags", F.array(F.struct(F.lit("x").alias("tag"))))
    got = {r.k: [x.tag for x in r.tags] for r in patch_by_key(arr, feed, "k", "tags", mode="array").collect()}
    assert got == {1: ["x", "y"], 2: ["x"]}
    docs = spark.createDataFrame([(1, [("a", 1), ("b", 2)])], "k int, items array<struct<id:string,n:int>>")
    upd = spark.createDataFrame([(1, "b", 20)], "k int, id string, n int")
    got = replace_element(docs, "k", "items", upd, "id").first().items
    assert [(x.id, x.n) for x in got] == [("a", 1), ("b", 20)]


def test_readers_and_array_helpers(spark, tmp_path):
    from docflow.sources.tables import read_csv, read_delimited

    # made-up feed lines for the test, one with a bad number and one with a missing field
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "a.dat").write_text("1|x|5\n2|y|\nbad|z|1\n3|w\n")
    good, bad = read_delimited(spark, str(tmp_path / "f"), "|", [("id", "bigint", None), ("s", "string", None),
                                                                  ("n", "int", 0)])
    assert sorted((r.id, r.s, r.n) for r in good.collect()) == [(1, "x", 5), (2, "y", 0)]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]
    (tmp_path / "c.csv").write_text('a,b\n1,"x, y"\n')
    assert read_csv(spark, str(tmp_path / "c.csv"), "a int, b string").first() == (1, "x, y")
    arr = F.array(F.struct(F.lit(1).alias("v")), F.struct(F.lit(None).cast("int").alias("v")))
    assert len(one(spark, X.compact(arr, "v"))) == 1
    assert one(spark, X.slice_first(F.array(F.lit(1), F.lit(2), F.lit(3)), 2)) == [1, 2]
