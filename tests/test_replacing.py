"""Results that must not depend on caches, emptied partitions or odd lines of text."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from segscope.functions.joins import persist_fresh
from segscope.functions.quantiles import exact_quantiles_long
from segscope.sources.delimited import TEXT_OPTIONS, read_delimited, write_partitioned


def test_large_group_quantiles_hold_after_other_tables_were_cached(spark):
    rows = spark.range(40_000).select(F.lit(1).alias("g"), F.pmod(F.xxhash64("id"), F.lit(1_000_003)).cast("double").alias("v"))
    probs = {"low": 0.25, "mid": 0.5, "all": 1.0}
    ranked = exact_quantiles_long(rows, ["g"], ["v"], probs, in_task_limit=100)
    for n in range(10):
        persist_fresh(spark.range(n + 1)).count()
    want = rows.groupBy("g").agg(*(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY v)").alias(n) for n, p in probs.items())).first()
    got = ranked.collect()
    assert len(got) == 1 and got[0]["n"] == 40_000
    assert [got[0][n] for n in probs] == [want[n] for n in probs]


def test_touched_partition_without_rows_is_emptied(spark, scratch):
    path = os.path.join(scratch, "emptied")
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (2, "b", 7)], "m int, p string, v int")
    write_partitioned(rows, path, ["m", "p"])
    write_partitioned(rows.where("m = 1").withColumn("v", F.lit(8)), path, ["m", "p"], touched=[(1, "a"), (2, "a"), (9, "z")])
    assert sorted(map(tuple, spark.read.parquet(path).select("m", "p", "v").collect())) == [(1, "a", 8), (2, "b", 7)]


def test_text_keeps_empty_lines_names_and_breaks(spark, scratch):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType())])
    rows = [(1, "x", 2.5), (None, None, None), (3, " y ", None)]
    path = os.path.join(scratch, "blank_lines")
    spark.createDataFrame(rows, schema).write.options(**TEXT_OPTIONS).option("sep", "\t").csv(path)
    assert sorted(map(tuple, read_delimited(spark, path, schema).collect()), key=str) == sorted(rows, key=str)

    names = [(1, "two\nlines"), (2, ""), (3, None), (4, 'a "b", c ')]
    path = os.path.join(scratch, "names")
    spark.createDataFrame(names, "id int, name string").write.options(**{**TEXT_OPTIONS, "nullValue": "\\N"}).option("header", True).csv(path)
    assert sorted(map(tuple, read_delimited(spark, path, sep=",", null_text="\\N").collect())) == names
