"""Delimited-text sources and sinks, and partitioned table writes.

* Large inputs are headerless and positional: read under a fixed schema, where a
  field that does not parse, or a missing trailing field, becomes NULL for that
  field only (Spark's PERMISSIVE mode).
* Small dimension tables carry a header and are read with inferred types.
* Outputs are written by the executors.  A single-file export writes one part
  from one task after a ``repartition(1)`` (upstream work stays parallel) and
  moves it to the exact target name with the Hadoop file system API.
* Partitioned tables use dynamic partition overwrite, so a rerun replaces only
  the partitions it writes and never duplicates rows.  Partitions that a run is
  to replace but has no rows for are named, and come out empty.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text options that keep values exactly as stored: blanks are data, quotes are
# doubled (RFC 4180), NaN is written and read as the text NaN, UTF-8 throughout.
TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def require_path(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise ValueError(f"input path does not exist: {path}")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = "\t",
    header: bool | None = None,
    null_text: str = "",
) -> DataFrame:
    """Read delimited text.

    With a ``schema`` the files are positional and, unless ``header`` is set, headerless; every
    line is a row, one whose fields are all empty too.  Without a schema, the first line is a
    header, column types are inferred and quoted values may hold line breaks (small tables only).
    ``null_text`` stands for NULL; one that isn't empty tells NULL from an empty text.
    """
    require_path(spark, path)
    options = {**TEXT_OPTIONS, "sep": sep, "nullValue": null_text}
    if schema is not None and not header:
        # The CSV source would skip lines of blanks and separators.
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        return spark.read.text(path).select(F.from_csv("value", fields, {**options, "mode": "PERMISSIVE"}).alias("row")).select("row.*")
    reader = spark.read.options(**options)
    if schema is not None:
        return reader.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)
    return reader.options(header=True if header is None else header, inferSchema=True, multiLine=True).csv(path)


def write_table(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Sharded delimited text, replacing the folder's contents."""
    df.write.mode("overwrite").options(**TEXT_OPTIONS).option("sep", sep).option("header", header).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", touched=()) -> None:
    """Write a table partitioned by ``partition_cols``, replacing the partitions present in ``df``.

    ``touched`` lists further partitions to replace, as tuples of their keys: where ``df`` has
    no rows for one that is stored, its old rows give way to none.  ``df`` must not read ``path``.
    """
    nothing = df.drop(*partition_cols).limit(0)
    for keys in touched:
        folder = "/".join([path.rstrip("/"), *(f"{c}={k}" for c, k in zip(partition_cols, keys))])
        if path_exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").format(fmt).save(folder)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_single_csv(
    df: DataFrame, path: str, header: bool = False, sep: str = ",", order_by=None
) -> str:
    """Write exactly one CSV file at ``path``, replacing any earlier file there.

    The rows go through one task into a scratch folder next to the target; its
    single part file is moved onto the target name and the scratch folder, made
    by this call, is removed.
    """
    spark = df.sparkSession
    scratch = f"{path.rstrip('/')}.__writing_{uuid.uuid4().hex}"
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.mode("overwrite").options(**TEXT_OPTIONS).option("sep", sep).option("header", header).csv(scratch)

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, scratch_path = _fs(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    if len(parts) > 1:
        fs.delete(scratch_path, True)
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    if parts:
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target, True, True, conf)
    else:
        fs.create(target, True).close()
    fs.delete(scratch_path, True)
    return path


def write_group_files(df: DataFrame, path: str, keys, order_by, header: bool = True, sep: str = ",", null_text: str = "") -> None:
    """One sorted CSV file for each group of ``keys``, all in one job, in place of the group's earlier file; nulls come first.

    Each file is ``<path>/<key>=<value>/.../part-*.csv``.  Executors write them, one task a file.
    """
    keys = list(keys)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *(c for c in order_by if c not in keys))
    options = {**TEXT_OPTIONS, "sep": sep, "header": header, "nullValue": null_text, "partitionOverwriteMode": "dynamic"}
    ordered.write.mode("overwrite").options(**options).partitionBy(*keys).csv(path)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs when none is given.

    The cluster's checkpoint folder if it names one, else the SQL warehouse
    folder; both are shared storage on a cluster, never a machine-local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/segscope_outputs"


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of ``job`` over the tables in ``root``.

    Outputs of different inputs never share a folder, so progress records of
    one input cannot make a job skip work on another.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"
