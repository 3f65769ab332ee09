"""File and catalog sources, and the typed table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart.functions.dates import as_date


def scan_csv_header(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """CSV with a header row; every column is text unless ``infer`` asks Spark to sample types."""
    return spark.read.option("header", True).option("inferSchema", infer).csv(path)


def latest_dated_files(spark: SparkSession, pattern: str, as_of) -> list[str]:
    """The CSV files of the latest period not after ``as_of``, judged by their names alone.

    A name ends in ``yyyyMM.csv``; it may be a folder of parts. Only paths are listed, so
    no file is opened, however many earlier ones there are.
    """
    paths = spark.read.format("binaryFile").load(pattern).select("path")
    period = F.try_to_date(F.regexp_extract("path", r"(\d{6})\.csv(?:/[^/]*)?$", 1), "yyyyMM")
    dated = paths.withColumn("period", period).where(F.col("period") <= as_date(as_of))
    latest = dated.agg(F.max("period").alias("period"))
    return sorted(row["path"] for row in dated.join(latest, "period", "left_semi").collect())


def scan_latest_dated_file(spark: SparkSession, pattern: str, as_of, schema=None, header: bool = True) -> DataFrame:
    """Rows of the latest file whose name carries a period not after ``as_of``; earlier files are never read.

    Without such a file the result is empty.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    files = latest_dated_files(spark, pattern, as_of)
    return reader.csv(files) if files else reader.csv(pattern).where(F.lit(False))


def sql_over_views(spark: SparkSession, tables: dict, sql: str, args: dict | None = None) -> DataFrame:
    """Expose DataFrames as temporary views and run parameterised SQL (``:name`` markers) over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def scan_catalog_table(spark: SparkSession, name: str, location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name, registering existing files at ``location`` under that name first if needed."""
    if location is not None and not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def write_table(df: DataFrame, path: str, key: str = "image_date", fmt: str = "orc") -> None:
    """Write a typed, month-partitioned table (ORC by default), replacing only the months present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).format(fmt).save(path)


def write_bucketed_table(
    df: DataFrame, name: str, path: str, bucket_by: str, buckets: int = 16, key: str = "image_date", fmt: str = "orc"
) -> None:
    """Write months into the catalog table ``name`` (made at ``path`` if new), replacing only those present in ``df``.

    Rows are dealt into buckets by ``bucket_by``, so joins of months, or with other tables
    bucketed alike, need no shuffle. They are dealt once here, which leaves one file per
    bucket and month.
    """
    spark, dealt = df.sparkSession, df.repartition(buckets, bucket_by)
    if not spark.catalog.tableExists(name):
        writer = dealt.write.format(fmt).option("path", path).partitionBy(key).bucketBy(buckets, bucket_by)
        writer.sortBy(bucket_by).saveAsTable(name)
        return
    mode, before = "spark.sql.sources.partitionOverwriteMode", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set(mode, "dynamic")
    try:
        dealt.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
