"""Monthly snapshot tables: partition-overwrite writes, snapshot reads and fallbacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifemart.functions.dates import as_date, parse_date
from lifemart.operators.ranking import best_row_per_key
from lifemart.operators.staging import stage


def write_snapshot(df: DataFrame, path: str, key: str = "image_date", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``key``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite is set on the writer, not the session, so
    other months already in the table stay untouched and a rerun of the same
    month leaves exactly one copy. Spark stages the files and moves them into
    place at job commit, so a failed run leaves the previous month intact.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .format(fmt)
        .save(path)
    )


def scan_snapshot(spark: SparkSession, path: str, as_of, key: str = "image_date", schema=None) -> DataFrame:
    """Read one month of a partitioned snapshot by filtering the table root.

    Filtering (rather than reading the partition folder) keeps the key column
    and lets Spark prune the other partitions at planning time.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).where(F.col(key) == as_date(as_of))


def snapshot_with_fallback(scores: DataFrame, as_of, group: str = "model", period: str = "period") -> DataFrame:
    """Rows of each group's latest period not after ``as_of``.

    The requested month is used when the group has it; otherwise the latest
    earlier month. A future month is never used. Adds ``used_period``.
    """
    a = as_date(as_of)
    eligible = scores.where(F.col(period) <= a)
    # One row per group (a model catalogue): Spark broadcasts it at run time when small.
    used = eligible.groupBy(group).agg(F.max(period).alias("used_period"))
    return eligible.join(used, [group]).where(F.col(period) == F.col("used_period"))


def latest_scores(scores: DataFrame, as_of) -> DataFrame:
    """One row per (model, entity) from each model's fallback month; the latest re-score wins."""
    picked = snapshot_with_fallback(scores, as_of)
    best = best_row_per_key(picked, ["model", "entity_id"], [F.col("scored_at").desc()])
    return best.select("model", "entity_kind", "entity_id", "used_period", "score", "decile")


def scores_of_month(scores: DataFrame, as_of, kind: str, models) -> DataFrame:
    """Scores of the ``as_of`` month-end for the given models; the latest re-score of each entity wins."""
    rows = scores.where(
        (F.col("entity_kind") == kind)
        & F.col("model").isin(list(models))
        & (F.col("period") == F.last_day(as_date(as_of)))
    )
    return best_row_per_key(rows, ["model", "entity_id"], [F.col("scored_at").desc()])


def scan_by_era(archive: DataFrame, live: DataFrame, period: str, cutover, renames: dict | None = None) -> DataFrame:
    """Archive rows before the cut-over date and live rows from it on, as one table in the live layout.

    ``renames`` maps archive column names to live ones. Columns are aligned by
    name and cast to the live types; a live column the archive lacks is NULL
    for archive rows, and archive-only columns are dropped. Both filters are
    plain predicates on the period column, so each side prunes its own
    partitions.
    """
    c = as_date(cutover)
    old = archive.withColumnsRenamed(renames or {})
    old = old.select(
        *[
            (F.col(f.name) if f.name in old.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in live.schema.fields
        ]
    )
    return old.where(F.col(period) < c).unionByName(live.where(F.col(period) >= c))


def scan_csv_typed(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """CSV with a header and a declared schema; rows that do not parse under it are dropped.

    Spark only parses the columns that a query reads. The filter, which every
    row passes, reads all of them, so that a malformed value drops its row
    whatever is selected later.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "DROPMALFORMED")
        .option("enforceSchema", True)
        .csv(path)
    )
    return rows.where(F.hash(*rows.columns) % 2 >= -1)


def write_verified(df: DataFrame, path: str, parts: list, values: dict[str, Column], key: str = "image_date") -> None:
    """``write_snapshot`` with control totals: the sums of ``values`` over each of ``parts``.

    The rows are computed once, into a staged copy that the totals are taken from on the
    way to the table. What can be read back must have the same ones, else the run stops.
    Totals that agree are kept beside the table, in ``<path>_totals``.
    """
    spark, days = df.sparkSession, [parse_date(part) for part in parts]
    sums = [F.coalesce(F.sum(value.cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias(n) for n, value in values.items()]

    def totals(rows: DataFrame) -> dict:
        return {row[key]: tuple(row)[1:] for row in rows.where(F.col(key).isin(days)).groupBy(key).agg(*sums).collect()}

    staged = stage(df)
    expected = totals(staged)
    write_snapshot(staged, path, key)
    found = totals(spark.read.schema(df.schema).parquet(path))
    for day in days:
        # An empty month replaces nothing, so there is nothing to compare.
        if day in expected and found.get(day) != expected[day]:
            raise RuntimeError(f"{path}, {day}: wrote {expected[day]} but found {found.get(day)} ({', '.join(values)})")
    schema = ", ".join([f"{key} date", *(f"{name} decimal(38,2)" for name in values)])
    rows = spark.createDataFrame([(day, *total) for day, total in sorted(expected.items())], schema)
    write_snapshot(rows.coalesce(1), f"{path.rstrip('/')}_totals", key)
