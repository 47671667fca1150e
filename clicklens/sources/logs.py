"""Read search logs with declared schemas.

Every reader checks the stored schema against the declared one, so a missing
column or one of another type fails before any work, and turns not-a-number
in double columns into NULL (Spark's aggregates would otherwise propagate it).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import schema as S
from clicklens.sources.store import path_exists


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores one with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace not-a-number by NULL in every double or float column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, declared: T.StructType | None = None,
               name: str | None = None) -> DataFrame:
    """Read a Parquet table, check it against a declared schema and normalise NaN to NULL."""
    df = spark.read.parquet(path)
    if declared is not None:
        check_schema(df, declared, name or path)
        df = df.select(*declared.fieldNames())
    return nan_to_null(df)


def read_csv_log(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a CSV search log with a header; the text NULL, empty cells and NaN read as NULL."""
    df = (spark.read.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
          .csv(path, schema=declared, header=True, nullValue="NULL", nanValue="NaN", enforceSchema=False))
    return nan_to_null(df)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_log(spark: SparkSession, data_dir: str, name: str, declared: T.StructType) -> DataFrame:
    """A log stored as Parquet or, where there is none, as CSV (``name.csv``, a file or a folder of part files)."""
    path, csv = table_path(data_dir, name), os.path.join(data_dir, f"{name}.csv")
    if not path_exists(spark, path) and path_exists(spark, csv):
        return read_csv_log(spark, csv, declared)
    return read_table(spark, path, declared, name)


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled search log."""
    return read_log(spark, data_dir, "train_impressions", S.TRAIN_SCHEMA)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled search log."""
    return read_log(spark, data_dir, "test_impressions", S.TEST_SCHEMA)


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late outcomes of the unlabelled log, one row per (search, hotel) shown."""
    return read_log(spark, data_dir, "test_outcomes", S.OUTCOMES_SCHEMA)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_train(spark, data_dir), read_test(spark, data_dir)


def tagged_union(train: DataFrame, test: DataFrame, log_col: str = "log") -> DataFrame:
    """Both logs in one frame with a ``log`` column; columns only one log has are NULL in the other."""
    return (train.withColumn(log_col, F.lit("train"))
            .unionByName(test.withColumn(log_col, F.lit("test")), allowMissingColumns=True))
