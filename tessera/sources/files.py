"""File tables: landed CSV files and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that keep text exactly as written: outer spaces survive, an
# empty field stays an empty string and NULL is written as \N (the usual
# marker of database dumps). Quotes are doubled. A large file is split among
# tasks; pass multiLine="true" for files whose values span lines, which one task
# reads as a whole.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             **options: str) -> DataFrame:
    """Read CSV with a header; infer column types unless a schema is given.

    Inference costs an extra pass over the files, so production loads should
    pass the schema once it is known.
    """
    reader = spark.read.options(**{**CSV_TEXT_OPTIONS, **options})
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_scan_declared(spark: SparkSession, path: str, declared: StructType | None = None,
                      **options: str) -> DataFrame:
    """Read CSV with inferred types, except where ``declared`` names a column's type.

    Inference runs first; each column the declared schema knows is then read
    as that type straight from the text, so ``True`` stays text in a text
    column and an id column stays 64-bit even when its values fit 32 bits.
    """
    inferred = csv_scan(spark, path, **options).schema
    if declared is None:
        return csv_scan(spark, path, schema=inferred, **options)
    known = {f.name: f for f in declared.fields}
    merged = StructType([known.get(f.name, f) for f in inferred.fields])
    return csv_scan(spark, path, schema=merged, **options)


def csv_write(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV with a header that :func:`csv_scan` reads back unchanged."""
    df.write.mode("overwrite").options(**{**CSV_TEXT_OPTIONS, **options}).csv(path)


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
