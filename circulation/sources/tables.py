"""Batch and streaming readers for the declared tables. Schemas are never inferred."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from circulation.operators.rows import input_files, union_all
from circulation.schema import STORED_TABLES, TABLES, Field
from circulation.sources.folders import Folder

Tables = dict[str, DataFrame]


class MissingColumnsError(ValueError):
    """A file is missing a declared column, which Spark would silently read as null."""


def load_table(spark: SparkSession, root: str, table: str = "loans") -> DataFrame:
    """Read `root/TABLE.parquet`, or the table that `root` inherits, with its declared schema.

    Raises `MissingColumnsError` if the first or last file is missing an expected column.
    """
    table_def = TABLES[table]
    paths = [location.path for location in Folder(spark, root).locations(table)]
    df = spark.read.schema(table_def.ddl).parquet(*paths)
    expected = [
        field.name
        for field in table_def.fields
        if field.required or not table_def.sparse
    ]
    files = input_files(df)
    for file in {files[0], files[-1]} if len(files) else ():
        actual = {
            column.lower() for column in Folder(spark, unquote(file)).parquet_columns()
        }
        if missing := [column for column in expected if column not in actual]:
            raise MissingColumnsError(f"{file} lacks {', '.join(missing)}")
    return df


def get_table_versions(
    spark: SparkSession, root: str, *tables: str
) -> dict[str, list[str | None]]:
    """Return fingerprints of each table's files, for change detection."""
    folder = Folder(spark, root)
    return {
        table: [location.version() for location in folder.locations(table)]
        for table in tables
    }


def load_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    return [load_table(spark, root, table) for table in tables]


def load_stored_tables(spark: SparkSession, root: str, *tables: str) -> Tables:
    """Load the given stored tables (all five by default), keyed by name."""
    return {table: load_table(spark, root, table) for table in tables or STORED_TABLES}


def stream_table(
    spark: SparkSession, root: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `root/TABLE.parquet`, which may be a single file or a folder receiving new files."""
    reader = spark.readStream.schema(load_table(spark, root, table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so express a single file as a glob.
    paths = [
        (
            location.path.removesuffix("parquet") + "{parquet}"
            if location.is_file()
            else location.path
        )
        for location in Folder(spark, root).locations(table)
    ]
    return union_all(reader.parquet(path) for path in paths)


def with_missing_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed null column for each field missing from `df`."""
    missing = [field for field in fields if field.name not in df.columns]
    return df.withColumns({field.name: lit(None).cast(field.type) for field in missing})
