"""Read and write the data lake's Parquet tables: source inputs and fully overwritten job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, month, substr, xxhash64, year

from newsgauge.sources.storage import child_names, exists, full_uri, publish

# Partition column for tables partitioned by month.
MONTH = "partition_month"

# Readers rely on the _SUCCESS marker, so enable it regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class MissingTableError(FileNotFoundError):
    """Raised when a job's input table is missing or only partially written."""


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_with_row_ids(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read a Parquet table, adding a row ID derived from the file path and row index.

    Duplicate rows get distinct IDs without a shuffle, and IDs are stable across task retries and
    reruns. File paths are relative to the table's parent folder, so the table can be moved.
    """
    parent = full_uri(spark, path).rpartition("/")[0]
    file_id = F.hex(xxhash64(substr("_metadata.file_path", lit(len(parent) + 1))))
    # Put the row index first, since Spark sorts fastest when key prefixes differ.
    return spark.read.parquet(path).withColumn(
        id_column, concat_ws("-", "_metadata.row_index", file_id)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``MissingTableError`` unless a write to ``path`` has completed."""
    if not is_complete(spark, path):
        raise MissingTableError(
            f"no completely written table at {path}; run the job that makes it"
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table, raising ``MissingTableError`` if it is missing or incomplete."""
    require_complete(spark, path)
    return spark.read.parquet(path).drop(MONTH)


def write_table(
    df: DataFrame, folder: str, partition_by: str | None = None, **options: str
) -> None:
    """Write ``df`` to a folder that is being published, optionally partitioned by ``partition_by``."""
    df.write.options(**SUCCESS_MARKER_OPTIONS, **options).parquet(
        folder, mode="append", partitionBy=partition_by
    )
    if partition_by and not any(
        "=" in name for name in child_names(df.sparkSession, folder)
    ):
        # An empty partitioned write produces no data files, so add one for readers to infer the schema from.
        write_table(df.filter("false"), folder)


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. A failed write leaves the existing table intact."""
    publish(
        df.sparkSession,
        path,
        lambda folder: write_table(df, folder, partition_by, **options),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_monthly_table(df: DataFrame, path: str, date_column: str) -> DataFrame:
    """Overwrite a table, partitioning it by the month of ``date_column`` regardless of its size.

    The rebalance hint avoids small files, as every task would otherwise write to every month, and
    splits skewed months across tasks.
    """
    rebalanced = df.withColumn(
        MONTH, year(date_column) * 100 + month(date_column)
    ).hint("rebalance", MONTH)
    return replace_table(rebalanced, path, MONTH).drop(MONTH)


def replace_table_merging_schema(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a table, keeping existing columns that are missing from ``df`` and filling them with nulls."""
    spark = df.sparkSession
    if is_complete(spark, path):
        df_columns = set(df.columns)
        missing_fields = [
            field
            for field in spark.read.parquet(path).schema
            if field.name not in df_columns
        ]
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in missing_fields
        )
        df = df.selectExpr("*", *null_exprs)
    return replace_table(df, path, **options)
