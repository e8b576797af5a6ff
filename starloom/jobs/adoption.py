"""Migration of cleaned tables from the legacy schema to the current schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.concurrency import map_concurrently
from starloom.functions.fields import parse_integer_field
from starloom.sources import schemas
from starloom.sources.dataset import table_path
from starloom.sources.tables import read_input, write_parquet

SCHEMA_VERSIONS = {
    "ratings": {"current": schemas.RATINGS, "older": schemas.LEGACY_RATINGS},
    "movies": {"current": schemas.CLEAN_MOVIES, "older": schemas.LEGACY_MOVIES},
    "users": {"current": schemas.USERS, "older": schemas.LEGACY_USERS},
}


def adopt_cleaned(
    spark: SparkSession,
    older_folder: str,
    output_folder: str,
    current_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Migrate legacy cleaned tables to the current schema and union them with any current tables.

    Returns each table with a ``layout`` column holding the source schema version of each row.
    """
    input_folders = [folder for folder in (older_folder, current_folder) if folder]
    if output_folder.rstrip("/") in [folder.rstrip("/") for folder in input_folders]:
        raise ValueError("the output folder must differ from the folders that are read")

    def read_table(folder: str, name: str) -> DataFrame:
        path = table_path(folder, name)
        version = F.lit(detect_schema_version(spark, path, name))
        return read_input(spark, path, SCHEMA_VERSIONS[name]["current"]).withColumn(
            "layout", version
        )

    def write_table(name: str) -> None:
        df = tables[name].drop("layout")
        if name == "users":
            df = df.withColumn(
                "zip_number", parse_integer_field(F.col("zip_code"), "int")
            )
        write_parquet(df, table_path(output_folder, name))

    tables = {
        name: reduce(DataFrame.union, [read_table(f, name) for f in input_folders])
        for name in SCHEMA_VERSIONS
    }
    map_concurrently(spark, write_table, tables)
    return tables


def detect_schema_version(spark: SparkSession, path: str, table_name: str) -> str:
    """Return the schema version ("current" or "older") of a stored ratings, movies or users table."""
    stored_fields = {
        (field.name, field.dataType) for field in spark.read.parquet(path).schema
    }
    for version, schema in SCHEMA_VERSIONS[table_name].items():
        if {
            (field.name, field.dataType) for field in StructType.fromDDL(schema)
        } <= stored_fields:
            return version
    raise ValueError(f"the table at {path} fits no layout of cleaned {table_name}")
