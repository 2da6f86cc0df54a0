"""Department population jobs: ingest of the statistics-office CSV and its summaries.

The shipped file has comma-grouped numbers, ``2A``/``2B`` for Corsica and overseas codes
971 to 976.  Cleaning turns codes and populations into ints; summaries then aggregate per
region or per the department number that postal codes carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.functions.columns import grouped_int, lenient_int, recode
from spillway.operators.sinks import write_table
from spillway.session import read_table_parquet
from spillway.sources.files import read_csv

# Corsica's two department codes; both carry postal prefix 20.
CORSICA_CODES = {"2A": "20", "2B": "20"}

# Columns of the population file in order; the statistics office ships French names.
POPULATION_COLUMNS = ("region_code", "region_name", "dept_code", "dept_name", "districts",
                      "cantons", "communes", "pop_municipal", "pop_total")


def clean_population(df: DataFrame) -> DataFrame:
    """Integer department codes and populations; the empty trailing column is dropped."""
    out = df.withColumns({
        "dept_code": lenient_int(recode(F.col("dept_code"), CORSICA_CODES)),
        "pop_municipal": grouped_int("pop_municipal"),
        "pop_total": grouped_int("pop_total"),
    })
    return out.select(*POPULATION_COLUMNS)


def ingest_population(spark: SparkSession, source: str, target: str, format: str = "parquet") -> int:
    """Read the CSV (header, inferred types), clean it and replace the population table.

    Columns are taken by position, so the French header names of the shipped file work too.
    Returns the rows written.
    """
    raw = read_csv(spark, source)
    named = raw.toDF(*POPULATION_COLUMNS, *raw.columns[len(POPULATION_COLUMNS):])
    return write_table(clean_population(named), target, format)


def cleaned_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested population table, computed from the departments rows."""
    return clean_population(read_table_parquet(spark, tables_dir, "departments"))


def postal_prefix(code: F.Column) -> F.Column:
    """Department number that postal codes carry: the code below 100, else its tens."""
    return F.when(code < 100, code).otherwise((code / 10).cast("int"))


def aggregate_prefix(cleaned: DataFrame) -> DataFrame:
    return (cleaned.filter(F.col("dept_code").isNotNull())
            .groupBy(postal_prefix(F.col("dept_code")).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("departments"),
                 F.sum("pop_municipal").cast("bigint").alias("pop_municipal"),
                 F.sum("pop_total").cast("bigint").alias("pop_total")))


def postal_prefix_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_prefix(cleaned_departments(spark, tables_dir))


def population_by_postal_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per postal department number (Corsica to 20, overseas to 97)."""
    return postal_prefix_population(spark, tables_dir)


def population_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments, communes and populations summed per region."""
    return (cleaned_departments(spark, tables_dir)
            .groupBy("region_code", "region_name")
            .agg(F.count(F.lit(1)).alias("departments"),
                 F.sum("communes").cast("bigint").alias("communes"),
                 F.sum("pop_municipal").cast("bigint").alias("pop_municipal"),
                 F.sum("pop_total").cast("bigint").alias("pop_total")))


def population_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw department codes whose cleaned row a join or sum would mishandle, with the issue."""
    raw = read_table_parquet(spark, tables_dir, "departments")
    cleaned = raw.select(F.col("dept_code").alias("raw_code"), *[
        F.col(c) for c in POPULATION_COLUMNS if c not in ("dept_code", "pop_municipal", "pop_total")],
        lenient_int(recode(F.col("dept_code"), CORSICA_CODES)).alias("dept_code"),
        grouped_int("pop_municipal").alias("pop_municipal"),
        grouped_int("pop_total").alias("pop_total")).distinct()
    shared = F.count(F.lit(1)).over(Window.partitionBy("dept_code")) > 1
    issue = (F.when(F.col("dept_code").isNull(), "bad_code")
             .when(F.col("pop_municipal").isNull() | F.col("pop_total").isNull(), "bad_population")
             .when(F.col("pop_municipal") > F.col("pop_total"), "municipal_above_total")
             .when(F.col("districts").isNull() | F.col("cantons").isNull()
                   | F.col("communes").isNull(), "missing_counts")
             .when(shared, "shared_code"))
    return (cleaned.select(F.col("raw_code").alias("dept_code"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()).distinct())
