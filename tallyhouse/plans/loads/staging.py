"""Stage the delimited feeds as raw strings, for inspecting source data before any type conversion."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.screening import filter_valid
from tallyhouse.sources.inputs import LAYOUTS, Inputs


def stage_feed(inputs: Inputs, feed: str) -> DataFrame:
    """Return the file name, line number and raw fields of each data line that has the expected field count."""
    fields = (f"`{field}` AS `{field.lower()}`" for field in LAYOUTS[feed].fields)
    return filter_valid(inputs.records(feed)).selectExpr(
        "file_name", "line_no", *fields
    )


def staged_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven raw fields of each employee line, decoded from code page 1252."""
    return stage_feed(Inputs(spark, data_dir), "employee_file")


def staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw code, name and package of each catalogue line, with padding preserved."""
    return stage_feed(Inputs(spark, data_dir), "product_file")


def staged_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw code, time and quantity of each stock line."""
    return stage_feed(Inputs(spark, data_dir), "stock_file")
