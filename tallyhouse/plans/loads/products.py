"""Load the product table from the padded pipe-delimited catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import parse_id
from tallyhouse.functions.units import parse_litres
from tallyhouse.model import PRODUCT
from tallyhouse.operators.screening import (
    Field,
    get_non_conflicting_rows,
    validate_fields,
)
from tallyhouse.plans.loads.refresh import store_dimension
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore

# The catalogue code is kept as the natural key because prices, stock and sales all reference it.
PRODUCT_FIELDS = (
    Field("code", "product_id", parse_id),
    Field("name", "product_name", max_chars=50),
    Field("package", "capacity", max_chars=50),
)


def validate_products(inputs: Inputs) -> DataFrame:
    """Parse and validate every data line. An unrecognized package size is valid and yields null `litres`."""
    validated = validate_fields(inputs.records("product_file"), PRODUCT_FIELDS)
    return validated.withColumn("litres", parse_litres(col("capacity")))


def product_rows(inputs: Inputs) -> DataFrame:
    """Return the rows that a full refresh would load, without writing them."""
    return get_non_conflicting_rows(
        validate_products(inputs), PRODUCT.key, PRODUCT.columns
    )


def refresh_products(commit: Commit, inputs: Inputs, strict: bool = False) -> DataFrame:
    """Overwrite the product table and its quarantine."""
    return store_dimension(commit, PRODUCT, validate_products(inputs), "code", strict)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the product table, with each package size in litres."""
    with TableStore.temporary(spark).commit() as commit:
        return refresh_products(commit, Inputs(spark, data_dir))
