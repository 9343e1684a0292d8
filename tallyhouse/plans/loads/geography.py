"""Load the geography table (regions, states, cities and postal codes) from padded pipe-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.text import parse_postal_code
from tallyhouse.model import GEOGRAPHY
from tallyhouse.operators.screening import (
    Field,
    get_non_conflicting_rows,
    validate_fields,
)
from tallyhouse.plans.loads.refresh import store_dimension
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore

# Padding is inconsistent, so names are trimmed. Case, accents and misspellings are preserved.
GEOGRAPHY_FIELDS = (
    Field("region", "region", max_chars=50),
    Field("state", "state", max_chars=50),
    Field("city", "city", max_chars=50),
    Field("code", "postal_code", parse_postal_code),
)


def validate_geography(inputs: Inputs) -> DataFrame:
    """Return every data line with its parsed values and validation result."""
    return validate_fields(inputs.records("region_file"), GEOGRAPHY_FIELDS)


def geography_rows(inputs: Inputs) -> DataFrame:
    """Return the rows that a full refresh would load, without writing them."""
    return get_non_conflicting_rows(
        validate_geography(inputs), GEOGRAPHY.key, GEOGRAPHY.columns
    )


def refresh_geography(
    commit: Commit, inputs: Inputs, strict: bool = False
) -> DataFrame:
    """Overwrite the geography table and its quarantine."""
    return store_dimension(
        commit, GEOGRAPHY, validate_geography(inputs), "code", strict
    )


def load_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the geography table, plus a constant `region_id` of 1 that is not stored."""
    with TableStore.temporary(spark).commit() as commit:
        return refresh_geography(commit, Inputs(spark, data_dir)).withColumn(
            "region_id", lit(1)
        )
