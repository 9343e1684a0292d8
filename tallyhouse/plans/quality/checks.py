"""Data quality checks, with one report per constraint type across all applicable inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, trim

from tallyhouse.functions.text import parse_id
from tallyhouse.model import (
    CLIENT,
    DISCOUNT,
    EMPLOYEE,
    GEOGRAPHY,
    INVOICE,
    INVOICE_LINE,
    PRICE,
    PRODUCT,
    STOCK,
    TABLES,
)
from tallyhouse.operators.constraints import (
    find_duplicate_keys,
    find_length_violations,
    find_null_violations,
    find_orphans,
    find_range_violations,
)
from tallyhouse.operators.screening import filter_valid
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.plans.loads.clients import (
    CLIENT_FIELDS,
    client_records,
    client_rows,
    validate_clients,
)
from tallyhouse.plans.loads.employees import (
    EMPLOYEE_FIELDS,
    employee_rows,
    validate_employees,
)
from tallyhouse.plans.loads.geography import (
    GEOGRAPHY_FIELDS,
    geography_rows,
    validate_geography,
)
from tallyhouse.plans.loads.products import (
    PRODUCT_FIELDS,
    product_rows,
    validate_products,
)
from tallyhouse.plans.loads.stock import STOCK_FIELDS
from tallyhouse.sources.inputs import EXTRACTS, Inputs

# The XML feeds declare the id as an unsigned 16-bit and the postal code as an unsigned 32-bit integer.
XML_BOUNDS = {"CUSTOMER_ID": (0, 65_535), "ZIPCODE": (0, 4_294_967_295)}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys. `n_versions` is 1 for exact duplicates and higher for conflicting rows.

    Prices are keyed by product and date, since two prices on the same date are both billed.
    """
    inputs = Inputs(spark, data_dir)
    validated_feeds = {
        EMPLOYEE: validate_employees(inputs),
        GEOGRAPHY: validate_geography(inputs),
        PRODUCT: validate_products(inputs),
        CLIENT: validate_clients(inputs.read("customer_xml"), geography_rows(inputs)),
    }
    table_dfs = {
        table: filter_valid(feed).select(table.columns)
        for table, feed in validated_feeds.items()
    }
    table_dfs |= {
        table: inputs.read(EXTRACTS[table]) for table in (INVOICE, INVOICE_LINE)
    }
    prices = inputs.read("prices").where(
        "product_id IS NOT NULL AND effective_date IS NOT NULL"
    )

    def report_duplicates(df: DataFrame, *key_cols: str) -> DataFrame:
        key_value = concat_ws("/", *(col(name).cast("string") for name in key_cols))
        return find_duplicate_keys(df, key_cols).select(
            key_value.alias("key_value"), "n_rows", "n_versions"
        )

    reports = {
        table.name: report_duplicates(df, table.key) for table, df in table_dfs.items()
    }
    reports[PRICE.name] = report_duplicates(
        prices.drop("price_id", "recorded_at"), "product_id", "effective_date"
    )
    return union_tagged(reports, "table_name")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns, identified by row id or, for clients, by file name."""
    inputs = Inputs(spark, data_dir)
    reports = {
        table.name: find_null_violations(
            inputs.read(name), table.required, [expr(f"string({table.key}) AS row_ref")]
        )
        for table, name in EXTRACTS.items()
    }
    records = filter_valid(client_records(inputs.read("customer_xml")))
    required_cols = [field.source.lower() for field in CLIENT_FIELDS]
    reports[CLIENT.name] = find_null_violations(
        records, required_cols, [col("file_name").alias("row_ref")]
    )
    violations = union_tagged(reports, "table_name")
    return violations.groupBy(*violations.columns).agg(count("*").alias("n_rows"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and the number of rows that reference each.

    Invoice dates need no check, because the calendar is built to cover them.
    """
    inputs = Inputs(spark, data_dir)
    parents = {
        EMPLOYEE.name: employee_rows(inputs),
        GEOGRAPHY.name: geography_rows(inputs),
        CLIENT.name: client_rows(inputs),
        PRODUCT.name: product_rows(inputs),
        DISCOUNT.name: inputs.read("discounts"),
        INVOICE.name: inputs.read("invoices"),
    }
    client_feed = filter_valid(client_records(inputs.read("customer_xml")))
    children = {table.name: inputs.read(name) for table, name in EXTRACTS.items()} | {
        STOCK.name: inputs.records("stock_file").select(
            parse_id(trim("code")).alias("product_id")
        ),
        CLIENT.name: client_feed.select(parse_id(col("ZIPCODE")).alias("postal_code")),
    }
    reports = {
        f"{name}.{column}": find_orphans(child, column, parents[parent], parent_column)
        for name, child in children.items()
        for column, (parent, parent_column) in TABLES[name].foreign_keys.items()
        if parent in parents
    }
    return union_tagged(reports, "relation")


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full value of each string that exceeds its column's maximum length, to avoid silent truncation."""
    inputs = Inputs(spark, data_dir)
    feeds = {
        EMPLOYEE.name: (inputs.records("employee_file"), EMPLOYEE_FIELDS),
        GEOGRAPHY.name: (inputs.records("region_file"), GEOGRAPHY_FIELDS),
        PRODUCT.name: (inputs.records("product_file"), PRODUCT_FIELDS),
        STOCK.name: (inputs.records("stock_file"), STOCK_FIELDS),
        CLIENT.name: (client_records(inputs.read("customer_xml")), CLIENT_FIELDS),
    }
    reports = {}
    for name, (records, fields) in feeds.items():
        values = filter_valid(records).selectExpr(
            "file_name", *(f"{field.text} AS {field.name}" for field in fields)
        )
        max_lengths = {
            field.name: field.max_chars for field in fields if field.max_chars
        }
        reports[name] = find_length_violations(values, max_lengths, ["file_name"])
    return union_tagged(reports, "table_name")


def check_xml_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ids and postal codes that do not fit their declared XML types, even if the loads accept them."""
    records = filter_valid(client_records(Inputs(spark, data_dir).read("customer_xml")))
    return find_range_violations(records, XML_BOUNDS, ["file_name"]).withColumnRenamed(
        "column_name", "element"
    )
