"""Schemas, file layouts and locations of the raw inputs."""

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.model import DISCOUNT, INVOICE, INVOICE_LINE, PRICE, Sales, Table
from tallyhouse.operators.joins import filter_by_batch_keys
from tallyhouse.operators.keysets import deduplicate
from tallyhouse.sources.delimited import Layout, parse_lines, read_lines, stream_lines
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.xml import DOCUMENT_SCHEMA, XmlLayout
from tallyhouse.sources.xml_files import read_documents

# The delimited feeds: field names in file order, delimiters and encodings.
LAYOUTS = {
    "employee_file": Layout(
        (
            "EMPLOYEE_ID",
            "FULL_NAME",
            "CATEGORY",
            "EMPLOYMENT_DATE",
            "BIRTH_DATE",
            "EDUCATION_LEVEL",
            "GENDER",
        ),
        delimiter=";",
        header=True,
        encoding="cp1252",
    ),
    "region_file": Layout(
        ("region", "state", "city", "code"), delimiter="|", encoding="cp1252"
    ),
    "product_file": Layout(("code", "name", "package"), delimiter="|"),
    "stock_file": Layout(("code", "time", "quantity"), delimiter="\t"),
    "holiday_file": Layout(
        ("DATE", "HOLIDAY"), delimiter=",", header=True, quoted=True
    ),
}

# The customer exports: the root element of each feed, the record element and its children.
CLIENT_TYPE_BY_ROOT = {
    "clientesMinoristas": "retail",
    "clientesMayoristas": "wholesale",
}
CUSTOMER_XML = XmlLayout(
    roots=tuple(CLIENT_TYPE_BY_ROOT),
    record="cliente",
    fields=("CUSTOMER_ID", "FULL_NAME", "BIRTH_DATE", "CITY", "STATE", "ZIPCODE"),
)

EXTRACTS = {
    PRICE: "prices",
    DISCOUNT: "discounts",
    INVOICE: "invoices",
    INVOICE_LINE: "invoice_lines",
}

SCHEMAS = {
    "invoices": f"{INVOICE.ddl}, recorded_at timestamp_ntz",
    "invoice_lines": f"{INVOICE_LINE.ddl}, recorded_at timestamp_ntz",
    "prices": f"{PRICE.ddl}, recorded_at timestamp_ntz",
    "discounts": DISCOUNT.ddl,
    "discount_changes": f"change_id bigint, {DISCOUNT.ddl}, recorded_at timestamp_ntz",
    "customer_xml": DOCUMENT_SCHEMA,
    **{name: layout.line_schema for name, layout in LAYOUTS.items()},
}


def deduplicate_invoices(
    extract: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Deduplicate redelivered invoice headers. Repartitions by id or, with `scratch`, shuffles only duplicates."""
    return deduplicate(extract.select(INVOICE.columns), INVOICE.key, scratch)


def deduplicate_lines(extract: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Deduplicate redelivered invoice lines. Comparing whole rows allows predicate pushdown."""
    return deduplicate(
        extract.select(INVOICE_LINE.columns), INVOICE_LINE.key, scratch, whole_rows=True
    )


def recorded_before(cutoff: str) -> Column:
    """Return a predicate for rows that the source recorded before `cutoff`, an ISO date or timestamp."""
    return col("recorded_at") < lit(cutoff).cast("timestamp_ntz")


def is_archive(location: str) -> bool:
    """Return whether the location is a Parquet archive of a feed's lines or documents rather than the raw files."""
    return location.rstrip("/").endswith(".parquet")


class Inputs:
    """Reader for the raw inputs. Each location defaults to `<folder>/<name>.parquet` and can be overridden by keyword.

    The sales extracts are always Parquet. A file feed may also point to a file, folder or glob pattern of
    the original text or XML files.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ):
        if unknown := locations.keys() - SCHEMAS.keys():
            raise ValueError(
                f"unknown inputs {sorted(unknown)}; expected some of {sorted(SCHEMAS)}"
            )
        self.spark = spark
        self._locations = (
            {name: f"{folder}/{name}.parquet" for name in SCHEMAS} if folder else {}
        )
        self._locations.update(
            {name: str(location) for name, location in locations.items()}
        )
        self._conditions: dict[str, Column] = {}

    def location(self, name: str) -> str:
        if name not in self._locations:
            raise ValueError(f"no location was given for the input {name}")
        return self._locations[name]

    def relocated(self, **locations: str) -> "Inputs":
        """Return new inputs with the given locations overridden."""
        return Inputs(self.spark, **{**self._locations, **locations})

    def where(self, condition: Column, *names: str) -> "Inputs":
        """Return a copy with the named Parquet inputs filtered by `condition`."""
        filtered = copy.copy(self)
        filtered._conditions = self._conditions | dict.fromkeys(names, condition)
        return filtered

    def split_at(self, cutoff: str) -> tuple["Inputs", "Inputs"]:
        """Split invoices, lines and prices into inputs recorded before `cutoff` and inputs recorded at or after it."""
        before_cutoff = recorded_before(cutoff)
        input_names = ("invoices", "invoice_lines", "prices")
        return self.where(before_cutoff, *input_names), self.where(
            ~before_cutoff, *input_names
        )

    def read(self, name: str, files: Column | None = None) -> DataFrame:
        """Read a raw input with its declared schema. For file feeds, `files` is a predicate on `file_name`."""
        location = self.location(name)
        if name not in (*LAYOUTS, "customer_xml") or is_archive(location):
            df = self.spark.read.schema(SCHEMAS[name]).parquet(location)
            if name in self._conditions:
                df = df.where(self._conditions[name])
        elif name in LAYOUTS:
            return read_lines(self.spark, location, LAYOUTS[name], files)
        else:
            df = read_documents(self.spark, location, CUSTOMER_XML)
        return df if files is None else df.where(files)

    def file_names(self, name: str) -> DataFrame:
        """Return the `file_name` of each file in a feed without reading its content."""
        location = self.location(name)
        if is_archive(location):
            return self.read(name).select("file_name").distinct()
        return (
            self.spark.read.format("binaryFile")
            .load(location)
            .selectExpr("_metadata.file_path AS file_name")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an extract or delimited feed, discovering new files recursively under its folder."""
        location = self.location(name)
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name in LAYOUTS and not is_archive(location):
            return stream_lines(reader, location, LAYOUTS[name])
        return reader.schema(SCHEMAS[name]).parquet(location)

    def records(self, name: str) -> DataFrame:
        """Read a delimited feed and parse its data lines into string fields."""
        return parse_lines(self.read(name), LAYOUTS[name])

    def extracts(self) -> dict[Table, DataFrame]:
        """Return the raw sales extracts that have a configured location, keyed by target table."""
        return {
            table: self.read(name)
            for table, name in EXTRACTS.items()
            if name in self._locations
        }

    def invoices(self, scratch: Scratch | None = None) -> DataFrame:
        return deduplicate_invoices(self.read("invoices"), scratch)

    def lines(self, scratch: Scratch | None = None) -> DataFrame:
        return deduplicate_lines(self.read("invoice_lines"), scratch)

    def sales(self, scratch: Scratch | None = None) -> Sales:
        """Return deduplicated extracts. With `scratch`, find duplicate ids eagerly and shuffle only their rows."""
        return Sales(
            self.invoices(scratch),
            self.lines(scratch),
            self.read("prices"),
            self.read("discounts"),
        )

    def sales_of(self, invoices: DataFrame) -> Sales:
        """Return `sales` for the given invoices. Lines are filtered before the more expensive deduplication."""
        lines = deduplicate_lines(
            filter_by_batch_keys(self.read("invoice_lines"), invoices, "invoice_id")
        )
        return Sales(invoices, lines, self.read("prices"), self.read("discounts"))
