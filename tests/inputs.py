"""Build small input tables from tuples. Dates, timestamps and decimals may be given as strings."""

from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import LAYOUTS, SCHEMAS

NOON = "2020-01-01 12:00:00"
# Uncompressed size of one invoice row.
INVOICE_BYTES = 84


def make_arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE declared ({ddl.replace('timestamp_ntz', 'timestamp')})"
        )
        schema = connection.table("declared").to_arrow_table().schema

    def build_column(index: int, field: pa.Field) -> pa.Array:
        values = [row[index] for row in rows]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(index, field) for index, field in enumerate(schema)], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_inputs(folder: Path, base: str | None = None, **rows: list[tuple]) -> str:
    """Write every input table as Parquet, appending `rows` to the data from the `base` directory if given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        table = make_arrow_table(ddl, rows.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_original_files(data_dir: str, folder: Path) -> dict[str, str]:
    """Convert the archived feeds back to raw text and XML files, and return each feed's path."""
    for name in (*LAYOUTS, "customer_xml"):
        (folder / name).mkdir(parents=True)
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.sort_by(
            [(column, "ascending") for column in table.column_names[:2]]
        ).to_pylist()
        line_ending = {"holiday_file": b"\n", "customer_xml": b""}.get(name, b"\r\n")
        for file_name, lines in groupby(rows, lambda row: row["file_name"]):
            contents = (line["content"] for line in lines)
            data = b"".join(
                (text if isinstance(text, bytes) else text.encode()) + line_ending
                for text in contents
            )
            (folder / name / file_name).write_bytes(data)
    return {name: str(folder / name) for name in (*LAYOUTS, "customer_xml")}


def make_invoice(
    number,
    date,
    *,
    client=1,
    employee=1,
    branch=1,
    amount=None,
    discount=None,
    discounted=None,
    at=NOON,
):
    return (
        number,
        employee,
        client,
        branch,
        amount,
        discount,
        discounted,
        None,
        date,
        at,
    )


def make_line(number, invoice_id, product_id, quantity, at=NOON):
    return (number, invoice_id, product_id, quantity, at)


def make_price(number, product_id, date, unit_price, at=NOON):
    return (number, product_id, date, unit_price, at)


def make_file_lines(name: str, *contents: str | bytes) -> list[tuple]:
    return [(name, number, content) for number, content in enumerate(contents, start=1)]


def make_staff_file(name: str, *lines: str) -> list[tuple]:
    header = ";".join(LAYOUTS["employee_file"].fields)
    return make_file_lines(name, *(text.encode("cp1252") for text in (header, *lines)))


def make_customer_xml(number, name="Ana", born="1980-01-01", code=1000) -> str:
    values = {
        "CUSTOMER_ID": number,
        "FULL_NAME": name,
        "BIRTH_DATE": born,
        "ZIPCODE": code,
    }
    elements = "".join(
        f"<{tag}>{value}</{tag}>" for tag, value in values.items() if value is not None
    )
    return f"<cliente>{elements}</cliente>"


def make_xml_export(
    name: str, *records: str, root: str = "clientesMinoristas", at: str = NOON
) -> tuple:
    return (name, at, f'<?xml version="1.0"?>\n<{root}>{"".join(records)}</{root}>\n')
