"""Schemas for the ten warehouse tables, with the constraints enforced on every load."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Attribute(NamedTuple):
    """A column definition. `parent` is a foreign key reference, as (table, column), enforced for non-null values."""

    name: str
    type: str
    required: bool = True
    max_chars: int | None = None
    parent: tuple[str, str] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. With `generated_key`, rows loaded without a key get sequential surrogate keys from 1."""

    name: str
    key: str
    attributes: tuple[Attribute, ...]
    generated_key: bool = False
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{attribute.name} {attribute.type}" for attribute in self.attributes
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def required(self) -> list[str]:
        return [attribute.name for attribute in self.attributes if attribute.required]

    @property
    def max_chars(self) -> dict[str, int]:
        return {
            attribute.name: attribute.max_chars
            for attribute in self.attributes
            if attribute.max_chars
        }

    @property
    def foreign_keys(self) -> dict[str, tuple[str, str]]:
        return {
            attribute.name: attribute.parent
            for attribute in self.attributes
            if attribute.parent
        }


CALENDAR = Table(
    "calendar",
    key="date_id",
    generated_key=True,
    unique=("calendar_date",),
    attributes=(
        Attribute("date_id", "bigint"),
        Attribute("calendar_date", "date"),
        Attribute("day", "int"),
        Attribute("month", "int"),
        Attribute("month_name", "string", max_chars=50),
        Attribute("day_of_year", "int"),
        Attribute("day_of_week", "int"),
        Attribute("weekday_name", "string", max_chars=50),
        Attribute("is_business_day", "boolean"),
        Attribute("is_holiday", "boolean"),
        Attribute("holiday_name", "string", required=False, max_chars=50),
        Attribute("quarter", "int"),
        Attribute("half_year", "int"),
    ),
)

GEOGRAPHY = Table(
    "geography",
    key="postal_code",
    attributes=(
        Attribute("region", "string", max_chars=50),
        Attribute("state", "string", max_chars=50),
        Attribute("city", "string", max_chars=50),
        Attribute("postal_code", "int"),
    ),
)

CLIENT = Table(
    "client",
    key="client_id",
    attributes=(
        Attribute("client_id", "bigint"),
        Attribute("client_name", "string", max_chars=50),
        Attribute("birth_date", "date"),
        Attribute("client_type", "string", max_chars=50),
        Attribute("postal_code", "int", parent=("geography", "postal_code")),
    ),
)

PRODUCT = Table(
    "product",
    key="product_id",
    generated_key=True,
    attributes=(
        Attribute("product_id", "bigint"),
        Attribute("product_name", "string", max_chars=50),
        Attribute("capacity", "string", max_chars=50),
        Attribute("litres", "decimal(12,6)", required=False),
    ),
)

STOCK = Table(
    "stock",
    key="stock_id",
    generated_key=True,
    attributes=(
        Attribute("stock_id", "bigint"),
        Attribute("product_id", "bigint", parent=("product", "product_id")),
        Attribute("stock_time_raw", "string", max_chars=50),
        Attribute("stock_time", "timestamp_ntz", required=False),
        Attribute("quantity", "int"),
    ),
)

EMPLOYEE = Table(
    "employee",
    key="employee_id",
    generated_key=True,
    attributes=(
        Attribute("employee_id", "bigint"),
        Attribute("employee_name", "string", max_chars=100),
        Attribute("category", "string", required=False, max_chars=50),
        Attribute("hire_date", "date"),
        Attribute("birth_date", "date"),
        Attribute("education_level", "string", max_chars=50),
        Attribute("gender", "string", max_chars=50),
    ),
)

PRICE = Table(
    "price",
    key="price_id",
    generated_key=True,
    attributes=(
        Attribute("price_id", "bigint"),
        Attribute("product_id", "bigint", parent=("product", "product_id")),
        Attribute("effective_date", "date"),
        Attribute("unit_price", "decimal(12,2)"),
    ),
)

DISCOUNT = Table(
    "discount",
    key="discount_id",
    generated_key=True,
    attributes=(
        Attribute("discount_id", "bigint"),
        Attribute("start_date", "date"),
        Attribute("end_date", "date", required=False),
        Attribute("pct", "decimal(5,2)", required=False),
        Attribute("min_amount", "decimal(18,2)", required=False),
    ),
)

INVOICE = Table(
    "invoice",
    key="invoice_id",
    attributes=(
        Attribute("invoice_id", "bigint"),
        Attribute("employee_id", "bigint", parent=("employee", "employee_id")),
        Attribute("client_id", "bigint", parent=("client", "client_id")),
        Attribute("branch_id", "bigint", required=False),
        Attribute("amount", "decimal(18,2)", required=False),
        Attribute(
            "discount_id", "bigint", required=False, parent=("discount", "discount_id")
        ),
        Attribute("discounted_amount", "decimal(28,6)", required=False),
        Attribute("total_amount", "decimal(28,6)", required=False),
        Attribute("invoice_date", "date", parent=("calendar", "calendar_date")),
    ),
)

INVOICE_LINE = Table(
    "invoice_line",
    key="line_id",
    generated_key=True,
    attributes=(
        Attribute("line_id", "bigint"),
        Attribute("invoice_id", "bigint", parent=("invoice", "invoice_id")),
        Attribute("product_id", "bigint", parent=("product", "product_id")),
        Attribute("quantity", "int"),
    ),
)

# In dependency order: parent tables come before their children.
TABLES: Mapping[str, Table] = {
    table.name: table
    for table in (
        CALENDAR,
        GEOGRAPHY,
        CLIENT,
        PRODUCT,
        STOCK,
        EMPLOYEE,
        PRICE,
        DISCOUNT,
        INVOICE,
        INVOICE_LINE,
    )
}
CHILDREN_FIRST = tuple(TABLES)[::-1]


class Sales(NamedTuple):
    """The four tables used in settlement, each with one row per id."""

    invoices: DataFrame
    lines: DataFrame
    prices: DataFrame
    discounts: DataFrame
