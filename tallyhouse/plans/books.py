"""Source tables for reports and models, read from a built warehouse or derived from the raw inputs.

Reporting from a warehouse is much cheaper, because its invoices are settled once for all reports.
Raw inputs need no build, and also include orphan sales that a load would reject.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import Sales
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.loads.calendar import calendar_rows
from tallyhouse.plans.loads.clients import client_rows
from tallyhouse.plans.loads.employees import employee_rows
from tallyhouse.plans.loads.geography import geography_rows
from tallyhouse.plans.loads.products import product_rows
from tallyhouse.plans.loads.stock import stock_rows
from tallyhouse.plans.settlement.settle import settle
from tallyhouse.plans.stored import read_stored_sales
from tallyhouse.plans.warehouse.catalog import get_database_name, get_published_snapshot
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Snapshot, TableStore


class ReportTables(ABC):
    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a data model table by name. Invoices are returned settled."""

    @abstractmethod
    def sales(self) -> Sales:
        """Return the sales tables, for jobs that do not need settled invoices."""

    @abstractmethod
    def lines_with_copies(self) -> DataFrame:
        """Return invoice lines without deduplicating them, which is cheaper for jobs unaffected by duplicates."""

    def settled(self, *required_columns: str) -> DataFrame:
        """Return the settled invoices that are non-null in all `required_columns`."""
        return self.table("invoice").where(
            " AND ".join(
                ["true", *(f"{name} IS NOT NULL" for name in required_columns)]
            )
        )

    def located_clients(self) -> DataFrame:
        """Return clients joined to their region, state and city by postal code."""
        return lookup_join(self.table("client"), self.table("geography"), "postal_code")


class WarehouseReportTables(ReportTables):
    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def table(self, name: str) -> DataFrame:
        return self._snapshot.read(name)

    def sales(self) -> Sales:
        return read_stored_sales(self._snapshot)

    def lines_with_copies(self) -> DataFrame:
        return self.table("invoice_line")


class DerivedReportTables(ReportTables):
    _DERIVATIONS = {
        "calendar": calendar_rows,
        "geography": geography_rows,
        "client": client_rows,
        "product": product_rows,
        "stock": stock_rows,
        "employee": employee_rows,
        "price": lambda inputs: inputs.read("prices"),
        "discount": lambda inputs: inputs.read("discounts"),
        "invoice": lambda inputs: settle(inputs.sales()),
        "invoice_line": Inputs.lines,
    }

    def __init__(self, inputs: Inputs):
        self._inputs = inputs

    def table(self, name: str) -> DataFrame:
        return self._DERIVATIONS[name](self._inputs)

    def sales(self) -> Sales:
        return self._inputs.sales()

    def lines_with_copies(self) -> DataFrame:
        return self._inputs.read("invoice_lines")


def open_report_tables(spark: SparkSession, folder: str) -> ReportTables:
    """Open the report tables in `folder`, which contains either a warehouse or the raw inputs."""
    store = TableStore(spark, folder)
    return (
        WarehouseReportTables(get_published_snapshot(store))
        if get_database_name(store)
        else DerivedReportTables(Inputs(spark, folder))
    )
