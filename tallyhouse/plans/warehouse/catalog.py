"""Expose a store's ten tables to SQL users as a named database in the Spark catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.money import NET_SUM_TYPE, net_sum
from tallyhouse.functions.text import sql_literal
from tallyhouse.model import CHILDREN_FIRST, INVOICE, TABLES, Table
from tallyhouse.operators.transforms import union_tagged
from tallyhouse.plans.stored import DATABASE
from tallyhouse.plans.warehouse.views import create_views
from tallyhouse.sources.tables import Snapshot, TableStore

# Metadata key that pins the version visible to SQL users while a multi-commit job is in progress.
PUBLISHED_VERSION = "shown_version"
_NO_ROWS = "no_rows"


def get_database_name(store: TableStore) -> str | None:
    """Return the name under which the store was last opened as a warehouse, or None if it never was."""
    return store.snapshot().notes.get(DATABASE)


def get_published_snapshot(store: TableStore) -> Snapshot:
    """Return the store's latest snapshot with no build in progress."""
    return store.snapshot(store.snapshot().notes.get(PUBLISHED_VERSION))


class Warehouse:
    """Opens a store as the database `name`, creating any missing tables and views."""

    def __init__(self, store: TableStore, name: str):
        self.spark = spark = store.spark
        self.store = store
        self.name = name
        if get_database_name(store) != name:
            with store.commit() as commit:
                commit.notes[DATABASE] = name
                for table in TABLES.values():
                    if not commit.has(table.name):
                        commit.clear(table.name, table.schema)
        empty_location = self.store.root.make(_NO_ROWS)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_literal(self.store.root.location)}"
        )
        for table in TABLES.values():
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{name}`.{table.name} ({table.ddl}) USING parquet "
                f"LOCATION {sql_literal(empty_location)} TBLPROPERTIES ({_declared_constraints(table)})"
            )
        create_views(spark, name)
        self.publish()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder. Its files exist for the lifetime of the application."""
        return cls(TableStore.temporary(spark), f"warehouse_{uuid.uuid4().hex[:12]}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.name}`.{name}")

    def publish(self) -> None:
        """Point the database's tables, and therefore its views, at the store's latest complete snapshot.

        The catalog is updated one table at a time, children first, so lines are switched before their invoices.
        """
        snapshot = get_published_snapshot(self.store)
        for name in CHILDREN_FIRST:
            location = self.store.root.pattern(snapshot.folders(name) or [_NO_ROWS])
            self.spark.sql(
                f"ALTER TABLE `{self.name}`.{name} SET LOCATION {sql_literal(location)}"
            )

    def control_totals(self) -> DataFrame:
        """Return each table's row count and key sum, plus the total invoice amount, for reconciling builds."""

        def compute_totals(table: Table) -> DataFrame:
            amount_sum = (
                net_sum("total_amount")
                if table is INVOICE
                else lit(None).cast(NET_SUM_TYPE)
            )
            key_sum = f"cast(coalesce(sum(cast({table.key} AS decimal(20,0))), 0) AS decimal(38,0)) AS key_sum"
            rows = self.table(table.name)
            return rows.agg(
                expr("count(*) AS n_rows"),
                expr(key_sum),
                amount_sum.alias("total_amount"),
            )

        return union_tagged(
            {name: compute_totals(table) for name, table in TABLES.items()},
            "table_name",
        )


def _declared_constraints(table: Table) -> str:
    """Format constraints as table properties. Parquet tables do not support constraints, so the loads enforce them."""
    properties = {
        "primary_key": [table.key],
        "unique": table.unique,
        "required": table.required,
        "max_chars": [f"{name} {limit}" for name, limit in table.max_chars.items()],
        "foreign_keys": [
            f"{name} -> {'.'.join(parent)}"
            for name, parent in table.foreign_keys.items()
        ],
    }
    return ", ".join(
        f"'{name}' = '{', '.join(values)}'"
        for name, values in properties.items()
        if values
    )
