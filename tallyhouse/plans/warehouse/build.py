"""Build a settled warehouse from the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads.calendar import refresh_calendar
from tallyhouse.plans.loads.clients import refresh_clients
from tallyhouse.plans.loads.employees import refresh_employees
from tallyhouse.plans.loads.geography import refresh_geography
from tallyhouse.plans.loads.products import refresh_products
from tallyhouse.plans.loads.sales import refresh_sales, read_dimensions
from tallyhouse.plans.loads.stock import refresh_stock
from tallyhouse.plans.settlement.settle import settle_stored
from tallyhouse.plans.warehouse.catalog import PUBLISHED_VERSION, Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit

_NEXT_STAGE = "next_build_stage"


def _load_feeds(commit: Commit, inputs: Inputs) -> None:
    run_concurrently(
        commit.spark,
        lambda: refresh_clients(
            commit, inputs, geography=refresh_geography(commit, inputs)
        ),
        lambda: refresh_stock(
            commit, inputs, products=refresh_products(commit, inputs)
        ),
        lambda: refresh_employees(commit, inputs),
        lambda: refresh_calendar(commit, inputs),
    )


def _load_sales(commit: Commit, inputs: Inputs) -> None:
    refresh_sales(commit, inputs, read_dimensions(commit))


def _settle(commit: Commit, _: Inputs) -> None:
    settle_stored(commit)


_STAGES = (_load_feeds, _load_sales, _settle)


def run_build(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load all ten tables, parents first, settle the invoices and return the control totals.

    An interrupted build resumes after its last completed stage; otherwise a full rebuild starts. SQL
    users continue to see the previous build until this one is complete.
    """
    for stage_index in range(
        warehouse.store.snapshot().notes.get(_NEXT_STAGE, 0), len(_STAGES)
    ):
        with warehouse.store.commit() as commit:
            _STAGES[stage_index](commit, inputs)
            commit.notes.setdefault(PUBLISHED_VERSION, commit.version - 1)
            commit.notes[_NEXT_STAGE] = stage_index + 1
            if stage_index + 1 == len(_STAGES):
                del commit.notes[PUBLISHED_VERSION], commit.notes[_NEXT_STAGE]
    warehouse.publish()
    return warehouse.control_totals()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the control totals of the ten tables."""
    return run_build(Inputs(spark, data_dir), Warehouse.temporary(spark))
