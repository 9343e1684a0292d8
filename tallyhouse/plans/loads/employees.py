"""Load the employee table from semicolon-delimited files encoded in code page 1252."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions.dates import (
    month_first_text,
    parse_feed_date,
    reread_day_first,
)
from tallyhouse.functions.text import parse_id
from tallyhouse.model import EMPLOYEE
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import (
    Field,
    get_non_conflicting_rows,
    filter_rejected,
    validate_fields,
    validate_unique_key,
)
from tallyhouse.plans.loads.refresh import store_dimension
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.tables import Commit, TableStore, get_quarantine_name

FILE_REPORTS = "employee_file_report"

# Text fields are stored untrimmed. The feed limits gender to 20 characters, which is stricter than the table.
EMPLOYEE_FIELDS = (
    Field("EMPLOYEE_ID", "employee_id", parse_id),
    Field("FULL_NAME", "employee_name", max_chars=100, trim=False),
    Field("CATEGORY", "category", max_chars=50, trim=False),
    Field("EMPLOYMENT_DATE", "hire_date", parse_feed_date),
    Field("BIRTH_DATE", "birth_date", parse_feed_date),
    Field("EDUCATION_LEVEL", "education_level", max_chars=50, trim=False),
    Field("GENDER", "gender", max_chars=20, trim=False),
)


def validate_employees(inputs: Inputs) -> DataFrame:
    """Return every data line with its parsed values and validation result. Empty text is valid and preserved."""
    return validate_fields(inputs.records("employee_file"), EMPLOYEE_FIELDS)


def employee_rows(inputs: Inputs) -> DataFrame:
    """Return the rows that a full refresh would load, without writing them."""
    return get_non_conflicting_rows(
        validate_employees(inputs), EMPLOYEE.key, EMPLOYEE.columns
    )


def swap_day_and_month(employees: DataFrame) -> DataFrame:
    """Fix month-first hire and birth dates that were parsed as day-first. Applying it twice restores the input."""
    return employees.withColumns(
        {name: reread_day_first(col(name)) for name in ("hire_date", "birth_date")}
    )


def refresh_employees(
    commit: Commit, inputs: Inputs, strict: bool = False, swap_dates: bool = False
) -> DataFrame:
    """Overwrite the employee table and its quarantine."""
    validated = validate_employees(inputs)
    if swap_dates:
        validated = swap_day_and_month(validated)
    return store_dimension(commit, EMPLOYEE, validated, "EMPLOYEE_ID", strict)


def append_employees(commit: Commit, inputs: Inputs) -> DataFrame:
    """Append each employee file atomically and return a report with the first rejected line of each failed file.

    A file fails if it has an invalid line, or an id that is already stored or appears on another valid line.
    """
    validated = validate_employees(inputs)
    existing = commit.read(EMPLOYEE.name, like=validated)
    lines = commit.scratch.materialize(
        validate_unique_key(validated, EMPLOYEE.key, existing, "EMPLOYEE_ID")
    )
    accepted = lookup_join(
        lines,
        filter_rejected(lines).select("file_name").distinct(),
        "file_name",
        "left_anti",
    )
    commit.append(EMPLOYEE.name, accepted.select(EMPLOYEE.columns))

    file_stats = lines.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(error_code != 'duplicate_key') AS n_invalid"),
        expr("count_if(error_code = 'duplicate_key') AS n_key_clashes"),
        expr(
            "min(if(error_code IS NULL, NULL, struct(line_no, raw_line, error_code, error_column))) AS offence"
        ),
    )
    files = (
        inputs.file_names("employee_file")
        .join(file_stats, "file_name", "left")
        .fillna(0)
    )
    report = files.selectExpr(
        "* EXCEPT (offence)",
        "if(offence IS NULL, 'loaded', 'failed') AS status",
        "if(offence IS NULL, n_lines, 0) AS rows_loaded",
        "offence",
    )
    return commit.append(FILE_REPORTS, report)


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the employee table."""
    with TableStore.temporary(spark).commit() as commit:
        return refresh_employees(commit, Inputs(spark, data_dir))


def employee_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by the employee load, each with its error code and failing field."""
    with TableStore.temporary(spark).commit() as commit:
        refresh_employees(commit, Inputs(spark, data_dir))
        return commit.read(get_quarantine_name(EMPLOYEE.name)).select(
            "file_name", "raw_line", "error_code", "error_column"
        )


def append_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict append to an empty table and return the load result for each employee file."""
    with TableStore.temporary(spark).commit() as commit:
        return append_employees(commit, Inputs(spark, data_dir)).drop("offence")


def rewrite_employee_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of `swap_day_and_month` for each employee, with the intermediate month-first strings."""
    employee_dates = employee_rows(Inputs(spark, data_dir)).select(
        "employee_id",
        month_first_text(col("hire_date")).alias("hire_text"),
        month_first_text(col("birth_date")).alias("birth_text"),
        "hire_date",
        "birth_date",
        struct("hire_date", "birth_date").alias("before"),
    )
    is_changed = struct("hire_date", "birth_date") != col("before")
    return (
        swap_day_and_month(employee_dates)
        .withColumn("changed", is_changed)
        .drop("before")
    )
