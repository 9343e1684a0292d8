"""Delimited text readers. Files are read as raw lines before parsing so that malformed lines are preserved verbatim."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, when
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.text import decode_cp1252
from tallyhouse.operators.ordering import number_scanned_rows_by_block
from tallyhouse.operators.transforms import (
    normalize_empty_strings,
    with_column_evaluated_once,
)


@dataclass(frozen=True)
class Layout:
    """The fields and format options of a delimited file. Quotes are treated as literal data unless `quoted` is set."""

    fields: tuple[str, ...]
    delimiter: str
    header: bool = False
    quoted: bool = False
    encoding: Literal["utf-8", "cp1252"] = "utf-8"
    retain_nulls: bool = False

    @property
    def content_type(self) -> str:
        return "string" if self.encoding == "utf-8" else "binary"

    @property
    def line_schema(self) -> str:
        return f"file_name string, line_no bigint, content {self.content_type}"


def read_lines(
    spark: SparkSession,
    location: str,
    layout: Layout,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read text files with LF or CRLF line endings as `layout.line_schema`. `file_name` is the full path.

    Large files are read in parallel blocks. A first pass counts the lines per block to assign line numbers
    without materializing the feed, so the files must not change while the result is in use.
    `file_filter` is a predicate on `file_name`; non-matching files are not opened.
    """
    blocks = spark.read.text(location).selectExpr(
        "_metadata.file_path AS file_name",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
        "cast(value AS binary) AS content",
    )
    lines = number_scanned_rows_by_block(
        blocks if file_filter is None else blocks.where(file_filter),
        "line_no",
        "block",
        ["file"],
    )
    return lines.select(
        "file_name", "line_no", col("content").cast(layout.content_type)
    )


def stream_lines(reader: DataStreamReader, location: str, layout: Layout) -> DataFrame:
    """Stream text files as they arrive. Streams have no line numbers, so layouts with a header are not supported."""
    if layout.header:
        raise ValueError("files with a header cannot be read as a stream of lines")
    return reader.text(location).selectExpr(
        "_metadata.file_path AS file_name",
        "cast(NULL AS bigint) AS line_no",
        f"cast(value AS {layout.content_type}) AS content",
    )


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Decode `content` into `raw_line`, dropping headers and lines that are empty or contain only spaces."""
    if layout.header:
        lines = lines.where("line_no != 1")
    content = col("content")
    text = decode_cp1252(content) if layout.encoding == "cp1252" else content
    return (
        lines.where("trim(cast(content AS string)) != ''")
        .withColumn("raw_line", text)
        .drop("content")
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the data lines into the layout's fields as untrimmed strings.

    The result includes validation columns: lines with too few or too many fields get the error code `field_count`.
    Empty fields become empty strings, or null if `layout.retain_nulls` is set.
    """
    split = _split_quoted if layout.quoted else _split_plain
    records = with_column_evaluated_once(
        data_lines(lines, layout), "_fields", split(col("raw_line"), layout)
    ).selectExpr(
        "* EXCEPT (_fields)",
        *(
            f"get(_fields, {index}) AS `{name}`"
            for index, name in enumerate(layout.fields)
        ),
        f"if(array_size(_fields) = {len(layout.fields)}, NULL, 'field_count') AS error_code",
        "cast(NULL AS string) AS error_column",
    )
    return normalize_empty_strings(records, layout.fields, layout.retain_nulls)


def _split_plain(line: Column, layout: Layout) -> Column:
    escaped_delimiter = "".join(
        char if char.isalnum() else "\\" + char for char in layout.delimiter
    )
    return F.split(line, escaped_delimiter)


def _split_quoted(line: Column, layout: Layout) -> Column:
    """Return the fields as an array, or null if Spark's CSV parser finds an unexpected field count."""
    names = [f"field_{index}" for index in range(len(layout.fields))]
    schema = ", ".join(f"{name} string" for name in (*names, "malformed"))
    options = {
        "sep": layout.delimiter,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "columnNameOfCorruptRecord": "malformed",
    }
    record = from_csv(line, schema, options)
    return when(record["malformed"].isNull(), array(*(record[name] for name in names)))
