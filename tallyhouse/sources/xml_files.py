"""Read XML files, splitting large ones into pieces that can be parsed in parallel.

A large file is split after every record end tag. Each piece is wrapped in the file's prolog and root to form a
standalone document. The file is well-formed if and only if all its pieces are, provided that no split falls inside a
comment, a CDATA section, a declaration or another element. A piece left unterminated is merged with its neighbours.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import number_rows_by_block
from tallyhouse.sources.scratch import Scratch, materialize_with_cleanup, materialize
from tallyhouse.sources.xml import (
    ATTRIBUTES,
    PIECE_COLUMN,
    PROLOG,
    UNPARSED_SECTION,
    XmlLayout,
)

# Parsing keeps several copies of the text in memory, so files larger than this fraction of a task's input are split.
WHOLE_FILE_SHARE = 1 / 8
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file_name",
    "cast(_metadata.file_modification_time AS timestamp_ntz) AS exported_at",
)
_START_TAG = rf"<([^\s/>]++){ATTRIBUTES}\s*+>"
_HEAD = rf"{PROLOG}(?!<[!?]){_START_TAG}"


def read_documents(
    spark: SparkSession,
    location: str,
    layout: XmlLayout,
    max_piece_bytes: int = 64 << 20,
) -> DataFrame:
    """Read UTF-8 files for `parse_documents`, using each file's modification time as its export time.

    A file that is large relative to `spark.sql.files.maxPartitionBytes` yields one row per piece, numbered in
    `PIECE_COLUMN`. Such a file is malformed if a comment or non-root element is not closed within `max_piece_bytes`.
    """
    max_file_bytes = int(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        * WHOLE_FILE_SHARE
    )
    is_large = col("_metadata.file_size") > max_file_bytes
    small_files_df = (
        spark.read.text(location, wholetext=True)
        .where(~is_large)
        .selectExpr(*_FILE_METADATA_COLUMNS, "value AS content")
    )
    if spark.read.format("binaryFile").load(location).where(is_large).isEmpty():
        return small_files_df
    end_tag = f"</{layout.record}>"
    raw_pieces_df = spark.read.text(location, lineSep=end_tag).where(is_large)
    with Scratch(spark) as scratch:
        pieces_df = materialize_with_cleanup(
            spark,
            lambda: _number_pieces(raw_pieces_df, end_tag).withColumn(
                "is_open", _is_unterminated()
            ),
            scratch,
        )
        wrapped_df = materialize_with_cleanup(
            spark,
            lambda: _wrap_as_documents(
                _merge_unterminated_pieces(pieces_df, max_piece_bytes, scratch)
            ),
        )
    return small_files_df.unionByName(wrapped_df, allowMissingColumns=True)


def _number_pieces(raw_pieces_df: DataFrame, end_tag: str) -> DataFrame:
    """Number each file's pieces and restore the end tag that the reader consumed as the line separator."""
    position_columns = (
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS block",
    )
    pieces_df = number_rows_by_block(
        raw_pieces_df.selectExpr(*_FILE_METADATA_COLUMNS, *position_columns, "value"),
        PIECE_COLUMN,
        "block",
        within=["file_name"],
    )
    bytes_with_tags = F.sum(octet_length("value") + len(end_tag.encode()))
    file_ends_df = pieces_df.groupBy("file_name").agg(
        F.max(PIECE_COLUMN), bytes_with_tags <= F.max("file_size")
    )
    pieces_df = lookup_join(
        pieces_df,
        materialize(file_ends_df.toDF("file_name", "last_piece", "ends_in_tag")),
        "file_name",
    )
    is_last = col(PIECE_COLUMN) == col("last_piece")
    content = concat(
        "value", when(~is_last | col("ends_in_tag"), end_tag).otherwise("")
    )
    return pieces_df.select(
        "file_name",
        "exported_at",
        PIECE_COLUMN,
        is_last.alias("is_last"),
        content.alias("content"),
    )


def _is_unterminated() -> Column:
    body = when(col(PIECE_COLUMN) == 1, regexp_replace("content", _HEAD, "")).otherwise(
        col("content")
    )
    stripped_body = regexp_replace(body, f"(?s){UNPARSED_SECTION}", "")
    has_unclosed_tag = regexp_count(stripped_body, lit(_START_TAG)) > regexp_count(
        stripped_body, lit("</")
    )
    return ~col("is_last") & (stripped_body.rlike("<[!?]") | has_unclosed_tag)


def _merge_unterminated_pieces(
    pieces_df: DataFrame, max_piece_bytes: int, scratch: Scratch
) -> DataFrame:
    """Merge unterminated pieces with their neighbours, in groups that grow 8x per pass. Merging extra pieces is safe."""
    group_keys, group_size = ["file_name", "run"], 8
    while not pieces_df.where("is_open").isEmpty():
        keyed_df = pieces_df.withColumn(
            "run", expr(f"({PIECE_COLUMN} + {group_size // 3}) DIV {group_size}")
        )
        groups_df = keyed_df.groupBy(group_keys).agg(
            bool_or("is_open") & (F.sum(octet_length("content")) <= max_piece_bytes)
        )
        groups_df = scratch.materialize(
            groups_df.toDF(*group_keys, "is_joined").where("is_joined")
        )
        if groups_df.isEmpty():
            break
        content = concat_ws(
            "", sort_array(collect_list(struct(PIECE_COLUMN, "content")))["content"]
        )
        merged_df = (
            lookup_join(keyed_df, groups_df, group_keys, "left_semi")
            .groupBy(*group_keys, "exported_at")
            .agg(
                F.min(PIECE_COLUMN).alias(PIECE_COLUMN),
                F.max("is_last").alias("is_last"),
                content.alias("content"),
            )
            .withColumn("is_open", _is_unterminated())
        )
        next_pieces_df = (
            lookup_join(keyed_df, groups_df, group_keys, "left_anti")
            .unionByName(merged_df)
            .drop("run")
        )
        pieces_df = scratch.materialize(next_pieces_df, replacing=pieces_df)
        group_size = group_size * 8
    return pieces_df


def _wrap_as_documents(pieces_df: DataFrame) -> DataFrame:
    head, root = (regexp_extract("content", _HEAD, group) for group in (0, 1))
    wrappers_df = pieces_df.where(col(PIECE_COLUMN) == 1).select(
        "file_name", head, concat(lit("</"), root, lit(">"))
    )
    joined_df = lookup_join(
        pieces_df,
        materialize(wrappers_df.toDF("file_name", "head", "tail")),
        "file_name",
    )
    content_sql = f"concat(if({PIECE_COLUMN} = 1, '', head), content, if(is_last, '', tail)) AS content"
    return joined_df.selectExpr("file_name", "exported_at", content_sql, PIECE_COLUMN)
