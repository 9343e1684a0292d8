"""Parse XML documents containing a flat list of records. Each document is accepted or rejected as a whole."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_xml,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.functions.text import trim_white_space
from tallyhouse.operators.joins import select_best_match
from tallyhouse.operators.mutations import delete_matching
from tallyhouse.operators.ordering import with_sequential_id
from tallyhouse.operators.screening import filter_rejected
from tallyhouse.operators.transforms import with_column_evaluated_once
from tallyhouse.sources.scratch import materialize_with_cleanup, materialize

DOCUMENT_SCHEMA = "file_name string, exported_at timestamp_ntz, content string"
# Extra column holding the sequence number of each piece when a file is read in pieces.
PIECE_COLUMN = "piece_no"

# Content that XML allows before and after the root: whitespace, comments and processing instructions.
_XML_MISC = r"(?:\s++|(?><!--.*?-->)|(?><\?.*?\?>))*+"
# CDATA sections, comments and processing instructions, where tags and references are not interpreted.
UNPARSED_SECTION = r"(?><!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>)"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_INTERNAL_SUBSET = rf"""\[(?:[^\]<"']++|{UNPARSED_SECTION}|{_QUOTED}|<)*+\]\s*+"""
PROLOG = rf"""(?s)\A\x{{FEFF}}?{_XML_MISC}(?:<!DOCTYPE(?:[^\[>"']++|{_QUOTED})*+(?:{_INTERNAL_SUBSET})?+>{_XML_MISC})?+"""
ATTRIBUTES = rf"(?:\s++[^\s=<>]++\s*+=\s*+{_QUOTED})*+"


@dataclass(frozen=True)
class XmlLayout:
    """Expected document structure: one of `roots`, with `record` children containing the text elements `fields`.

    Entity expansion may grow a document to `max_expansion` times its length, plus a megabyte. Anything larger is
    treated as an entity expansion attack and rejected as malformed.
    """

    roots: tuple[str, ...]
    record: str
    fields: tuple[str, ...]
    max_expansion: int = 20


def parse_documents(documents_df: DataFrame, layout: XmlLayout) -> DataFrame:
    """Return one row per record, with `root`, `record_no` and the fields as trimmed strings (null if missing).

    The result includes validation errors. A document that is `malformed` or has an `unknown_root` yields no
    records, only one row with that error code and its text in `document`. Declared internal entities are
    expanded. External entities are never fetched, so referencing one makes the document malformed.
    Numbered pieces with the same `file_name` form one document; if it is rejected, the first invalid piece is reported.
    """
    records_df = _parse_records(documents_df, layout)
    if PIECE_COLUMN not in documents_df.columns:
        return records_df
    return materialize_with_cleanup(
        documents_df.sparkSession, lambda: _merge_file_pieces(materialize(records_df))
    )


def _merge_file_pieces(records_df: DataFrame) -> DataFrame:
    """Reject a whole file if any of its pieces is invalid; otherwise renumber its records across all pieces."""
    rejected_df = materialize(
        select_best_match(
            filter_rejected(records_df), "file_name", ["error_code", PIECE_COLUMN]
        )
    )
    valid_df = with_sequential_id(
        delete_matching(records_df, rejected_df, "file_name"),
        "_place",
        [PIECE_COLUMN, "record_no"],
        ["file_name"],
    )
    return rejected_df.unionByName(
        valid_df.withColumn("record_no", col("_place").cast("int")).drop("_place")
    ).drop(PIECE_COLUMN)


def _parse_records(documents_df: DataFrame, layout: XmlLayout) -> DataFrame:
    roots_sql = "concat({})".format(
        ", ".join(f"coalesce(_read.tree.`{root}`, array())" for root in layout.roots)
    )
    error_code_sql = f"""
        CASE WHEN _read.tree.malformed IS NOT NULL OR _read.root = '' THEN 'malformed'
             WHEN _read.root NOT IN ({", ".join(map(repr, layout.roots))}) THEN 'unknown_root'
             WHEN (_read.closed AND array_size({roots_sql}) = 1) IS NOT TRUE THEN 'malformed' END"""
    expanded_df = with_column_evaluated_once(
        documents_df, "_text", _expand_entities(col("content"), layout.max_expansion)
    )
    records_df = (
        with_column_evaluated_once(expanded_df, "_read", _read(col("_text"), layout))
        .withColumn("error_code", expr(error_code_sql))
        .selectExpr(
            "* EXCEPT (content, _text, _read)",
            "_read.root AS root",
            "if(error_code IS NULL, NULL, content) AS document",
            f"if(error_code IS NULL, get({roots_sql}, 0).`{layout.record}`, array(NULL)) AS _records",
        )
        .selectExpr("* EXCEPT (_records)", "posexplode(_records) AS (_index, _record)")
    )
    return records_df.select(
        expr("* EXCEPT (_index, _record)"),
        expr("cast(NULL AS string) AS error_column"),
        expr("if(error_code IS NULL, _index + 1, NULL) AS record_no"),
        *(
            trim_white_space(col(f"_record.`{name}`")).alias(name)
            for name in layout.fields
        ),
    )


def _read(document: Column, layout: XmlLayout) -> Column:
    """Parse a document into a struct of its `tree`, `root` name and `closed` (whether it ends by closing a known root)."""
    fields_ddl = ", ".join(f"`{name}` string" for name in layout.fields)
    schema = ", ".join(
        f"`{root}` array<struct<`{layout.record}` array<struct<{fields_ddl}>>>>"
        for root in layout.roots
    )
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "malformed",
    }
    root_pattern = "|".join(layout.roots)

    # Spark stops parsing at the end of the root. A wrapper element makes it continue, so a second root is detected.
    prefixed = regexp_replace(
        _enforce_tag_case(document, layout), PROLOG, "$0<document>"
    )
    return struct(
        from_xml(
            concat(prefixed, lit("</document>")), f"{schema}, malformed string", options
        ).alias("tree"),
        regexp_extract(document, rf"{PROLOG}<([^\s/>]+)[\s/>]", 1).alias("root"),
        document.rlike(
            rf"(?s)<(?:/(?:{root_pattern})\s*|(?:{root_pattern}){ATTRIBUTES}\s*/)>{_XML_MISC}\z"
        ).alias("closed"),
    )


def _enforce_tag_case(document: Column, layout: XmlLayout) -> Column:
    """Double the first letter of wrongly cased tags so they are ignored. Unlike XML, Spark matches `<city>` to `<CITY>`."""
    tag_pattern = rf"(?:{'|'.join((layout.record, *layout.fields))})[\s/>]"
    return regexp_replace(
        document,
        rf"(?s)(?=<)(?:({UNPARSED_SECTION})|(</?+)(?!{tag_pattern})(?=(?i){tag_pattern})(.))",
        "$1$2$3$3",
    )


def _expand_entities(document: Column, max_expansion: int) -> Column:
    """Expand internal entity references before parsing, because Spark's parser ignores the DTD.

    Each pass resolves one level of nesting. References left unresolved by a cycle or the size limit fail to parse.
    """
    prolog = regexp_extract(document, PROLOG, 0)
    declaration_pattern = lit(
        rf"(?s){UNPARSED_SECTION}|<!ENTITY\s++([^\s%]++)\s++({_QUOTED})|{_QUOTED}"
    )
    max_size = length(document).cast("long") * max_expansion + (1 << 20)

    def parse_entity_value(quoted: Column) -> Column:
        """Unquote the value and decode character references to `<` and `&`, which XML resolves at declaration time."""
        text = regexp_replace(
            quoted.substr(lit(2), length(quoted) - 2), "&#(0*60|x0*3[cC]);", "<"
        )
        return regexp_replace(text, "&#(0*38|x0*26);", "&")

    def expand_once(state: Column, _: Column) -> Column:
        def resolve_token(token: Column) -> Column:
            entity_index = array_position(state["references"], token).cast("int") - 1
            return coalesce(get(state["texts"], entity_index), token)

        tokens = regexp_extract_all(
            state["body"], lit(rf"(?s){UNPARSED_SECTION}|&[^&;<]++;|.[^<&]*+"), 0
        )
        size = aggregate(
            tokens,
            lit(0).cast("long"),
            lambda acc, token: acc + length(resolve_token(token)),
        )
        should_expand = (
            state["open"]
            & arrays_overlap(tokens, state["references"])
            & (size <= max_size)
        )
        next_state = state.withField(
            "body", concat_ws("", transform(tokens, resolve_token))
        )
        return when(should_expand, next_state).otherwise(
            state.withField("open", lit(False))
        )

    entity_names = regexp_extract_all(prolog, declaration_pattern, 1)
    initial_state = struct(
        transform(entity_names, lambda name: concat(lit("&"), name, lit(";"))).alias(
            "references"
        ),
        transform(
            regexp_extract_all(prolog, declaration_pattern, 2), parse_entity_value
        ).alias("texts"),
        substr(document, length(prolog) + 1).alias("body"),
        lit(True).alias("open"),
    )
    expanded_document = concat(
        prolog, aggregate(entity_names, initial_state, expand_once)["body"]
    )
    return when(document.contains("<!ENTITY"), expanded_document).otherwise(document)
