"""Tests for reading text and XML files. All names and malformed lines are synthetic test data."""

from contextlib import contextmanager
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from tallyhouse.operators.screening import filter_valid, filter_rejected
from tallyhouse.plans.loads.clients import client_records
from tallyhouse.sources import xml_files
from tallyhouse.sources.delimited import Layout, parse_lines, read_lines
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.xml import XmlLayout, parse_documents
from tallyhouse.sources.xml_files import read_documents
from tests.compare import get_physical_plan, rows, written_plans
from tests.inputs import make_customer_xml, make_xml_export, make_df

TINY_XML = XmlLayout(roots=("r", "s"), record="c", fields=("A", "B"))


def read_delimited(spark, path, layout):
    return parse_lines(read_lines(spark, path, layout), layout)


@contextmanager
def blocks_of(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_cp1252_file_with_header_and_crlf(spark, tmp_path):
    text = 'A;B\r\nñ€;"x\r\n\r\n  \r\n;\r\nshort\r\n1;2;3\r\nlast… ; line'
    (tmp_path / "a.csv").write_bytes(text.encode("cp1252"))
    records_df = read_delimited(
        spark, str(tmp_path), Layout(("a", "b"), ";", header=True, encoding="cp1252")
    )
    assert rows(filter_valid(records_df), "line_no", "a", "b") == [
        (2, "ñ€", '"x'),
        (5, "", ""),
        (8, "last… ", " line"),
    ]
    assert rows(filter_rejected(records_df), "raw_line", "error_code") == [
        ("1;2;3", "field_count"),
        ("short", "field_count"),
    ]


def test_retain_nulls_reads_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "a.txt").write_text("|x\n")
    records_df = read_delimited(
        spark, str(tmp_path), Layout(("a", "b"), "|", retain_nulls=True)
    )
    assert rows(records_df, "a", "b") == [(None, "x")]


def test_parses_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '"1","a, ""b"""\n"2",\n3,back\\slash\n "4" , "padded" \n"5"\n"6","",""\n'
    )
    records_df = read_delimited(
        spark, str(tmp_path), Layout(("a", "b"), ",", quoted=True)
    )
    assert rows(filter_valid(records_df), "a", "b") == [
        ("1", 'a, "b"'),
        ("2", ""),
        ("3", "back\\slash"),
        ("4", "padded"),
    ]
    assert rows(filter_rejected(records_df), "line_no") == [(5,), (6,)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name, num_lines in (("long.txt", 20_000), ("short.txt", 3)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, num_lines + 1))
        )
    with blocks_of(spark, "10k"), written_plans() as plans:
        lines_df = read_lines(spark, str(tmp_path), Layout(("n",), ";"))
    assert rows(
        lines_df.selectExpr("count(*)", "count_if(string(line_no) = content)")
    ) == [(20_003, 20_003)]
    subset_df = (
        lines_df.where("content LIKE '%999'")
        .union(lines_df.where("content = '3'"))
        .coalesce(1)
    )
    assert rows(subset_df, "line_no") == list(zip([3, 3, *range(999, 20_000, 1000)]))

    # Only one row count per split is written, and the lines are not shuffled.
    assert len(plans) == 1 and spark.read.parquet(*lines_df.inputFiles()).count() == 12
    assert "hashpartitioning" not in get_physical_plan(lines_df)


DOCUMENTS = [
    "<r><c><A> a  b </A><B/></c><c/><c> </c></r>",
    '<?xml version="1.0" encoding="UTF-8"?>\n<!-- <x> --><?pi?><r><c/></r>',
    '<r n="/>"><c n="1"><A n="2">q</A></c></r >\n<!-- end -->',
    "<s><c><A>a<!-- x --> <!-- y -->b</A><B><![CDATA[</s>]]> &amp; &#241;&#x1F34B;</B></c></s>",
    "<r><x><c><A>nested</A></c></x><!-- <c/> --><c><Z>other</Z><B>null</B><A>007</A></c></r>",
    "<!DOCTYPE r><r><c><A>\n\t\xa0x\r\ny</A></c></r>",
    "<r><C><A>no record</A></C><c><a>no field</a><b/><B><![CDATA[<a>]]></B></c></r>",
    "<r><!-- <![CDATA[ --><c><a>no field</a><B><![CDATA[x]]></B></c></r>",
    '<!DOCTYPE r [<!ENTITY co "Acme">]><r><c><A>&co; &amp; &co;</A><B><![CDATA[&co;]]><!-- &co; --></B></c></r>',
    """<!DOCTYPE r [<!-- <!ENTITY a "0"> --><!ENTITY a '$1 "&b;"'><!ENTITY b "&#38;#60;&#241;"><!ENTITY b "late">
       <!ENTITY c "<c><A>&a;</A></c>">]><r>&c;&c;</r>""",
    '<!DOCTYPE r [<!ENTITY a "&b;"><!ENTITY b "&a;">]><r><c><A>&a;</A></c></r>',
    '<!DOCTYPE r [<!ENTITY a SYSTEM "elsewhere.txt">]><r><c><A>&a;</A></c></r>',
    # Synthetic "billion laughs" attack: the entities would expand to ten billion characters.
    '<!DOCTYPE r [<!ENTITY e0 "x">{}]><r><c><A>&e5;</A></c></r>'.format(
        "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 100}">' for n in range(5))
    ),
    "<R><c><A>1</A></c></R>",
    "<r/>",
    "<rs><c><A>1</A></c></rs>",
    "<x><r><c><A>1</A></c></r></x>",
    "<r><c><A>1</A></c>",
    "<r><c><A>1</A></c></r",
    "<r><c><A>1</A></c></s>",
    "<r><c><A>1</B></c></r>",
    "<r><c><A>1</A></c></r>junk",
    "<r><c><A>1</A></c></r><r></r>",
    "<r><c><A>1</A></c></r><s></s>",
    "<r><c><A>1</A></c></r><x/>",
    "<r><c><A>a & b</A></c></r>",
    "<r><c><A>&nbsp;</A></c></r>",
    ' <?xml version="1.0"?><r><c/></r>',
    "text <r><c/></r>",
    # Record closing tags at positions that are not valid split boundaries.
    f"<r><c><A>1</A></c><!-- {'<c><A>0</A></c>' * 100} --><c><A>2</A></c ><c><B><![CDATA[</c>]]></B></c></r>",
    "<!-- </c> --><r><c></c><?pi </c> ?><x><c></c><c></c></x><c><A>1</A></c></r><!-- </c> -->",
    "<r><c></c></r></c>",
    "<r><c></c></r><r><c></c></r>",
    "<r><c></c></c><c></c></r>",
    "<r><c></c><!-- <c></c><c></c></r>",
    "<r><c></c><c><A>1</c><c></c></r>",
    "",
]


def parse_with_strict_parser():
    records, rejects = [], []
    for doc_id, document in enumerate(DOCUMENTS):
        try:
            root = ElementTree.fromstring(document)
        except ElementTree.ParseError:
            rejects.append((doc_id, "malformed", document))
            continue
        if root.tag not in ("r", "s"):
            rejects.append((doc_id, "unknown_root", document))
            continue
        for record_no, record in enumerate(root.findall("c"), start=1):
            values = [
                text and text.strip(" \t\r\n") for text in map(record.findtext, "AB")
            ]
            records.append((doc_id, root.tag, record_no, *values))
    return records, rejects


def test_xml_records_match_strict_parser(spark):
    expected_records, expected_rejects = parse_with_strict_parser()
    records_df = parse_documents(
        make_df(spark, "n int, content string", list(enumerate(DOCUMENTS))), TINY_XML
    )
    assert (
        rows(filter_valid(records_df), "n", "root", "record_no", "A", "B")
        == expected_records
    )
    assert (
        rows(filter_rejected(records_df), "n", "error_code", "document")
        == expected_rejects
    )


def test_split_xml_files_yield_same_records_and_error_codes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xml_files, "WHOLE_FILE_SHARE", 0)
    for doc_id, document in enumerate(DOCUMENTS):
        (tmp_path / str(doc_id)).write_bytes(document.encode())
    expected_records, expected_rejects = parse_with_strict_parser()
    records_df = parse_documents(
        read_documents(spark, str(tmp_path), TINY_XML), TINY_XML
    )
    records_df = records_df.withColumn(
        "n", substring_index("file_name", "/", -1).cast("int")
    )
    assert (
        rows(filter_valid(records_df), "n", "root", "record_no", "A", "B")
        == expected_records
    )
    assert rows(filter_rejected(records_df), "n", "error_code") == [
        (doc_id, error) for doc_id, error, text in expected_rejects if text
    ]


def test_large_export_is_read_in_parallel_and_truncated_export_is_rejected(
    spark, tmp_path
):
    full_xml = make_xml_export(
        "", *(make_customer_xml(n, f"Niño {n}") for n in range(1, 3001))
    )[2]
    files = {
        "whole.xml": "\ufeff" + full_xml,
        "cut.xml": full_xml[:-9],
        "small.xml": make_xml_export("", make_customer_xml(1, "Niño 1"))[2],
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with blocks_of(spark, "32k"):
        documents_df = Inputs(spark, customer_xml=tmp_path).read("customer_xml")
        assert documents_df.select(spark_partition_id()).distinct().count() >= 10
    assert documents_df.where("length(content) > 300").isEmpty()
    records_df = client_records(documents_df).withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    expected = [
        ("small.xml", 1, "Niño 1"),
        *(("whole.xml", n, f"Niño {n}") for n in range(1, 3001)),
    ]
    assert (
        rows(filter_valid(records_df), "file_name", "record_no", "FULL_NAME")
        == expected
    )
    assert rows(filter_rejected(records_df), "file_name", "error_code") == [
        ("cut.xml", "malformed")
    ]


def test_read_filters_files_by_listed_name(spark, tmp_path):
    for month in ("01", "02"):
        (tmp_path / f"stock {month}.txt").write_text(month)
    inputs = Inputs(spark, stock_file=tmp_path)
    (last_file,) = rows(inputs.file_names("stock_file"))[-1]
    assert rows(inputs.read("stock_file", files=col("file_name") == last_file)) == [
        (last_file, 1, "02")
    ]


def test_inputs_raise_on_unknown_name_or_missing_location(spark):
    with pytest.raises(ValueError, match="unknown inputs"):
        Inputs(spark, invoice="somewhere")
    with pytest.raises(ValueError, match="no location"):
        Inputs(spark).read("prices")
