"""Edge-case rows for every rule, to be appended to the sample tables.

All data is synthetic, including the personal details and corrupted lines.
"""

from tests.inputs import (
    make_customer_xml,
    make_xml_export,
    make_file_lines,
    make_invoice,
    make_line,
    make_price,
    make_staff_file,
)

# IDs exceed 32 bits and do not collide with those in the sample tables.
N = 7_000_000_000
HUGE_VALUE = 999_999_999_999_999_999
EARLY = "2023-03-01 10:00:00"
LATE = "2024-08-01 10:00:00"


def _make_header(invoice_offset, date, **overrides):
    return make_invoice(
        N + invoice_offset,
        date,
        **{"client": N, "employee": N, "at": EARLY, **overrides},
    )


def _make_line(line_offset, invoice_offset, product_id, quantity, timestamp=EARLY):
    return make_line(
        N + line_offset,
        invoice_offset and N + invoice_offset,
        product_id,
        quantity,
        timestamp,
    )


EDGE_CASE_ROWS = {
    "invoices": [
        *[_make_header(1, "2023-03-01")] * 3,
        _make_header(2, "2023-03-01"),
        _make_header(3, "2023-03-01"),
        _make_header(4, None, amount=70, discount=N + 1),
        _make_header(5, None),
        _make_header(
            6,
            "2019-02-28",
            amount=0,
            discount=N + 2,
            discounted="1.234567",
            branch=None,
        ),
        _make_header(7, "2019-03-01", discount=N + 99, discounted=5, employee=None),
        _make_header(8, "2019-03-01", discounted=9, client=None),
        _make_header(9, "2023-03-01", at=LATE, client=N + 50, employee=N + 50),
        _make_header(10, "2024-06-30", at="2024-06-30 23:59:59.999999"),
        _make_header(11, "2024-07-01", at="2024-07-01 00:00:00", branch=N),
        _make_header(12, "2019-12-31", client=N + 1, amount="-3.50"),
        _make_header(13, "2020-02-29", discount=N + 3),
        _make_header(14, "2022-02-28", amount=1),
        _make_header(15, "2022-03-01", amount=1),
        make_invoice(
            HUGE_VALUE, "2023-03-01", client=HUGE_VALUE, employee=HUGE_VALUE, at=EARLY
        ),
        make_invoice(-5, "2023-03-01", client=-5, at=EARLY),
    ],
    "invoice_lines": [
        *[_make_line(1, 1, N, 2)] * 3,
        _make_line(2, 1, N, 2),
        _make_line(3, 2, N, 2),
        _make_line(4, 2, N, 2, "2023-03-02 10:00:00"),
        _make_line(5, 3, N, 2, "2023-03-02 10:00:00.000001"),
        _make_line(6, 3, None, 4, "2023-02-28 10:00:00"),
        _make_line(7, 3, N + 1, None, "2023-03-01 09:59:58.5"),
        _make_line(8, 4, N, 1),
        _make_line(9, 5, N, 1),
        _make_line(10, 7, N, 3),
        _make_line(11, 8, N, -3),
        _make_line(12, 9, N, 0),
        _make_line(13, 10, N + 1, 2_147_483_647, LATE),
        _make_line(14, 10, N + 1, 2_147_483_647, LATE),
        _make_line(15, 11, N + 77, 1),
        _make_line(16, 11, 9, 1),
        _make_line(17, None, N, 1),
        _make_line(18, 404, N, 1),
        _make_line(19, 13, N, 1),
        make_line(HUGE_VALUE, HUGE_VALUE, HUGE_VALUE, 1, EARLY),
        make_line(-5, -5, N, 1, EARLY),
    ],
    "prices": [
        make_price(N + 1, N, "1969-12-31", "0.01"),
        make_price(N + 2, N, "2023-03-01", "2.50"),
        make_price(N + 3, N, "2023-03-01", "2.50"),
        make_price(N + 4, N, "2023-03-01", "-1.00", LATE),
        make_price(N + 5, N, "2023-03-02", None),
        make_price(N + 6, N + 1, "2024-06-30", "99999.99", LATE),
        make_price(N + 7, N + 1, "2031-01-01", 0),
        make_price(N + 8, None, "2023-01-01", 1),
        make_price(N + 9, N, None, 1),
        make_price(N + 10, HUGE_VALUE, "2023-03-01", 1),
    ],
    "discounts": [
        (N + 1, "1900-01-01", "1900-01-01", "33.33", 0),
        (N + 2, "2019-01-01", None, None, 0),
        (N + 3, None, None, 50, 0),
        (N + 4, "2019-12-31", "2019-12-31", 100, "-3.50"),
        (N + 5, "2024-06-30", "9999-12-31", "99.99", 1_000_000),
        (N + 6, "0001-01-01", "2024-06-30", "99.99", 1_000_000),
        (N + 7, "2019-03-02", "2019-02-27", 10, 0),
    ],
    "employee_file": [
        *make_staff_file("header_only.csv"),
        *make_staff_file(
            "clean.csv",
            f' {N} ; Ñato "el €" ;;29/2/2020; 1500-01-01 ;;',
            "   ",
            f"{HUGE_VALUE};{'n' * 100};{'c' * 50};1/12/2020;13/12/0999;{'e' * 50};{'g' * 20}",
        ),
        *make_staff_file(
            "broken.csv",
            "\t",
            ";;;;;;",
            f"{HUGE_VALUE}9;A;B;1/1/2020;1/1/1990;C;D",
            f"+{N + 1};A;B;1/1/2020;1/1/1990;C;D",
            f"{N + 1}…;A;B;1/1/2020;1/1/1990;C;D",
            f"{N + 1};{'n' * 101};B;;1/1/1990;C;D",
            f"{N + 1};A;B;29/2/2021;;C;D",
            f"{N + 1};A;B;1/1/20;1/1/1990;C;D",
            f"{N + 1};A;B;2020-1-1;1/1/1990;C;D",
            f"{N + 1};A;B;1/1/2020;1/1/0000;C;D",
            f"{N + 1};A;B;1/1/2020;1/1/1990;C;{'g' * 20} ",
            f"{N + 1};A;B;1/1/2020;1/1/1990;C;D;",
            f"{N + 2};A;B;1/1/2020;1/1/1990;C;D",
            f"0{N + 2};A;B;2020-01-01;01/01/1990;C;D",
            *[f"{N + 3};A;B;1/1/2020;1/1/1990;C;D"] * 2,
            f"{N + 3};A ;B;1/1/2020;1/1/1990;C;D",
        ),
    ],
    "region_file": make_file_lines(
        "odd_codes.txt",
        b"North | \x8aire |  |000100000 ",
        b"North|\x8aire||100000",
        b"(unknown)|(all)|" + b"c" * 50 + b"   |999999999",
        b"A|B|C|1000000000",
        b"A|B|C|100001",
        b"A|B|c|100001",
        b"A|B|C|-1",
        b"|||",
    ),
    "product_file": make_file_lines(
        "odd_products.txt",
        f"0{N} | {'🍋' * 50} |0.001 CM3",
        f"{N + 1}||999999.999liter keg",
        f"{HUGE_VALUE}|Mist|1 Liters",
        f"{N + 2}|Mist|1,5 Liter",
        f"{N + 3}|Mist|2 Liter\N{LINE SEPARATOR}",
        f"{N + 4}|Mist|1234567 cm3",
        f"{N + 5}|{'🍋' * 51}|1 Liter",
        "٣|Mist|1 Liter",
    ),
    "stock_file": [
        *make_file_lines(
            "stock_2023-03_odd.txt",
            *[f"{N}\t03/01/2023 11:59:59 p.m.\t-999999999"] * 2,
            f"{N}\t03/01/2023 11:58:60 p.m.\t7",
            f" {N} \t 03/01/2023 11:59:59 p.m. \t -0 ",
            f"{N}\t12/31/2023 11:60:60 p.m.\t1",
            f"{N}\t02/28/2023 12:00:00 a.m.\t1",
            f"{N}\t02/29/2023 01:00:00 a.m.\t1",
            f"{N}\t03/01/2023 00:10:00 a.m.\t1",
            f"{N}\t03/01/2023 01:61:00 P.M.\t1",
            f"{N}\t\t1",
        ),
        *make_file_lines(
            "stock_2025-01_bad.txt",
            "\t\t",
            f"{N}\tsoon\t1000000000",
            f"{N}\tsoon\t+1",
            f"{N + 404}",
            "",
        ),
    ],
    "holiday_file": make_file_lines(
        "more_holidays.csv",
        '"1-Apr","A header, whatever it says"',
        '"1-MAR"," Zeta "',
        '"01-mar","Émile"',
        '"2-Mar","  "',
        '"3-Mar","One","Too many"',
        '"4-March","Long month"',
        '"0-Mar","Day zero"',
        f'"5-Mar","{"h" * 50}"',
    ),
    "customer_xml": [
        make_xml_export(
            "odd_retail.xml",
            make_customer_xml(
                f"\n\t0{N} ",
                "Bo &amp; <![CDATA[<Co>]]> &#x1F34B;",
                "29/2/1992",
                "000000000000100000",
            ),
            make_customer_xml(N + 1, "", "2020-01-01", 999_999_999),
            make_customer_xml(HUGE_VALUE, "🍋" * 50, code=100_000),
            make_customer_xml(N + 2, "Twice", code=100_000),
            make_customer_xml(N + 3, None, code=100_000),
            make_customer_xml(N + 4, "n" * 51, code=100_000),
            make_customer_xml(N + 5, code=2**32 + 100_000),
            make_customer_xml(N + 6, code=100_001),
            make_customer_xml("-0", code="+4294967295"),
            make_customer_xml("9" * 45, born=None, code="0" * 45),
            make_customer_xml("1e3", code=""),
            make_customer_xml(65_535, code=100_000),
            "<cliente/>",
            at=LATE,
        ),
        make_xml_export(
            "odd_wholesale.xml",
            make_customer_xml(N + 2, "Twice", code=999_999_999),
            make_customer_xml(N + 2, "Twice", code=100_000),
            root="clientesMayoristas",
            at=LATE,
        ),
        make_xml_export(
            "other_root.xml", make_customer_xml(N + 7, code=100_000), root="proveedores"
        ),
        (
            "cut_off.xml",
            EARLY,
            f"<clientesMinoristas>{make_customer_xml(N + 8, code=100_000)}<cli",
        ),
    ],
}
