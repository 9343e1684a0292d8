"""Each exact report and audit on seven made-up invoices, against figures worked out by hand."""

from datetime import date

import pytest

from tallyhouse.plans.reports import discounts, prices, products, revenue, stock
from tallyhouse.plans.settlement import audits, pricing
from tests.compare import rows
from tests.inputs import (
    make_customer_xml,
    make_xml_export,
    make_file_lines,
    make_invoice,
    make_line,
    make_price,
    make_staff_file,
    write_inputs,
)

JAN = "2022-01-01"
FEB = "2022-02-01"
MAR = "2022-03-01"
APR = "2022-04-01"
NEXT_MAR = "2023-03-01"
MONDAY = "2022-02-28"
HOLIDAY = "2022-03-01"
SATURDAY = "2023-03-04"
COLA_COUNTED = "2022-02-27 09:00:00"
CANS_COUNTED = "2022-01-25 13:00:00"


def make_sale(number, day, **values):
    return make_invoice(number, day, at=f"{day or JAN} 12:00:00", **values)


INPUTS = {
    "region_file": make_file_lines(
        "r.txt", b"North|N1|Alto|01000", b"South|S1|Bajo|02000"
    ),
    "customer_xml": [
        make_xml_export("r.xml", make_customer_xml(1, born="1992-02-29")),
        make_xml_export(
            "w.xml", make_customer_xml(2, code=2000), root="clientesMayoristas"
        ),
    ],
    "employee_file": make_staff_file(
        "s.csv", *(f"{n};Eva;Clerk;4/3/2020;25/3/1990;Secondary;F" for n in (1, 2))
    ),
    "product_file": make_file_lines("p.txt", "1|Cola|2 Liter", "2|Cola|500 cm3 can"),
    "holiday_file": make_file_lines("h.csv", '"DATE","HOLIDAY"', '"1-Mar","Carnival"'),
    "stock_file": make_file_lines(
        "s.txt",
        "1\t02/27/2022 09:00:00 a.m.\t30",
        "1\t02/27/2022 09:00:00 a.m.\t40",
        "2\t01/25/2022 01:00:00 p.m.\t8",
    ),
    # Product 2 has two prices on one day, and is billed at 5. Product 3 has none.
    "prices": [
        make_price(1, 1, JAN, 10),
        make_price(2, 1, APR, 12),
        make_price(3, 2, FEB, 2),
        make_price(4, 2, FEB, 3),
    ],
    "discounts": [(1, JAN, "2022-12-31", 10, 100), (2, "2023-01-01", None, 20, 200)],
    "invoices": [
        make_sale(1, MONDAY),  # 100, less 10%: 90
        make_sale(2, HOLIDAY, employee=2),  # 20
        make_sale(3, HOLIDAY, employee=2),  # the same sale again
        make_sale(
            4, SATURDAY, client=2, branch=2, discount=1
        ),  # 60, less a stale 10%: 54
        make_sale(5, None, client=9, amount=7),  # 7 as typed in
        make_sale(6, "2022-01-15", client=2),  # purged: no lines
        make_sale(7, "2022-01-20", client=2),  # purged: no price yet
    ],
    "invoice_lines": [
        make_line(1, 1, 1, 10, at="2022-03-02 08:00:00"),
        *(
            make_line(2, 2, 2, 4),
            make_line(3, 2, 3, 7),
            make_line(4, 3, 3, 7),
            make_line(5, 3, 2, 4),
        ),
        *(make_line(6, 4, 1, 5), make_line(7, 7, 2, 1)),
    ],
}

EXPECTED_BY_LOCATION = {
    ("(unknown)",) * 3: (1, 1, 7, 7),
    ("North", "N1", "Alto"): (3, 1, 140, 130),
    ("South", "S1", "Bajo"): (1, 1, 60, 54),
}
EXPECTED_BY_YEAR = [
    (2022, 1, 3, 140, 130, None, None),
    (2023, 1, 1, 60, 54, 130, 54 / 130),
]
EXPECTED_BY_MONTH = [
    (2022, 2, 1, 100, 90, None, None),
    (2022, 3, 2, 40, 40, None, None),
    (2023, 3, 1, 60, 54, 40, 54 / 40),
]

EXPECTED = {
    audits.purge_audit: [
        (0, "kept_incoming_amount", 1, 0),
        (2022, "kept", 3, 5),
        (2022, "purged_no_lines", 1, 0),
        (2022, "purged_no_price", 1, 1),
        (2023, "kept", 1, 1),
    ],
    audits.carried_values_audit: [
        (4, "stale_discount", 1, 54, 60),
        (5, "escaped_purge", None, 7, None),
    ],
    audits.partly_priced_invoices: [(2, 1, 1, 7, "3", 20), (3, 1, 1, 7, "3", 20)],
    audits.same_day_price_impact: [(2, FEB, 2, 2, 8, 40, 16)],
    audits.double_billed_invoices: [(2, 2, 2, 2), (3, 2, 2, 2)],
    audits.late_arrivals: [
        (JAN, 2, 0, 0, 0, 0),
        (FEB, 1, 1, 1, 2, 2),
        (MAR, 2, 0, 0, 0, 0),
        (NEXT_MAR, 1, 0, 0, 0, 0),
    ],
    revenue.revenue_by_geography: [
        (0, "(all)", "(all)", "(all)", 5, 3, 207, 191),
        *(
            (n, *place[:n], *["(all)"] * (3 - n), *sums)
            for n in (1, 2, 3)
            for place, sums in EXPECTED_BY_LOCATION.items()
        ),
    ],
    revenue.revenue_by_period: [
        (grain, *row)
        for grain in ("half", "month", "quarter", "year")
        for row in (EXPECTED_BY_MONTH if grain == "month" else EXPECTED_BY_YEAR)
    ],
    revenue.revenue_by_day_kind: [
        (2022, "business", 259, 1, 90, 90 / 259),
        (2022, "holiday", 1, 2, 40, 40),
        (2022, "weekend", 105, 0, 0, 0),
        (2023, "business", 259, 0, 0, 0),
        (2023, "holiday", 1, 0, 0, 0),
        (2023, "weekend", 105, 1, 54, 54 / 105),
    ],
    revenue.employee_sales_ranking: [
        (2022, 1, "Clerk", 1, 1, 90, 10, 1),
        (2022, 2, "Clerk", 2, 1, 40, 0, 2),
        (2023, 1, "Clerk", 1, 1, 54, 6, 1),
    ],
    revenue.revenue_by_client_age: [
        (2022, "retail", 20, 1, 1, 90),
        (2022, "retail", 30, 2, 1, 40),
        (2023, "wholesale", 40, 1, 1, 54),
    ],
    revenue.branch_running_revenue: [
        (1, MONDAY, 1, 90, 90, 90),
        (1, HOLIDAY, 2, 40, 130, 130),
        (2, SATURDAY, 1, 54, 54, 54),
    ],
    revenue.client_cohorts: [
        (FEB, 0, 1, 90, 1),
        (FEB, 1, 1, 40, 1),
        (NEXT_MAR, 0, 1, 54, 1),
    ],
    products.litres_by_drink: [
        ("Cola", 2022, 1, 18, 24, 0, 140),
        ("Cola", 2023, 1, 5, 10, 0, 60),
    ],
    products.top_products_by_region: [
        ("North", 2022, 1, 1, 100, 1),
        ("North", 2022, 2, 2, 40, 2),
        ("South", 2023, 1, 1, 60, 1),
    ],
    products.product_abc_classes: [(1, 160, 1, 160, "A"), (2, 40, 2, 200, "B")],
    products.price_volume_split: [(1, 2023, 5, 60, 0.5, 1.2)],
    prices.price_periods: [
        (1, JAN, "2022-03-31", 1, 10, None),
        (1, APR, None, 1, 12, 2),
        (2, FEB, None, 2, 5, None),
    ],
    prices.month_end_prices: [
        *((1, end, 1, JAN, 10) for end in ("2022-01-31", "2022-02-28", "2022-03-31")),
        (1, "2022-04-30", 2, APR, 12),
        *((2, end, 4, FEB, 3) for end in ("2022-02-28", "2022-03-31", "2022-04-30")),
    ],
    pricing.price_coverage: [
        (1, MONDAY, 1, JAN, 58, APR),
        (1, SATURDAY, 1, APR, 337, None),
        (2, "2022-01-20", 1, None, None, FEB),
        (2, HOLIDAY, 2, FEB, 28, None),
        (3, HOLIDAY, 2, None, None, None),
    ],
    discounts.discount_rule_cost: [(1, 3, 1, 1, 1, 10), (2, 1, 0, 0, 0, 0)],
    discounts.next_discount_gap: [
        (2, 20, 0, 1, 10, 80),
        (3, 20, 0, 1, 10, 80),
        (4, 60, 0, 2, 20, 140),
    ],
    stock.stock_valuation: [(1, FEB, 2, 70, 0, 700), (2, JAN, 1, 8, 1, None)],
    stock.stock_against_sales: [
        (1, FEB, 2, 70, 40, 10),
        (1, NEXT_MAR, 0, 0, None, 5),
        (2, JAN, 1, 8, 8, 1),
        (2, MAR, 0, 0, None, 8),
        (3, MAR, 0, 0, None, 14),
    ],
    stock.stock_before_sale: [
        (1, 1, MONDAY, COLA_COUNTED, 40, 1),
        (2, 2, HOLIDAY, CANS_COUNTED, 8, 35),
        (3, 3, HOLIDAY, None, None, None),
        (4, 3, HOLIDAY, None, None, None),
        (5, 2, HOLIDAY, CANS_COUNTED, 8, 35),
        (6, 1, SATURDAY, COLA_COUNTED, 40, 370),
        (7, 2, "2022-01-20", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), **INPUTS)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_equals_the_figures_worked_by_hand(spark, data_dir, report):
    def plain(value):
        return (
            str(value)
            if isinstance(value, date)
            else pytest.approx(value) if isinstance(value, float) else value
        )

    assert [
        tuple(map(plain, row)) for row in rows(report(spark, data_dir))
    ] == EXPECTED[report]
