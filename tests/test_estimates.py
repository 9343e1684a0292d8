"""Check that estimates are within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tallyhouse.plans.reports import estimates
from tallyhouse.sources.inputs import Inputs
from tests.compare import rows, sql_rows
from tests.inputs import write_inputs


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def strata(data_dir):
    """Return settled invoices grouped by branch and year."""
    groups = defaultdict(list)
    for invoice in sql_rows(data_dir, "settle_invoices"):
        groups[
            invoice["branch_id"],
            invoice["invoice_date"] and invoice["invoice_date"].year,
        ].append(invoice)
    return groups


def test_approx_buyers_within_tolerance(spark, data_dir):
    buyers = defaultdict(set)
    for line in sql_rows(data_dir, "sold_lines"):
        if line["client_id"] is not None:
            for period in (str(line["invoice_date"].year), "all"):
                buyers[line["product_id"], period].add(line["client_id"])

    estimated = {
        (product, period): n
        for product, period, n in rows(estimates.approx_buyers(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {key: len(clients) for key, clients in buyers.items()}, rel=0.05, abs=2
    )


def test_merged_buyer_sketches_match_single_batch_estimate(spark, odd_dir, store):
    inputs = Inputs(spark, odd_dir)
    for predicate in ("quantity < 50", "quantity > 3"):
        with store.commit() as commit:
            estimates.add_buyer_sketches(
                commit, inputs.invoices(), inputs.lines().where(predicate)
            )
    merged = estimates.estimate_buyers(store.read(estimates.BUYER_SKETCHES))
    assert rows(merged) == rows(estimates.approx_buyers(spark, odd_dir))


def test_approx_quantiles_within_rank_error(spark, data_dir, strata):
    estimated = rows(estimates.approx_amount_quantiles(spark, data_dir))
    stratum_sizes = {
        key: len(group) for key, group in strata.items() if None not in key
    }
    assert {row[:2]: row[2] for row in estimated} == stratum_sizes
    for branch, year, n, *quantiles in estimated:
        totals = sorted(
            float(invoice["total_amount"]) for invoice in strata[branch, year]
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert totals[min_rank - 1] <= estimate <= totals[max_rank - 1]


@pytest.mark.parametrize("catalogue", ["sample", "larger than the sketch"])
def test_approx_best_sellers_within_tolerance(spark, medium_dir, tmp_path, catalogue):
    data_dir = medium_dir
    if catalogue != "sample":
        data_dir = str(tmp_path)
        product = (
            "if(id < 60000, bigint(sqrt(id) / 4), nullif(id, 99999)) AS product_id"
        )
        spark.range(0, 300_000, 1, 4).selectExpr(product).write.parquet(
            f"{data_dir}/invoice_lines.parquet"
        )
    counts = Counter(
        Inputs(spark, data_dir)
        .read("invoice_lines")
        .toArrow()["product_id"]
        .drop_null()
        .to_pylist()
    )
    n_lines = counts.total()

    estimated = dict(rows(estimates.approx_best_sellers(spark, data_dir)))
    assert (
        estimated
        and {product for product, count in counts.items() if count >= 0.005 * n_lines}
        <= estimated.keys()
    )
    for product, count in estimated.items():
        assert (
            counts[product] >= 0.003 * n_lines
            and abs(counts[product] - count) <= 0.001 * n_lines
        )


def test_empty_input_has_no_best_sellers(spark, tmp_path):
    assert rows(estimates.approx_best_sellers(spark, write_inputs(tmp_path))) == []


def test_audit_sample_is_stratified_and_unbiased(spark, data_dir, strata):
    sample = estimates.audit_sample(spark, data_dir).collect()
    sample_sizes = Counter(
        (row.branch_id, row.year, row.stratum_size) for row in set(sample)
    )
    assert sample_sizes == {
        (*key, len(group)): math.ceil(len(group) / 50) for key, group in strata.items()
    }

    ids = {
        key: sorted(invoice["invoice_id"] for invoice in group)
        for key, group in strata.items()
    }
    mean_relative_rank = fmean(
        (ids[row.branch_id, row.year].index(row.invoice_id) + 0.5) / row.stratum_size
        for row in sample
    )
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sample))
