"""Restate settled invoices when discount rules are added or corrected retroactively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, struct

from tallyhouse.functions.money import NET_TYPE
from tallyhouse.model import DISCOUNT, INVOICE
from tallyhouse.operators.joins import select_best_match, filter_by_batch_keys
from tallyhouse.operators.keysets import KeySet
from tallyhouse.operators.mutations import update_from, upsert
from tallyhouse.operators.screening import require_no_rejects
from tallyhouse.plans.loads.sales import validate_table
from tallyhouse.plans.settlement.discounts import (
    apply_best_discount,
    join_eligible_rules,
)
from tallyhouse.plans.settlement.incremental import (
    INCOMING_INVOICES,
    RULE_CHANGES,
    merge_batch,
)
from tallyhouse.plans.settlement.settle import SETTLED_COLUMNS, clear_settled_values
from tallyhouse.plans.stored import is_warehouse
from tallyhouse.sources.inputs import Inputs, recorded_before
from tallyhouse.sources.ranges import Partitions
from tallyhouse.sources.tables import Commit, TableStore

RESTATEMENTS = "discount_restatement"
_DISCOUNT_COLUMNS = ["discount_id", "discounted_amount"]


def merge_rule_changes(
    commit: Commit, rules: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert the latest change per rule into `rules` and store the result as the discount table.

    The latest change per rule is also stored, so changes can arrive out of order or be replayed.
    """
    all_changes = (
        commit.read(RULE_CHANGES, like=changes)
        .unionByName(changes)
        .where("discount_id IS NOT NULL")
    )
    latest = select_best_match(
        all_changes, DISCOUNT.key, [desc("recorded_at"), desc("change_id")]
    )
    latest = commit.replace(RULE_CHANGES, latest)
    return commit.replace(
        DISCOUNT.name, upsert(rules, latest.select(DISCOUNT.columns), DISCOUNT.key)
    )


def run_rule_changes(inputs: Inputs, store: TableStore) -> DataFrame:
    """Merge `discount_changes` into the rules, restate the affected invoices, and log those that change.

    Gross amounts do not depend on rules, so no lines are read. In a warehouse, a null start date fails validation.
    """
    with store.commit() as commit:
        old_rules = (
            commit.read(DISCOUNT.name)
            if commit.has(DISCOUNT.name)
            else inputs.read("discounts")
        )
        new_rules = merge_rule_changes(
            commit, old_rules, inputs.read("discount_changes")
        )
        if is_warehouse(commit):
            require_no_rejects(validate_table(new_rules, DISCOUNT, {}), DISCOUNT.name)
        changed_rules = commit.scratch.materialize(
            old_rules.subtract(new_rules).union(new_rules.subtract(old_rules))
        )
        affected_ids = commit.scratch.materialize(
            _get_affected_invoice_ids(commit.read(INVOICE.name), changed_rules)
        )

        partitions = commit.touched_by(affected_ids, INVOICE.key)
        before = commit.read_partitions(INVOICE.name, partitions)
        affected_keys = KeySet.of(affected_ids, INVOICE.key, commit.scratch)
        restored = _restore_source_discounts(
            commit, partitions, affected_keys, affected_keys.keep(before), old_rules
        )
        restated = affected_keys.drop(before).unionByName(
            apply_best_discount(restored, new_rules)
        )
        after = commit.replace_partitions(INVOICE.name, restated, partitions)
        return commit.append(
            RESTATEMENTS,
            _diff_discounts(affected_keys.keep(before), affected_keys.keep(after)),
        )


def restate_discounts(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Settle with the rules known before `cutoff`, then return invoices whose discount or total later changes alter."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.temporary(spark)
    before_cutoff = recorded_before(cutoff)
    with store.commit() as commit:
        merge_rule_changes(
            commit,
            inputs.read("discounts"),
            inputs.read("discount_changes").where(before_cutoff),
        )
        merge_batch(commit, inputs.sales(commit.scratch))
    return run_rule_changes(inputs.where(~before_cutoff, "discount_changes"), store)


def _get_affected_invoice_ids(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ids of invoices that qualify for or reference any of `rules`."""
    referencing_invoices = filter_by_batch_keys(invoices, rules, DISCOUNT.key)
    return (
        join_eligible_rules(invoices, rules)
        .select(INVOICE.key)
        .union(referencing_invoices.select(INVOICE.key))
        .distinct()
    )


def _restore_source_discounts(
    commit: Commit,
    partitions: Partitions,
    affected_keys: KeySet,
    invoices: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Clear the discounts applied by `rules`, restoring the source values where the raw header is stored."""
    raw_headers = affected_keys.keep(
        commit.read_partitions(INCOMING_INVOICES, partitions, like=invoices)
    )
    keys_to_clear = KeySet.only_in(
        join_eligible_rules(invoices, rules), raw_headers, INVOICE.key, commit.scratch
    )
    updates = clear_settled_values(keys_to_clear.keep(invoices)).unionByName(
        raw_headers
    )
    return update_from(invoices, updates, INVOICE.key, _DISCOUNT_COLUMNS)


def _diff_discounts(before: DataFrame, after: DataFrame) -> DataFrame:
    old_values = before.select(INVOICE.key, struct(*SETTLED_COLUMNS).alias("old"))
    is_unchanged = expr(
        "old.discount_id <=> discount_id AND old.total_amount <=> total_amount"
    )
    return (
        after.join(old_values, INVOICE.key)
        .where(~is_unchanged)
        .selectExpr(
            "invoice_id",
            "invoice_date",
            "amount",
            "old.discount_id AS old_discount_id",
            "discount_id AS new_discount_id",
            "old.total_amount AS old_total",
            "total_amount AS new_total",
            f"cast(total_amount - old.total_amount AS {NET_TYPE}) AS difference",
        )
    )
