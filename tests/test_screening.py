import pytest

from tallyhouse.functions.text import parse_id
from tallyhouse.operators import constraints, screening
from tallyhouse.operators.screening import Field
from tests.compare import rows
from tests.inputs import make_df

FIELDS = (Field("CODE", "id", parse_id), Field("NAME", "name", max_chars=3))


@pytest.fixture
def screened(spark):
    codes = ["1", " 01 ", "2", "2", "x", " ", "3", "3", "4"]
    names = ["abc", " abc ", "a", "b", "abcd", "", "abcd", "", None]
    raw_df = make_df(
        spark, "n int, CODE string, NAME string", list(zip(range(9), codes, names))
    )
    return screening.validate_fields(raw_df, FIELDS)


def test_reports_first_error_per_row(screened):
    assert rows(
        screening.filter_rejected(screened), "n", "error_code", "error_column"
    ) == [
        (4, "conversion", "CODE"),
        (5, "missing", "CODE"),
        (6, "too_long", "NAME"),
        (8, "missing", "NAME"),
    ]


def test_deduplicates_identical_rows_and_rejects_all_conflicting_rows(screened):
    deduplicated_df = screening.deduplicate_and_flag_conflicts(
        screened, "id", ["id", "name"]
    )
    assert rows(screening.filter_valid(deduplicated_df), "id", "name") == [
        (1, "abc"),
        (3, ""),
    ]
    assert rows(deduplicated_df.where("error_code = 'duplicate_key'"), "n") == [
        (2,),
        (3,),
    ]


def test_unique_key_validation_rejects_duplicates_and_existing_keys(spark, screened):
    assert rows(
        screening.filter_valid(screening.validate_unique_key(screened, "id")), "n"
    ) == [(7,)]
    assert screening.filter_valid(
        screening.validate_unique_key(screened, "id", stored=spark.range(3, 4))
    ).isEmpty()


def test_foreign_key_validation_preserves_earlier_errors(spark, screened):
    validated_df = screening.validate_foreign_key(screened, "id", spark.range(3), "id")
    assert rows(validated_df.where("id > 2"), "n", "error_code") == [
        (6, "too_long"),
        (7, "orphan"),
        (8, "missing"),
    ]


def test_require_no_rejects_reports_invalid_row(screened):
    screening.require_no_rejects(screening.filter_valid(screened), "codes")
    with pytest.raises(
        screening.RejectedRowError, match="codes: too_long in NAME.*abcd"
    ):
        screening.require_no_rejects(screened.where("id = 3"), "codes")


def test_detects_constraint_violations(spark):
    values = [
        (1, "65535"),
        (1, "65535"),
        (2, "65536"),
        (2, None),
        (None, "-1"),
        (3, "🍋" * 6),
    ]
    df = make_df(spark, "k int, v string", values)
    assert rows(constraints.find_duplicate_keys(df, ["k"])) == [(1, 2, 1), (2, 2, 2)]
    assert rows(constraints.find_null_violations(df, ["k", "v"], ["k"])) == [
        (None, "k"),
        (2, "v"),
    ]
    assert rows(constraints.find_orphans(df, "k", spark.range(2), "id")) == [
        (2, 2),
        (3, 1),
    ]
    assert rows(constraints.find_length_violations(df, {"v": 5}, ["k"])) == [
        (3, "v", "🍋" * 6, 6, 5)
    ]
    violations_df = constraints.find_range_violations(df, {"v": (0, 65_535)}, ["k"])
    assert rows(violations_df, "k", "problem") == [
        (None, "out_of_range"),
        (2, "out_of_range"),
        (3, "not_integer"),
    ]
