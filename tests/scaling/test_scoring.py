import pytest

from ledgerlens.bank import load_raw_export
from ledgerlens.settings import ScoringRules
from tests.builders import write_export
from tests.comparison import assert_same_rows


def test_scoring_shuffles_amounts_once(spark_at_scale, awkward_export, shuffles_of):
    assert (
        len(
            shuffles_of(
                load_raw_export(spark_at_scale, awkward_export).scores, "amount"
            )
        )
        == 1
    )


@pytest.mark.parametrize("base", [10, 10**15])
def test_scoring_by_month_is_exact_at_outlier_threshold(any_spark, tmp_path, base):
    # With mean = base and stddev = 1, the highest amounts fall exactly on the outlier threshold.
    small_group = [-1, 0, 1]
    large_group = [*[-1] * 30, 0, *[1] * 30]
    offsets = {
        1: small_group,
        2: large_group,
        3: [0, *small_group],
        4: [0, *large_group],
        None: [0, *large_group],
    }
    transactions = [
        {"account_origin_id": account_id, "amount": amount}
        for account_id, account_offsets in offsets.items()
        for amount in [None, *(f"{base + offset}.00" for offset in account_offsets)]
    ]
    rules = ScoringRules(outlier_sigmas=1, outlier_min_count=3)
    bank = load_raw_export(
        any_spark, write_export(tmp_path, transactions=transactions), rules
    )
    scored_rows = bank.scored_by_month().collect()
    outlier_account_ids = [
        row.account_origin_id for row in scored_rows if row.rule_r1_amount_outlier
    ]
    assert sorted(outlier_account_ids) == [3, *[4] * 30]
    assert_same_rows(scored_rows, bank.scored_table().collect())
