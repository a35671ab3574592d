import pytest

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.dashboard.model import DashboardModel
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def model(spark_at_scale, awkward_export) -> DashboardModel:
    return DashboardModel.of(load_raw_export(spark_at_scale, awkward_export))


def test_daily_totals_get_customer_attributes_in_one_join(model, shuffles_of):
    daily_df = model.evaluate(["total_amount"], ["date_key", "type_client"])
    assert len(shuffles_of(daily_df, "date_key")) == 2


def test_yearly_counts_sum_to_customer_totals(model):
    group_cols = ["customer_id", "type_compte"]
    filters = {"statut_compte": ["Active", None]}
    yearly_df = model.evaluate(["transaction_count"], ["year", *group_cols], filters)
    totals = model.evaluate(["transaction_count"], group_cols, filters).collect()
    assert totals
    assert_same_rows(
        yearly_df.groupBy(*group_cols).sum("transaction_count").collect(), totals
    )
