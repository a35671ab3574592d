from ledgerlens.bank import load_raw_export
from ledgerlens.plans.cleaning.tables import with_orphan_flags
from tests.builders import column, write_export


def test_transactions_are_not_shuffled_with_few_orphans_and_many_accounts(
    mid_scale, tmp_path, shuffles_of
):
    payments = [{}, {"account_origin_id": -1}, {"account_destination_id": None}]
    export = write_export(tmp_path, transactions=payments, accounts=[{}] * 5000)
    bank = load_raw_export(mid_scale, export)
    raw_df = bank.raw("transactions")
    flagged_df = with_orphan_flags(raw_df, "transactions", bank.raw("accounts"), raw_df)
    assert not shuffles_of(flagged_df, "transaction_id")
    assert column(flagged_df, "origin_orphan") == [False, True, False]
    assert column(flagged_df, "destination_orphan") == [False, False, True]
