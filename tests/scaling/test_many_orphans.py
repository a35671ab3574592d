from ledgerlens.plans.cleaning.tables import with_orphan_flags
from tests.scaling.traffic import rows_moved

TRANSACTION_KEYS_SCHEMA = (
    "source_seq bigint, transaction_id bigint, "
    "account_origin_id bigint, account_destination_id bigint"
)


def test_valid_rows_are_not_shuffled_when_orphan_ids_exceed_broadcast_threshold(
    mid_scale, make_frame
):
    def make_account_id(n: int) -> int | None:
        return {0: 5000 + n, 1: None}.get(n % 25, n % 2000)

    rows = [
        (n, n, make_account_id(n), make_account_id(n // 2 * 7)) for n in range(20_000)
    ]
    raw_df = make_frame(mid_scale, rows, TRANSACTION_KEYS_SCHEMA)
    accounts = make_frame(mid_scale, [(n,) for n in range(2000)], "account_id bigint")
    flagged_df = with_orphan_flags(raw_df, "transactions", accounts, raw_df)
    with rows_moved(mid_scale) as stages:
        actual = flagged_df.select(
            "transaction_id", "origin_orphan", "destination_orphan"
        ).collect()
    valid_ids = set(range(2000))
    assert sorted(actual) == [
        (n, src not in valid_ids, dst not in valid_ids) for _, n, src, dst in rows
    ]
    assert max(stage.shuffled for stage in stages) < 3000
