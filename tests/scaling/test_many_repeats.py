from ledgerlens.operators.dedup import dedup_by_id
from tests.comparison import assert_same_rows
from tests.scaling.traffic import rows_moved


def test_unique_rows_are_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    mid_scale, make_frame
):
    ids = [None, *range(10_000), *range(0, 10_000, 20), None, 40]
    df = make_frame(mid_scale, list(enumerate(ids)), "source_seq bigint, id bigint")
    deduped_df = dedup_by_id(df, "id")
    with rows_moved(mid_scale) as stages:
        actual = deduped_df.collect()
    assert_same_rows(actual, df.filter("source_seq <= 10000").collect())
    assert sum(stage.shuffled for stage in stages) < 2000
