from ledgerlens.bank import load_raw_export
from ledgerlens.operators.joins import lookup_join_all
from ledgerlens.plans.learning.anomalies import anomaly_scores
from tests.comparison import assert_same_rows


def test_lookup_join_all_matches_left_joins_with_skewed_and_null_keys(
    any_spark, make_frame
):
    rows = [(n, [1, None, n][n % 3], n % 4) for n in range(600)]
    facts = make_frame(any_spark, rows, "id bigint, key bigint, kind bigint")
    key_lookup = make_frame(any_spark, [(1, 7), (2, 8)], "key bigint, a bigint")
    kind_lookup = make_frame(
        any_spark, [(1, 0, 5), (5, 1, 6)], "key bigint, kind bigint, b bigint"
    )
    id_lookup = make_frame(
        any_spark, [(1, 3, 9), (8, 8, 4)], "key bigint, id bigint, c bigint"
    )
    lookups = [(key_lookup, []), (kind_lookup, ["kind"]), (id_lookup, ["id"])]
    expected_df = facts
    for lookup_df, extra_keys in lookups:
        expected_df = expected_df.join(lookup_df, ["key", *extra_keys], "left")
    actual_df = lookup_join_all(facts, "key", "id", lookups)
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_account_profiles_are_joined_in_one_shuffle(
    spark_at_scale, awkward_export, shuffles_of
):
    scored_df = anomaly_scores(load_raw_export(spark_at_scale, awkward_export).scores)
    assert len(shuffles_of(scored_df, "transaction_id")) == 1
