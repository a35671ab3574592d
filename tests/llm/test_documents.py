"""Tests for the join keys that match results to their source documents."""

from ledgerlens.llm.documents import build_identity_columns, without


def test_identity_columns_distinguish_many_texts_with_same_id(spark_at_scale):
    range_df = spark_at_scale.range(400_000)
    documents_df = range_df.selectExpr("id", "7L as doc_id", "md5(string(id)) as text")
    excluded_df = documents_df.filter("id % 2 = 0").select(*build_identity_columns())
    assert without(documents_df, excluded_df).count() == 200_000
