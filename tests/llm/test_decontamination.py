"""Tests for detecting benchmark contamination in documents."""

from ledgerlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, build_edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string, window string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def summarize_contamination(df):
    return df.selectExpr("doc_id", "n_words", "n_hit", "array_join(item_ids, ',')")


def test_matches_brute_force_on_edge_cases(any_spark, make_documents, make_frame):
    items = [
        (10, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (9, f"{NUMBER_WORDS_TEXT[4:]} thirteen"),
        (2, "Quux"),
        (3, "a short, item"),
        (4, "it's"),
        (5, "a b c " * 4),
        (6, "sameheadXsametail"),
        (7, None),
        (8, "?!"),
        (None, "nameless item"),
    ]
    rows = [
        (1, f"{generate_text(1, 9)} {NUMBER_WORDS_TEXT.upper().replace(' ', ', ')}."),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven twelve; quux quuxes QUUX it s a short-item"),
        (4, NUMBER_WORDS_TEXT.replace("six", "sechs")),
        (5, "c a b " * 9),
        (6, "sameheadYsametail, a nameless item"),
        (7, "filler words " * 100_000 + NUMBER_WORDS_TEXT),
        *((n, f"{generate_text(n, 5)} {NUMBER_WORDS_TEXT}") for n in range(100, 160)),
        *build_edge_case_rows(),
        (None, NUMBER_WORDS_TEXT),
    ]
    expected = brute_force.compute_contamination(rows, items)
    assert expected[:3] == [(1, 21, 12, "10,9"), (2, 9, 0, ""), (3, 11, 7, "2,3,4")]
    result_df = find_contamination(
        make_documents(rows, any_spark), make_frame(any_spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(summarize_contamination(result_df), expected)


def test_lower_containment_threshold_matches_single_word_substitutions(
    spark, make_documents, make_frame
):
    item_words = NUMBER_WORDS_TEXT.split()[:10]
    rows = [
        (n, " ".join([*item_words[:n], "other", *item_words[n + 1 :]]))
        for n in range(10)
    ]
    rows.append((10, "one two three x five six seven x nine ten"))
    benchmark_df = make_frame(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents(rows), benchmark_df, min_containment=0.6
    )
    assert_rows_equal(
        summarize_contamination(result_df),
        [*((n, 10, 10, "1") for n in range(10)), (10, 10, 0, "")],
    )


def test_only_contaminated_rows_are_dropped(spark, make_documents, make_frame):
    documents_df = make_documents(
        [(9004, NUMBER_WORDS_TEXT), (None, NUMBER_WORDS_TEXT), *build_edge_case_rows()]
    )
    clean_df = drop_contaminated(
        documents_df, make_frame(spark, [(1, NUMBER_WORDS_TEXT)], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        clean_df, map(tuple, make_documents(build_edge_case_rows()).collect())
    )


def test_empty_inputs_return_no_matches(spark, make_documents, make_frame):
    result_df = find_contamination(
        make_documents([(1, NUMBER_WORDS_TEXT)]), make_frame(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(summarize_contamination(result_df), [(1, 12, 0, "")])
    assert find_contamination(
        make_documents([]), make_frame(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
