"""Tests for the text functions. The names and deliberately messy strings are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions import text


def test_is_missing_matches_only_exact_null_markers(apply):
    null_markers = [None, "", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
    assert all(apply(text.is_missing, null_markers))
    assert not any(apply(text.is_missing, [" ", "na", " NA", "NONE", "n/a"]))


def test_normalize_text(apply):
    cases = {
        "\t a   b ": "a b",
        "a\N{NO-BREAK SPACE}\N{THIN SPACE}b\r\nc\N{IDEOGRAPHIC SPACE}": "a b c",
        "  ": None,
        " None ": None,
        "nan\n": None,
        "NONE": "NONE",
        "NA": None,
        " NA ": "NA",
        "nan nan": "nan nan",
        None: None,
    }
    assert apply(text.normalize_text, cases) == list(cases.values())


def test_standard_name_does_not_truncate_long_text(apply):
    expected = " ".join(["Ab"] * 50_000)
    assert (
        apply(text.standard_name, ["ab  " * 50_000, expected[:-1] + "B", expected])
        == [expected] * 3
    )


def test_standard_name(apply):
    cases = {
        "o'neil jean-luc 3rd ÉCOLE": "O'Neil Jean-Luc 3Rd École",
        "d'ARN-el": "D'Arn-El",
        " жанна  ПЕТРОВА": "Жанна Петрова",
        "ΟΔΟΣ": "Οδος",
        "a家b🎁c": "A家B🎁C",
        "N/A": "Inconnu",
        None: "Inconnu",
    }
    assert apply(text.standard_name, cases) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aBzÉéßǆǅЖжŁł' -3家\N{COMBINING ACUTE ACCENT}"),
        min_size=50,
        max_size=80,
    )
)
def test_title_case_matches_python_str_title(apply, values):
    assert apply(text.title_case, values) == [value.title() for value in values]


def test_contains_any_ignores_case_and_matches_literally(apply):
    def contains_keyword(col):
        return text.contains_any(col, ["closed", "a.b"])

    assert apply(contains_keyword, ["CLOSED by bank", "a.b", "axb", None]) == [
        True,
        True,
        False,
        False,
    ]
    assert apply(lambda col: text.contains_any(col, []), ["closed"]) == [False]
