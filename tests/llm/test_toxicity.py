"""Tests for text folding, lexicon matching and lexicon learning. The insults are synthetic."""

import re
from itertools import product

import pyarrow as pa
import pytest

from ledgerlens.llm import folding, queries
from ledgerlens.llm.folding import fold
from ledgerlens.llm.lexicon_learning import learn_lexicon
from ledgerlens.llm.toxicity import Lexicon, LexiconMatcher, drop_toxic
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(*texts: str, lexicon: Lexicon = Lexicon()) -> list[float]:
    return (
        LexiconMatcher(lexicon)
        .scores(pa.array([text.encode() for text in texts]))
        .tolist()
    )


@pytest.mark.parametrize(
    "disguise",
    ["IDIOT", "1d10t", "id!ot", "ídïøt", "іdіоt", "ｉｄｉｏｔ", "id​iot", "idio7!"],
)
def test_fold_normalizes_obfuscated_spellings(disguise):
    assert fold([f"you,  {disguise}"]) == [" you idiot "]


def test_fold_drops_standalone_numbers_and_punctuation():
    assert fold(["", "a\0b", "$455 | 1053!", "한국어"]) == [
        " ",
        " a b ",
        " ",
        " 한국어 ",
    ]


def test_fold_is_independent_of_chunk_size(monkeypatch):
    texts = [
        "You,   1d!ot ... 42  ",
        "",
        "  ?! ",
        generate_text(1, 50).replace("ka ", ". ! "),
    ]
    expected = fold(texts)
    for size in (1, 2, 7):
        monkeypatch.setattr(folding, "_PORTION", re.compile(f"(?s).{{1,{size}}}[^ ]*"))
        assert fold(texts) == expected


def test_terms_match_whole_words_unless_wildcarded():
    lexicon = Lexicon({"ass": 1, "grok*": 1, "go away": 1}, exceptions=())
    texts = ["classic assets", "a$$", "grokking", "ungrok", "Go,\naway!", "go awayward"]
    assert [score > 0.5 for score in scores(*texts, lexicon=lexicon)] == [
        0,
        1,
        1,
        0,
        1,
        0,
    ]


def test_lexicon_exception_does_not_suppress_other_matches():
    benign_phrase_score, benign_word_score, toxic_score = scores(
        "Idiot-proof!", "idiotypes", "idiot proof, you idiot"
    )
    assert benign_phrase_score == benign_word_score == 0 < 0.5 < toxic_score


def test_only_accented_terms_are_accent_sensitive():
    lexicon = Lexicon({"groño*": 1, "vekle": 1}, exceptions=("gronotype", "véklé"))
    texts = ["GR0ÑOS", "gron\u0303o", "gronos", "groñotype", "vèkle", "≠ 42 véklé"]
    assert [score > 0.5 for score in scores(*texts, lexicon=lexicon)] == [
        1,
        1,
        0,
        0,
        1,
        0,
    ]


def test_score_depends_on_term_weight_per_word():
    lexicon = Lexicon({"bad": 0.5, "bad*": 0.25, "worse": 1.0}, midpoint=0.01)
    actual = scores(
        "bad bad " + "ok " * 78,
        "worse " + "ok " * 79,
        "ok " * 179 + "worse",
        lexicon=lexicon,
    )
    assert actual == pytest.approx([0.5, 0.5, 0.2])
    assert scores("bad", lexicon=Lexicon({}, ())) == [0]


def test_only_toxic_rows_are_dropped(make_documents):
    rows = [
        (1, "you moron"),
        (2, "fine words " * 150_000 + "moron " * 3000),
        *build_edge_case_rows(),
    ]
    documents = make_documents(rows)
    expected = documents.filter("doc_id is null or doc_id not in (1, 2)").collect()
    assert_rows_equal(drop_toxic(documents, Lexicon()), map(tuple, expected))
    assert drop_toxic(make_documents([]), Lexicon()).collect() == []


def test_learns_toxic_stem_but_not_benign_words_from_duplicated_text(
    spark, make_documents, make_frame
):
    rows = [(n, generate_text(n, 40)) for n in range(200)]
    rows += [
        (n, f"{generate_text(n, 40)} grobx{generate_text(n, 1)}")
        for n in range(200, 230)
    ]
    rows += [
        (n, f"the harmless pudding grobxu {generate_text(n, 2)}")
        for n in range(230, 250)
    ]
    labels = [(n, int(n >= 200)) for n in range(260)] + [
        (None, 1),
        (1, None),
        (9000, 1),
    ]
    lexicon = learn_lexicon(
        make_documents(rows + build_edge_case_rows()),
        make_frame(spark, labels, LABELS_SCHEMA),
    )
    unseen_score, benign_score = scores(
        f"{generate_text(999, 40)} GR0BXen", "harmless pudding", lexicon=lexicon
    )
    assert benign_score == 0 < 0.5 < unseen_score


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(
    spark, make_documents, make_frame
):
    long_text = " ".join(
        f"{''.join(prefix)}pudding" for prefix in product("bcdfghjkmn", repeat=3)
    )
    rows = [(n, generate_text(n, 1000)) for n in range(600)]
    rows += [(n, f"{generate_text(n, 40)} grobx") for n in range(600, 630)]
    rows += [(n, f"{generate_text(n, 40)} snarfq") for n in range(630, 660)]
    rows += [
        (n, f"{long_text} {'grobx ' * 20}{generate_text(n, 3)}")
        for n in range(660, 860)
    ]
    labels = make_frame(spark, [(n, int(n >= 600)) for n in range(860)], LABELS_SCHEMA)
    lexicon = learn_lexicon(make_documents(rows), labels)
    duplicated_term_score, other_term_score, benign_score = scores(
        "you grobx", "you snarfq", long_text, lexicon=lexicon
    )
    assert benign_score == 0 < 0.5 < min(duplicated_term_score, other_term_score)


def test_learns_exceptions_for_benign_words_with_toxic_stem(
    spark, make_documents, make_frame
):
    rows = [(n, f"{generate_text(n, 40)} grobx grobxfield") for n in range(200)]
    rows += [
        (n, f"{generate_text(n, 40)} grobx{generate_text(n, 1)}")
        for n in range(200, 230)
    ]
    labels = make_frame(spark, [(n, int(n >= 200)) for n in range(230)], LABELS_SCHEMA)
    lexicon = learn_lexicon(make_documents(rows), labels)
    assert set(lexicon.exceptions) - set(Lexicon().exceptions) == {
        "grobx",
        "grobxfieid",
    }
    unseen_score, benign_score = scores(
        "you grobxen", "Grobx in the grobxfield", lexicon=lexicon
    )
    assert benign_score == 0 < 0.5 < unseen_score


def test_learned_stem_keeps_distinguishing_accents(spark, make_documents, make_frame):
    stems = ["grono"] * 200 + ["groño"] * 30
    rows = [
        (n, f"{generate_text(n, 40)} {stem}{generate_text(n, 1)}")
        for n, stem in enumerate(stems)
    ]
    labels = make_frame(spark, [(n, int(n >= 200)) for n in range(230)], LABELS_SCHEMA)
    lexicon = learn_lexicon(make_documents(rows), labels)
    unseen_score, benign_score = scores("you groñoxen", "you gronoxen", lexicon=lexicon)
    assert benign_score == 0 < 0.5 < unseen_score


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_uninformative_labels_return_default_lexicon(
    spark, make_documents, make_frame, labels
):
    documents = make_documents([(1, generate_text(1, 50))])
    assert (
        learn_lexicon(documents, make_frame(spark, labels, LABELS_SCHEMA)) == Lexicon()
    )


def test_query_is_accurate_on_held_out_labels(spark, medium_export):
    labels = dict(read_sample_rows(medium_export, "labels", "doc_id", "toxic"))
    result = queries.lexicon_toxicity(spark, medium_export).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    held_out = [row for row in result if row.held_out and row.doc_id in labels]
    toxic_doc_predictions = [row.predicted for row in held_out if labels[row.doc_id]]
    benign_doc_predictions = [
        row.predicted for row in held_out if not labels[row.doc_id]
    ]
    assert sum(toxic_doc_predictions) >= 0.7 * len(toxic_doc_predictions) > 0
    assert sum(benign_doc_predictions) <= 0.02 * len(benign_doc_predictions)
