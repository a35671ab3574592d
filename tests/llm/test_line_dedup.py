"""Tests for line, paragraph and passage deduplication."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup, queries
from ledgerlens.llm.line_dedup import find_duplicate_units
from ledgerlens.llm.spans import remove_document_spans, build_span_removal_report
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

LINE = "Größe counts, and this line is long enough."
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def deduplicate_texts(df, **options):
    return remove_document_spans(df, find_duplicate_units(df, **options)).select(
        "doc_id", "text"
    )


def test_removes_later_duplicates_and_reports_original_offsets(make_documents):
    unnormalized_line = (
        "  GRÖSSE\tcounts, and this line is\N{NO-BREAK SPACE}long ｅnough.\r"
    )
    rows = [
        (2, f"é\n{unnormalized_line}\nShort.\n{LINE}"),
        (1, f"Short.\n{LINE}\nShort."),
        *build_edge_case_rows(),
    ]
    documents_df = make_documents(rows)
    spans_df = find_duplicate_units(documents_df)
    first_span_end = 4 + len(unnormalized_line.encode())
    assert_rows_equal(
        spans_df.drop("text_hash"),
        [
            (1, len(rows[1][1].encode()) - 6, len(rows[1][1].encode()), 1, 0),
            (2, 3, first_span_end, 1, 7),
            (2, first_span_end, first_span_end + 7, 1, 0),
            (2, first_span_end + 7, len(rows[0][1].encode()), 1, 7),
        ],
    )
    deduped_df = remove_document_spans(documents_df, spans_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, "é\n"), (1, f"Short.\n{LINE}\n"), *rows[2:]],
    )


def test_removes_short_duplicate_lines_and_preserves_blank_lines(make_documents):
    rows = [(n, f"All rights reserved.\n\n*\n \n{n}") for n in range(3)]
    assert_rows_equal(
        deduplicate_texts(make_documents(rows)), [rows[0], (1, "\n \n1"), (2, "\n \n2")]
    )


def test_matches_whole_paragraphs_ignoring_line_wrapping(make_documents):
    wrapped = LINE.replace(", ", ",\n")
    rows = [
        (1, f"{LINE}\n\nOne"),
        (2, f"Two\n \n\n{wrapped}\n\nThree"),
        (3, f"{LINE}\nFour"),
    ]
    deduped_df = deduplicate_texts(make_documents(rows), unit="paragraph")
    assert_rows_equal(deduped_df, [rows[0], (2, "Two\n \n\nThree"), rows[2]])


def test_keeps_occurrence_with_lowest_rank_nulls_last(make_documents):
    documents_df = make_documents([(n, f"{n}\n{LINE}") for n in (1, 2, 3, 4)])
    rank = F.expr("case doc_id when 1 then null when 2 then 9 else 5 end")
    deduped_df = deduplicate_texts(documents_df, rank=rank)
    assert_rows_equal(
        deduped_df, [(1, "1\n"), (2, "2\n"), (3, f"3\n{LINE}"), (4, "4\n")]
    )


def test_handles_hot_key_and_very_long_text(spark_at_scale, make_documents):
    rows = [(n, f"{LINE}\n{generate_text(n, 12)}") for n in range(1, 200)]
    rows.append((200, f"{LINE}\n" * 30_000 + "end"))
    expected = [
        rows[0],
        *((n, generate_text(n, 12)) for n in range(2, 200)),
        (200, "end"),
    ]
    assert_rows_equal(deduplicate_texts(make_documents(rows, spark_at_scale)), expected)


def test_text_is_hashed_and_split_once_per_document(make_documents, capsys):
    line_dedup._explode_units(
        make_documents([(1, LINE)]), F.length("text"), list
    ).explain("formatted")
    plan = capsys.readouterr().out
    (generate_node,) = re.findall(r"\) Generate.*\nInput .*", plan)
    assert "text#" not in generate_node and plan.count(") ArrowEvalPython") == 1


def test_detects_all_fifty_word_passages_embedded_in_lines(make_documents):
    def build_row(doc_id: int, passage: str) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, doc_id % 37)} ({passage}) {generate_text(doc_id + 5000, 60)}",
        )

    passages = [generate_text(n, 50 + n % 2 * 200) for n in range(100)]
    originals = [build_row(1000 + n, passage) for n, passage in enumerate(passages)]
    duplicates = [build_row(2000 + n, passage) for n, passage in enumerate(passages)]
    short_excerpts = [
        build_row(3000 + n, f"{n} {generate_text(n, 25)} {n}") for n in range(100)
    ]
    documents_df = make_documents(
        [*duplicates, *originals, *short_excerpts, *build_edge_case_rows()]
    )
    report_df = build_span_removal_report(
        documents_df, find_duplicate_units(documents_df, passage_words=50)
    )
    removed_spans = {
        row.doc_id: row.removed for row in report_df.filter("n_removed > 0").collect()
    }

    assert sorted(removed_spans) == [doc_id for doc_id, _ in duplicates]
    for (doc_id, text), passage in zip(duplicates, passages):
        ((start, end),) = removed_spans[doc_id]
        removed_text = text.encode()[start:end].decode()
        assert removed_text in passage
        assert len(removed_text.split()) >= max(26, len(passage.split()) - 48)


@pytest.mark.parametrize("size, line_words", [(51, 26), (200, 40)])
def test_detects_passages_across_line_breaks(make_documents, size, line_words):
    def build_row(doc_id: int) -> tuple:
        words = generate_text(doc_id % 100, size).split()
        lines = (
            " ".join(words[i : i + line_words]) for i in range(0, size, line_words)
        )
        return doc_id, f"before{doc_id} " + "\n".join(lines) + f" after{doc_id}"

    originals, duplicates = (
        [build_row(first_id + n) for n in range(40)] for first_id in (0, 100)
    )
    documents_df = make_documents([*duplicates, *originals])
    report_df = build_span_removal_report(
        documents_df, find_duplicate_units(documents_df, passage_words=50)
    )
    removed_spans = {
        row.doc_id: row.removed for row in report_df.filter("n_removed > 0").collect()
    }

    assert sorted(removed_spans) == [doc_id for doc_id, _ in duplicates]
    for doc_id, text in duplicates:
        ((start, end),) = removed_spans[doc_id]
        for retained in (text.encode()[:start], text.encode()[end:]):
            assert 1 <= len(retained.split()) <= 1 + 24


def test_periodic_line_retains_prefix_with_bounded_span_count(make_documents):
    documents_df = make_documents([(1, "ha " * 100_000)])
    spans_df = find_duplicate_units(documents_df, passage_words=50)
    assert spans_df.count() <= 100_000 / 25
    assert (
        26
        <= len(remove_document_spans(documents_df, spans_df).first().text.split())
        <= 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_has_no_duplicates(make_documents, rows):
    documents_df = make_documents(rows)
    report_df = build_span_removal_report(
        documents_df, find_duplicate_units(documents_df, passage_words=50)
    )
    assert_rows_equal(
        report_df.select("doc_id", "n_removed"), [(doc_id, 0) for doc_id, _ in rows]
    )


def test_line_dedup_matches_single_pass_reference_on_sample(spark, small_export):
    seen, expected = set(), []
    for doc_id, text in sorted(
        read_sample_rows(small_export, "documents", "doc_id", "text")
    ):
        retained = ""
        for line in re.findall(r"[^\n]*\n?", text):
            normalized = "".join(line.casefold().split())
            retained += "" if normalized and normalized in seen else line
            seen.add(normalized)
        expected.append((doc_id, retained, len(text.encode()) - len(retained.encode())))
    assert any(row[2] for row in expected)
    documents_df = queries.read_table(spark, small_export, "documents")
    report_df = build_span_removal_report(
        documents_df, find_duplicate_units(documents_df)
    )
    assert_rows_equal(
        report_df.selectExpr("doc_id", "string(kept)", "n_removed"), expected
    )


def test_query_removes_duplicate_lines_and_passages_and_preserves_unique_text(
    spark, small_export
):
    removed_spans = {
        row.doc_id: row.removed
        for row in queries.line_dedup(spark, small_export).collect()
    }
    first_ends, n_embedded_passages = {}, 0

    def record_and_check_duplicate(kind: str, start: int, end: int) -> bool:
        span_text = data[start:end].decode()
        normalized = (
            span_text if kind == "passage" else "".join(span_text.casefold().split())
        )
        first_end = first_ends.setdefault((kind, normalized), (doc_id, end))
        return first_end <= (doc_id, start) and bool(normalized)

    for doc_id, text in sorted(
        read_sample_rows(small_export, "documents", "doc_id", "text")
    ):
        data, removable_offsets = text.encode(), set()
        removed_offsets = {
            i for start, end in removed_spans[doc_id] for i in range(start, end)
        }
        for line in re.finditer(rb"[^\n]*\n?", data):
            if record_and_check_duplicate("line", *line.span()):
                assert removed_offsets.issuperset(range(*line.span()))
                removable_offsets.update(range(*line.span()))
        duplicate_line_offsets = set(removable_offsets)
        word_spans = [word.span() for word in WORD_PATTERN.finditer(data)]
        for (start, _), (_, end) in zip(word_spans, word_spans[25:]):
            if record_and_check_duplicate("part", start, end):
                removable_offsets.update(range(start, end))
        for (start, _), (_, end) in zip(word_spans, word_spans[49:]):
            if record_and_check_duplicate("passage", start, end):
                assert not removed_offsets.isdisjoint(range(start, end))
                n_embedded_passages += duplicate_line_offsets.isdisjoint(
                    range(start, end)
                )
        assert removed_offsets <= removable_offsets
    assert n_embedded_passages
