"""Tests for license detection by phrase and template matching."""

import math
import random

from ledgerlens.llm import license_templates, queries
from ledgerlens.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

WRAPPED_NOTICE = """# Redistribution and use in source and binary forms, with or
# without changes, are permitted provided that the following
# conditions are met:"""


def test_assigns_expected_labels_to_license_notices(make_documents):
    expected = {
        f"{generate_text(1, 30)}.\nReleased under the MIT License.": "mit",
        f"{generate_text(2, 30)}\n\n{WRAPPED_NOTICE}": "bsd",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0.\nAll rights reserved.": "all-rights-reserved,cc-by",
        "Licensed under the GNU Lesser General Public License": "gpl,lgpl",
        "All of it.\nRights.\nReserved.": "",
        "mit": "",
        "license": "",
        "filler words. " * 100_000 + "\nSPDX-License-Identifier: Apache-2.0": "apache",
    }
    rows = [*enumerate(expected), *build_edge_case_rows()]
    result_df = scan_licenses(make_documents(rows)).selectExpr(
        "doc_id", "array_join(labels, ',')"
    )
    assert_rows_equal(
        result_df, [(doc_id, expected.get(text, "")) for doc_id, text in rows]
    )


def test_only_words_within_notice_override_its_label(make_documents):
    expected = {
        "xq nd zv\nLicensed under CC BY-NC 4.0.": "cc-by-nc,cc-by-nc-nd",
        "xq nd\nLicensed under CC BY-NC 4.0.": "cc-by-nc,cc-by-nc-nd",
        "Licensed under CC BY 4.0 by Vek SA.": "cc-by,cc-by-sa",
        "Licensed under CC BY, maps licensed under CC BY-ND.": "cc-by,cc-by-nd",
        "A lesser tool, licensed under the GNU General Public License.": "gpl,lgpl",
        "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
        "# Licensed under CC BY-\n# NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under the GNU Lesser General Public License.": "lgpl",
    }
    result_df = scan_licenses(make_documents(list(enumerate(expected))), phrases={})
    assert_rows_equal(
        result_df.selectExpr("doc_id", "array_join(labels, ',')"),
        enumerate(expected.values()),
    )


def test_filters_retain_all_blocks_meeting_threshold(spark_at_scale, make_documents):
    rng = random.Random(5)
    vocab_sizes = {"a": 3, "b": 7, "c": 12}
    vocabs = {
        label: [f"{label}{n}" for n in range(size)]
        for label, size in vocab_sizes.items()
    }
    all_words = [word for vocab in vocabs.values() for word in vocab] + ["other"] * 5
    rows, expected = [], []
    for doc_id in range(60):
        blocks = [rng.choices(all_words, k=rng.randint(1, 40)) for _ in range(4)]
        rows.append((doc_id, "\n\n".join(map(" ".join, blocks))))
        for block_index, block in enumerate(blocks):
            for label, vocab in vocabs.items():
                if (overlap := len(set(vocab) & set(block))) >= math.ceil(
                    0.7 * len(vocab)
                ):
                    word_offset = sum(map(len, blocks[:block_index]))
                    expected.append((doc_id, word_offset, label, overlap / len(vocab)))
    templates = {label: [" ".join(vocab)] for label, vocab in vocabs.items()}
    result_df = scan_licenses(
        make_documents(rows, spark_at_scale), templates, {}, min_containment=0.7
    )
    assert 50 < len(expected) < 500
    assert_rows_equal(result_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_empty_input_returns_no_licenses(make_documents):
    assert scan_licenses(make_documents([])).collect() == []


def test_query_counts_all_phrase_matches_in_sample(spark, small_export):
    expected = []
    for doc_id, text in read_sample_rows(small_export, "documents", "doc_id", "text"):
        words = brute_force.tokenize(text)
        matches = [
            (start, label)
            for phrase, label in license_templates.PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.encode().split()
        ]
        starts = sorted(start for start, _ in matches) or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(words), len(matches), starts[0], starts[-1], labels)
        )
    result_df = queries.license_scan(spark, small_export)
    assert any(row[2] for row in expected)
    assert_rows_equal(result_df.drop("labels", "score"), expected)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0.9 <= row.score <= 1) if row.labels else row.score == 0
