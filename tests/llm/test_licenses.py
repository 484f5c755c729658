import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    connect_duckdb,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows
from wildtally.llm.license_templates import TEMPLATES, LicenseTemplate
from wildtally.llm.licenses import (
    NGRAM_SIZE,
    WINNOW_WINDOW,
    align,
    build_fingerprint_index,
    scan_licenses,
)
from wildtally.llm.queries import run_license_scan

SAMPLE_NOTICES = {
    "MIT License": "MIT",
    "Apache License": "Apache-2.0",
    "General Public License, version 3": "GPL-3.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "All-Rights-Reserved",
}


def scan_matches(spark, texts: list[str], **kwargs) -> list[list]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **kwargs)
    return [row.matches for row in scanned_df.orderBy("doc_id").collect()]


def test_job_detects_sample_notices_without_false_positives(spark, corpus_dir):
    rows = (
        connect_duckdb(corpus_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            next((spdx for name, spdx in SAMPLE_NOTICES.items() if name in text), None),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        run_license_scan(spark, str(corpus_dir)).select("doc_id", "license"), expected
    )


def test_each_template_matches_only_its_own_license_with_correct_span(spark):
    texts = [
        f"🦜 {generate_text(i, i)}\n# {template.text.upper()}.\n{generate_text(-i, 9)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, scan_matches(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert (
            match.text
            == text[match.start : match.end]
            == template.text.upper().rstrip("./")
        )


def test_edits_reduce_coverage_and_fragments_or_unknown_licenses_do_not_match(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    words = re.findall(r"\w+", mit_text)
    edited_text = replace_words(
        " ".join([*words[:50], generate_text("added", 12), *words[55:]]), 10, 20, 100
    )
    texts = [
        edited_text,
        " ".join(words[:80]),
        "Released under the Wombat License.",
        "all rights are reserved",
    ]
    (match,), *other_matches = scan_matches(spark, texts)
    assert (match.license, match.coverage, match.text) == (
        "MIT",
        (len(words) - 8) / len(words),
        edited_text,
    )
    assert other_matches == [[], [], []]


def test_reports_multiple_and_repeated_notices(spark):
    text = (
        f"{generate_text('long', 60_000)} Released under the MIT License. "
        + "All rights reserved. " * 50
    )
    (matches,) = scan_matches(spark, [text])
    assert [match.license for match in matches] == [
        "MIT",
        *["All-Rights-Reserved"] * 50,
    ]


def test_winnowing_selects_fingerprint_in_every_window(spark):
    template = LicenseTemplate(
        "own",
        " ".join(f"w{word_id}" for word_id in random.Random(2).sample(range(999), 300)),
    )
    positions = sorted(
        pos
        for postings in build_fingerprint_index(spark, [template]).values()
        for _, pos in postings
    )
    n_fingerprints = 300 - NGRAM_SIZE + 1
    assert len(positions) < 0.5 * n_fingerprints
    assert all(
        any(start <= pos < start + WINNOW_WINDOW for pos in positions)
        for start in range(n_fingerprints - WINNOW_WINDOW + 1)
    )


@settings(database=None, deadline=None)
@given(
    st.text("abc", max_size=10),
    st.text("abc", max_size=14),
    st.integers(-3, 6),
    st.integers(0, 14),
)
def test_alignment_matches_reference_banded_smith_waterman(
    template, words, diagonal, band
):
    scores = {}
    for i, template_word in enumerate(template):
        for j in (j for j in range(len(words)) if abs(j - i - diagonal) <= band):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if words[j] == template_word else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    assert align(template, words, diagonal, band).score == max(
        scores.values(), default=0
    )


def test_handles_edge_case_rows_no_templates_and_empty_input(spark):
    rows = [*edge_case_rows(), *[(None, "All rights reserved")] * 2]
    expected = [
        (row[0], 1.0 if row[1] == "All rights reserved" else None) for row in rows
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "coverage"), expected
    )
    assert scan_matches(spark, ["All rights reserved"], templates=[]) == [[]]
    assert scan_licenses(documents(spark, [])).isEmpty()
