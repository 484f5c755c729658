"""Shuffle-free license scanning: winnowed fingerprints select candidates, and banded alignment scores them.

A fingerprint is the hash of ``NGRAM_SIZE`` consecutive words. Winnowing (Schleimer, Wilkerson and Aiken 2003) stores
the minimum of every ``WINNOW_WINDOW`` consecutive template fingerprints in an inverted index. Spark looks up all of a
document's fingerprints there, so any document sharing ``NGRAM_SIZE + WINNOW_WINDOW - 1`` consecutive words with a
template, or all of a shorter template, is a candidate. Only candidate text is sent to Python and aligned near its hits.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wildtally.functions.columns import evaluate_once
from wildtally.llm.license_templates import TEMPLATES, LicenseTemplate
from wildtally.llm.text import bind, to_valid_utf8, map_sliding_windows
from wildtally.sources.tables import create_small_dataframe

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
# Letter and digit ranges that match identically in Java and Python in either case. Punctuation and spacing are ignored.
_WORD = "[0-9A-Za-zÀ-῿Ω-ÅⰀ-ⷿ぀-퟿]+"
# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
_REWARD, _PENALTY = 2, 1
_MATCHES_SCHEMA = "array<struct<license string, template int, coverage double, start long, end long, text string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``matches`` in its full text, and the best match's license, coverage and span.

    A match has a ``license``, a ``template`` index, a ``coverage`` (the fraction of template words aligned with
    identical words), and the matched ``text`` from code point ``start`` up to ``end``. Overlapping matches are
    resolved by highest alignment score, with ties going to the earlier template. The best match is chosen by
    highest coverage, then longest span, then earliest start. Unmatched rows, including null or empty texts, get
    empty ``matches`` and null best-match columns. Rows are scanned independently, so ids may be null or duplicated.
    Other columns are ignored, and empty input gives empty output.
    """
    index = build_fingerprint_index(docs.sparkSession, templates)
    fingerprints = transform(
        _fingerprints("text"),
        lambda value, i: struct(value.alias("value"), i.alias("at")),
    )
    hits = F.filter(fingerprints, lambda fingerprint: fingerprint.value.isin(*index))
    docs_with_hits = docs.select(
        "doc_id", to_valid_utf8("text").alias("text")
    ).withColumn("hits", evaluate_once(hits))
    candidates = docs_with_hits.selectExpr(
        "doc_id", "if(size(hits) > 0, text, '') AS text", "hits"
    )

    matches_type = DataType.fromDDL(_MATCHES_SCHEMA)
    aligner = _Aligner(
        index,
        [_Wording.of(template) for template in templates],
        min_coverage,
        to_arrow_type(matches_type),
    )
    scanned = candidates.mapInArrow(
        aligner.scan,
        StructType([candidates.schema["doc_id"]]).add("matches", matches_type),
    )
    best_match_sql = "array_max(transform(matches, m -> struct(m.coverage, m.end - m.start, -m.start, m AS found))).found"
    best_match_cols = ["best.license", "best.coverage", "best.start", "best.end"]
    return scanned.withColumn("best", expr(best_match_sql)).select(
        "doc_id", *best_match_cols, "matches"
    )


def build_fingerprint_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> dict[int, list[tuple[int, int]]]:
    """Map each winnowed fingerprint to its (template index, position) pairs. The result is smaller than the templates."""
    if any(
        len(re.findall(_WORD, template.text)) < NGRAM_SIZE for template in templates
    ):
        raise ValueError(f"Expected at least {NGRAM_SIZE} words in every template")

    def winnow(fingerprints: Column) -> Column:
        def find_rightmost_min(start: Column) -> Column:
            window = F.slice(fingerprints, start + 1, WINNOW_WINDOW)
            return array_min(
                transform(window, lambda value, i: struct(value, -(start + i)))
            )

        starts = sequence(lit(0), greatest(size(fingerprints) - WINNOW_WINDOW, lit(0)))
        return array_distinct(transform(starts, find_rightmost_min))

    templates_df = create_small_dataframe(
        spark,
        list(enumerate(template.text for template in templates)),
        "template int, text string",
    )
    winnowed = templates_df.select(
        "template", inline(bind(_fingerprints("text"), winnow))
    )
    index = defaultdict(list)
    for template_id, fingerprint, negated_position in winnowed.collect():
        index[fingerprint].append((template_id, -negated_position))
    return dict(index)


def _fingerprints(text_col: str) -> Column:
    return bind(
        regexp_extract_all(lower(text_col), lit(_WORD), 0),
        lambda words: map_sliding_windows(words, NGRAM_SIZE, xxhash64),
    )


class _Wording(NamedTuple):
    license: str
    words: list[str]
    key_words: frozenset[str]

    @staticmethod
    def of(template: LicenseTemplate) -> "_Wording":
        words, keywords = (
            re.findall(_WORD, text.lower())
            for text in (template.text, template.key_words)
        )
        return _Wording(template.license, words, frozenset(keywords))


class Alignment(NamedTuple):
    """A local alignment's score and the positions of its matching words in the document."""

    score: int
    positions: list[int]


def align(
    template_words: Sequence[str], words: Sequence[str | None], diagonal: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman alignment in which template word i is within ``band`` of i + ``diagonal``.

    Each cell stores its score and a linked list of matched positions for traceback, so only two rows are kept.
    """
    empty_cell = (0, None)
    best = empty_cell
    prev_row = [empty_cell] * (2 * band + 2)
    for i, template_word in enumerate(template_words):
        curr_row = [empty_cell] * len(prev_row)
        left = empty_cell
        band_start = i + diagonal - band
        for j in range(max(0, -band_start), min(2 * band + 1, len(words) - band_start)):
            if words[band_start + j] == template_word:
                left = (prev_row[j][0] + _REWARD, (band_start + j, prev_row[j][1]))
                best = left if left[0] > best[0] else best
            else:
                score, path = (
                    prev_row[j]
                    if prev_row[j][0] >= prev_row[j + 1][0]
                    else prev_row[j + 1]
                )
                score, path = left if left[0] > score else (score, path)
                left = (score - _PENALTY, path) if score > _PENALTY else empty_cell
            curr_row[j] = left
        prev_row = curr_row
    (score, path), positions = best, []
    while path:
        position, path = path
        positions.append(position)
    return Alignment(score, positions[::-1])


@dataclass(frozen=True)
class _Aligner:
    index: dict[int, list[tuple[int, int]]]
    wordings: list[_Wording]
    min_coverage: float
    result_type: pa.DataType

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                self._matches(text.as_py(), hits.as_py())
                for text, hits in zip(batch["text"], batch["hits"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(matches, self.result_type),
                }
            )

    def _matches(self, text: str, hits: list[dict]) -> list[tuple]:
        spans = [word.span() for word in re.finditer(_WORD, text)]
        words = [text[start:end].lower() for start, end in spans]
        seeds = {
            (template_id, hit["at"] - position)
            for hit in hits
            for template_id, position in self.index[hit["value"]]
        }
        alignments = [
            (template_id, alignment)
            for template_id, diagonal in seeds
            for alignment in self._near(template_id, words, diagonal)
        ]
        matches, covered_positions = [], set()
        for template_id, (_, positions) in sorted(
            alignments, key=lambda entry: (-entry[1].score, entry)
        ):
            word_range = range(positions[0], positions[-1] + 1)
            template = self.wordings[template_id]
            if covered_positions.isdisjoint(word_range):
                covered_positions.update(word_range)
                start, end = spans[word_range[0]][0], spans[word_range[-1]][1]
                coverage = len(positions) / len(template.words)
                matches.append(
                    (
                        template.license,
                        template_id,
                        coverage,
                        start,
                        end,
                        text[start:end],
                    )
                )
        return sorted(matches, key=lambda match: match[3])

    def _near(
        self, template_id: int, words: list[str], diagonal: int
    ) -> Iterator[Alignment]:
        """Yield every alignment in a hit's band that passes the coverage and keyword checks; short notices may repeat."""
        _, template_words, keywords = self.wordings[template_id]
        band = 4 + len(template_words) // 4
        min_matched = self.min_coverage * len(template_words) - 1e-9
        start = max(0, diagonal - band)
        window = words[start : max(0, diagonal + len(template_words) + band)]
        while (
            keywords <= (distinct_words := set(window))
            and sum(word in distinct_words for word in template_words) >= min_matched
        ):
            score, positions = align(template_words, window, diagonal - start, band)
            if len(positions) < max(min_matched, 1):
                return
            if keywords <= {window[position] for position in positions}:
                yield Alignment(score, [start + position for position in positions])
            for position in positions:
                window[position] = None
