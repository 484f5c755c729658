"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame operations.

The rules tighten together over a grid of levels that is fixed before any label is seen, so all labels serve
as a holdout ("Learn then Test", Angelopoulos et al. 2021). In each stratum a level is *certified* if the exact
binomial test rules out a false rejection rate above ``risk``. Stricter levels reject a superset of what more
lenient ones do, so the levels of a stratum form one fixed-sequence test, with a Bonferroni correction across
strata. With probability ``confidence``, every certified level of every stratum therefore stays within ``risk``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wildtally.functions.columns import fill_null
from wildtally.llm.tables import with_unique_key, save
from wildtally.llm.text import WORD, bind, map_sliding_windows, words
from wildtally.operators.joins import join_lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL = "[#*$%&|<>]"
LEVELS = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``score``, a SQL expression over its signals, crosses a cutoff.

    From level 0 to ``LEVELS`` the cutoff is interpolated geometrically from ``lax`` to ``strict``. It is an upper
    bound if it decreases, and a lower bound if it increases.
    """

    name: str
    score: str
    lax: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lax * F.pow(lit(self.strict / self.lax), level / LEVELS)

    def first_failing_level(self) -> Column:
        """Return the lowest level that rejects the document, or ``LEVELS + 1`` if none does."""
        ratio = greatest(expr(self.score) / self.lax, lit(1e-300))
        level = floor(LEVELS * ln(ratio) / math.log(self.strict / self.lax)) + 1
        return least(greatest(level, lit(0)), lit(LEVELS + 1))


QUALITY_RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lax=3.0, strict=0.05),
    Rule("non_letters", "try_divide(n_non_letters, word_chars)", lax=0.9, strict=0.35),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", lax=1.0, strict=0.3),
    Rule("stutter", "try_divide(n_stutters, n_words)", lax=0.9, strict=0.15),
    Rule("long_words", "try_divide(word_chars, n_words)", lax=30.0, strict=9.0),
    Rule("short_words", "try_divide(word_chars, n_words)", lax=1.0, strict=3.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, the stratification column, and the guarantee that the cutoffs must meet."""

    rules: Sequence[Rule] = QUALITY_RULES
    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the signals, ``base_failed``, ``kept``, ``level`` and ``failed_rules`` for each row.

    A text fails the base rule if it is null, empty, very short or repetitive. Any other text is evaluated at its
    stratum's ``level``, and kept if the stratum has none (see ``calibrate_cutoffs``). Each row is evaluated in
    full and independently, regardless of its id. Other columns are ignored, and empty input gives empty output.
    """
    return _apply_rules(docs.select("doc_id", *_input_columns(policy)), labels, policy)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns unchanged."""
    table = with_unique_key(docs)
    return table.without(
        _apply_rules(
            table.select("doc_id", *_input_columns(policy)), labels, policy
        ).filter("NOT kept")
    )


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the selected ``level``, its test statistics and ``cutoffs`` for each ``stratum`` with a certified level.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored, and a document
    with conflicting labels counts as bad. The guarantee applies to documents that pass the base rule. The
    certified level with the fewest misclassifications is selected; ties go to the stricter level.

    A null stratum is treated as the empty string. Strata with too few good documents to certify any level are
    ``pooled``: they are tested as one stratum, and the guarantee holds for the pool as a whole. Strata without a
    good labelled document get no level.
    """
    levels = _choose_levels(
        _compute_signals(docs.select("doc_id", *_input_columns(policy))), labels, policy
    )
    cutoffs = (rule.cutoff(levels.level).alias(rule.name) for rule in policy.rules)
    return levels.withColumn("cutoffs", struct(*cutoffs))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc.term
            + ln((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_cdf = greatest(acc.total, log_pmf) + log1p(exp(-F.abs(acc.total - log_pmf)))
        return when(k == 0, acc).otherwise(
            struct(log_pmf.alias("term"), log_cdf.alias("total"))
        )

    log_pmf_zero = trials * math.log1p(-probability)
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return aggregate(
        sequence(lit(0), successes), initial, add_term, lambda acc: exp(acc.total)
    )


def _input_columns(policy: QualityPolicy) -> list[Column]:
    return [
        fill_null("text", "").alias("text"),
        fill_null(col(policy.stratum).cast("string"), "").alias("stratum"),
    ]


def _apply_rules(
    texts: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    signals = save(_compute_signals(texts)).rows
    levels = _choose_levels(signals, labels, policy).select("stratum", "level")
    evaluated = join_lookup(signals, levels, ["stratum"], "left").drop("stratum")
    base_passed = ~col("base_failed")
    failures = (
        when(base_passed & (rule.first_failing_level() <= evaluated.level), rule.name)
        for rule in policy.rules
    )
    evaluated = evaluated.withColumn("failed_rules", array_compact(array(*failures)))
    return evaluated.withColumn("kept", base_passed & (size("failed_rules") == 0))


def _compute_signals(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the quality signals used by the rules."""

    def count_signals(tokens: Column, lines: Column) -> Column:
        def build_signal_array(word_chars: Column) -> Column:
            counts = {
                "n_words": size(tokens),
                "word_chars": length(word_chars),
                "n_symbols": regexp_count(word_chars, lit(SYMBOL)),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": bind(
                    map_sliding_windows(
                        tokens, REPEAT_WINDOW, lambda *ngram: concat_ws(" ", *ngram)
                    ),
                    _count_repeated_words,
                ),
                "n_lines": size(lines),
                "n_non_letters": regexp_count(word_chars, lit(r"[^\p{L}\p{M}]")),
                "n_stutters": size(
                    F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
                ),
            }
            return array(
                struct(
                    *(count.cast("long").alias(name) for name, count in counts.items())
                )
            )

        return bind(concat_ws("", tokens), build_signal_array)

    lines_with_words = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    signals = bind(
        words("text"),
        lambda tokens: bind(
            lines_with_words, lambda lines: count_signals(tokens, lines)
        ),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        texts.select("*", inline(signals))
        .drop("text")
        .withColumn("base_failed", expr(base_failed))
    )


def _count_repeated_words(runs: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in ``runs``."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.run == get(sorted_ngrams, i - 1).run) | (
                entry.run == get(sorted_ngrams, i + 1).run
            )

        repeated = F.filter(sorted_ngrams, is_duplicate)
        spans = transform(
            repeated, lambda entry: sequence(entry.at, entry.at + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(spans)))

    indexed_ngrams = transform(
        runs, lambda ngram, i: struct(ngram.alias("run"), i.alias("at"))
    )
    return when(size(array_distinct(runs)) == size(runs), 0).otherwise(
        bind(sort_array(indexed_ngrams), count_covered_words)
    )


def _choose_levels(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS is_good"))
    )
    first_failing_level = array_min(
        array(*(rule.first_failing_level() for rule in policy.rules))
    )
    labelled = signals.filter("NOT base_failed").join(doc_labels, "doc_id")
    histogram = labelled.groupBy(
        "stratum", first_failing_level.alias("fails_from")
    ).agg(expr("count_if(is_good) AS good"), expr("count_if(NOT is_good) AS bad"))
    histogram = histogram.selectExpr(
        "*", "sum(good) OVER (PARTITION BY stratum) AS evidence"
    ).filter("evidence > 0")
    histogram = save(histogram).rows
    bonferroni_alpha = (1 - policy.confidence) / max(
        1, histogram.select("stratum").distinct().count()
    )

    # With fewer good documents than this, not even a level that rejects none of them would be certified.
    min_good_docs = math.log(bonferroni_alpha) / math.log1p(-policy.risk)
    histogram = histogram.withColumn("pooled", col("evidence") < min_good_docs)
    histogram = histogram.withColumn("tested", expr("if(pooled, '', stratum)"))
    level_stats = histogram.selectExpr(
        "*", f"explode(sequence(0, {LEVELS})) AS level"
    ).groupBy("pooled", "tested", "level")
    level_stats = level_stats.agg(
        expr("sum(good) AS good"),
        expr("sum(if(fails_from <= level, good, 0)) AS good_rejected"),
        expr("sum(if(fails_from > level, bad, 0)) AS bad_kept"),
    )
    p_value = binomial_cdf(level_stats.good_rejected, level_stats.good, policy.risk)
    tested = level_stats.withColumn(
        "p_value",
        when(level_stats.good_rejected <= policy.risk * level_stats.good, p_value),
    )
    best_expr = "min_by(struct(level, good, good_rejected, bad_kept, p_value), struct(good_rejected + bad_kept, -level))"
    best_levels = (
        tested.filter(tested.p_value <= bonferroni_alpha)
        .groupBy("pooled", "tested")
        .agg(expr(f"{best_expr} AS best"))
    )
    strata = histogram.select("stratum", "pooled", "tested").distinct()
    return join_lookup(strata, best_levels, ["pooled", "tested"]).select(
        "stratum", "pooled", "best.*"
    )
