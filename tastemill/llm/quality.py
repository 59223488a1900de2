"""Document-level and host-level quality filtering, using built-in functions only.

Each document is first checked against text quality rules. If most of a host's documents fail, all of its documents are
rejected. Host failure rates are shrunk towards the corpus-wide rate using a beta prior fitted across hosts (empirical
Bayes), so that a host is not rejected on the basis of a small sample.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.expressions import (
    WORD,
    array_sum,
    let,
    text_or_empty,
    url_host,
    split_words,
)
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.sources.scratch import materialize

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 5
# Bounds on the prior's effective sample size, in documents. The upper bound applies when host rates do not vary.
_PRIOR_STRENGTH_RANGE = (5.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. ``min_words`` and ``max_repeat_percent`` are the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterised by its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit the prior to per-host ``n_documents`` and ``n_failed`` using the method of moments.

        Greater overdispersion in host failure rates gives a weaker prior.
        """
        n = F.col("n_documents").cast("double")
        failed = F.col("n_failed").cast("double")
        n_hosts, n_total, n_failed, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
            F.count("*"),
            F.sum(n),
            F.sum(failed),
            F.sum(n * n),
            F.sum(failed * failed / n),
        ).first()
        min_strength, max_strength = _PRIOR_STRENGTH_RANGE
        mean = n_failed / n_total if n_hosts else 0.0
        if n_hosts < 2 or n_hosts == n_total or mean in (0, 1):
            return cls(mean, max_strength)
        chi_square = (weighted_sum_sq_rates - n_total * mean**2) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / (
            n_total - sum_sq_sizes / n_total - (n_hosts - 1)
        )
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text quality signals, and document and host check results for each row of ``docs``.

    ``failed_rules`` lists the rules the text violates, and ``base_failed`` is true if any of them is a base rule.
    ``host_rate`` is the host's smoothed failure rate. A document is ``kept`` if it passes every rule and
    ``host_rejected`` is false. ``content_hash`` distinguishes rows with the same id.

    ``host_col`` may contain a hostname or a URL. If the value is null or empty, only the text rules apply. Null text
    has no words and fails. Duplicate rows are counted separately and get identical results. Other columns are ignored,
    and empty input produces empty output. Text is scanned once and never shuffled.
    """
    signals = docs.select(
        "doc_id",
        _content_hash(host_col).alias("content_hash"),
        _extract_domain(F.col(host_col)).alias("host"),
        F.inline(F.array(text_signals(F.col("text")))),
    )
    doc_results = materialize(signals.withColumn("failed_rules", _failed_rules(rules)))
    host_results = materialize(
        evaluate_hosts(doc_results, rules).select("host", "host_rate", "host_rejected")
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(doc_results, host_results, "host", "left").select(
        "doc_id",
        *SIGNALS,
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        ((F.size("failed_rules") == 0) & ~host_rejected).alias("kept"),
        "failed_rules",
        "host",
        "host_rate",
        host_rejected.alias("host_rejected"),
        "content_hash",
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into document counts, a smoothed ``host_rate`` and a rejection flag."""
    counts = F.count("*").alias("n_documents"), F.count_if(
        F.size("failed_rules") > 0
    ).alias("n_failed")
    hosts = materialize(
        doc_results.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = BetaPrior.fit(hosts).shrink(F.col("n_failed"), F.col("n_documents"))
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    rejected = materialize(
        evaluate_documents(docs, host_col, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "content_hash")
    )
    join_cond = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _content_hash(host_col) == rejected["content_hash"]
    )
    return docs.join(broadcast_if_small(rejected), join_cond, "left_anti")


def text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for the full text. All counts are 0 for null text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any repeated word 5-gram, including its first occurrence.
    """
    text = text_or_empty(text)

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _count_repeat_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        # The lookup past the last start returns null, which `least` ignores.
        return array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(
                    F.get(starts, i + 1) - pos, F.lit(_WINDOW_WORDS)
                ),
            )
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def start_if_repeated(item: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                F.get(sorted_ngrams, i + step).window == item.window for step in (-1, 1)
            )
            return F.when(matches_prev | matches_next, item.start)

        return F.sort_array(
            F.array_compact(F.transform(sorted_ngrams, start_if_repeated))
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        # Most texts have no duplicate n-grams, so a hash-based check usually avoids the sort.
        has_dups = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_dups,
            let(let(F.sort_array(indexed), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    all_ngrams = F.transform(
        ngram_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS)),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(all_ngrams, count_repeats)
    ).otherwise(0)


def _failed_rules(rules: QualityRules) -> Column:
    n_words, (min_length, max_length) = F.col("n_words"), rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )


def _extract_domain(source: Column) -> Column:
    host = F.when(source.contains("://"), url_host(source)).otherwise(
        F.lower(F.trim(source))
    )
    return F.nullif(F.regexp_replace(host, r"^www\.|:[0-9]+\z", ""), F.lit(""))


def _content_hash(host_col: str) -> Column:
    return F.xxhash64(text_or_empty("text"), text_or_empty(host_col))
