"""Quality rules that evaluate a document on its own text and on its host's failure rate.

Rule failures are counted per host. A beta prior, estimated from all hosts, shrinks each failure
rate towards the mean, so that a few bad pages don't get a small host blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents
from hustings.llm.documents import let
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_REPEAT_NGRAM_SIZE = 5

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document rules, and the failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Pseudo-counts of failures (``alpha``) and passes (``beta``) added to every host."""

    alpha: float
    beta: float


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a text's repeated n-grams. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    def count_covered_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        ranges = documents.merge_windows(
            let(F.sort_array(indexed), find_duplicate_starts), _REPEAT_NGRAM_SIZE
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_duplicates, documents.covered_length(ranges)).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, _REPEAT_NGRAM_SIZE))

    return let(
        F.transform(documents.window_starts(words, _REPEAT_NGRAM_SIZE), build_ngram),
        count_covered_words,
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. ``text`` must not be null."""

    def build_counts(words: Column, lines: Column) -> Column:
        without_symbols = F.regexp_replace(text, _SYMBOL_PATTERN, "")
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _with_failure_flags(doc_counts: DataFrame, rules: RuleThresholds) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    is_short = F.col("n_words") < rules.min_words
    base_failed = is_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_word_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    return doc_counts.withColumns({"base_failed": base_failed, "failed": failed})


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments (Kleinman, 1973).

    A host's rate is ``n_failed / n_documents``. Hosts are weighted equally, so that a very large
    one does not dominate the prior. The sampling variance of small hosts is subtracted first.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    moments = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents")))
    mean, variance, mean_inverse_size = moments.first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    strength = min_strength
    if variance is not None and 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(flagged_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each ``host`` with its counts, smoothed ``host_failure_rate`` and ``host_blocked``."""
    hosts = materialize(
        flagged_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), F.count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Flag each row as ``kept`` unless it ``failed`` a rule or its host is blocked.

    Returns ``doc_id``, ``host``, the fields of ``compute_text_counts``, ``base_failed`` (too short
    or repetitive), ``failed`` (any rule), ``host_failure_rate``, ``host_blocked`` and ``kept``.
    ``host`` may be an expression, such as ``try_parse_url(url, 'HOST')``. Texts are read once and
    never shuffled.

    A null or empty text has no words and fails. A document without a host is evaluated on its text
    alone. A value equal to a threshold passes. Ids are passed through, so null and duplicate ids
    are safe, and each duplicate row counts towards its host. Other columns are ignored. Long texts
    are not truncated, and empty input returns no rows.
    """
    host = F.col(host) if isinstance(host, str) else host
    counts = compute_text_counts(documents.text_or_empty()).alias("counts")
    doc_counts = materialize(docs.select("doc_id", host.alias("host"), counts))
    flagged_docs = _with_failure_flags(
        doc_counts.select("doc_id", "host", "counts.*"), rules
    )
    host_stats = evaluate_hosts(flagged_docs, rules.max_host_failure_rate)
    joined = salted_join(
        flagged_docs, host_stats, ["host"], "left", spread_by=["doc_id", "word_chars"]
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined.select(
        *flagged_docs.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~F.col("failed") & ~is_blocked).alias("kept"),
    )
