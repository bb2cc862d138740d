"""Detect personal data (PII) by format, then by context patterns learned from the corpus.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Adjacent
words become context patterns, such as "call me _". Bootstrapping alternates between scoring patterns
and identifiers (Brin, 1998; Agichtein and Gravano, 2000) to discover formats that the seed regexes
don't cover. It backs off to a one-word pattern only where the longer one is too rare to score on
its own, so "number _" can be trusted for phones without flagging what follows "order number".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm import documents, sieve
from hustings.llm.documents import let
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting context patterns.

    A pattern needs ``min_support`` distinct known identifiers of one kind, and ``min_confidence``
    that an adjacent identifier is of that kind. Identifiers of another kind count fully against it,
    and unknown ones are weighted by ``unknown_weight``. At least ``min_selectivity`` of its n-gram's
    occurrences in the corpus must be adjacent to an identifier, which rules out "of the _".

    A bigram that precedes at least ``settled_values`` distinct identifiers is scored on those alone.
    Rarer bigrams also back off to their last word.

    Every mention of a discovered identifier is flagged, so candidates shorter than ``min_length``
    characters are ignored. Otherwise a year or a time would be flagged throughout the corpus.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.1
    min_selectivity: float = 0.3
    min_length: int = 5
    settled_values: int = 10


class _IdentifierFormat(NamedTuple):
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(digits, -position, 1).cast("int")
            return acc + F.when(position % 2 == 1, digit).otherwise(
                F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            )

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# Each format has a regex, a prefilter regex that any text with a match satisfies, and a validator.
# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs.
_FORMATS = {
    "email": _IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": _IdentifierFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_valid_ip
    ),
    "card": _IdentifierFormat(
        r"[0-9](?:[ -]?[0-9])++", r"[0-9][ 0-9-]{12}", _is_valid_card
    ),
    "phone": _IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = tuple(_FORMATS)

# Candidate identifiers: digit groups, or tokens with characters not found in ordinary words.
_OBFUSCATED_SEPARATOR_PATTERN = r" ?[\[(](?:at|dot)[\])] ?"
_CANDIDATE_FORMAT = _IdentifierFormat(
    r"(?<![\w@])(?:[+(]{0,2}[0-9]++(?:[ ()./-]{1,2}[0-9]++)++"
    rf"|(?<![\w@][.%+/-])(?=(?:[A-Za-z]++[%+/-]?)*+(?:[0-9@_]|\.\w|{_OBFUSCATED_SEPARATOR_PATTERN}))[\w@]++)"
    rf"(?:(?:[.%+/-]|{_OBFUSCATED_SEPARATOR_PATTERN})?[\w@]++)*+",
    r"[0-9@_.)\]](?:(?<![.])|\w)",
)

_NON_LETTER_PATTERN = r"\P{L}+"
_TWO_WORDS_PATTERN = r"\A(?:\P{L}*+\p{L}*+){2}"
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, seed: boolean, confidence: double>>"


def _tokenize_context(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NON_LETTER_PATTERN), "")


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns of up to two words on one side of a mention, with ``_`` as its placeholder."""
    left = _tokenize_context(
        F.reverse(F.regexp_extract(F.reverse(before), _TWO_WORDS_PATTERN, 0))
    )
    right = _tokenize_context(F.regexp_extract(after, _TWO_WORDS_PATTERN, 0))

    def build_patterns(left: Column, right: Column) -> Column:
        last_word = F.get(left, F.size(left) - 1)
        space = F.lit(" ")
        return F.array(
            F.concat(last_word, F.lit(" _")),
            F.concat(F.get(left, F.size(left) - 2), space, last_word, F.lit(" _")),
            F.concat(F.lit("_ "), F.get(right, 0), space, F.get(right, 1)),
        )

    return F.array_compact(
        let(left, lambda a: let(right, lambda b: build_patterns(a, b)))
    )


def _find_format_matches(kind: str | None, fmt: _IdentifierFormat) -> Column:
    """Return all matches of a format in the text, each with its gap from the previous match."""

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).cast("string").alias("kind"),
                index.alias("index"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                fmt.is_valid(value).alias("is_valid"),
                _build_context_patterns(gaps[index], gaps[index + 1]).alias("patterns"),
            )

        return F.transform(
            F.regexp_extract_all("text", F.lit(fmt.pattern), 0), build_match
        )

    matches = let(F.split("text", fmt.pattern), build_matches)
    return F.when(F.col("text").rlike(fmt.clue), matches).otherwise(F.array())


def _extract_mentions(docs: DataFrame, min_length: int) -> DataFrame:
    """Extract seeds and the candidates that overlap no seed, with offsets and context patterns.

    A candidate's ``kind`` is null.
    """
    candidate_format = _CANDIDATE_FORMAT._replace(
        is_valid=lambda value: F.length(value) >= min_length
    )
    formats = [*_FORMATS.items(), (None, candidate_format)]
    matches = (
        docs.filter(F.col("text").rlike(_CANDIDATE_FORMAT.clue))
        .select(documents.document_key(), "text")
        .select(
            "doc",
            F.inline(
                F.concat(*[_find_format_matches(kind, fmt) for kind, fmt in formats])
            ),
        )
        .distinct()
        .repartition("doc")
    )
    match_window = Window.partitionBy("doc", "kind").orderBy("index")
    valid_matches = (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(match_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter("is_valid")
    )
    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("doc")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid_matches.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
        .filter(is_seed | ~F.col("overlaps"))
        .select("doc", "start", "end", "kind", "value", "patterns")
    )


def _count_context_ngrams(docs: DataFrame, ngram_hashes: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of each hashed unigram or bigram (``wording``).

    Occurrences are prefiltered and counted map-side, so the result includes a few false positives.
    """
    word_pairs = let(
        _tokenize_context(documents.text_or_empty()),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    hashes = F.array(
        F.xxhash64("word"), F.xxhash64(F.concat("word", F.lit(" "), "next"))
    )
    bigrams = docs.select(F.inline(word_pairs).alias("word", "next"))
    occurrences = bigrams.select(F.explode(hashes).alias("wording"))
    prefiltered, _ = sieve.split(occurrences, ngram_hashes, ["wording"])
    return prefiltered.groupBy("wording").agg(F.count("*").alias("n_uses"))


def _with_backoff(edges: DataFrame, frequent_patterns: DataFrame) -> DataFrame:
    """Set ``vouches`` on each edge unless longer ``frequent_patterns`` cover all its mentions."""
    left_bigrams = frequent_patterns.select("pattern").filter(
        F.col("pattern").like(r"% % \_")
    )
    deductions = salted_join(
        edges, left_bigrams, ["pattern"], spread_by=["value"]
    ).withColumns(
        {
            "pattern": F.substring_index("pattern", " ", -2),
            "n_mentions": -F.col("n_mentions"),
        }
    )
    has_uncovered_mentions = (F.sum("n_mentions") > 0).alias("vouches")
    return (
        edges.unionByName(deductions)
        .groupBy("pattern", "value")
        .agg(has_uncovered_mentions)
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build the ``pattern``-``value`` edges for selective patterns, with their ``n_values``.

    All edges count towards a pattern's confidence, but only those with ``vouches`` set propagate it.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .agg(F.count("*").alias("n_mentions"))
    )
    supported_patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_values"), F.sum("n_mentions").alias("n_mentions"))
        .filter(F.col("n_values") >= settings.min_support)
        .withColumn("wording", F.xxhash64(F.btrim("pattern", F.lit("_ "))))
    )
    selective_patterns = (
        supported_patterns.join(
            _count_context_ngrams(docs, supported_patterns.select("wording")), "wording"
        )
        .filter(F.col("n_mentions") >= settings.min_selectivity * F.col("n_uses"))
        .select("pattern", "n_values")
    )
    frequent_patterns = supported_patterns.filter(
        F.col("n_values") >= settings.settled_values
    )
    edges = materialize(_with_backoff(edges, frequent_patterns))
    return salted_join(edges, selective_patterns, ["pattern"], spread_by=["value"])


def _select_most_likely_kind(predictions: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        predictions.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _select_trusted_patterns(
    graph: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Filter patterns by support and weighted mean ``confidence``, smoothed with one negative."""
    n_known = F.sum("support").over(Window.partitionBy("pattern"))
    total_weight = n_known + settings.unknown_weight * (F.col("n_values") - n_known) + 1
    return (
        salted_join(graph, known_values, ["value"], spread_by=["pattern"])
        .groupBy("pattern", "n_values", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("confidence"))
        .withColumn("confidence", F.round(F.col("confidence") / total_weight, 9))
        .filter(F.col("support") >= settings.min_support)
        .filter(F.col("confidence") >= settings.min_confidence)
        .select("pattern", "kind", "confidence")
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of every seed and every value found by a pattern.

    A value inherits its best pattern's confidence, which decays with each hop from the seeds.
    """
    known_values = seeds = materialize(
        _select_most_likely_kind(seeds.withColumn("confidence", F.lit(1.0)))
    )
    for _ in range(settings.iterations):
        patterns = materialize(_select_trusted_patterns(graph, known_values, settings))
        if patterns.isEmpty():
            break
        predictions = salted_join(
            graph.filter("vouches"), patterns, ["pattern"], spread_by=["value"]
        )
        known_values = materialize(
            _select_most_likely_kind(
                predictions.select(*seeds.columns).unionByName(seeds)
            )
        )
    return known_values


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add PII ``spans``, each with ``start``, ``end``, ``kind``, ``seed`` and ``confidence``.

    Spans are in text order, with 0-based, end-exclusive code point offsets. Seeds are each format's
    leftmost matches that pass validation; seeds of different kinds may overlap. All other spans are
    mentions of discovered identifiers, in any context, and never overlap another span. Confidence
    ties go to the kind that sorts last alphabetically. ``examples`` can supply additional known
    identifiers by ``value`` and ``kind``, including kinds with no built-in format.

    Null and empty texts have no spans, and long texts are scanned in full. Each row gets the spans
    of its own text, even with null or duplicate ids; duplicates add no support to a pattern. An
    existing ``spans`` column is overwritten and all others are kept. Empty input returns no rows.
    """
    mentions = materialize(_extract_mentions(docs, settings.min_length))
    is_seed = F.col("kind").isNotNull()
    seeds = mentions.filter(is_seed).drop("patterns")
    graph = materialize(_build_pattern_graph(docs, mentions, settings))
    seed_values = seeds.select("value", "kind")
    if examples is not None:
        seed_values = seed_values.union(examples.select("value", "kind").dropna())
    known_values = _bootstrap(graph, seed_values, settings)

    candidates = mentions.filter(~is_seed).drop("kind", "patterns")
    discovered = salted_join(
        candidates, known_values, ["value"], spread_by=["doc", "start"]
    )
    detections = seeds.withColumns(
        {"confidence": F.lit(1.0), "seed": F.lit(True)}
    ).unionByName(discovered.withColumn("seed", F.lit(False)))
    span = F.struct("start", "end", "kind", "seed", "confidence")
    spans = detections.groupBy("doc").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return documents.join_document_results(
        docs,
        spans,
        lambda result: {
            "spans": F.coalesce(result["spans"], F.array().cast(_SPANS_SCHEMA))
        },
    )


def redact_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced by ``<kind>``. Null text stays null."""
    spans = F.col("spans")

    def replace_spans(characters: Column, ends: Column) -> Column:
        def extract_gap(index: Column, gap_end: Column) -> Column:
            # Starts and ends are sorted independently, so the gap is empty wherever spans overlap.
            gap_start = F.zeroifnull(F.get(ends, index - 1))
            length = F.greatest(gap_end - gap_start, F.lit(0))
            return F.array_join(F.slice(characters, gap_start + 1, length), "")

        def replace_span(span: Column, index: Column) -> Column:
            return F.concat(
                extract_gap(index, span["start"]), F.format_string("<%s>", span["kind"])
            )

        suffix = extract_gap(F.size(spans), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, replace_span), ""), suffix)

    ends = F.sort_array(spans["end"])
    redacted = let(
        F.split("text", ""),
        lambda chars: let(ends, lambda ends: replace_spans(chars, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
