"""Test PII seed detection against reference regexes, and bootstrapping of unknown formats.

All addresses, numbers and cards in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pytest import approx

from hustings.llm import jobs
from hustings.llm.personal_data import BootstrapConfig, find_personal_data, redact_text
from tests.building import collect_sorted_tuples
from tests.events import recorded
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d << i % 2, 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def count_detected_pii(spark, texts, **config_kwargs):
    rows = find_personal_data(
        make_documents_df(spark, [*enumerate(texts)]), BootstrapConfig(**config_kwargs)
    ).collect()
    spans = [(row.text, span) for row in rows for span in row.spans if not span.seed]
    return Counter((span.kind, text[span.start : span.end]) for text, span in spans)


def test_seed_spans_match_reference_on_edge_cases_and_random_fragments(hot_spark):
    fragments = [
        *"@.. -+(_1\n",
        "a@b.c",
        "10.0",
        "255.",
        "256",
        "007.",
        "+33 6 12",
        "4111",
        "é",
    ]
    fragments += ["4111 1111 1111 1111", " 34 56 78", "\N{BALLOT BOX WITH BALLOT}"]
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices(fragments, k=30))) for n in range(300)]
    docs += [
        *make_edge_case_documents(),
        (None, "x@y.z"),
        (9004, "1.2.3.4"),
        *[(400, "a@b.c_d@e.f")] * 2,
    ]
    docs += [
        (401, "1 " * 200_000 + "1a"),
        (402, "a@b" + ".c" * 20_000),
        (403, "ab@c.de; " * 5_000),
    ]
    docs += [(404, f"{generate_text(0, 40_000)} {'9' * 400}.1.1.1 end@example.org")]
    rows = find_personal_data(make_documents_df(hot_spark, docs)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    for row in rows:
        seed_spans = [
            (span.kind, span.start, span.end) for span in row.spans if span.seed
        ]
        assert sorted(seed_spans) == sorted(find_seed_spans(row.text)), row.text[:200]
        for span in (span for span in row.spans if not span.seed):
            assert all(
                end <= span.start or span.end <= start for _, start, end in seed_spans
            )
    assert {span.kind for row in rows for span in row.spans} == set(PII_FORMATS)
    assert_extra_columns_preserved(rows, ["spans"])


def test_context_patterns_discover_unseen_formats_iteratively(hot_spark):
    local_numbers = [f"020 7946 00{n}" for n in range(10, 18)]
    texts = [
        f"{generate_text(n, 5)} Call me: +44 20 7946 0{n} {generate_text(-n, 5)}"
        for n in range(100, 160)
    ]
    texts += [
        f"{generate_text(n, 5)} call me {n} {generate_text(n[::-1], 5)}"
        for n in local_numbers
    ]
    texts += [
        f"{generate_text(n * 2, 5)} fax line {n}"
        for n in [*local_numbers, "(0161)496-0000"]
    ]
    texts += [
        "call me Ishmael",
        "invoice 020 7946 9999",
        f"elsewhere {local_numbers[0]}.",
    ]
    first_iteration = Counter(
        ("phone", number)
        for number in [*local_numbers, *local_numbers, local_numbers[0]]
    )
    assert count_detected_pii(hot_spark, texts, iterations=1) == first_iteration
    assert count_detected_pii(hot_spark, texts) == first_iteration + Counter(
        [("phone", "(0161)496-0000")]
    )


def reference_bootstrap(mentions, filler_texts):
    """Return (confidence, kind) per detected value from (word, word, value, word, word) tuples."""
    values_by_pattern = defaultdict(set)
    pattern_counts = Counter()
    ngram_counts = Counter()
    for a, b, value, c, d in mentions:
        for pattern in (f"{b} _", f"{a} {b} _", f"_ {c} {d}"):
            values_by_pattern[pattern].add(value)
            pattern_counts[pattern] += 1
    for text in [*map(" ".join, mentions), *filler_texts]:
        words = re.findall("[a-z]+", text)
        ngram_counts.update([*words, *map(" ".join, zip(words, words[1:]))])
    selective_patterns = [
        p
        for p in values_by_pattern
        if pattern_counts[p] >= 0.3 * ngram_counts[p.strip("_ ")]
    ]
    eligible_values = defaultdict(
        set, {p: values_by_pattern[p] for p in values_by_pattern if p.count(" ") == 2}
    )
    for a, b, value, _, _ in mentions:
        if len(values_by_pattern[f"{a} {b} _"]) < 10:
            eligible_values[f"{b} _"].add(value)
    labels = seeds = {
        m[2]: (1.0, find_seed_spans(m[2])[0][0])
        for m in mentions
        if find_seed_spans(m[2])
    }
    for _ in range(3):
        votes = defaultdict(list, {value: [vote] for value, vote in seeds.items()})
        for pattern in selective_patterns:
            pattern_labels = [
                labels[value] for value in values_by_pattern[pattern] if value in labels
            ]
            weight = (
                len(pattern_labels)
                + 0.1 * (len(values_by_pattern[pattern]) - len(pattern_labels))
                + 1
            )
            for kind in PII_FORMATS:
                support = [
                    confidence
                    for confidence, label_kind in pattern_labels
                    if label_kind == kind
                ]
                if len(support) >= 3 and sum(support) / weight >= 0.6:
                    for value in eligible_values[pattern]:
                        votes[value].append((sum(support) / weight, kind))
        labels = {value: max(value_votes) for value, value_votes in votes.items()}
    return labels


def test_confidences_match_reference_and_injected_identifiers_are_detected(hot_spark):
    rng = random.Random(0)
    common_words = ["the", "and", "for", "now", "see", "new", "our", "all"]
    contexts = {
        "phone": ["call me", "phone number", "dial direct", "fax line"],
        "ip": ["server address", "ping host", "client node", "route via"],
        "order": ["order number", "invoice code", "parcel mark", "stock item"],
    }
    formats = {
        "phone": ("+44 20 7946 0%d", "0161-496-%d"),
        "ip": ("192.0.2.%d", "192_0_2_%d"),
    }
    mentions, injected = [], {}
    for kind in rng.choices([*contexts], k=900):
        is_unseen = rng.random() < 0.4
        value = formats.get(kind, ["77-%d"] * 2)[is_unseen] % rng.randrange(100, 200)
        # Seeds never follow a kind's last context, so learning it requires a second iteration.
        context_words = rng.choice(contexts[kind][: 3 + is_unseen]).split()
        left_context = (
            context_words if rng.random() < 0.9 else rng.sample(common_words, 2)
        )
        mentions.append((*left_context, value, *rng.sample(common_words, 2)))
        injected |= {value: kind} if is_unseen and kind in formats else {}
    filler_texts = [" ".join(rng.choices(common_words, k=100)) for _ in range(100)]
    docs_df = make_documents_df(
        hot_spark, [*enumerate([*map(" ".join, mentions), *filler_texts])]
    )
    spans = [
        (row.text, span)
        for row in find_personal_data(docs_df).collect()
        for span in row.spans
    ]
    actual = {
        text[span.start : span.end]: (span.confidence, span.kind)
        for text, span in spans
    }
    expected = reference_bootstrap(mentions, filler_texts)
    assert actual == {
        value: (approx(confidence), kind)
        for value, (confidence, kind) in expected.items()
    }
    discovered = {
        value: kind for value, (confidence, kind) in actual.items() if confidence < 1
    }
    assert len(discovered.items() & injected.items()) >= 0.9 * len(injected)
    assert discovered.items() <= injected.items()


def test_backs_off_to_unigram_context_only_when_bigram_is_rare(hot_spark):
    order_ids = [f"77-{n}" for n in range(100, 110)]
    texts = [f"phone number +44 20 7946 0{n}" for n in range(100, 130)]
    texts += [f"order number {order_id}" for order_id in order_ids]
    texts += ["mobile number 0161-496-100", f"home number {order_ids[0]}"]
    detected = count_detected_pii(hot_spark, texts, iterations=1)
    assert detected == {("phone", "0161-496-100"): 1, ("phone", order_ids[0]): 2}
    detected_with_backoff = count_detected_pii(
        hot_spark, texts, iterations=1, settled_values=11
    )
    assert detected_with_backoff - detected == Counter(
        ("phone", order_id) for order_id in order_ids[1:]
    )


def test_context_matches_whole_words_at_any_distance_and_min_length_is_configurable(
    spark,
):
    long_word, gap = "x" * 100, " " * 90
    texts = [
        f"{prefix} +44 20 7946 010{n}"
        for prefix in ("call me", long_word)
        for n in range(9)
    ]
    texts += [
        f"call me{gap}020 7946 0001",
        "call me 61234",
        "call me 6123",
        f"{long_word} 71234",
    ]
    texts += [f"other{long_word} 81234"]
    expected = Counter(
        ("phone", value) for value in ("020 7946 0001", "61234", "71234")
    )
    assert count_detected_pii(spark, texts, iterations=1) == expected
    assert count_detected_pii(spark, texts, iterations=1, min_length=4) - expected == {
        ("phone", "6123"): 1
    }


def test_corpus_words_are_counted_map_side(hot_spark, tmp_path):
    texts = [
        f"{generate_text(n % 30, 2)} u{n}@example.org {generate_text(-n, 500)}"
        for n in range(120)
    ]
    with recorded(hot_spark, tmp_path / "events") as event_log:
        count_detected_pii(hot_spark, texts, iterations=1)
    assert max(event_log.shuffles()) < 120 * 500 / 20


def test_ignores_common_ambiguous_and_duplicated_contexts(spark):
    texts = [f"of the u{n}@example.org" for n in range(10)] + ["of the AB-123456"]
    texts += [f"of the {generate_text(n)}" for n in range(60)]
    texts += [
        f"mixed bag {v}" for n in range(5) for v in (f"10.0.0.{n}", f"v{n}@example.org")
    ]
    texts += [
        "mixed bag CD-123456",
        *["write to one@example.org"] * 20,
        "write to EF-123456",
    ]
    assert not count_detected_pii(spark, texts)


def test_learns_new_kind_from_examples_and_redacts_all_spans(spark):
    nonstandard_addresses = [
        "ann [at] example [dot] org",
        "bo(at)example.org",
        "cy_the_cat",
        "di.example",
    ]
    expected = {f"Staff badge ZX-{n:04d}.": "Staff badge <badge>." for n in range(20)}
    for address in [*nonstandard_addresses, *(f"u{n}@example.org" for n in range(3))]:
        expected[f"🗳 mail to {address}, é"] = "🗳 mail to <email>, é"
    expected |= {
        "1.2.3.4@example.org!": "<ip><email>!",
        "mail to nobody": "mail to nobody",
    }
    examples_df = spark.createDataFrame(
        [(f"ZX-000{n}", "badge") for n in range(5)], ["value", "kind"]
    )
    detected_df = find_personal_data(
        make_documents_df(spark, [*enumerate([*expected, None])]), examples=examples_df
    )
    redacted = collect_sorted_tuples(detected_df.select("doc_id", redact_text()))
    assert redacted == [*enumerate([*expected.values(), None])]


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_on_full_table(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, medium_dir).collect()
    }
    for doc_id, text in read_stored_rows(medium_dir):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_seed_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id.pop(doc_id) == (
            doc_id,
            *map(serialized_spans.count, PII_FORMATS),
            digest,
            serialized_spans,
            0,
        )
    assert not rows_by_id
