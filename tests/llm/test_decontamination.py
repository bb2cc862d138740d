"""Test benchmark decontamination against brute force, and phrase and proximity index queries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from hustings.llm import jobs, positional_index
from hustings.llm.decontamination import mark_contamination
from tests.building import collect_sorted_tuples, collect_tuples
from tests.events import recorded
from tests.llm.corpus import (
    assert_matches_reference_sql,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items, slop=2):
    """Yield the expected contamination metrics for each document by checking every position."""
    item_ids_by_ngram = defaultdict(set)
    ngrams_by_anchor = defaultdict(list)
    for item_id, text in items:
        for i in range(max(1, len(words(text)) - 12) if words(text) else 0):
            item_ids_by_ngram[words(text)[i : i + 13]].add(item_id)
    frequencies = Counter(word for _, text in docs for word in words(text))
    for ngram in item_ids_by_ngram:
        rarest_word = min(ngram, key=frequencies.__getitem__)
        ngrams_by_anchor[rarest_word].append((ngram, ngram.index(rarest_word)))
    for doc_id, text in docs:
        tokens, hits, item_ids, n_near = words(text), set(), set(), 0
        padded_range = range(-slop, len(tokens) + slop)
        neighbors = {i: tokens[max(0, i - slop) : i + slop + 1] for i in padded_range}
        for i, word in enumerate(tokens):
            for ngram, offset in ngrams_by_anchor[word]:
                positions = range(i - offset, i - offset + len(ngram))
                if i >= offset and tokens[positions.start : positions.stop] == ngram:
                    hits.update(positions)
                    item_ids |= item_ids_by_ngram[ngram] - {None}
                else:
                    n_near += all(
                        w in neighbors.get(pos, ()) for pos, w in zip(positions, ngram)
                    )
        is_contaminated = 20 * len(hits) >= max(len(tokens), 1)
        yield doc_id, len(tokens), len(hits), tuple(
            sorted(item_ids)
        ), is_contaminated, n_near


def extract_contamination_metrics(rows):
    return [
        (r.doc_id, r.n_words, r.n_hit, (*r.item_ids,), r.contaminated, r.n_near)
        for r in rows
    ]


def test_edge_cases_short_items_and_threshold_match_brute_force(spark):
    quote = generate_text("quote", 13)
    rng = random.Random(0)
    items = [
        (10, quote),
        (9, f"{quote} and more"),
        (9, "Été, twice"),
        (4, None),
        (5, " !? "),
    ]
    items += [
        (None, "anonymous item"),
        (6, "solo"),
        (6, "solo"),
        (7, "x " * 20),
        (8, "x y y x z"),
    ]
    docs = [
        *make_edge_case_documents(),
        *[
            (1, f"{quote} {generate_text(1, 247)}"),
            (2, f"{quote} {generate_text(1, 248)}"),
        ],
        *[
            (3, quote.title().replace("É", "é").replace(" ", ",\n_")),
            (4, quote.rpartition(" ")[0]),
        ],
        *[(5, "été twice"), (6, "ÉTé TWICE"), (7, "an anonymous item")],
        *[(None, "SOLO"), (9004, "solo"), *[(11, f"{quote} and more")] * 3_000],
        *[
            (8, "x " * 3_000),
            (9, quote),
            (9, quote),
            (10, f"{generate_text(10, 30_000)} {quote}"),
        ],
        *[(100 + n, " ".join(rng.choices("xyz", k=90))) for n in range(30)],
    ]
    rows = mark_contamination(
        make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
    ).collect()
    actual = extract_contamination_metrics(rows)
    assert Counter(actual) == Counter(brute_force_contamination(docs, items))
    assert {(1, 260, 13, (9, 10), True, 0), (2, 261, 13, (9, 10), False, 0)} <= set(
        actual
    )
    assert_extra_columns_preserved(rows, ["n_words", "contaminated"])


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = ["so one rare two end", "one rare x two end", "rare one two end"]
    texts += ["one rare x x two end", "one two end"]
    positional_index.build_index(
        make_documents_df(spark, [*enumerate(texts)]), str(tmp_path)
    )
    index = positional_index.open_index(spark, str(tmp_path))
    terms = F.transform(positional_index.words(F.col("text")), positional_index.term)
    queries_df = make_documents_df(
        spark, [(1, "One rare two end"), (2, "rare unheard")], "phrase"
    )

    def find_matches(slop):
        matches_df = positional_index.find_phrases(
            index, queries_df.withColumn("terms", terms), slop
        )
        return collect_sorted_tuples(matches_df, "phrase", "doc.id", "start", "exact")

    assert find_matches(0) == [(1, 0, 1, True)]
    assert find_matches(1) == [(1, 0, 1, True), (1, 1, 0, False)]
    assert find_matches(2) == [
        (1, 0, 1, True),
        (1, 1, 0, False),
        (1, 2, -1, False),
        (1, 3, 0, False),
    ]


def test_two_word_vocabulary_does_not_cause_join_explosion(spark, tmp_path):
    rng = random.Random(0)
    items, docs = ([(1, " ".join(rng.choices("01", k=size)))] for size in (250, 2_000))
    with recorded(spark, tmp_path / "events") as event_log:
        rows = mark_contamination(
            make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
        ).collect()
    assert (
        extract_contamination_metrics(rows)
        == list(brute_force_contamination(docs, items))
        and rows[0].n_near > 100_000
    )
    n_ngrams, n_blocks = 250 - 12, 2_000 // 28 + 1
    assert max(event_log.joins()) <= n_ngrams * n_blocks * 11


def test_shuffles_few_postings_when_benchmark_is_too_large_to_broadcast(
    hot_spark, tmp_path
):
    docs = [(n, generate_text(n, 150).replace(" ", " the ")) for n in range(400)]
    items = [(n, " ".join(docs[n][1].split()[:40])) for n in range(5)]
    with recorded(hot_spark, tmp_path / "events") as event_log:
        marked_df = mark_contamination(
            make_documents_df(hot_spark, docs),
            make_documents_df(hot_spark, items, "item_id"),
        )
        assert sorted(extract_contamination_metrics(marked_df.collect())) == list(
            brute_force_contamination(docs, items)
        )
    n_postings = 400 * 300
    n_terms = len({word for _, text in docs for word in words(text)})
    assert max(event_log.shuffles()) < 1.2 * n_terms < n_postings / 4


def test_prunes_spurious_common_word_matches_early(spark, tmp_path):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(60)]
    items = [(n, " ".join(rng.sample(common_words, 13))) for n in range(2_000)]
    docs = [(n, " ".join(rng.choices(common_words, k=200))) for n in range(50)]
    with recorded(spark, tmp_path / "events") as event_log:
        rows = mark_contamination(
            make_documents_df(spark, docs), make_documents_df(spark, items, "item_id")
        ).collect()
    assert sorted(extract_contamination_metrics(rows)) == list(
        brute_force_contamination(docs, items)
    )
    n_lead_matches = len(items) * (50 * 200 / 60) * (5 / 60)
    assert max(event_log.shuffles()) < 2 * n_lead_matches


def test_persisted_index_is_scanned_twice_and_rebuilt_only_when_documents_change(
    spark, tmp_path
):
    docs = [(n, generate_text(n)) for n in range(20)]
    items = [(1, generate_text(3)), (2, generate_text("later"))]

    def run_and_verify(docs):
        input_dfs = make_documents_df(spark, docs), make_documents_df(
            spark, items, "item_id"
        )
        marked_df = mark_contamination(*input_dfs, index_dir=f"{tmp_path}/kept")
        assert sorted(extract_contamination_metrics(marked_df.collect())) == list(
            brute_force_contamination(docs, items)
        )

    run_and_verify(docs)
    with recorded(spark, tmp_path / "events") as event_log:
        run_and_verify(docs)
    assert event_log.scans("index/postings") == [20 * 41] * 2
    assert not (tmp_path / "kept/_superseded").exists()
    run_and_verify([*docs[:-1], (19, generate_text("later"))])
    assert not [*Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*")]


def test_handles_empty_corpus_or_benchmark(spark):
    rows, empty_rows = [(1, "a few words")], []
    marked_df = mark_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, empty_rows, "item_id")
    )
    assert collect_tuples(
        marked_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(3, 0, [], False)]
    assert mark_contamination(
        make_documents_df(spark, empty_rows), make_documents_df(spark, rows, "item_id")
    ).isEmpty()


def test_job_matches_reference_on_full_table(spark, medium_dir):
    def count_and_hash(ids):
        return (
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
        )

    items = read_stored_rows(medium_dir, "benchmark", ["item_id", "text"])
    expected = [
        (*r[:3], *count_and_hash(r[3]), *r[4:])
        for r in brute_force_contamination(read_stored_rows(medium_dir), items)
    ]
    result_df = jobs.benchmark_overlap(spark, medium_dir)
    assert collect_sorted_tuples(result_df) == sorted(expected)
    assert_matches_reference_sql(result_df, jobs.benchmark_overlap, medium_dir)
    assert any(row[-2] for row in expected)
