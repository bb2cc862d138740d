"""Test that the bitmap prefilter loses no rows and keeps most clean documents out of shuffles."""

from __future__ import annotations

import random

import pytest

from hustings.llm import sieve
from hustings.llm.decontamination import drop_contaminated
from hustings.llm.simhash import drop_near_duplicates
from tests.events import recorded
from tests.llm.corpus import assert_extra_columns_preserved, make_documents_df


def test_split_preserves_all_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_CELLS", 4)
    split_dfs = sieve.split(spark.range(1_000), spark.range(0, 1_000, 10), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == [*range(1_000)]
    assert {*range(0, 1_000, 10)} < {*candidate_ids} and len(candidate_ids) < len(
        unmatched_ids
    )


def drop_quotes(docs):
    return drop_contaminated(
        docs, make_documents_df(docs.sparkSession, [(1, "to go")], "item_id")
    )


@pytest.mark.parametrize(
    ("drop", "n_kept"), [(drop_near_duplicates, 41), (drop_quotes, 40)]
)
def test_filters_are_exact_and_shuffle_few_documents(
    spark, tmp_path, monkeypatch, drop, n_kept
):
    # Use a tiny bitmap so that some clean rows become false positives.
    monkeypatch.setattr(sieve, "_CELLS", 1)
    session, text_bytes = spark.newSession(), 100_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [random.Random(n).randbytes(text_bytes // 2).hex() for n in range(40)] + [
        "to go"
    ] * 12
    make_documents_df(session, [*enumerate(texts)]).write.parquet(f"{tmp_path}/docs")
    with recorded(session, tmp_path / "events") as metrics:
        retained_rows = drop(session.read.parquet(f"{tmp_path}/docs")).collect()
    assert sorted(row.doc_id for row in retained_rows) == [*range(n_kept)]
    assert_extra_columns_preserved(retained_rows)
    assert text_bytes < metrics.shuffled_bytes() < 20 * text_bytes
