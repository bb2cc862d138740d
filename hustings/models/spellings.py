"""Cluster spelling variants of candidate names to suggest entries for the alias dictionary."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.keys import CANDIDATE_KEY, CONTEST_KEY
from hustings.operators.components import find_connected_components
from hustings.operators.prepare import Aliases, filter_not_null, normalize_labels
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize


def canonicalize_label(label: Column | str) -> Column:
    """Lowercase a label, strip its accents and normalize its whitespace.

    Spark has no Unicode decomposition, so non-ASCII labels are handled by a Python UDF.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text)
        text = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return " ".join(text.lower().split())

    @F.arrow_udf("string")
    def normalize_udf(labels: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize(text) for text in labels.to_pylist()], pa.string()
        )

    label = F.col(label) if isinstance(label, str) else label
    non_ascii_label = F.when(F.octet_length(label) > F.length(label), label)
    normalized_ascii = F.trim(F.regexp_replace(F.lower(label), r"[\s\x1c-\x1f]+", " "))
    return F.coalesce(normalize_udf(non_ascii_label), normalized_ascii)


def _link_within_buckets(members: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Link each form to its bucket's minimum, giving the same components as linking all pairs."""
    min_form = F.min("form").over(Window.partitionBy(*CONTEST_KEY, *bucket_cols))
    return members.select(*CONTEST_KEY, F.col("form").alias("a"), min_form.alias("b"))


def _filter_match_candidates(forms: DataFrame) -> DataFrame:
    """Keep forms that share a prefix or suffix blocking key with another form.

    A single edit leaves the first or last half of the shorter form intact, so no match is lost.
    This prunes most forms at a cost of four rows each, regardless of their length.
    """
    form, length = F.col("form"), F.length("form")
    blocking_keys = (
        F.xxhash64(
            shorter_length,
            F.lit(side),
            substring_fn(form, F.shiftright(shorter_length, 1)),
        )
        for shorter_length in (length, length - 1)
        for side, substring_fn in (("first", F.left), ("last", F.right))
    )
    keyed = forms.withColumn("half", F.explode(F.array(*blocking_keys)))
    shared_keys = keyed.groupBy(*CONTEST_KEY, "half").count().filter("count > 1")
    matched = salted_join(
        keyed, shared_keys, [*CONTEST_KEY, "half"], "left_semi", spread_by=["form"]
    )
    return matched.drop("half").distinct()


def _link_within_one_edit(forms: DataFrame) -> DataFrame:
    """Link forms one insertion, deletion or substitution apart, without pairwise comparisons.

    Such forms share a pattern: the same text on both sides of a gap of at most one character. All
    forms matching a pattern are within one edit, and there is at most one per possible character.
    """
    form, position = F.col("form"), F.col("place")
    exploded = forms.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(form) + 1))
    )
    variants = F.array_distinct(
        F.array(form, F.overlay(form, F.lit(""), position, F.lit(1)))
    )
    return _link_within_buckets(
        exploded.withColumn("rest", F.explode(variants)), ["place", "rest"]
    )


def label_clusters(tables: Sequence[DataFrame], aliases: Aliases) -> DataFrame:
    """Cluster each contest's ``entity`` labels across several tables.

    Labels are linked if their normalized forms are at most one edit apart or they share an alias.
    Each connected component is a cluster, and its most frequent label is the ``canonical`` one.
    """
    mentions = reduce(
        DataFrame.unionByName,
        (filter_not_null(table, "entity").select(*CANDIDATE_KEY) for table in tables),
    )
    counts = mentions.groupBy(*CANDIDATE_KEY).agg(F.count("*").alias("n_rows"))
    labels = normalize_labels(counts, aliases).withColumn(
        "form", canonicalize_label("entity")
    )
    labels = materialize(labels)

    forms = _filter_match_candidates(labels.select(*CONTEST_KEY, "form").distinct())
    edges = _link_within_one_edit(forms).unionByName(
        _link_within_buckets(labels, ["entity_norm"])
    )
    components = find_connected_components(edges, CONTEST_KEY).withColumnRenamed(
        "node", "form"
    )

    window = Window.partitionBy(*CONTEST_KEY, F.coalesce("root", "form"))
    return labels.join(components, [*CONTEST_KEY, "form"], "left").select(
        *CANDIDATE_KEY,
        "n_rows",
        F.min_by("entity", F.struct(-F.col("n_rows"), "entity"))
        .over(window)
        .alias("canonical"),
        F.count("*").over(window).alias("cluster_size"),
    )
