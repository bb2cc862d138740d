"""Cluster polling institutes by their party leans across all contests."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions import clamp
from hustings.keys import CANDIDATE_KEY
from hustings.models.house_effects import fit_house_effects
from hustings.operators.ordering import first_rows
from hustings.operators.prepare import filter_not_null
from hustings.sources.folders import materialize
from hustings.sources.tables import run_concurrently

# Pseudo-count of zero-effect candidates added to each lean, so that one candidate cannot inflate it.
_PRIOR_CANDIDATES = 2

# Clamp house effects to this many points, as larger ones come from data entry errors.
_MAX_EFFECT = 4.0

# Number of dimensions for signed feature hashing of parties, which roughly preserves distances.
_PROFILE_DIMENSIONS = 2**14

# Candidate count at which an institute gets a k-means sample weight of 0.5.
_HALF_WEIGHT_CANDIDATES = 50

# Minimum fraction of the variance between institutes that each additional cluster must explain.
_MIN_GAIN_PER_CLUSTER = 0.05

# K-means can converge to a poor local optimum, so each cluster count is tried with several seeds.
_KMEANS_RESTARTS = 3

_CLUSTER_SCHEMA = (
    "source string, cluster string, cluster_size bigint, distance double, "
    "favoured_party string, disfavoured_party string, n_candidates bigint"
)


def compute_party_leans(readings: DataFrame, measures: DataFrame) -> DataFrame:
    """Compute each institute's ``lean`` per party: its smoothed mean house effect, in points.

    Each candidate is assigned their most frequent party in ``measures``. Scores are clamped to
    the range 0 to 100.
    """
    party_counts_df = (
        filter_not_null(measures, "party").groupBy(*CANDIDATE_KEY, "party").count()
    )
    parties_df = first_rows(party_counts_df, CANDIDATE_KEY, [F.desc("count"), "party"])
    scored_df = filter_not_null(readings, "score").withColumn(
        "score", clamp("score", 0, 100)
    )
    effects_df = fit_house_effects(scored_df)
    clamped_effect = clamp("effect", -_MAX_EFFECT, _MAX_EFFECT)
    return (
        effects_df.join(parties_df, list(CANDIDATE_KEY))
        .groupBy("source", "party")
        .agg(
            F.round(
                F.sum(clamped_effect) / (F.count("*") + _PRIOR_CANDIDATES), 6
            ).alias("lean"),
            F.count("*").alias("n_candidates"),
        )
    )


def _build_profiles(leans_df: DataFrame) -> DataFrame:
    """Hash each institute's leans into one ``profile`` vector over the dimensions in use."""
    party_hash = F.xxhash64("party")
    hashed_df = leans_df.withColumn(
        "axis", F.pmod(party_hash, F.lit(_PROFILE_DIMENSIONS))
    )
    axes_json = F.lit(json.dumps(hashed_df.agg(F.collect_set("axis")).first()[0]))
    axes = F.from_json(axes_json, "array<long>")
    zeros = F.transform(axes, lambda axis: F.struct(axis, F.lit(0.0)))
    sparse_map = F.map_from_entries(F.collect_list(F.struct("axis", "x")))
    dense_map = F.map_zip_with(
        sparse_map, F.map_from_entries(zeros), lambda _, x, zero: F.coalesce(x, zero)
    )
    party_lean = F.struct("lean", "party")
    n_candidates = F.sum("n_candidates")
    return (
        hashed_df.groupBy("source", "axis")
        .agg(
            F.sum(F.signum(party_hash) * F.col("lean")).alias("x"),
            F.max(F.when(F.col("lean") > 0, party_lean)).alias("favoured"),
            F.min(F.when(F.col("lean") < 0, party_lean)).alias("disfavoured"),
            n_candidates.alias("n_candidates"),
        )
        .groupBy("source")
        .agg(
            F.sort_array(F.map_entries(dense_map))["value"].alias("profile"),
            F.max("favoured")["party"].alias("favoured_party"),
            F.min("disfavoured")["party"].alias("disfavoured_party"),
            n_candidates.alias("n_candidates"),
            (n_candidates / (n_candidates + _HALF_WEIGHT_CANDIDATES)).alias("trust"),
        )
    )


def _total_sum_of_squares(features_df: DataFrame) -> float:
    """Return the weighted sum of squared distances from the profiles to their overall centroid."""
    coordinates_df = features_df.select(
        "trust", F.posexplode("profile").alias("axis", "x")
    )
    sum_of_squares = F.expr("sum(trust * x * x) - pow(sum(trust * x), 2) / sum(trust)")
    per_axis_df = coordinates_df.groupBy("axis").agg(sum_of_squares.alias("scatter"))
    return per_axis_df.agg(F.sum("scatter")).first()[0]


def _select_kmeans_model(
    features_df: DataFrame, cluster_counts: Sequence[int]
) -> KMeansModel:
    """Return the k-means model that minimises training cost plus a per-cluster penalty."""
    penalty = _MIN_GAIN_PER_CLUSTER * _total_sum_of_squares(features_df)

    def fit(k: int, seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="trust", seed=seed).fit(features_df)

    fit_tasks = [
        partial(fit, k, seed)
        for k in cluster_counts
        for seed in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(features_df.sparkSession, fit_tasks)
    return min(
        models, key=lambda model: model.summary.trainingCost + penalty * model.getK()
    )


def _distance_to_centroid(model: KMeansModel, n_parties: int) -> Column:
    centroid = F.get(F.array(*map(F.lit, model.clusterCenters())), "prediction")
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return F.round(F.sqrt(squared_distance / n_parties), 4)


def cluster_sources(
    leans_df: DataFrame, cluster_counts: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Cluster institutes on ``compute_party_leans`` output, choosing k from ``cluster_counts``.

    Each ``cluster`` is named after its most active institute. ``distance`` is the root mean square
    difference, in points, between an institute's party leans and its cluster centroid. Institutes
    with little data have leans close to zero, so they cluster with the unbiased ones.
    """
    n_parties = leans_df.select("party").distinct().count()
    if not n_parties:
        return leans_df.sparkSession.createDataFrame([], _CLUSTER_SCHEMA)
    profiles_df = materialize(_build_profiles(leans_df).sortWithinPartitions("source"))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    model = _select_kmeans_model(features_df, cluster_counts)
    distance = _distance_to_centroid(model, n_parties)
    assignments_df = model.transform(features_df).withColumn("distance", distance)
    clusters_df = assignments_df.groupBy("prediction").agg(
        F.min_by("source", F.struct(-F.col("n_candidates"), "source")).alias("cluster"),
        F.count("*").alias("cluster_size"),
    )
    return assignments_df.join(clusters_df, "prediction").to(
        StructType.fromDDL(_CLUSTER_SCHEMA)
    )
