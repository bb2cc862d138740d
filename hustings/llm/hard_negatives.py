"""Mine hard negatives for contrastive training using exact search over an inverted multi-index.

A useful negative scores nearly as high against the anchor as a positive does. One that scores about
as high or higher is more likely a mislabelled positive, and one far below gives no training signal.
Each positive therefore defines a score window, from which the top rows with other labels are taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import multi_index, vector_search
from hustings.llm.multi_index import Cells, RowFilter
from hustings.llm.vector_search import VectorBlock, SearchLimits
from hustings.sources.folders import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining and index granularity.

    Each anchor gets ``n_positives`` positives, and each positive gets ``n_negatives`` negatives
    that score from ``min_percent`` to ``max_percent`` of its score. Vectors are quantized by
    multiplying by ``scale`` and rounding down.

    Each half of a vector has a codebook of ``n_codewords``, fitted to a sample of at most
    ``sample_cells`` values (by default 8,192 vectors of 64 dimensions). These two settings affect
    performance, but never the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    n_codewords: int = 16
    sample_cells: int = 2**19


def is_negative(
    anchors: VectorBlock, numbers: np.ndarray, cells: Cells, rows: slice
) -> np.ndarray:
    """Return a mask of the (anchor, row) pairs with different labels."""
    return anchors.column("label")[numbers, None] != cells.labels[rows]


def is_positive(
    anchors: VectorBlock, numbers: np.ndarray, cells: Cells, rows: slice
) -> np.ndarray:
    """Return a mask of the (anchor, row) pairs with the same label and different ids."""
    has_different_id = anchors.column("vec_id")[numbers, None] != cells.ids[rows]
    return has_different_id & ~is_negative(anchors, numbers, cells, rows)


def _with_score_windows(
    anchors: DataFrame, positives: DataFrame, config: MiningConfig
) -> DataFrame:
    """Add one score window per positive, in rank order, and drop anchors without positives."""

    def percent_of(score: Column, percent: int) -> Column:
        return score.cast("decimal(19)") * percent / 100

    ranked = F.sort_array(F.collect_list(F.struct("rank", "score")))
    scores = positives.groupBy("search").agg(ranked["score"].alias("scores"))
    lower_bounds = F.transform(
        "scores", lambda score: F.ceil(percent_of(score, config.min_percent))
    )
    upper_bounds = F.transform(
        "scores", lambda score: F.floor(percent_of(score, config.max_percent))
    )
    windows = {
        "floors": lower_bounds.cast("array<long>"),
        "ceilings": upper_bounds.cast("array<long>"),
    }
    return materialize(
        anchors.join(scores, "search").withColumns(windows).drop("scores")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with ``rank`` and scores.

    Both inputs need a ``vec_id``, an ``embedding`` and an integer ``label``; other columns are
    ignored. An anchor's positives are the top-scoring rows of ``vectors`` with the same label and a
    different id. ``rank`` numbers a positive's negatives from 1 by descending score. Scores are
    exact inner products with the anchor, and ties go to the smaller id. Anchors without positives
    produce no rows, nor do positives with an empty window, such as those that score below zero.

    Rows with a null id, label or embedding, or a null or non-finite component, are dropped from
    both inputs. Shorter or empty vectors are treated as zero-padded, and long ones are not
    truncated. Duplicate rows count as separate positives and negatives, and duplicate anchors
    produce duplicate output rows. If either input is empty, so is the result.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        quantized = vector_search.quantize_vectors(
            df.dropna(subset="label"), config.scale, "label"
        )
        return quantized.withColumn("label", F.col("label").cast("long"))

    def find_top_k(queries: DataFrame, row_filter: RowFilter, k: int) -> DataFrame:
        search_fn = partial(multi_index.search_cells, allows=row_filter)
        return vector_search.find_best_matches(index, queries, search_fn, k, limits)

    index = multi_index.build_index(
        prepare_vectors(vectors), config.n_codewords, config.sample_cells, limits
    )
    queries = vector_search.as_searches(prepare_vectors(anchors))
    positives = find_top_k(queries, is_positive, config.n_positives)
    windowed_queries = _with_score_windows(queries, positives, config)
    negatives = find_top_k(windowed_queries, is_negative, config.n_negatives)
    positive_pairs = positives.select(
        "search",
        (F.col("rank") - 1).alias("window"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    ).join(queries.select("search", F.col("vec_id").alias("anchor_id")), "search")
    return negatives.join(positive_pairs, ["search", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
