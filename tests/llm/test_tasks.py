"""Test shared task utilities: tree aggregation and unpickling without the library installed."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from hustings.llm import html_pages, tasks, vector_search, warc_records


def test_tree_sum_is_bitwise_identical_across_row_order_and_partitioning(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 5))
    partial_sums = [
        tasks.make_partial_sum(3 * i, vector) for i, vector in enumerate(vectors)
    ]
    total = tasks.tree_sum(spark.createDataFrame(pa.concat_tables(partial_sums)))
    reordered_total = tasks.tree_sum(
        spark.createDataFrame(pa.concat_tables(partial_sums[::-1])).repartition(7)
    )
    assert np.array_equal(total, reordered_total) and np.allclose(
        total, vectors.sum(axis=0)
    )


def test_executor_modules_unpickle_without_library_installed(tmp_path):
    pickled_modules = cloudpickle.dumps(
        [html_pages, tasks, vector_search, warc_records]
    )
    script = "import pickle, sys; sys.modules['hustings'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_modules, cwd=tmp_path, check=True
    )
