"""Suggest values for a measure's missing category and amount (to an order of magnitude).

Every fifth contest is held out in full, so no programme leaks between the train and test sets.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import clamp
from hustings.functions.amounts import midpoint
from hustings.functions.text import normalize_title, tokenize_title
from hustings.models.batches import ConvergenceError
from hustings.operators.prepare import filter_not_null
from hustings.operators.skew import lookup_join, estimate_partition_count
from hustings.sources.folders import materialize

_HOLDOUT_MODULUS = 5

# Additive smoothing: the pseudo-count for a word never seen in a category.
_WORD_SMOOTHING = 0.1

# Number of feature hashing buckets. Coefficients are fitted only for the buckets in use.
_TERM_BUCKETS = 2**20

# Use the single-pass normal solver up to this many features, and L-BFGS beyond that.
# Both reach the same optimum.
_MAX_NORMAL_SOLVER_FEATURES = 1500
_MAX_SOLVER_ITERATIONS = 2000

# Ridge regularization: the weight, in rows, of the prior that a term has no effect on the amount.
_AMOUNT_PRIOR_ROWS = 2.0
_MAX_LOG_AMOUNT = 700.0


def _assign_split(is_labelled: Column) -> Column:
    is_holdout = F.col("contest_id") % _HOLDOUT_MODULUS == 0
    return (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def _train_naive_bayes(train: DataFrame, categories: DataFrame) -> DataFrame:
    """Train a naive Bayes model, stored as one row per observed (word, category) pair.

    A title's log-likelihood in a category is the ``prior``, plus ``per_word`` for each
    in-vocabulary word, plus the ``evidence`` of each word observed in that category.
    """
    occurrences = train.select("category", F.explode("words").alias("word"))
    counts = materialize(occurrences.groupBy("word", "category").count())
    smoothing = _WORD_SMOOTHING * counts.select("word").distinct().count()
    baselines = categories.filter("n_words > 0").select(
        "category",
        F.ln("n_titles").alias("prior"),
        F.ln(_WORD_SMOOTHING / (F.col("n_words") + smoothing)).alias("per_word"),
    )
    evidence = counts.withColumn(
        "evidence", F.log1p(F.col("count") / _WORD_SMOOTHING)
    ).drop("count")
    return lookup_join(evidence, baselines, ["category"], spread_by=["word"])


def _predict_categories(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each ``title``'s most likely category among those that share a word with it.

    Each word's categories are joined as one array and exploded only in the task that scores the
    title. This avoids shuffling a row for every (title, word, category) combination.
    """
    entries = F.collect_list(F.struct("category", "prior", "per_word", "evidence"))
    entries_by_word = materialize(model.groupBy("word").agg(entries.alias("entries")))
    max_categories = entries_by_word.agg(F.max(F.array_size("entries"))).first()[0] or 0
    unique_titles = materialize(titles.select("title", "words").distinct())
    n_partitions = estimate_partition_count(
        unique_titles, unique_titles.count() * max_categories
    )
    words = unique_titles.repartition(n_partitions, "title").select(
        "title", F.explode("words").alias("word")
    )
    log_likelihood = F.round(F.expr("prior + n_known * per_word + evidence"), 6)
    return (
        lookup_join(words, entries_by_word, ["word"], spread_by=["title"])
        # Spark skips this shuffle if the vocabulary was broadcast: rows stay partitioned by title.
        .repartition(n_partitions, "title")
        .withColumn("n_known", F.count("*").over(Window.partitionBy("title")))
        .select("title", "n_known", F.inline("entries"))
        .groupBy("title", "n_known", "category", "prior", "per_word")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("title")
        .agg(
            F.min_by("category", F.struct(-log_likelihood, "category")).alias(
                "predicted"
            )
        )
    )


def suggest_categories(measures: DataFrame) -> DataFrame:
    """Return a ``predicted`` category for every titled measure, using naive Bayes on title words.

    The model remains a DataFrame, so it scales to any number of words and categories. Titles with
    no in-vocabulary words fall back to the most frequent category.
    """
    passthrough_cols = ["row_id", "contest_id", "split", "category"]
    words = F.sort_array(F.array_distinct(tokenize_title("measure")))
    tokenized = materialize(
        filter_not_null(measures, "measure")
        .withColumn("split", _assign_split(F.col("category").isNotNull()))
        .select(*passthrough_cols, words.alias("words"))
        .withColumn("title", F.md5(F.array_join("words", " ")))
    )
    train = tokenized.filter(F.col("split") == "train")
    categories = train.groupBy("category").agg(
        F.count("*").alias("n_titles"), F.sum(F.array_size("words")).alias("n_words")
    )
    most_frequent = categories.orderBy(F.desc("n_titles"), "category").first()
    if most_frequent is None:
        return tokenized.select(
            *passthrough_cols, F.lit(None).cast("string").alias("predicted")
        )

    predictions = _predict_categories(tokenized, _train_naive_bayes(train, categories))
    predicted = F.coalesce("predicted", F.lit(most_frequent.category)).alias(
        "predicted"
    )
    return lookup_join(tokenized, predictions, ["title"], "left").select(
        *passthrough_cols, predicted
    )


def category_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute the accuracy of the predicted categories on the test split."""
    is_correct = (F.col("predicted") == F.col("category")).cast("double")
    test = suggestions.filter(F.col("split") == "test")
    return test.agg(F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy"))


def suggest_amounts(measures: DataFrame) -> DataFrame:
    """Return a ``predicted`` midpoint per measure from its title, category and budget direction.

    Amounts span orders of magnitude, so a ridge regression is fitted to their logarithm.
    """
    passthrough_cols = ["row_id", "contest_id", "split", "midpoint"]
    tags = (
        F.concat_ws("=", F.lit(f"#{name}"), normalize_title(name))
        for name in ("category", "budget_direction")
    )
    terms = F.array_union(tokenize_title("measure"), F.array(*tags))
    buckets = F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), F.lit(_TERM_BUCKETS))
    )
    featurized = measures.withColumns(
        {
            "split": _assign_split(midpoint() >= 0),
            "midpoint": midpoint(),
            "terms": buckets.cast("array<string>"),
        }
    ).select(*passthrough_cols, "terms")
    is_train = F.col("split") == "train"
    n_train = featurized.filter(is_train).count()
    if not n_train:
        return featurized.select(
            *passthrough_cols, F.lit(None).cast("double").alias("predicted")
        )

    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_TERM_BUCKETS, binary=True
    )
    vectors = vectorizer.fit(featurized.filter(is_train)).transform(featurized)
    n_features = vectors.schema["features"].metadata["ml_attr"]["num_attrs"]
    regression = LinearRegression(
        solver="normal" if n_features <= _MAX_NORMAL_SOLVER_FEATURES else "l-bfgs",
        regParam=_AMOUNT_PRIOR_ROWS / n_train,
        standardization=False,
        maxIter=_MAX_SOLVER_ITERATIONS,
        tol=1e-12,
    )
    model = regression.fit(
        vectors.filter(is_train).withColumn("label", F.log1p("midpoint"))
    )
    if model.summary.totalIterations >= _MAX_SOLVER_ITERATIONS:
        raise ConvergenceError(
            f"the amounts' regression still moves after {_MAX_SOLVER_ITERATIONS} steps"
        )
    predicted = F.expm1(F.round(clamp("prediction", 0, _MAX_LOG_AMOUNT), 4))
    return model.transform(vectors).select(
        *passthrough_cols, predicted.alias("predicted")
    )


def amount_errors(suggestions: DataFrame) -> DataFrame:
    """Compute the test mean absolute log error of the model and of a training-median baseline."""
    train = suggestions.filter(F.col("split") == "train")
    median = train.agg(F.percentile_approx("midpoint", 0.5)).first()[0]

    def mean_abs_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.log1p(prediction) - F.log1p("midpoint")))

    return suggestions.filter(F.col("split") == "test").agg(
        F.count("*").alias("n_test"),
        mean_abs_log_error(F.col("predicted")).alias("model_error"),
        mean_abs_log_error(F.lit(median).cast("double")).alias("baseline_error"),
    )
