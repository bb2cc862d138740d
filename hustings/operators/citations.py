"""Index of the source documents cited by each contest's rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY
from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize


def citation_register(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate citations by contest and source URL.

    Each output row has a row count per input table, the first and last publication dates, and the
    number of contests citing the URL. URLs are trimmed and then matched exactly. Rows with a
    missing or blank URL are grouped under null.
    """

    def select_citations(name: str, df: DataFrame) -> DataFrame:
        published = (
            F.col("published_on") if "published_on" in df.columns else F.lit(None)
        )
        url = F.nullif(F.trim("source_url"), F.lit("")).alias("source_url")
        return df.select(
            *CONTEST_KEY, url, F.lit(name).alias("table"), published.alias("published")
        )

    citations = materialize(
        reduce(
            DataFrame.union, (select_citations(name, df) for name, df in tables.items())
        )
        .groupBy(*CONTEST_KEY, "source_url")
        .agg(
            *(F.count_if(F.col("table") == name).alias(f"n_{name}") for name in tables),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
    )
    contest_counts = citations.groupBy("source_url").agg(
        F.count("*").alias("n_contests")
    )
    joined = salted_join(
        citations, contest_counts, ["source_url"], "left", spread_by=CONTEST_KEY
    )
    return joined.select(*citations.columns, "n_contests")
