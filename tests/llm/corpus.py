"""Small test corpora. All words, texts and identifiers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import catalog
from tests.comparing import assert_same_rows, run_sql

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "_doc",
        "_found",
        "_item",
        "_hot",
        "_shard",
        "_place",
        "row",
        "record",
        "r",
        "id",
    ),
    *(
        "start",
        "first",
        "ranges",
        "kind",
        "value",
        "spans",
        "term",
        "position",
        "n_words",
        "host",
    ),
    *(
        "features",
        "score",
        "fingerprint",
        "shard",
        "slot",
        "contaminated",
        "n_lines_removed",
    ),
    *("_cell", "_marks", "count", "is_first"),
)


def generate_text(seed: object, n_words: int = 40, words_per_line: int = 10**9) -> str:
    """Generate random words, so that texts with different seeds share no word sequences."""
    rng = random.Random(str(seed))
    syllables = [onset + vowel for onset in "bdklmnprst" for vowel in "aeioué"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in line_starts
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, blank and very long texts, null ids and duplicates.

    The duplicates are one id shared by two texts and one fully duplicated row.
    """
    duplicate = (9005, generate_text("repeated", 60, 10))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n\x0b\x0c\n \n"),
        (9003, generate_text("long", 60_000, 6)),
        (9004, generate_text("one of two", 50, 10)),
        (9004, generate_text("two of two", 50, 10)),
        duplicate,
        duplicate,
        (None, generate_text("nameless", 50, 10)),
        (None, None),
        (
            -7,
            "ÉTÉ İ \N{BALLOT BOX WITH BALLOT} a\N{NO-BREAK SPACE}b\x00 \x1c\x85 Straße",
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Build a two-partition DataFrame of documents, with all ``CONFLICTING_COLUMNS`` added."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(2).withColumns(extra_columns)


def read_stored_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_extra_columns_preserved(
    rows: Sequence, output_columns: Sequence[str] = ()
) -> None:
    """Assert that all conflicting columns are unchanged, except the operator's output columns."""
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    } == {"extra"}


def assert_matches_reference_sql(
    result: DataFrame, job: catalog.Job, data_dir: str
) -> None:
    """Assert that a job's result matches the output of the SQL file with the same name."""
    assert_same_rows(result.toArrow(), run_sql(catalog.read_job_sql(job), data_dir))
