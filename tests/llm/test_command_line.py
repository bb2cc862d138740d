"""Tests for running corpus jobs from the command line."""

import pyarrow.parquet as pq

from hustings.llm.__main__ import main
from hustings.llm.warc_files import read_records
from tests.llm.corpus import read_stored_rows
from tests.llm.test_warc import response


def test_job_writes_output_table(spark, small_dir, tmp_path):
    main(["shard_assignments", "--input", small_dir, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "shard_assignments").num_rows == len(
        read_stored_rows(small_dir)
    )


def test_derived_records_are_also_written_as_warc(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(response("a"))
    path_args = ["--input", f"{tmp_path}/in.warc", "--output", str(tmp_path)]
    main(["derived_records", *path_args, "--warc", f"{tmp_path}/out"])
    warc_records = [
        row.record for row in read_records(spark, f"{tmp_path}/out").collect()
    ]
    assert (
        warc_records
        == pq.read_table(tmp_path / "derived_records")["record"].to_pylist()
        != []
    )


def test_text_changes_exactly_when_redactions_are_reported(spark, small_dir, tmp_path):
    main(["redacted_documents", "--input", small_dir, "--output", str(tmp_path)])
    rows = pq.read_table(tmp_path / "redacted_documents").to_pylist()
    original_texts = dict(read_stored_rows(small_dir))
    assert all(
        (row["text"] != original_texts[row["doc_id"]]) == (row["n_redacted"] > 0)
        for row in rows
    )
    assert any("<email>" in row["text"] for row in rows)
