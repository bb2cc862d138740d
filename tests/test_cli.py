"""End-to-end CLI tests, from handwritten CSV input to job output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hustings import catalog
from hustings.cli import main
from hustings.publishing.versioned import VersionedTable
from tests.building import add_part_file, make_poll_row

# Synthetic poll data.
POLLS_CSV = """institut,scenario_id,scenario,candidat,score,echantillon_exprimes
S,w1-X,X,Ana / Bo,10,100.0
T,w2-X,X,Ana,40,400.0
T,w2-X,X,Cy,35,400.0
"""


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.get_jobs())


def test_describe_shows_job_options_and_sql(capsys):
    main(["describe", "top_by_peak"])
    description = capsys.readouterr().out
    assert all(
        part in description for part in ("highest single score", "k=8", "SELECT")
    )


def test_imports_csv_and_computes_averages(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = tmp_path / "out"
    (tmp_path / "polls.csv").write_text(POLLS_CSV, "utf-8-sig")
    (tmp_path / "aliases.csv").write_text("label,entity_norm\nAna / Bo,Ana\n")
    import_args = [
        "import-csv",
        "observations",
        str(tmp_path / "polls.csv"),
        "--output",
        data_dir,
    ]
    main(
        [
            "import-csv",
            "entity_aliases",
            str(tmp_path / "aliases.csv"),
            "--output",
            data_dir,
        ]
    )
    main(import_args)
    main([*import_args, "--contest", "2"])
    with pytest.raises(ValueError, match="already holds contest 1"):
        main(import_args)
    stored = (
        pq.read_table(f"{data_dir}/observations.parquet").sort_by("row_id").to_pydict()
    )
    assert (stored["row_id"], stored["score"]) == (
        [1, 2, 3, 4, 5, 6],
        ["10", "40", "35"] * 2,
    )

    main(["run", "weighted_average", "--input", data_dir, "--output", str(out_dir)])
    main(
        [
            "run",
            "top_by_peak",
            "--input",
            data_dir,
            "--output",
            str(out_dir),
            "--option",
            "k=1",
        ]
    )
    averages = pq.read_table(out_dir / "weighted_average").to_pylist()
    assert {(row["entity"], row["score"]) for row in averages} == {
        ("Cy", 35),
        ("Ana", 30),
    }
    assert pq.read_table(out_dir / "top_by_peak")["entity"].to_pylist() == [
        "Ana",
        "Ana",
    ]


def test_aliases_are_optional_but_observations_are_required(spark, tmp_path, capsys):
    run_args = ["run", "weighted_average", "--input", str(tmp_path)]
    with pytest.raises(SystemExit, match="observations.parquet"):
        main(run_args)
    add_part_file(tmp_path, "observations", [make_poll_row("Ana / Bo", 30)])
    main(run_args)
    assert "Ana / Bo" in capsys.readouterr().out


def test_rejects_ambiguous_alias(spark, tmp_path):
    (tmp_path / "aliases.csv").write_text("label,entity_norm\na,b\na,c\n")
    with pytest.raises(ValueError, match="several replacements"):
        main(
            [
                "import-csv",
                "entity_aliases",
                str(tmp_path),
                "--output",
                str(tmp_path / "data"),
            ]
        )


def test_superseded_buckets_are_listed_but_not_deleted(spark, tmp_path, capsys):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path), ["id"]).replace(spark.range(1))
    main(["superseded", str(tmp_path)])
    (superseded_bucket,) = tmp_path.glob("*0/rows/_bucket=*")
    assert capsys.readouterr().out == f"{superseded_bucket}\n"


def test_rejects_unknown_option():
    with pytest.raises(SystemExit, match="no option sigma"):
        main(["run", "top_by_peak", "--input", "nowhere", "--option", "sigma=1"])
