"""The command-line entry finds every ready-made job and writes results."""

from __future__ import annotations

from curbside.cli import main


def test_writes_result(spark, small_dir, tmp_path):
    target = str(tmp_path / "top")
    main(["top_states", "--data", small_dir, "--output", target])
    assert spark.read.parquet(target).columns == ["rank", "plateState", "n_violations"]
