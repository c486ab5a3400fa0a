"""Tests for running a corpus operator by name from the CLI."""

from __future__ import annotations

from barsmith.llm.__main__ import main


def test_cli_writes_parquet_output(spark, small_dir, stored_documents, tmp_path):
    main(
        ["secret_spans", "--data", small_dir, "--output", str(tmp_path / "spans")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(stored_documents)
