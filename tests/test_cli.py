"""The command line stores a dataset and lists the available ones."""

from __future__ import annotations

from recurring_analytics.__main__ import main


def test_list_names_datasets(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "mrr_bridge" in names and "risk_segments" in names


def test_dataset_is_stored(spark, data_dir, tmp_path):
    out = str(tmp_path / "bridge")
    assert main(["dataset", "mrr_bridge", f"{data_dir}/sf0.001", out, "--as-of", "2024-06-15"]) == 0
    assert spark.read.parquet(out).columns[-1] == "total_mrr"
    assert main(["dataset", "billing_schedule", f"{data_dir}/sf0.001", str(tmp_path / "sched"), "--format", "csv"]) == 0
