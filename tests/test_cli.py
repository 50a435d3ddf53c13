import pytest

from tests.support import read_export
from trialtide import cli


def test_runs_job_with_typed_options_and_saves_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "conversion_by_watch_bucket",
            sample_dir,
            "--horizons",
            "[3, 7]",
            "--save",
            f"{tmp_path}/out.csv",
        ]
    )
    assert set(read_export(tmp_path / "out.csv")["horizon_days"]) == {3, 7}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"report_new_batch", "ingest_new_files", "null_profile"} <= set(
        cli.discover_jobs()
    )
    assert all(name in help_text for name in cli.discover_jobs())
