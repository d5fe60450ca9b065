"""The command-line runner finds every analysis job and runs one by name."""

from weightwise import jobs


def test_list_prints_the_jobs(capsys):
    jobs.main(["--list"])
    printed = capsys.readouterr().out.split()
    assert printed == sorted(jobs.available_jobs())


def test_runs_a_job_by_name(spark, small_dir, capsys):
    jobs.main(["work_hours_by_era", small_dir, "--show", "3"])
    out = capsys.readouterr().out
    assert "mean_hours" in out and "era" in out
