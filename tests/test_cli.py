"""The command-line runner finds the jobs and runs one."""

from retainwise.__main__ import jobs, main


def test_list_and_run(capsys, spark, small_dir):
    main(["list"])
    listed = capsys.readouterr().out
    assert "label_balance" in listed
    main(["run", "label_balance", small_dir, "--show", "5"])
    shown = capsys.readouterr().out
    assert "churn_rate" in shown
