"""The command line writes a job's result and runs a publishing job."""

import json

from clinicflow.__main__ import main


def test_hourly_command_reports_counts(spark, small_dir, scratch, capsys):
    main(["hourly", "--src", small_dir, "--out", f"{scratch}/hourly", "--changed-only"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["changed_only"] is True and set(out["counts"]) == {"n_due", "n_sent", "n_failed", "n_completed",
                                                                  "n_expired"}
