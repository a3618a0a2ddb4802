"""The command-line entry point runs a job and reports its counts."""

import json
import os

from pettyledger.cli import main


def test_reconcile_job_from_the_command_line(spark, data_root, tmp_path, capsys):
    out = os.path.join(str(tmp_path), "recon")
    main(["reconcile", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["job"] == "reconcile" and report["matched"] > 0
    assert os.path.isdir(os.path.join(out, "invoices")) and os.path.isdir(os.path.join(out, "status_counts"))
