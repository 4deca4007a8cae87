"""The command-line full refresh publishes every table and registers the layers on request."""

import os

from lendflow.__main__ import main
from lendflow.plans import job
from lendflow.settings import fresh_run_dir


def test_command_line_refresh_publishes_and_registers(spark, data_dir, capsys):
    out = fresh_run_dir(spark, "cli")
    main(["--landing", os.path.join(data_dir, "sf0.001"), "--out", out, "--register"])
    printed = dict(line.split("\t")[:2] for line in capsys.readouterr().out.splitlines() if "\t" in line
                   and not line.startswith("stage"))
    assert set(printed) == set(job.PUBLISHED_TABLES)
    assert int(printed["fact_payments"]) == int(printed["core_payments_clean"])
    assert spark.table("marts.loan_payment_summary").count() == int(printed["loan_payment_summary"])
