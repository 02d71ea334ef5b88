"""The command line over small inputs."""

import os

from paylens.__main__ import main


def test_insights_sql_reports_and_sql(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    assert main(["insights", folder, "-n", "2"]) == 0
    out = capsys.readouterr().out
    assert "=== brand_concentration" in out and "=== district_lead_ratio" in out
    assert main(["sql-reports", folder, "-n", "2"]) == 0
    assert "=== growth_tiers" in capsys.readouterr().out
    statement = "SELECT year, COUNT(DISTINCT district) AS named FROM map_user GROUP BY year"
    assert main(["sql", folder, statement]) == 0
    assert "named" in capsys.readouterr().out
