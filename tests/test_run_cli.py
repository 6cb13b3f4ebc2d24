"""The command-line runner finds a query by name and writes its result."""

import pytest


def test_daily_loads_go_on_between_program_runs(spark, data_root, tmp_path):
    from pricevault import daily
    from pricevault.plans.daily_loads import lasting_vault

    sizes = []
    for until in (["--until", "2024-02-01 13:00:00"], ["--until", "2024-03-01 13:00:00"], [], []):
        daily.main(["vault", f"{data_root}/sf0.001", f"{tmp_path}/vault", *until])
        sizes.append(lasting_vault(f"{tmp_path}/vault").read_satellite(spark).count())
    assert 0 < sizes[0] < sizes[1] < sizes[2] == sizes[3]
