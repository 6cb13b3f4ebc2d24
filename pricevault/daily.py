"""Run the daily loads that are due, as one program run of a job whose tables last.

    python -m pricevault.daily JOB TABLES_FOLDER ROOT_FOLDER [--until "2024-02-15 13:00:00"]

JOB is ``vault`` (responses to hub, satellite and latest prices),
``corrections`` (tick feed to a satellite of price versions) or ``history``
(tick feed to the daily price history). ROOT_FOLDER keeps the job's tables and
which loads are done; each run goes on from there.
"""

import argparse

from pricevault.functions.timeutil import utc_timestamp
from pricevault.plans import daily_loads, inputs
from pricevault.plans.workspace import new_workspace
from pricevault.session import builder

JOBS = {
    "vault": (inputs.files, daily_loads.run_vault_loads),
    "corrections": (inputs.ticks, daily_loads.run_correction_loads),
    "history": (inputs.ticks, daily_loads.run_history_loads),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("root")
    parser.add_argument("--until", help="time (UTC) of the last load to run; by default all arrivals are read")
    args = parser.parse_args(argv)
    spark = builder(f"pricevault-daily-{args.job}").getOrCreate()
    read, run = JOBS[args.job]
    until = None if args.until is None else utc_timestamp(args.until)
    run(read(spark, args.tables), args.root.rstrip("/"), new_workspace(spark, f"daily-{args.job}"), until)


if __name__ == "__main__":
    main()
