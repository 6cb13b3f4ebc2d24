"""Reference SQL statements that state what some queries return.

Each statement lives in ``sql/<query>.sql`` beside this module and runs on
DuckDB over the stored tables registered as views under their table names,
with the session time zone set to UTC. They are used to check the Spark
queries on small data.
"""

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("pricevault.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference SQL of one query."""
    return (resources.files("pricevault.plans") / "sql" / f"{name}.sql").read_text()
