"""Make the package importable by the Python workers of a Spark application.

Operators that run Python on executors (``applyInPandas``, ``mapInPandas``)
call :func:`ship_package` first. It zips this package once per application
and adds it with ``SparkContext.addPyFile``, which distributes it to every
executor; where the package is already installed on the workers this is
harmless.
"""

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> str:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, path = tempfile.mkstemp(prefix="pricevault-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, root))
    return path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the application's Python path on every executor."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(sc.applicationId)
