"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame

from pricevault.plans.workspace import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps then read the rows instead of computing them again, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
