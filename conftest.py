"""Leave no raw table in the shared catalog that the next test does not load itself."""

import pytest
from pyspark.sql import SparkSession

from pulseboard.schemas import NAMESPACES, SOURCE_TABLES


@pytest.fixture(autouse=True)
def only_source_tables():
    spark = SparkSession.getActiveSession()
    if spark is not None:
        for table in sorted(set(NAMESPACES) - set(SOURCE_TABLES)):
            if spark.catalog.databaseExists(NAMESPACES[table]):
                spark.sql(f"DROP VIEW IF EXISTS {NAMESPACES[table]}.{table}")
