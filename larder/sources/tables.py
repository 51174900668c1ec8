"""Read the stored tables of the stock ledger with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from larder import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema.

    An explicit schema keeps the column types fixed whatever the files hold and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root}/{name}.parquet")


def unique_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with each row id once.

    The export may repeat a row verbatim; rows that share an id are copies, so
    keeping any one of them is exact.  This is one shuffle on ``id`` with a
    map-side partial aggregate.
    """
    return ledger.dropDuplicates(["id"])


class Tables:
    """Lazy access to every stored table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def ledger(self, condition: Column | None = None) -> DataFrame:
        """The ledger with each id once, or only its rows that meet ``condition``.

        Copies of a row are identical, so the condition is applied first: it reaches the
        scan, and only the rows that meet it are shuffled.
        """
        rows = self.ledger_events
        return unique_ledger(rows if condition is None else rows.where(condition))
