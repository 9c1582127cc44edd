"""User dimension with one row per user ID, so joins against it do not fan out."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.operators.ranking import latest_per_key
from shoptrail.sources.folder_table import FolderTable


class ProfileTable:
    """The latest record for each user, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = FolderTable(spark, folder, schemas.USERS_SCHEMA).create()

    def upsert(self, updates: DataFrame) -> None:
        """Insert new users and fully replace existing records with more recently loaded ones.

        Batches may arrive out of order or be replayed. A failed upsert leaves the table unchanged.
        """
        validated_df = schemas.enforce_schema(updates, schemas.USERS_SCHEMA)
        self._table.merge(
            validated_df, lambda versions: latest_per_key(versions, "user_id")
        )

    def read(self) -> DataFrame:
        """Return the stored user records."""
        return self._table.read()
