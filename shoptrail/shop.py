"""Readers for a shop's raw and cleaned tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds

from shoptrail import schemas
from shoptrail.analytics import actions, ads, products
from shoptrail.operators.ranking import latest_per_key
from shoptrail.runtime import configure
from shoptrail.sources.tables import CATALOG_PREFIX

ACTION_LOG = "user_visit_action"

# Legacy catalog tables use these column names. Those without loaded_at are treated as one load.
_LEGACY_COLUMN_NAMES = {"date": "action_date", "name": "full_name"}


class Shop:
    """Reader for the tables at `location`: a folder of `<table>.parquet`, or `catalog:<database>`.

    Creating a Shop sets the session time zone to UTC and enables the adaptive query execution
    settings that jobs rely on.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = str(location)

    def table(self, name: str) -> DataFrame:
        """Read an input table and enforce its declared schema, raising on a mismatch."""
        return schemas.enforce_schema(
            self._stored(name), schemas.INPUT_TABLE_SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table's files as a stream and enforce its declared schema."""
        if self.location.startswith(CATALOG_PREFIX):
            database = self.location.removeprefix(CATALOG_PREFIX)
            df = self.spark.readStream.table(f"{database}.{name}")
        else:
            # Use a glob pattern so the path can match either a single file or a folder.
            reader = self.spark.readStream.schema(self._stored(name).schema)
            df = reader.parquet(f"{self.location}/{name}[.]parquet")
        return schemas.enforce_schema(df, schemas.INPUT_TABLE_SCHEMAS[name])

    def raw_actions(self) -> DataFrame:
        """Return the raw action log, including malformed rows."""
        return self.table(ACTION_LOG)

    def actions(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return valid, typed actions, optionally filtered to an inclusive date range.

        The date filters apply to the stored column, so they are pushed down to the scan.
        A log already typed by the warehouse load is not parsed again.
        """
        log_df = self._stored(ACTION_LOG)
        if start_date:
            log_df = log_df.filter(f"action_date >= '{start_date.isoformat()}'")
        if end_date:
            log_df = log_df.filter(f"action_date <= '{end_date.isoformat()}'")
        if dict(log_df.dtypes).get("action_time") == "timestamp":
            return schemas.enforce_schema(log_df, schemas.TYPED_ACTIONS_SCHEMA)
        return actions.get_valid_actions(
            schemas.enforce_schema(log_df, schemas.RAW_ACTIONS_SCHEMA)
        )

    def profiles(self) -> DataFrame:
        """Return the most recently loaded record for each user."""
        return latest_per_key(self.table("user_info"), "user_id")

    def products(self) -> DataFrame:
        """Return the current name and status of each product."""
        return products.get_latest_products(self.table("product_info"))

    def ad_clicks(self) -> DataFrame:
        """Return the valid messages of the ad-click log, parsed into typed columns."""
        return ads.get_valid_clicks(self.table("ad_click_log"))

    def blacklist(self) -> DataFrame:
        """Return the users whose ad clicks are blocked. The table is reloaded on every call."""
        return self.table("ad_blacklist")

    def _stored(self, name: str) -> DataFrame:
        if not self.location.startswith(CATALOG_PREFIX):
            return self.spark.read.parquet(f"{self.location}/{name}.parquet")
        qualified_name = f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        self.spark.catalog.refreshTable(qualified_name)
        df = self.spark.table(qualified_name).withColumnsRenamed(_LEGACY_COLUMN_NAMES)
        if (
            "loaded_at" in schemas.INPUT_TABLE_SCHEMAS[name]
            and "loaded_at" not in df.columns
        ):
            return df.withColumn("loaded_at", timestamp_seconds(lit(0)))
        return df
