"""Plans that read, clean and validate the logs and archives."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import actions, archive, categories, quality, sessions
from shoptrail.analytics.cohorts import profile_filter
from shoptrail.functions import packed
from shoptrail.functions.parsing import join_with_commas
from shoptrail.plans import defaults
from shoptrail.runtime import materialize, scratch_folder
from shoptrail.shop import Shop
from shoptrail.tasks import Task


def _stringify_id_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: join_with_commas(name) for name in actions.ID_LIST_COLUMNS}
    )


def scan_actions_by_date(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Read the valid actions logged in a task's date range, skipping all other dates."""
    task = Task.from_json(task_json)
    return _stringify_id_lists(
        Shop(spark, location).actions(task.start_date, task.end_date)
    )


def scan_users(spark: SparkSession, location: str) -> DataFrame:
    """Read all loaded user records using the declared schema."""
    return Shop(spark, location).table("user_info")


def normalize_action_log(spark: SparkSession, location: str) -> DataFrame:
    """Parse the raw action log into typed columns and flag malformed rows."""
    return _stringify_id_lists(
        actions.normalize_actions(Shop(spark, location).raw_actions())
    )


def filter_action_kind(spark: SparkSession, location: str) -> DataFrame:
    """Explode each action to one row per matching type: search, click, order or payment."""
    return actions.explode_action_types(Shop(spark, location).actions()).select(
        "kind", "session_id", "action_time", "user_id", "page_id"
    )


def derive_time_columns(spark: SparkSession, location: str) -> DataFrame:
    """Union actions and ad clicks with common epoch, formatted time and hour key columns."""
    shop = Shop(spark, location)
    return actions.union_event_logs(shop.actions(), shop.ad_clicks())


def action_log_quality(spark: SparkSession, location: str) -> DataFrame:
    """Count malformed, anonymous, late and duplicate rows per log date."""
    return quality.compute_action_log_quality(Shop(spark, location).raw_actions())


def unknown_id_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find logged user and product IDs that are missing from the dimension tables."""
    shop = Shop(spark, location)
    return quality.find_orphan_ids(
        shop.actions(), shop.table("user_info"), shop.table("product_info")
    )


def decode_packed_records(spark: SparkSession, location: str) -> DataFrame:
    """Decode the archive of packed session records into typed columns."""
    return archive.decode_sessions(Shop(spark, location).table("packed_sessions"))


def encode_packed_records(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export sessions as packed text to a new directory and return each session's export status."""
    shop = Shop(spark, location)
    encoded = materialize(archive.encode_sessions(shop.actions(), shop.profiles()))
    accepted = encoded.filter("NOT is_rejected").select("packed")
    accepted.write.text(folder or f"{scratch_folder(spark, 'export')}/sessions")
    return encoded


def encode_category_counts(spark: SparkSession, location: str) -> DataFrame:
    """Encode each category's click, order and payment counts as a packed record."""
    counts = categories.count_category_actions(Shop(spark, location).actions())
    return archive.encode_category_counts(counts)


def update_packed_records(
    spark: SparkSession,
    location: str,
    field: str = "city",
    value: str = "withheld",
    delimiter: str = packed.DELIMITER,
) -> DataFrame:
    """Rewrite one field throughout the packed archive; by default, mask the city."""
    packed_records = Shop(spark, location).table("packed_sessions")
    return archive.rewrite_field(packed_records, field, value, delimiter)


def packed_cohort_counters(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Count archived sessions that match a task's profile filters, by duration and step count."""
    archived = decode_packed_records(spark, location)
    return sessions.compute_session_counters(
        archived.filter(profile_filter(Task.from_json(task_json)))
    )
