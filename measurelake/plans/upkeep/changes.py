"""Change log and revision history for readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from measurelake.model import CURATED_FIELDS, READING_KEY
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.lookups import prefilter_by_keys
from measurelake.operators.ordered import OrderedGroups
from measurelake.sources.tables import load, load_messages
from measurelake.storage.workspace import Workspace, checkpoint_reliably

_UPDATE_COLUMNS = [name for name in CURATED_FIELDS if name not in READING_KEY]


def build_change_log(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each upsert as an insert, update or no change when applied in ``update_id`` order."""
    payload = struct(*_UPDATE_COLUMNS)
    with_previous = OrderedGroups(updates, READING_KEY, "update_id").with_previous(
        payload, "earlier_update"
    )
    # Only a key's first update joins the stored row. The rest are salted to avoid skew.
    with_previous = with_previous.withColumn(
        "lane", when(col("earlier_update").isNull(), -1).otherwise(F.abs("update_id"))
    )
    stored = prefilter_by_keys(curated, updates.select(*READING_KEY)).select(
        *READING_KEY, lit(-1).cast("long").alias("lane"), payload.alias("stored")
    )
    joined = with_previous.join(stored, [*READING_KEY, "lane"], "left")

    old_row = coalesce("earlier_update", "stored")
    column_diffs = [
        when(~col(name).eqNullSafe(old_row[name]), name) for name in _UPDATE_COLUMNS
    ]
    changed_columns = when(old_row.isNotNull(), concat_ws(",", *column_diffs))
    change_kind = (
        when(old_row.isNull(), "insert")
        .when(changed_columns == "", "no_change")
        .otherwise("update")
    )
    return joined.select(
        "update_id",
        *READING_KEY,
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        old_row["value"].alias("old_value"),
        col("value").alias("new_value"),
    )


def build_revision_history(messages: DataFrame) -> DataFrame:
    """Collapse each key's runs of equal values into versions, with validity by broker timestamp."""
    readings = clean_messages(messages).select(
        *READING_KEY, "value", "msg_offset", "broker_ts"
    )
    key_groups = OrderedGroups(checkpoint_reliably(readings), READING_KEY, "msg_offset")
    return key_groups.equal_value_runs(stamp="broker_ts").select(
        *READING_KEY,
        col("run_no").alias("version_no"),
        "value",
        col("length").alias("messages"),
        col("first_stamp").alias("valid_from"),
        col("next_stamp").alias("valid_to"),
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of pending upserts with their change kind and changed columns."""
    curated = load(spark, data_dir, "curated_readings")
    change_log = build_change_log(curated, load(spark, data_dir, "curated_updates"))
    return Workspace(spark, "changes").store("log", change_log)


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading with its validity period, for point-in-time queries."""
    return build_revision_history(load_messages(spark, data_dir))
