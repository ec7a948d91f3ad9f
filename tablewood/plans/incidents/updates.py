"""Incremental ingestion: typed CSV loads, correction upserts, and vocabulary extension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators import vocabulary
from tablewood.plans.incidents.enrichment import with_address_features
from tablewood.sources import schemas
from tablewood.sources.deliveries import parse_incident_lines
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import read_table, repartition_if_needed
from tablewood.sources.versioned import Batch, VersionedTable
from tablewood.workspace import checkpoint_dataframe, new_scratch_path

_VALUE_COLUMNS = [name for name in schemas.INCIDENT_TEST if name != "id"]


class IncidentStore:
    """Versioned store of incidents to classify, updated by upserting new and corrected records."""

    def __init__(self, spark: SparkSession, path: str):
        self.incidents = VersionedTable(spark, f"{path}/incidents", ["id"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", ["line_id"])

    def load(self, incidents_df: DataFrame) -> None:
        """Load the initial snapshot, which must have unique ids. Repeated loads are no-ops."""
        lineage_columns = {
            "arrived_at": F.lit(None).cast("timestamp_ntz"),
            "line_id": F.lit(None).cast("bigint"),
            "was_loaded": F.lit(True),
        }
        if self.incidents.exists():
            self.incidents.merge(
                incidents_df.withColumns(lineage_columns), self._latest, Batch("load")
            )
        else:
            self.incidents.append(
                incidents_df.withColumns(lineage_columns), Batch("load")
            )

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert incoming test lines, quarantining those that are malformed or lack an id.

        The latest arrival per id is kept, so deliveries can be replayed or merged out of order.
        """
        records_df = lines_df.filter(
            (F.col("layout") != "train") & (F.col("line_no") != 1)
        )
        parsed_df = checkpoint_dataframe(
            parse_incident_lines(records_df, required=["id"])
        )
        changes_df = accepted(parsed_df).withColumn("was_loaded", F.lit(False))
        self.incidents.merge(changes_df, self._latest)
        rejected_df = parsed_df.filter(F.isnotnull("reason")).select(
            *schemas.RAW_LINE, "reason"
        )
        self.quarantine.merge(rejected_df, DataFrame.distinct)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        # Nulls sort first, so any delivered line takes precedence over the initial snapshot row.
        latest = F.max(F.struct("arrived_at", "line_id", *_VALUE_COLUMNS)).alias(
            "latest"
        )
        merged_df = df.groupBy("id").agg(
            latest, F.bool_or("was_loaded").alias("was_loaded")
        )
        return merged_df.select("id", "latest.*", "was_loaded")


def extend_vocabularies(
    df: DataFrame, features: Sequence[str], path: str, batch: Batch
) -> DataFrame:
    """Merge a batch's value counts into the vocabulary table at ``path`` and return the table.

    The table is created if needed. Existing values keep their indexes, so models trained on it stay
    valid. Earlier batches are not rescanned, and replaying a merged batch is a no-op.
    """
    key_columns = ["feature", "feature_value"]
    table = VersionedTable(df.sparkSession, path, key_columns)

    def sum_frequencies(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(*key_columns, "value_index").agg(
            F.sum("frequency").alias("frequency"), F.bool_and("is_new").alias("is_new")
        )

    if not table.has(batch):
        counts_df = vocabulary.count_value_frequencies(df, features)
        is_extension = table.exists()
        if is_extension:
            indexed_df = vocabulary.index_new_values(table.read(), counts_df)
        else:
            indexed_df = vocabulary.index_values(counts_df)
        table.merge(
            indexed_df.withColumn("is_new", F.lit(is_extension)), sum_frequencies, batch
        )
    return table.read()


def incident_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw incident CSV lines into a typed table and return its accepted rows.

    Malformed lines are quarantined with their file, line number, text and rejection reason.
    """
    output = output or new_scratch_path(spark, "incident-lines")
    parsed_df = parse_incident_lines(
        repartition_if_needed(read_table(spark, data_dir, "incident_lines"))
    )
    return accepted(write_with_quarantine(parsed_df, output)).select(
        "line_id", "layout", *schemas.INCIDENT
    )


def incident_corrections_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming lines into the incidents to classify, keeping the latest version per id.

    ``outcome`` marks each incident as inserted, updated or kept; ``line_id`` is its source line.
    """
    store = IncidentStore(spark, output or new_scratch_path(spark, "incident-store"))
    store.load(read_table(spark, data_dir, "incidents_test"))
    store.merge(read_table(spark, data_dir, "incident_lines"))
    outcome = (
        F.when(F.isnull("line_id"), "kept")
        .when(F.col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return store.incidents.read().select(
        "id", *_VALUE_COLUMNS, outcome.alias("outcome"), "line_id"
    )


def incident_vocabulary_extension(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = ("day_of_week", "pd_district", "street"),
) -> DataFrame:
    """Write the vocabularies of the training incidents, then extend them with the test batch.

    Existing indexes are preserved. Values unseen in training get ``is_new`` and unused indexes.
    """
    output = output or new_scratch_path(spark, "incident-vocabularies")
    for table_name in ("incidents_train", "incidents_test"):
        incidents_df = with_address_features(read_table(spark, data_dir, table_name))
        vocabulary_df = extend_vocabularies(
            incidents_df, features, output, Batch(table_name)
        )
    return vocabulary_df
