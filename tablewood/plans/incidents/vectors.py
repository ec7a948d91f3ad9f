"""Build vocabularies, labels, folds and feature vectors from enriched incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.encoding import Encoder
from tablewood.operators.ranking import with_row_index
from tablewood.operators.vocabulary import Vocabularies, fit_vocabularies
from tablewood.plans.incidents.enrichment import (
    CATEGORICAL_FEATURES,
    FEATURES,
    City,
    get_valid_enriched_incidents,
    read_enrichment_inputs,
    write_enriched_incidents,
    with_daylight,
    with_time_features,
    with_weather,
)
from tablewood.sources.partitioned import open_file_per_partition
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import read_table, write_table
from tablewood.workspace import new_scratch_path

NUM_FOLDS = 3


def fit_encoder(enriched_df: DataFrame) -> Encoder:
    """Fit the vocabularies of the categorical features and ``category`` in a single scan."""
    vocabularies = Vocabularies.fit(enriched_df, [*CATEGORICAL_FEATURES, "category"])
    return Encoder(FEATURES, CATEGORICAL_FEATURES, vocabularies)


def encode(enriched_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add feature indexes, ``label_index``, and a ``reason`` for rows missing a numeric feature."""
    return encoder.vocabularies.encode_label(encoder.encode(enriched_df), "category")


def incident_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write vocabularies for the eleven categorical features, indexed by descending frequency.

    They are fitted on the union of train and test, so every test value has an index.
    """
    output = output or new_scratch_path(spark, "incident-vocabularies")
    enriched_df = get_valid_enriched_incidents(*read_enrichment_inputs(spark, data_dir))
    return write_table(fit_vocabularies(enriched_df, CATEGORICAL_FEATURES), output)


def incident_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training label with its class index and alphabetical column position."""
    city = City.read(spark, data_dir)
    matched_df = (
        with_time_features(read_table(spark, data_dir, "incidents_train"))
        .transform(with_daylight, city.sun)
        .transform(with_weather, city.weather)
    )
    labels_df = fit_vocabularies(matched_df, ["category"])
    indexed_df = with_row_index(
        labels_df, "sort_position", ["feature"], [F.asc("feature_value")]
    )
    column_renames = {"feature_value": "category", "value_index": "label_index"}
    return indexed_df.drop("feature").withColumnsRenamed(column_renames)


def incident_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each incident's 14-feature vector and label index; return one column per vector slot.

    The ``incidents`` and ``vectors`` tables are written under ``output``. The first quarantines
    rows without a date or lookup match, the second rows without finite coordinates or temperature.
    """
    output = output or new_scratch_path(spark, "incident-vectors")
    # Both tables have only accepted and quarantined partitions, so the writes need no sort.
    with open_file_per_partition(spark, partitions=2):
        enriched_df = write_enriched_incidents(
            *read_enrichment_inputs(spark, data_dir), f"{output}/incidents"
        )
        encoder = fit_encoder(enriched_df)
        columns = ["source", "id", "category", "label_index", *encoder.slots]
        encoded_df = encode(enriched_df, encoder).select(*columns, "dates", "reason")
        vectors_df = write_with_quarantine(
            encoder.assemble(encoded_df), f"{output}/vectors"
        )
    return accepted(vectors_df).select(columns)


def incident_fold_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Write the labelled incidents, partitioned by cross-validation fold.

    They have no id, so folds are assigned by hashing the whole row. This is as balanced as a random
    split, but deterministic across runs and file layouts. Duplicate rows get the same fold.
    """
    output = output or new_scratch_path(spark, "incident-folds")
    labelled_df = read_table(spark, data_dir, "incidents_train").filter(
        F.isnotnull("category")
    )
    fold = F.pmod(F.xxhash64(*labelled_df.columns), F.lit(num_folds)).cast("int")
    return write_table(
        labelled_df.withColumn("fold", fold), output, partition_by="fold"
    )
