"""Impute missing and invalid coordinates from other incidents at the same location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions import addresses
from tablewood.operators.joins import broadcast_if_small
from tablewood.operators.ranking import compute_lower_medians
from tablewood.plans.incidents.audits import build_row_checks
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.tables import read_train_test
from tablewood.workspace import materialize_to_parquet

# Grouping levels used for imputation, most specific first.
LOCATION_LEVELS = ("address", "street")


def impute_coordinates(incidents: DataFrame) -> DataFrame:
    """Impute invalid ``x`` and ``y`` from the medians of valid rows by address, then by street.

    Adds ``repair``, which is ``kept``, ``address``, ``street`` or ``unresolved`` (the coordinates
    are then null), and ``basis_rows``, the number of rows used to compute the medians. Only rows
    with invalid coordinates are joined to the medians.
    """
    checks = build_row_checks(STUDY_PERIOD)
    is_invalid = checks["missing_point"] | checks["impossible_point"]
    valid_df = incidents.filter(~is_invalid)
    invalid_df = incidents.filter(is_invalid)
    medians = materialize_to_parquet(
        _median_coordinates(valid_df, invalid_df), "median-points"
    )

    for level, join_key in _location_keys().items():
        lookup = medians.filter(F.col("repair") == level).select(
            F.col("place").alias(f"_{level}"),
            F.struct("x", "y", "repair", "basis_rows").alias(f"_by_{level}"),
        )
        invalid_df = invalid_df.join(
            broadcast_if_small(lookup), join_key == F.col(f"_{level}"), "left"
        )
    best_match = F.coalesce(*(f"_by_{level}" for level in LOCATION_LEVELS))
    imputed = invalid_df.withColumns(
        {name: best_match[name] for name in ("x", "y", "repair", "basis_rows")}
    )
    unchanged = valid_df.withColumns(
        {"repair": F.lit("kept"), "basis_rows": F.lit(0).cast("bigint")}
    )
    unresolved_defaults = {"repair": "unresolved", "basis_rows": 0}
    return unchanged.unionByName(
        imputed.select(unchanged.columns).fillna(unresolved_defaults)
    )


def incident_point_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute invalid coordinates by address or street to avoid dropped rows and wrong features."""
    incidents = read_train_test(spark, data_dir, "incidents")
    return impute_coordinates(incidents.select("source", "id", "address", "x", "y"))


def _location_keys() -> dict[str, Column]:
    return dict(
        zip(LOCATION_LEVELS, (F.col("address"), addresses.street(F.col("address"))))
    )


def _median_coordinates(valid_df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Compute median coordinates for each address and street with both valid and invalid rows."""
    key_cols = ["repair", "place"]
    location_map = F.map_from_arrays(
        F.lit(list(LOCATION_LEVELS)), F.array(*_location_keys().values())
    )
    exploded_keys = F.explode(location_map).alias(*key_cols)
    keys_to_impute = (
        invalid_df.select(exploded_keys).filter(F.col("place") != "").distinct()
    )
    coordinates = (
        valid_df.groupBy("address", "x", "y")
        .count()
        .select(exploded_keys, "x", "y", "count")
        .join(broadcast_if_small(keys_to_impute), key_cols, "left_semi")
        .unpivot([*key_cols, "count"], ["x", "y"], "axis", "value")
    )
    medians = compute_lower_medians(coordinates, [*key_cols, "axis"], "value", "count")
    return medians.groupBy(key_cols).agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in "xy"
        ),
        F.max("total").alias("basis_rows"),
    )
