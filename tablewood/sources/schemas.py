"""Input schemas, with columns in file order. Explicit schemas avoid a schema inference scan."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _drop_fields(schema: Schema, *names: str) -> Schema:
    return {name: data_type for name, data_type in schema.items() if name not in names}


PASSENGER = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "float",
    "sib_sp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "float",
    "cabin": "string",
    "embarked": "string",
}
PASSENGER_TRAIN = PASSENGER
PASSENGER_TEST = _drop_fields(PASSENGER, "survived")

INCIDENT = {
    "id": "bigint",
    "dates": "timestamp_ntz",
    "category": "string",
    "descript": "string",
    "day_of_week": "string",
    "pd_district": "string",
    "resolution": "string",
    "address": "string",
    "x": "double",
    "y": "double",
}
INCIDENT_TRAIN = _drop_fields(INCIDENT, "id")
INCIDENT_TEST = _drop_fields(INCIDENT, "category", "descript", "resolution")

RAW_LINE = {
    "line_id": "bigint",
    "file_name": "string",
    "layout": "string",
    "line_no": "int",
    "arrived_at": "timestamp_ntz",
    "raw_line": "string",
}

SUN_RESPONSE = {
    "fetch_id": "bigint",
    "station_id": "bigint",
    "lat": "string",
    "lng": "string",
    "obs_date": "date",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
WEATHER_PAGE = _drop_fields(SUN_RESPONSE, "lat", "lng")

# Schemas of the Parquet tables in a data directory, keyed by table name.
TABLES: Mapping[str, Schema] = {
    "passengers_train": PASSENGER_TRAIN,
    "passengers_test": PASSENGER_TEST,
    "passenger_lines": RAW_LINE,
    "incidents_train": INCIDENT_TRAIN,
    "incidents_test": INCIDENT_TEST,
    "incident_lines": RAW_LINE,
    "weather_pages": WEATHER_PAGE,
    "sun_replies": SUN_RESPONSE,
    "lookup_files": {"file_id": "bigint", "kind": "string", "body": "string"},
    "city_weather": {
        "iso_date": "string",
        "temperature_c": "double",
        "weather": "string",
    },
    "city_sun": {"iso_date": "string", "sunrise": "string", "sunset": "string"},
    "neighborhoods": {"ordinal": "bigint", "neighborhood": "string", "wkt": "string"},
}
