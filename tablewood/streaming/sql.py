"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tablewood.plans.incidents.enrichment import FEATURES
from tablewood.plans.incidents.sql import ACCEPTED_LINES, DERIVED, LOCATED
from tablewood.plans.lookups.sql import SUN_FETCHES
from tablewood.plans.sql import build_query

INCIDENT_CSV_STREAM_INGEST = build_query(
    ACCEPTED_LINES,
    """SELECT file_name, count(*) FILTER (line_no = 1) AS header_lines,
        count(accepted.line_id) AS accepted_lines,
        count(*) - header_lines - accepted_lines AS rejected_lines,
        min(dates) AS first_dates, max(dates) AS last_dates
    FROM incident_lines LEFT JOIN accepted ON accepted.line_id = incident_lines.line_id
    GROUP BY file_name""",
)

INCIDENT_STREAM_ENRICHMENT = build_query(
    DERIVED,
    LOCATED,
    f"SELECT id, dates, utc_date, {', '.join(FEATURES)} FROM enriched WHERE source = 'test'",
)

INCIDENT_STREAM_NEIGHBORHOOD_COUNTS = build_query(
    DERIVED,
    LOCATED,
    """SELECT CAST(date_trunc('week', dates) AS DATE) AS week_start, neighborhood,
        count(*) AS incidents, count(*) FILTER (day_or_night = 'Day') AS day_incidents,
        count(*) FILTER (day_or_night = 'Night') AS night_incidents
    FROM located WHERE source = 'train' AND dates IS NOT NULL GROUP BY ALL""",
)

SUN_TIMES_STREAM = build_query(
    SUN_FETCHES,
    """SELECT station_id, obs_date, fetches, failed_fetches, fetch_id, sunrise, sunset
    FROM (
        SELECT station_id, obs_date, count(*) AS fetches, count(reason) AS failed_fetches
        FROM sun_fetches GROUP BY ALL
    ) LEFT JOIN latest_replies USING (station_id, obs_date)""",
)
