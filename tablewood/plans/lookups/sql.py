"""DuckDB reference queries for the expected output of the lookup jobs."""

from tablewood.plans.sql import IN_PERIOD, PERIOD_DAYS, build_query

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?"
_POINT = rf"\s*{_NUMBER}\s+{_NUMBER}\s*"
_RING = rf"\s*\({_POINT}(?:,{_POINT})*\)\s*"
_POLYGON = rf"\s*\({_RING}(?:,{_RING})*\)\s*"
_WKT = rf"(?i)\s*(?:POLYGON{_POLYGON}|MULTIPOLYGON\s*\({_POLYGON}(?:,{_POLYGON})*\)\s*)"

# CTEs that parse ``shapes(shape_id, wkt)`` into ``edges``, skipping invalid shapes.
SHAPE_EDGES = rf"""
parts AS (
    SELECT shape_id, unnest(texts) AS body, generate_subscripts(texts, 1) AS part
    FROM (
        SELECT shape_id, regexp_extract_all(wkt, '(?i){_POLYGON}') AS texts
        FROM shapes WHERE regexp_full_match(wkt, '{_WKT}')
    )
),
rings AS (
    SELECT shape_id, part, generate_subscripts(texts, 1) AS ring,
        CAST(regexp_extract_all(unnest(texts), '[^\s,]+') AS DOUBLE[]) AS xy
    FROM (SELECT *, regexp_extract_all(body, '\(([^()]+)\)', 1) AS texts FROM parts)
),
edges AS (
    SELECT shape_id, part, ring, e[1] AS x1, e[2] AS y1, e[3] AS x2, e[4] AS y2
    FROM (
        SELECT shape_id, part, ring,
            unnest(list_transform(range(1, len(xy) - 2, 2), lambda i: xy[i:i + 3])) AS e
        FROM rings
        WHERE shape_id NOT IN (SELECT shape_id FROM rings WHERE len(xy) < 8 OR xy[:2] <> xy[-2:])
    )
)"""

_WEATHER = rf"""
pages AS (SELECT DISTINCT * FROM weather_pages),
page_lines AS (
    SELECT fetch_id, station_id, obs_date, string_split(unnest(lines), ',') AS fields,
        CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
            AS lines
        FROM pages
    )
),
readings AS (
    SELECT fetch_id, line_no, station_id, obs_date,
        CASE WHEN len(fields) < 12 THEN 'short'
            WHEN regexp_full_match(fields[2], '-?\d+(\.\d+)?') THEN 'ok'
            ELSE 'bad_temperature' END AS status,
        CASE WHEN status = 'ok' THEN CAST(fields[2] AS DOUBLE) END AS temperature_c,
        CASE WHEN status = 'ok' THEN fields[12] END AS weather
    FROM page_lines WHERE line_no > 2
),
page_summaries AS (
    SELECT fetch_id, avg(temperature_c) AS temperature_c,
        first(weather ORDER BY alike DESC, weather) AS weather, count(*) AS observations
    FROM (
        SELECT *, count(*) OVER (PARTITION BY fetch_id, weather) AS alike
        FROM readings WHERE status = 'ok'
    )
    GROUP BY fetch_id
),
weather_fetches AS (
    SELECT *, CASE WHEN body IS NULL THEN 'no_body'
        WHEN observations IS NULL THEN 'no_observations' END AS reason
    FROM pages LEFT JOIN page_summaries USING (fetch_id)
),
weather_days AS (
    SELECT * FROM weather_fetches WHERE reason IS NULL AND obs_date {IN_PERIOD}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

SUN_FETCHES = f"""
sun_fetches AS (
    SELECT *, document ->> '$.results.sunrise' AS sunrise,
        document ->> '$.results.sunset' AS sunset,
        CASE WHEN body IS NULL THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.results') IS DISTINCT FROM 'OBJECT' THEN 'bad_results'
            WHEN len(list_filter(json_type(document, '$.results.*'), lambda t: t <> 'VARCHAR')) > 0
                THEN 'bad_results'
        END AS reason
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM sun_replies)
),
latest_replies AS (
    SELECT * FROM sun_fetches WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
sun_days AS (SELECT * FROM latest_replies WHERE obs_date {IN_PERIOD})"""

_FETCHES = """
fetches AS (
    SELECT 'weather' AS feed, fetch_id, station_id, obs_date, reason FROM weather_fetches
    UNION ALL
    SELECT 'sun', fetch_id, station_id, obs_date, reason FROM sun_fetches
)"""

_ELEMENTS = """
elements AS (
    SELECT file_id, kind, unnest(items) AS item,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS ordinal
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
        FROM lookup_files
    )
)"""


def _json_string_field(field: str) -> str:
    return f"CASE WHEN json_type(item, '$.{field}') = 'VARCHAR' THEN item ->> '$.{field}' END"


WEATHER_OBSERVATIONS = build_query(_WEATHER, "SELECT * FROM readings")

WEATHER_DAILY_JOB = build_query(
    _WEATHER,
    "SELECT station_id, obs_date, temperature_c, weather, observations FROM weather_days",
)

WEATHER_DAILY_UPSERT = build_query(
    _WEATHER,
    """SELECT station_id, obs_date, fetch_id, temperature_c, weather, observations,
        CASE WHEN fetched_at < TIMESTAMP '2016-03-08' THEN 'kept'
            WHEN EXISTS (
                SELECT 1 FROM weather_fetches AS early
                WHERE early.station_id = final.station_id AND early.obs_date = final.obs_date
                    AND early.reason IS NULL AND early.fetched_at < TIMESTAMP '2016-03-08'
            ) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM weather_days AS final""",
)

SUN_TIMES_JOB = build_query(
    SUN_FETCHES, "SELECT station_id, obs_date, sunrise, sunset FROM sun_days"
)

REQUEST_MANIFEST = build_query(
    PERIOD_DAYS,
    """SELECT 'weather' AS feed, station_id, period_day AS obs_date,
        'https://weather.example/history/airport/' || station_id
            || strftime(period_day, '/%Y/%-m/%-d') || '/DailyHistory.html?format=1' AS url
    FROM (SELECT DISTINCT station_id FROM weather_pages), period_days
    UNION ALL
    SELECT 'sun', station_id, period_day,
        'http://sun.example/json?lat=' || lat || '&lng=' || lng || '&date=' || period_day
    FROM (SELECT DISTINCT station_id, lat, lng FROM sun_replies), period_days""",
)

DOWNLOAD_BACKLOG = build_query(
    _WEATHER,
    SUN_FETCHES,
    _FETCHES,
    PERIOD_DAYS,
    """pending AS (
        SELECT feed, station_id, obs_date, count(fetch_id) > 0 AS was_fetched,
            obs_date - CAST(row_number() OVER (PARTITION BY feed, station_id ORDER BY obs_date)
                AS INTEGER) AS run
        FROM (
            SELECT feed, station_id, period_day AS obs_date
            FROM (SELECT DISTINCT feed, station_id FROM fetches), period_days
        ) LEFT JOIN fetches USING (feed, station_id, obs_date)
        GROUP BY feed, station_id, obs_date HAVING count(fetch_id) = count(reason)
    )""",
    """SELECT feed, station_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
        count(*) AS pending_days, count(*) FILTER (was_fetched) AS failed_days
    FROM pending GROUP BY feed, station_id, run""",
)

DOWNLOAD_REJECTS = build_query(
    _WEATHER,
    SUN_FETCHES,
    _FETCHES,
    """SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY feed, station_id, obs_date) AS recovered
    FROM fetches QUALIFY reason IS NOT NULL""",
)

STATION_DAY_LOOKUP = build_query(
    _WEATHER,
    SUN_FETCHES,
    r"""seconds AS (
        SELECT station_id, obs_date, list_transform([sunrise, sunset], lambda clock:
            CASE WHEN regexp_full_match(clock, '(0?[1-9]|1[0-2])(:[0-5]\d){2} [AP]M') THEN
                CAST(epoch(CAST(try_strptime(clock, '%I:%M:%S %p') AS TIME)) AS INTEGER) END) AS s
        FROM sun_days
    )""",
    """SELECT station_id, obs_date, temperature_c, weather, s[1] AS sunrise_second,
        s[2] AS sunset_second, (s[2] - s[1] + 86400) % 86400 AS daylight_seconds
    FROM weather_days FULL JOIN seconds USING (station_id, obs_date)""",
)

LOOKUP_JSON_LOAD = build_query(
    _ELEMENTS,
    f"""SELECT file_id, ordinal, kind, {_json_string_field("date")} AS iso_date,
        CASE WHEN json_type(item, '$.temperatureC') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(item ->> '$.temperatureC' AS DOUBLE) END AS temperature_c,
        {_json_string_field("weather")} AS weather, {_json_string_field("sunrise")} AS sunrise, {_json_string_field("sunset")} AS sunset
    FROM elements WHERE kind IN ('weather', 'sun')
    QUALIFY bool_and(json_type(item) = 'OBJECT') OVER (PARTITION BY file_id)""",
)

POLYGON_JSON_LOAD = build_query(
    _ELEMENTS,
    f"""shapes AS (
        SELECT file_id, ordinal, concat(file_id, '/', ordinal) AS shape_id,
            {_json_string_field("name")} AS neighborhood, {_json_string_field("polygon")} AS wkt
        FROM elements WHERE kind = 'polygons'
        QUALIFY bool_and(neighborhood IS NOT NULL AND wkt IS NOT NULL) OVER (PARTITION BY file_id)
    )""",
    SHAPE_EDGES,
    """measures AS (
        SELECT shape_id, CAST(max(part) AS INTEGER) AS polygons,
            CAST(count(DISTINCT (part, ring)) AS INTEGER) AS rings,
            CAST(count(*) AS INTEGER) AS edges,
            min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
        FROM edges GROUP BY shape_id
    )""",
    """SELECT file_id, ordinal, neighborhood, edges IS NOT NULL AS is_valid,
        polygons, rings, edges, min_x, min_y, max_x, max_y
    FROM shapes LEFT JOIN measures USING (shape_id)""",
)
