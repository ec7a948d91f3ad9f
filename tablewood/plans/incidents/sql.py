"""DuckDB SQL queries that define the expected output of the incident jobs."""

from tablewood.plans.incidents.enrichment import CATEGORICAL_FEATURES, FEATURES
from tablewood.plans.lookups.sql import SHAPE_EDGES
from tablewood.plans.sql import (
    IN_PERIOD,
    PERIOD_DAYS,
    VOCABULARY_CTE,
    accepted_lines,
    feature_values_cte,
    vocabulary_index_exprs,
    build_query,
)
from tablewood.sources import schemas

ACCEPTED_LINES = accepted_lines(
    "incident_lines", schemas.INCIDENT_TRAIN, schemas.INCIDENT_TEST
)

# DuckDB resolves the ambiguous hour at the end of DST to standard time. Also converting from the
# previous hour and taking the earlier result resolves it to daylight saving time.
DERIVED = r"""
pooled AS (
    SELECT 'train' AS source, * FROM incidents_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM incidents_test
),
derived AS (
    SELECT *,
        CAST(hour(dates) AS INTEGER) AS hour_of_day,
        CAST(month(dates) AS INTEGER) AS month_of_year,
        CAST(year(dates) AS INTEGER) AS calendar_year,
        least(
            timezone('UTC', timezone('America/Los_Angeles', dates)),
            timezone('UTC', timezone('America/Los_Angeles', dates - INTERVAL 1 HOUR))
                + INTERVAL 1 HOUR
        ) AS timestamp_utc,
        CAST(timestamp_utc AS DATE) AS utc_date,
        CAST(utc_date AS VARCHAR) AS iso_date,
        if(day_of_week IN ('Friday', 'Saturday', 'Sunday'), 1, 0) AS weekend,
        CASE contains(address, '/') WHEN true THEN 'Intersection' WHEN false THEN 'Street' END
            AS address_type,
        coalesce(
            nullif(regexp_extract(address, '\d Block of ([^\r\n]+)', 1), ''),
            nullif(least(
                regexp_extract(address, '([^\r\n]+) / ([^\r\n]+)', 1),
                regexp_extract(address, '([^\r\n]+) / ([^\r\n]+)', 2)
            ), ''),
            address
        ) AS street
    FROM pooled
),
sun AS (
    SELECT *, list_transform([sunrise, sunset], lambda clock:
        CASE WHEN regexp_full_match(clock, '(0?[1-9]|1[0-2])(:[0-5]\d){2} [AP]M')
            THEN CAST(try_strptime(clock, '%I:%M:%S %p') AS TIME) END) AS clocks
    FROM city_sun
),
lit AS (
    SELECT derived.*, sunrise, sunset, temperature_c, weather,
        sun.iso_date IS NOT NULL AS has_sun, city_weather.iso_date IS NOT NULL AS has_weather,
        CAST(timestamp_utc AS TIME) AS t,
        CASE WHEN clocks[1] > clocks[2] THEN if(clocks[2] < t AND t < clocks[1], 'Night', 'Day')
            WHEN clocks[1] <= clocks[2] THEN if(clocks[1] < t AND t < clocks[2], 'Day', 'Night')
        END AS day_or_night
    FROM derived
    LEFT JOIN sun ON sun.iso_date = derived.iso_date
    LEFT JOIN city_weather ON city_weather.iso_date = derived.iso_date
)"""

# Brute-force point-in-polygon: test each point against all edges spanning its y, with no index.
LOCATED = f"""
shapes AS (SELECT ordinal AS shape_id, wkt FROM neighborhoods),
{SHAPE_EDGES},
ring_hits AS (
    SELECT x, y, shape_id, part, ring,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
            AS inside,
        bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)) AS on_border
    FROM (SELECT DISTINCT x, y FROM pooled WHERE isfinite(x) AND isfinite(y))
    JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY ALL
),
containment AS (
    SELECT x, y, shape_id AS ordinal
    FROM (
        SELECT x, y, shape_id, bool_or(on_border) AS on_border,
            bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1) AS inside
        FROM ring_hits GROUP BY x, y, shape_id, part
    )
    GROUP BY ALL HAVING bool_or(inside) AND NOT bool_or(on_border)
),
located AS (
    SELECT lit.*,
        CASE WHEN isfinite(x) AND isfinite(y) THEN coalesce(first_name, 'SF') END AS neighborhood
    FROM lit LEFT JOIN (
        SELECT x, y, arg_min(neighborhood, ordinal) AS first_name
        FROM containment JOIN neighborhoods USING (ordinal) GROUP BY x, y
    ) USING (x, y)
),
enriched AS MATERIALIZED (SELECT * FROM located WHERE has_sun AND has_weather)"""

_LONG = feature_values_cte("enriched", CATEGORICAL_FEATURES)
_FEATURES = f"features AS (SELECT unnest({list(CATEGORICAL_FEATURES)}) AS feature)"

_LABELS = """
label_list AS (
    SELECT category, count(*) AS frequency,
        CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS label_index,
        CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS sort_position
    FROM lit WHERE has_sun AND has_weather AND category IS NOT NULL GROUP BY category
)"""

_BASELINE = """
settings(grid_position, feature, min_rows) AS (
    VALUES (0, 'pd_district', 1), (1, 'pd_district', 20), (2, 'street', 1), (3, 'street', 20),
        (4, 'address', 1), (5, 'address', 20)
),
used AS (
    SELECT grid_position, min_rows, category,
        ((CAST(dates AS DATE) - DATE '1970-01-01') % 3 + 3) % 3 AS fold,
        CASE feature WHEN 'pd_district' THEN pd_district WHEN 'street' THEN street ELSE address END
            AS feature_value
    FROM derived, settings WHERE category IS NOT NULL AND dates IS NOT NULL
),
taught AS (
    SELECT grid_position, own AS fold, feature_value, category, count(*) AS n
    FROM range(3) AS folds(own) JOIN used ON used.fold <> own
    GROUP BY grid_position, own, feature_value, category
),
by_value AS (
    SELECT grid_position, fold, feature_value, sum(n) AS seen,
        first(category ORDER BY n DESC, category) AS value_guess
    FROM taught GROUP BY ALL
),
overall AS (
    SELECT grid_position, fold, first(category ORDER BY n DESC, category) AS overall_guess
    FROM (SELECT grid_position, fold, category, sum(n) AS n FROM taught GROUP BY ALL) GROUP BY ALL
),
guessed AS (
    SELECT grid_position, fold, category,
        if(seen >= min_rows, value_guess, overall_guess) AS predicted_category
    FROM used
    LEFT JOIN by_value USING (grid_position, fold, feature_value)
    LEFT JOIN overall USING (grid_position, fold)
)"""


def _label_metrics_cte(group_by: str) -> str:
    return f"""scores AS (
        SELECT {group_by}, category, support, coalesce(guesses, 0) AS predicted_rows, correct_rows,
            coalesce(correct_rows / guesses, 0) AS label_precision,
            correct_rows / support AS label_recall,
            2 * correct_rows / (support + predicted_rows) AS f1
        FROM (
            SELECT {group_by}, category, count(*) AS support,
                count(*) FILTER (category = predicted_category) AS correct_rows
            FROM guessed GROUP BY ALL
        ) LEFT JOIN (
            SELECT {group_by}, predicted_category AS category, count(*) AS guesses
            FROM guessed GROUP BY {group_by}, predicted_category
        ) USING ({group_by}, category)
    )"""


INCIDENT_CSV_LOAD = build_query(
    ACCEPTED_LINES,
    f"SELECT line_id, layout, {', '.join(schemas.INCIDENT)} FROM accepted",
)

INCIDENT_TIME_FEATURES = build_query(
    DERIVED,
    """SELECT source, id, dates, day_of_week, hour_of_day, month_of_year, calendar_year,
        timestamp_utc, utc_date, weekend
    FROM derived""",
)

INCIDENT_ADDRESS_FEATURES = build_query(
    DERIVED, "SELECT source, id, address, address_type, street FROM derived"
)

INCIDENT_DAYLIGHT = build_query(
    DERIVED,
    "SELECT source, id, timestamp_utc, sunrise, sunset, day_or_night FROM lit WHERE has_sun",
)

INCIDENT_WEATHER = build_query(
    DERIVED,
    "SELECT source, id, dates, utc_date, temperature_c, weather FROM lit WHERE has_weather",
)

INCIDENT_WEATHER_CARRIED_FORWARD = build_query(
    DERIVED,
    """known AS (
        SELECT TRY_CAST(iso_date AS DATE) AS weather_date, temperature_c, weather FROM city_weather
        WHERE isfinite(temperature_c) AND CAST(weather_date AS VARCHAR) = iso_date
    )""",
    """SELECT source, id, utc_date, weather_date,
        CAST(utc_date - weather_date AS INTEGER) AS days_old, temperature_c, weather
    FROM derived ASOF LEFT JOIN known ON utc_date >= weather_date""",
)

INCIDENT_NEIGHBORHOODS = build_query(
    DERIVED, LOCATED, "SELECT source, id, x, y, neighborhood FROM located"
)

INCIDENT_ENRICHMENT = build_query(
    DERIVED,
    LOCATED,
    f"SELECT source, id, dates, utc_date, category, {', '.join(FEATURES)} FROM enriched",
)

INCIDENT_VOCABULARIES = build_query(
    DERIVED, LOCATED, _LONG, VOCABULARY_CTE, "SELECT * FROM vocabulary"
)

INCIDENT_LABELS = build_query(DERIVED, _LABELS, "SELECT * FROM label_list")

INCIDENT_FEATURE_VECTORS = build_query(
    DERIVED,
    LOCATED,
    _LONG,
    VOCABULARY_CTE,
    _LABELS,
    f"""SELECT source, id, category, label_index, {vocabulary_index_exprs(CATEGORICAL_FEATURES)},
        x, y, temperature_c
    FROM enriched LEFT JOIN label_list USING (category)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(temperature_c)""",
)

INCIDENT_INPUT_AUDIT = build_query(
    DERIVED,
    f"""tallies AS (
        SELECT sources.source, count(pooled.source) AS total_rows,
            total_rows - count(dates) AS null_dates,
            total_rows - count(pd_district) AS null_district,
            total_rows - count(address) AS null_address,
            count(*) FILTER (CAST(dates AS DATE) NOT {IN_PERIOD}) AS outside_range,
            count(dates) FILTER (day_of_week IS DISTINCT FROM dayname(dates)) AS weekday_mismatch,
            total_rows - count(*) FILTER (isfinite(x) AND isfinite(y)) AS missing_point,
            count(*) FILTER (isfinite(x) AND isfinite(y)
                AND (abs(x) > 180 OR abs(y) >= 90 OR x = 0 AND y = 0)) AS impossible_point,
            total_rows - count(DISTINCT ({", ".join(schemas.INCIDENT_TRAIN)}))
                FILTER (pooled.source IS NOT NULL) AS repeated_row
        FROM (VALUES ('train'), ('test')) AS sources(source)
        LEFT JOIN pooled ON pooled.source = sources.source
        GROUP BY sources.source
    )""",
    """SELECT source, check_name, failing_rows, total_rows FROM (
        UNPIVOT tallies ON COLUMNS(* EXCLUDE (source, total_rows))
        INTO NAME check_name VALUE failing_rows
    )""",
)

INCIDENT_LOOKUP_LOSSES = build_query(
    DERIVED,
    """SELECT source, utc_date, has_sun, has_weather, count(*) AS dropped_rows
    FROM lit WHERE NOT (has_sun AND has_weather) GROUP BY ALL""",
)

NEIGHBORHOOD_COVERAGE = build_query(
    DERIVED,
    LOCATED,
    """hits AS (
        SELECT * FROM pooled JOIN (
            SELECT *, min(ordinal) OVER here AS winner, count(*) OVER here AS sharing
            FROM containment WINDOW here AS (PARTITION BY x, y)
        ) USING (x, y)
    )""",
    """SELECT ordinal, neighborhood, count(winner) AS contained_rows,
        count(*) FILTER (winner = ordinal) AS assigned_rows,
        count(*) FILTER (sharing > 1) AS overlap_rows
    FROM neighborhoods LEFT JOIN hits USING (ordinal) GROUP BY ordinal, neighborhood""",
)

INCIDENT_FEATURE_DRIFT = build_query(
    DERIVED,
    LOCATED,
    _LONG,
    _FEATURES,
    """counts AS (
        SELECT feature, feature_value,
            count(*) FILTER (source = 'train') AS a, count(*) FILTER (source = 'test') AS b,
            abs(a / nullif(sum(a) OVER same, 0) - b / nullif(sum(b) OVER same, 0)) AS gap
        FROM long GROUP BY feature, feature_value WINDOW same AS (PARTITION BY feature)
    )""",
    """SELECT feature, count(feature_value) FILTER (a > 0) AS train_values,
        count(feature_value) FILTER (b > 0) AS test_values,
        count(feature_value) FILTER (a = 0) AS unseen_values,
        CAST(coalesce(sum(b) FILTER (a = 0 AND feature_value IS NOT NULL), 0) AS BIGINT)
            AS unseen_rows,
        sum(gap) / 2 AS distance
    FROM features LEFT JOIN counts USING (feature) GROUP BY feature""",
)

INCIDENT_FEATURE_GAINS = build_query(
    DERIVED,
    LOCATED,
    _LONG,
    _FEATURES,
    """shares AS (
        SELECT feature,
            count(*) OVER (PARTITION BY feature, category)
                / count(*) OVER (PARTITION BY feature) AS overall,
            count(*) OVER (PARTITION BY feature, feature_value, category)
                / count(*) OVER (PARTITION BY feature, feature_value) AS within
        FROM long WHERE category IS NOT NULL
    )""",
    """SELECT feature,
        (SELECT count(DISTINCT [feature_value]) FROM long
            WHERE long.feature = features.feature AND category IS NOT NULL) AS value_count,
        avg(log2(shares.within / overall)) AS entropy_gain,
        avg(shares.within - overall) AS gini_gain
    FROM features LEFT JOIN shares USING (feature) GROUP BY feature""",
)

INCIDENT_DAYLIGHT_WEATHER_COUNTS = build_query(
    DERIVED,
    """SELECT category, day_or_night, weather, count(*) AS incidents,
        avg(temperature_c) AS mean_temperature_c
    FROM lit WHERE source = 'train' AND has_sun AND has_weather GROUP BY ALL""",
)

NEIGHBORHOOD_TOP_CATEGORIES = build_query(
    DERIVED,
    LOCATED,
    """counts AS (
        SELECT neighborhood, category, count(*) AS incidents FROM located
        WHERE category IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL
    )""",
    """SELECT neighborhood,
        CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY incidents DESC, category)
            AS INTEGER) AS category_rank,
        category, incidents,
        incidents / sum(incidents) OVER (PARTITION BY neighborhood) AS local_share,
        local_share / (sum(incidents) OVER (PARTITION BY category) / sum(incidents) OVER ()) AS lift
    FROM counts QUALIFY category_rank <= 3""",
)

INCIDENT_WEATHER_RATES = build_query(
    DERIVED,
    "used AS (SELECT category, weather FROM lit WHERE has_weather AND category IS NOT NULL)",
    """SELECT weather, category, weather_days, coalesce(n, 0) AS incidents,
        incidents / weather_days AS incidents_per_day,
        incidents_per_day / (category_rows / (SELECT count(*) FROM city_weather)) AS relative_rate
    FROM (SELECT weather, count(*) AS weather_days FROM city_weather GROUP BY ALL)
    CROSS JOIN (SELECT category, count(*) AS category_rows FROM used GROUP BY ALL)
    LEFT JOIN (SELECT *, count(*) AS n FROM used GROUP BY ALL) USING (weather, category)""",
)

DISTRICT_TOP_STREETS = build_query(
    DERIVED,
    """SELECT pd_district,
        CAST(row_number() OVER (PARTITION BY pd_district ORDER BY count(*) DESC, street)
            AS INTEGER) AS street_rank,
        street, count(*) AS incidents,
        count(*) FILTER (address_type = 'Intersection') AS intersection_incidents,
        count(DISTINCT address) AS addresses
    FROM derived WHERE pd_district IS NOT NULL AND address IS NOT NULL
    GROUP BY pd_district, street QUALIFY street_rank <= 10""",
)

DISTRICT_DAILY_SERIES = build_query(
    DERIVED,
    PERIOD_DAYS,
    """spine AS (
        SELECT pd_district, period_day AS utc_date, CAST(period_day AS VARCHAR) AS iso_date
        FROM (SELECT DISTINCT pd_district FROM pooled WHERE pd_district IS NOT NULL), period_days
    )""",
    """SELECT pd_district, utc_date, coalesce(n, 0) AS incidents, temperature_c, weather
    FROM spine LEFT JOIN city_weather USING (iso_date)
    LEFT JOIN (SELECT pd_district, utc_date, count(*) AS n FROM derived GROUP BY ALL)
        USING (pd_district, utc_date)""",
)

INCIDENT_FREQUENT_ADDRESSES = build_query(
    DERIVED,
    """SELECT address, count(*) AS incidents_estimate,
        (SELECT count(address) FROM pooled) AS total_rows
    FROM pooled WHERE address IS NOT NULL
    GROUP BY address HAVING count(*) * 1000 >= (SELECT count(address) FROM pooled)""",
)

INCIDENT_BASELINE_CONFUSION = build_query(
    DERIVED,
    _BASELINE,
    """SELECT category, predicted_category, count(*) AS incidents,
        count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
    FROM guessed WHERE grid_position = 2 GROUP BY category, predicted_category""",
)

INCIDENT_BASELINE_F1 = build_query(
    DERIVED,
    _BASELINE,
    _label_metrics_cte("grid_position"),
    """SELECT * EXCLUDE (grid_position),
        sum(f1 * support) OVER () / sum(support) OVER () AS weighted_f1
    FROM scores WHERE grid_position = 2""",
)

INCIDENT_BASELINE_GRID_SEARCH = build_query(
    DERIVED,
    _BASELINE,
    _label_metrics_cte("grid_position, fold"),
    """fold_scores AS (
        SELECT grid_position, fold, sum(f1 * support ORDER BY category) / sum(support) AS score
        FROM scores GROUP BY ALL
    )""",
    """SELECT grid_position, feature, min_rows, avg(score ORDER BY score) AS mean_f1,
        min(score) AS worst_f1,
        row_number() OVER (ORDER BY mean_f1 DESC, grid_position) = 1 AS is_best
    FROM settings LEFT JOIN fold_scores USING (grid_position)
    GROUP BY grid_position, feature, min_rows""",
)

INCIDENT_ONE_HOT_EXPORT = build_query(
    DERIVED,
    """counts AS (
        SELECT street, category, count(*) AS n FROM derived WHERE category IS NOT NULL GROUP BY ALL
    )""",
    """by_street AS (
        SELECT street, first(category ORDER BY n DESC, category) AS guess FROM counts GROUP BY ALL
    )""",
    """overall AS (
        SELECT first(category ORDER BY n DESC, category) AS fallback,
            list(category ORDER BY category) AS names
        FROM (SELECT category, sum(n) AS n FROM counts GROUP BY ALL) HAVING count(*) > 0
    )""",
    """SELECT id, coalesce(guess, fallback) AS category, array_to_string(
        list_transform(names, lambda n: if(n = coalesce(guess, fallback), 1, 0)), ',') AS cells
    FROM derived LEFT JOIN by_street USING (street), overall WHERE source = 'test'""",
)

INCIDENT_CORRECTIONS_UPSERT = build_query(
    ACCEPTED_LINES,
    """changes AS (
        SELECT * FROM accepted WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, line_id DESC) = 1
    )""",
    f"""SELECT {", ".join(schemas.INCIDENT_TEST)},
        if(id IN (SELECT id FROM incidents_test), 'updated', 'inserted') AS outcome, line_id
    FROM changes
    UNION ALL
    SELECT *, 'kept', NULL FROM incidents_test WHERE id NOT IN (SELECT id FROM changes)""",
)

INCIDENT_VOCABULARY_EXTENSION = build_query(
    DERIVED,
    feature_values_cte("derived", ("day_of_week", "pd_district", "street")),
    """counts AS (
        SELECT feature, feature_value, count(*) AS frequency,
            count(*) FILTER (source = 'train') AS in_train
        FROM long WHERE feature_value IS NOT NULL GROUP BY ALL
    )""",
    """SELECT feature, feature_value,
        CAST(row_number() OVER (PARTITION BY feature
            ORDER BY in_train DESC, if(in_train = 0, frequency, 0) DESC, feature_value) - 1
            AS INTEGER) AS value_index,
        frequency, in_train = 0 AS is_new
    FROM counts""",
)

INCIDENT_POINT_REPAIR = build_query(
    DERIVED,
    """judged AS (
        SELECT *, coalesce(abs(x) <= 180 AND abs(y) < 90 AND (x <> 0 OR y <> 0), false) AS is_good
        FROM derived
    ),
    medians AS (
        SELECT repair, place, {
            'x': quantile_disc(x, 0.5), 'y': quantile_disc(y, 0.5),
            'repair': repair, 'basis_rows': count(*)
        } AS point
        FROM (UNPIVOT judged ON address, street INTO NAME repair VALUE place)
        WHERE is_good AND place <> '' GROUP BY repair, place
    )""",
    """SELECT source, id, address, unnest(coalesce(
        if(is_good, {'x': x, 'y': y, 'repair': 'kept', 'basis_rows': 0}, NULL),
        by_address.point,
        by_street.point,
        {'x': NULL, 'y': NULL, 'repair': 'unresolved', 'basis_rows': 0}
    ))
    FROM judged
    LEFT JOIN medians by_address ON by_address.repair = 'address' AND by_address.place = address
    LEFT JOIN medians by_street ON by_street.repair = 'street' AND by_street.place = street""",
)
