"""DuckDB reference queries for the expected output of the passenger jobs."""

from tablewood.plans.sql import (
    VOCABULARY_CTE,
    accepted_lines,
    feature_values_cte,
    vocabulary_index_exprs,
    build_query,
)
from tablewood.sources import schemas

_CATEGORIES = ("pclass", "sex", "embarked", "title")

_DERIVED = r"""
pooled AS (
    SELECT 'train' AS source, * FROM passengers_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM passengers_test
),
derived AS (
    SELECT *,
        sib_sp + parch + 1 AS family_size,
        CASE WHEN NOT regexp_matches(full_name, '[\n\r\x{85}\x{2028}\x{2029}]')
            THEN regexp_extract_all(full_name, '^.*, ([^.]*)\.', 1)[1] END AS honorific,
        CASE
            WHEN honorific IN ('Mrs', 'Lady', 'Mme') THEN 'Mrs'
            WHEN honorific IN ('Miss', 'Mlle') THEN 'Miss'
            WHEN honorific IN ('Col', 'Capt', 'Major') THEN 'Col'
            WHEN honorific IN ('Ms', 'Master', 'Rev', 'Sir', 'Dr') THEN honorific
            WHEN honorific = 'Don' THEN 'Mr'
        END AS known_title,
        coalesce(known_title, if(honorific IS NULL OR sex = 'male', 'Mr', 'Mrs')) AS title,
        if(source = 'train', CAST(survived AS VARCHAR), '0') AS label,
        CASE WHEN isfinite(age) THEN age END AS known_age,
        CASE WHEN isfinite(fare) THEN fare END AS known_fare,
        CAST((passenger_id % 10 + 10) % 10 AS INTEGER) AS fold
    FROM pooled
),
labelled AS (SELECT * FROM derived WHERE survived IN (0, 1)),
filled AS (
    SELECT * REPLACE (
            coalesce(known_age, CAST(avg(known_age) OVER () AS FLOAT), 0) AS age,
            coalesce(known_fare, CAST(avg(known_fare) OVER () AS FLOAT), 0) AS fare,
            coalesce(nullif(embarked, ''), 'S') AS embarked
        ),
        known_age IS NULL AS age_filled,
        known_fare IS NULL AS fare_filled,
        nullif(derived.embarked, '') IS NULL AS embarked_filled
    FROM derived
)"""

_LONG = feature_values_cte("filled", (*_CATEGORIES, "label"))

# ROC AUC via the Mann-Whitney U statistic. ``mid_rank`` is each score's rank, averaged over ties.
_AREA = """(sum(mid_rank * survived) - sum(survived) * (sum(survived) + 1) / 2)
    / nullif(sum(survived) * sum(1 - survived), 0)"""

PASSENGER_CSV_LOAD = build_query(
    accepted_lines("passenger_lines", schemas.PASSENGER_TRAIN, schemas.PASSENGER_TEST),
    f"SELECT line_id, layout, {', '.join(schemas.PASSENGER)} FROM accepted",
)

PASSENGER_DERIVED_FEATURES = build_query(
    _DERIVED,
    "SELECT source, passenger_id, family_size, honorific, title, label FROM derived",
)

PASSENGER_IMPUTATION = build_query(
    _DERIVED,
    """SELECT source, passenger_id, age, fare, embarked, age_filled, fare_filled, embarked_filled
    FROM filled""",
)

PASSENGER_FOLD_IMPUTATION = build_query(
    _DERIVED,
    """means AS (
        SELECT own AS fold, avg(known_age) AS mean_age, avg(known_fare) AS mean_fare
        FROM range(10) AS folds(own) JOIN derived ON fold <> own AND source = 'train'
        GROUP BY own
    )""",
    """SELECT passenger_id, derived.fold,
        coalesce(known_age, CAST(mean_age AS FLOAT), 0) AS age,
        coalesce(known_fare, CAST(mean_fare AS FLOAT), 0) AS fare,
        known_age IS NULL AS age_filled, known_fare IS NULL AS fare_filled
    FROM derived LEFT JOIN means USING (fold) WHERE source = 'train'""",
)

PASSENGER_VOCABULARIES = build_query(
    _DERIVED, _LONG, VOCABULARY_CTE, "SELECT * FROM vocabulary"
)

PASSENGER_FEATURE_VECTORS = build_query(
    _DERIVED,
    _LONG,
    VOCABULARY_CTE,
    f"""SELECT source, passenger_id, CAST(age AS DOUBLE) AS age, sib_sp, parch,
        CAST(fare AS DOUBLE) AS fare, family_size, {vocabulary_index_exprs(_CATEGORIES)},
        (SELECT value_index FROM vocabulary WHERE feature = 'label' AND feature_value = label)
            AS label_index
    FROM filled WHERE family_size IS NOT NULL""",
)

PASSENGER_TITLE_COVERAGE = build_query(
    _DERIVED,
    """SELECT honorific, title,
        CASE WHEN honorific IS NULL THEN 'no_match'
            WHEN known_title IS NULL THEN 'sex_fallback' ELSE 'dictionary' END AS mapped_by,
        count(*) FILTER (source = 'train') AS train_rows,
        count(*) FILTER (source = 'test') AS test_rows
    FROM derived GROUP BY ALL""",
)

PASSENGER_SURVIVAL_RATES = build_query(
    _DERIVED,
    """SELECT pclass, title, family_size, count(*) AS passengers,
        count(*) FILTER (survived = 1) AS survivors, avg(survived) AS survival_rate,
        avg(known_age) AS mean_age
    FROM labelled GROUP BY ALL""",
)

PASSENGER_FEATURE_AUC = build_query(
    _DERIVED,
    "features AS (SELECT unnest(['age', 'sib_sp', 'parch', 'fare', 'family_size']) AS feature)",
    """scores AS (
        UNPIVOT (SELECT survived, age, sib_sp, parch, CAST(fare AS DOUBLE) AS fare, family_size
            FROM labelled)
        ON age, sib_sp, parch, fare, family_size INTO NAME feature VALUE score
    )""",
    """ranked AS (
        SELECT feature, survived, rank() OVER (PARTITION BY feature ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
        FROM scores WHERE isfinite(score)
    )""",
    f"""SELECT feature, count(*) FILTER (survived = 1) AS positives,
        count(*) FILTER (survived = 0) AS negatives, {_AREA} AS auc
    FROM features LEFT JOIN ranked USING (feature) GROUP BY feature""",
)

PASSENGER_BASELINE_ROC = build_query(
    _DERIVED,
    """scored AS (
        SELECT survived, coalesce((
            SELECT sum(other.survived) / count(*) FROM labelled AS other
            WHERE other.fold <> own.fold AND other.title = own.title
                AND other.pclass IS NOT DISTINCT FROM own.pclass
                AND other.sex IS NOT DISTINCT FROM own.sex
        ), 0.5) AS score
        FROM labelled AS own
    )""",
    """ranked AS (
        SELECT survived,
            rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
        FROM scored
    )""",
    f"""SELECT DISTINCT dense_rank() OVER above AS point_no, score AS threshold,
        CAST(sum(survived) OVER above AS BIGINT) AS true_positives,
        CAST(sum(1 - survived) OVER above AS BIGINT) AS false_positives,
        (SELECT {_AREA} FROM ranked) AS auc
    FROM scored WINDOW above AS (ORDER BY score DESC)""",
)
