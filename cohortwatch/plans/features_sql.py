"""DuckDB reference queries for the feature engineering jobs."""

from cohortwatch.plans.shared_sql import NUMERIC_COLUMNS

_NUMERIC_FEATURES = NUMERIC_COLUMNS.split(", ")

_USABLE_CTE = """
    usable AS (
        SELECT *, if(entry_cohort < 2023, 'train', 'holdout') AS split FROM students
        WHERE COLUMNS(*) IS NOT NULL AND retained_to_year2 IN (0, 1) AND entry_cohort <= 2023
    )
"""

FEATURE_QUANTILES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {quantile}::DOUBLE AS q, count({name}) AS n,"
    f" quantile_cont({name}::DOUBLE, {quantile}) AS value FROM students"
    for name in _NUMERIC_FEATURES
    for quantile in (0, 0.25, 0.5, 0.75, 0.8, 1)
)

HOLDOUT_SPLIT = f"""
    WITH {_USABLE_CTE}
    SELECT student_id, split, * EXCLUDE (student_id, split, entry_cohort),
           1 - retained_to_year2 AS dropout
    FROM usable
"""

_Z_SCORES = ", ".join(
    f"({name} - avg({name}) FILTER (split = 'train') OVER ())"
    f" / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS z_{name}"
    for name in _NUMERIC_FEATURES
)

STANDARD_SCORES = (
    f"WITH {_USABLE_CTE} SELECT student_id, split, {_Z_SCORES} FROM usable"
)

CATEGORY_INDICES = f"""
    WITH {_USABLE_CTE},
    majors AS (SELECT major, row_number() OVER (ORDER BY major)::INT - 1 AS major_slot
               FROM usable WHERE split = 'train' GROUP BY major),
    codes AS (SELECT first_gen, row_number() OVER (ORDER BY first_gen)::INT - 1 AS first_gen_slot
              FROM usable WHERE split = 'train' GROUP BY first_gen)
    SELECT student_id, split, major_slot, (SELECT count(*)::INT FROM majors) AS major_width,
           first_gen_slot, (SELECT count(*)::INT FROM codes) AS first_gen_width
    FROM usable LEFT JOIN majors USING (major) LEFT JOIN codes USING (first_gen)
"""

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT student_id, {index} AS slot, '{name}' AS term, z_{name} AS value FROM scaled"
    for index, name in enumerate(_NUMERIC_FEATURES)
)

MATRIX_ENTRIES = f"""
    WITH scaled AS ({STANDARD_SCORES}),
    encoded AS (SELECT * FROM ({CATEGORY_INDICES}) JOIN students USING (student_id))
    {_NUMERIC_ENTRIES}
    UNION ALL
    SELECT student_id, 7 + major_slot, 'major=' || major, 1
    FROM encoded WHERE major_slot IS NOT NULL
    UNION ALL
    SELECT student_id, 7 + major_width + first_gen_slot, 'first_gen=' || first_gen, 1
    FROM encoded WHERE first_gen_slot IS NOT NULL
"""

CLASS_WEIGHTS = f"""
    WITH {_USABLE_CTE}
    SELECT student_id, retained_to_year2,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY retained_to_year2)) AS weight
    FROM usable WHERE split = 'train'
"""


def _build_distribution_sql(column: str) -> str:
    return f"""
        SELECT {column} AS v,
               count_if(split = 'train') / sum(count_if(split = 'train')) OVER () AS earlier,
               count_if(split <> 'train') / sum(count_if(split <> 'train')) OVER () AS later,
               count_if(split <> 'train') AS n_later
        FROM usable GROUP BY v
    """


_NUMERIC_DRIFT = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, max(gap) AS distance, sum(n_later * outside::INT) AS n_unseen
    FROM (SELECT n_later, abs(sum(earlier - later) OVER (ORDER BY v)) AS gap,
                 v < min(v) FILTER (earlier > 0) OVER ()
                 OR v > max(v) FILTER (earlier > 0) OVER () AS outside
          FROM ({_build_distribution_sql(name)}))
    """ for name in _NUMERIC_FEATURES)

_CATEGORICAL_DRIFT = " UNION ALL ".join(
    f"SELECT '{name}', sum(abs(earlier - later)) / 2, sum(n_later * (earlier = 0)::INT)"
    f" FROM ({_build_distribution_sql(name)})"
    for name in ("major", "first_gen")
)

FEATURE_DRIFT = f"""
    WITH {_USABLE_CTE}
    SELECT feature, distance, n_unseen::BIGINT AS n_unseen
    FROM ({_NUMERIC_DRIFT} UNION ALL {_CATEGORICAL_DRIFT})
    WHERE (SELECT count(DISTINCT split) FROM usable) = 2
"""
