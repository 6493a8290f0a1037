"""Shared SQL fragments for the DuckDB reference queries."""

NUMERIC_COLUMNS = (
    "age, hs_gpa, credits_attempted, weekly_lms_logins, unmet_need_usd, distance_from_home_mi, "
    "first_term_gpa"
)


def round_half_away_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that rounds an integer ratio half away from zero, using integer arithmetic."""
    dividend = f"(({numerator})::HUGEINT * {10**decimals})"
    divisor = f"nullif({denominator}, 0)"
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})) / {10**decimals})"


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL that rounds a ratio of non-negative integers half to even, in integer arithmetic."""
    dividend = f"(({numerator})::HUGEINT * {10**decimals})"
    divisor = f"nullif({denominator}, 0)"
    floor = f"({dividend} // {divisor})"
    return f"(({floor} + (2 * ({dividend} % {divisor}) + {floor} % 2 > {divisor})::INT) / {10**decimals})"


RETENTION_PCT = round_half_away_sql(
    "100 * sum(retained_to_year2)", "count(retained_to_year2)", 1
)

CURRENT_RECORDS = """
    SELECT * FROM (SELECT * FROM students UNION ALL BY NAME SELECT * FROM student_updates)
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""

# Deduplicated non-null scores, inner-joined to their student records.
SCORES_CTE = """
    scores AS (
        SELECT * FROM (SELECT DISTINCT * FROM model_scores WHERE risk IS NOT NULL)
        JOIN students USING (student_id)
    )
"""

# Scores for labelled students in the holdout year, ranked within each model.
HOLDOUT_CTE = f"""
    {SCORES_CTE},
    holdout AS (
        SELECT *, 1 - retained_to_year2 AS dropout,
               row_number() OVER (PARTITION BY model_name ORDER BY risk DESC, student_id) AS place,
               count(*) OVER (PARTITION BY model_name) AS m
        FROM scores WHERE entry_cohort = 2023 AND retained_to_year2 IN (0, 1)
    )
"""

FEATURES_WITH_DEFAULTS = """
    coalesce(major, 'Business') AS major, coalesce(age, 19) AS age,
    coalesce(first_gen, 0) AS first_gen, coalesce(hs_gpa, 3.2) AS hs_gpa,
    coalesce(credits_attempted, 15) AS credits_attempted,
    coalesce(weekly_lms_logins, 6) AS weekly_lms_logins,
    coalesce(unmet_need_usd, 5000) AS unmet_need_usd,
    coalesce(distance_from_home_mi, 100) AS distance_from_home_mi,
    coalesce(first_term_gpa, 2.8) AS first_term_gpa
"""

REQUESTS_CTE = f"""
    requests AS (
        SELECT DISTINCT *,
               (major IS NULL)::INT + 8 - list_count([first_gen, {NUMERIC_COLUMNS}]) AS n_defaulted
        FROM scoring_requests
    )
"""


def build_scoring_ctes(source_table: str, key: str) -> str:
    """Build the ``effects`` (per ``key`` and feature) and ``risks`` CTEs for the saved model."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in NUMERIC_COLUMNS.split(", ")
    )
    return f"""
    effects AS (
        SELECT {key}, t.feature, sum(t.weight * (
                   CASE t.feature WHEN 'intercept' THEN 1
                                  WHEN 'major' THEN (major = t.category)::INT
                                  WHEN 'first_gen' THEN (first_gen::VARCHAR = t.category)::INT
                                  {numeric_cases} END - t.center) / t.spread) AS effect
        FROM (SELECT {key}, {FEATURES_WITH_DEFAULTS}, unnest((SELECT list(m) FROM model_terms m)) AS t
              FROM {source_table})
        GROUP BY ALL
    ),
    risks AS (
        SELECT {key}, 1 / (1 + exp(sum(effect ORDER BY feature))) AS risk FROM effects GROUP BY ALL
    )
    """
