"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from cohortwatch.plans.shared_sql import (
    CURRENT_RECORDS,
    REQUESTS_CTE,
    RETENTION_PCT,
    SCORES_CTE,
    build_scoring_ctes,
)

_SCORED_CTE = f"""
    {REQUESTS_CTE}, {build_scoring_ctes("requests", "request_id")},
    scored AS (SELECT * FROM requests JOIN risks USING (request_id))
"""

RECORDED_SCORES = (
    f"WITH {_SCORED_CTE} SELECT request_id, student_id, requested_at, risk FROM scored"
)

LATEST_STUDENT_RISKS = f"""
    WITH {_SCORED_CTE}
    SELECT student_id, request_id, requested_at, risk
    FROM scored WHERE student_id IS NOT NULL AND requested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

DAILY_RISKS = f"""
    WITH {_SCORED_CTE}
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day,
           coalesce(first_gen, 0) AS first_gen, count(*) AS n_requests,
           count(*) FILTER (n_defaulted > 0) AS n_incomplete, avg(risk) AS mean_risk
    FROM scored WHERE requested_at IS NOT NULL GROUP BY 1, 2
"""

RETENTION_AFTER_UPDATES = f"""
    SELECT entry_cohort, count(*) AS cohort_size, {RETENTION_PCT} AS retention_pct
    FROM ({CURRENT_RECORDS}) GROUP BY entry_cohort
"""

SHORTLISTS_BY_COHORT = f"""
    WITH {SCORES_CTE}
    SELECT model_name, student_id, entry_cohort,
           row_number() OVER (
               PARTITION BY model_name, entry_cohort ORDER BY risk DESC, student_id
           )::INT AS list_rank,
           major, risk
    FROM scores QUALIFY list_rank <= 20
"""

THRESHOLD_CROSSINGS = f"""
    WITH records AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY updated_at NULLS FIRST, update_id) AS place
        FROM (SELECT * FROM students UNION BY NAME SELECT * FROM student_updates)
    ),
    {build_scoring_ctes("records", "place")},
    compared AS (
        SELECT *, lag(risk) OVER (PARTITION BY student_id ORDER BY place) AS previous_risk,
               quantile_cont(risk, 0.8) FILTER (
                   update_id IS NULL AND entry_cohort = 2023 AND retained_to_year2 IN (0, 1)
               ) OVER () AS threshold
        FROM records JOIN risks USING (place)
    )
    SELECT update_id, student_id, updated_at, major, previous_risk, risk, threshold
    FROM compared
    WHERE update_id IS NOT NULL AND retained_to_year2 IS NULL AND risk >= threshold
      AND coalesce(previous_risk < threshold, true)
"""
