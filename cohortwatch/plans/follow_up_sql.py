"""DuckDB reference query for the early-warning audit."""

from cohortwatch.plans.shared_sql import (
    CURRENT_RECORDS,
    REQUESTS_CTE,
    build_scoring_ctes,
)

WARNINGS_BY_MONTH = f"""
    WITH {REQUESTS_CTE}, {build_scoring_ctes("requests", "request_id")},
    outcomes AS (
        SELECT student_id, 1 - now.retained_to_year2 AS dropout, min(u.updated_at) AS outcome_at
        FROM ({CURRENT_RECORDS}) now JOIN student_updates u USING (student_id)
        WHERE now.retained_to_year2 IN (0, 1) AND u.retained_to_year2 IN (0, 1)
          AND student_id NOT IN (SELECT student_id FROM students WHERE retained_to_year2 IN (0, 1))
        GROUP BY ALL
    ),
    counted AS (
        SELECT date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS request_month,
               dropout, risk, (epoch_us(outcome_at) - epoch_us(requested_at)) / 864e8 AS lead_days
        FROM requests JOIN risks USING (request_id) JOIN outcomes USING (student_id)
        WHERE requested_at < outcome_at
        QUALIFY row_number() OVER (
            PARTITION BY student_id, request_month ORDER BY requested_at DESC, request_id DESC) = 1
    ),
    pairs AS (
        SELECT request_month, avg((sign(gone.risk - stayed.risk) + 1) / 2) AS roc_auc
        FROM counted gone JOIN counted stayed USING (request_month)
        WHERE gone.dropout = 1 AND stayed.dropout = 0 GROUP BY ALL
    )
    SELECT request_month, count(*) AS n, sum(dropout)::BIGINT AS n_dropouts, avg(risk) AS mean_risk,
           roc_auc, avg(lead_days) FILTER (dropout = 1) AS mean_lead_days
    FROM counted LEFT JOIN pairs USING (request_month) GROUP BY ALL
"""
