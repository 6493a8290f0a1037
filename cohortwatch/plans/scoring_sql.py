"""DuckDB reference queries for the scoring jobs."""

from cohortwatch.plans.shared_sql import (
    REQUESTS_CTE,
    FEATURES_WITH_DEFAULTS,
    build_scoring_ctes,
)

IMPUTED_REQUESTS = f"""
    WITH {REQUESTS_CTE}
    SELECT request_id, {FEATURES_WITH_DEFAULTS}, n_defaulted::INT AS n_defaulted FROM requests
"""

REQUEST_RISKS = f"""
    WITH {REQUESTS_CTE}, {build_scoring_ctes("requests", "request_id")}
    SELECT request_id, student_id, risk, printf('%.1f%%', 100 * risk) AS risk_text
    FROM requests JOIN risks USING (request_id)
"""

RISK_REASONS = f"""
    WITH {REQUESTS_CTE}, {build_scoring_ctes("requests", "request_id")}
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY effect, feature)::INT AS reason_rank,
           feature, -effect AS contribution
    FROM effects WHERE feature <> 'intercept' AND effect < 0 QUALIFY reason_rank <= 3
"""

OPEN_CASE_OUTREACH = f"""
    WITH open_cases AS (SELECT * FROM students WHERE retained_to_year2 IS NULL),
    {build_scoring_ctes("open_cases", "student_id")}
    SELECT student_id, row_number() OVER (ORDER BY risk DESC, student_id) AS list_rank,
           major, first_gen, risk
    FROM open_cases JOIN risks USING (student_id)
    QUALIFY list_rank <= greatest(1, count(*) OVER () // 5)
"""

PROPENSITIES = """
    SELECT student_id, 1 / (1 + exp(-(
               1.9 + 1.7 * (first_term_gpa - 2.5) + 0.9 * (hs_gpa - 3.3)
               + 0.08 * (weekly_lms_logins::DOUBLE - 6) - 0.45 * first_gen::DOUBLE
               - 0.00006 * unmet_need_usd::DOUBLE
               - 0.04 * pow(credits_attempted::DOUBLE - 15, 2) / 3))) AS p_retained
    FROM students
"""
