"""DuckDB reference queries for the retention reports."""

from cohortwatch.plans.intake_sql import STUDENTS_AFTER_CSV
from cohortwatch.plans.shared_sql import (
    RETENTION_PCT,
    round_half_away_sql,
    round_half_even_sql,
)

HEADLINE_FIGURES = f"""
    SELECT count(*) AS n_students, count(retained_to_year2) AS n_labelled,
           avg(retained_to_year2) AS retention_rate, format('{{:,}}', count(*)) AS students_text,
           printf('%.1f%%', {round_half_even_sql("100 * sum(retained_to_year2)", "n_labelled", 1)})
               AS retention_text
    FROM students
"""

RETENTION_BY_COHORT = f"""
    SELECT entry_cohort, count(*) AS cohort_size, {RETENTION_PCT} AS retention_pct
    FROM students GROUP BY entry_cohort ORDER BY entry_cohort
"""

RETENTION_BY_FIRST_GEN = f"""
    SELECT first_gen, if(first_gen = 1, 'First-gen', 'Continuing-gen') AS student_type,
           count(*) AS n, {RETENTION_PCT} AS retention_pct
    FROM students GROUP BY first_gen ORDER BY retention_pct DESC, first_gen
"""

ENGAGEMENT_TILES = """
    SELECT student_id, weekly_lms_logins,
           ntile(4) OVER (ORDER BY weekly_lms_logins, student_id)::INT AS engagement_quartile
    FROM students
"""

RETENTION_BY_ENGAGEMENT = f"""
    SELECT engagement_quartile, min(t.weekly_lms_logins) AS min_logins,
           max(t.weekly_lms_logins) AS max_logins, {RETENTION_PCT} AS retention_pct
    FROM ({ENGAGEMENT_TILES}) t JOIN students USING (student_id) GROUP BY 1 ORDER BY 1
"""

HIGHEST_DROPOUT_MAJORS = f"""
    SELECT row_number() OVER (ORDER BY dropout_pct DESC, major)::INT AS place, *
    FROM (SELECT major, count(*) AS n,
                 {round_half_away_sql("100 * sum(1 - retained_to_year2)", "count(retained_to_year2)", 1)}
                     AS dropout_pct
          FROM students GROUP BY major)
    WHERE n >= 100 QUALIFY place <= 5
"""

MAJORS_BY_RETENTION = f"""
    SELECT row_number() OVER (ORDER BY retention_pct DESC, major) AS place, *
    FROM (SELECT major, count(*) AS n, {RETENTION_PCT} AS retention_pct FROM students GROUP BY 1)
"""

_GPA_MILLIONTHS = "sum(round(first_term_gpa * 1e6)::HUGEINT)"

OUTCOME_PROFILE = f"""
    SELECT retained_to_year2, if(retained_to_year2 = 1, 'Retained', 'Dropped') AS outcome,
           {round_half_away_sql("sum(unmet_need_usd)", "count(unmet_need_usd)", 0)} AS avg_unmet_need_usd,
           {round_half_away_sql(_GPA_MILLIONTHS, "1000000 * count(first_term_gpa)", 2)} AS avg_first_term_gpa
    FROM students GROUP BY retained_to_year2
"""

ENGAGEMENT_CONTRAST = """
    SELECT count(*) FILTER (weekly_lms_logins <= 3) AS n_low,
           count(*) FILTER (weekly_lms_logins >= 9) AS n_high,
           avg(retained_to_year2) FILTER (weekly_lms_logins <= 3) AS low_retention,
           avg(retained_to_year2) FILTER (weekly_lms_logins >= 9) AS high_retention,
           high_retention > low_retention AS signal_present
    FROM students
"""

SEGMENT_CUBE = """
    SELECT grouping(entry_cohort, major, first_gen)::INT AS rolled_up,
           entry_cohort, major, first_gen, count(*) AS n,
           100 * avg(retained_to_year2) AS retention_pct,
           avg(unmet_need_usd) AS avg_unmet_need_usd, avg(first_term_gpa) AS avg_first_term_gpa
    FROM students GROUP BY CUBE (entry_cohort, major, first_gen) HAVING n > 0
"""

STUDENT_SEGMENTS = """
    SELECT student_id, if(first_gen = 1, 'First-gen', 'Continuing-gen') AS student_type,
           CASE WHEN first_term_gpa > 4 THEN NULL
                WHEN first_term_gpa > 3.5 THEN '(3.5, 4.0]'
                WHEN first_term_gpa > 3 THEN '(3.0, 3.5]'
                WHEN first_term_gpa > 2.5 THEN '(2.5, 3.0]'
                WHEN first_term_gpa > 2 THEN '(2.0, 2.5]'
                WHEN first_term_gpa > 0 THEN '(0.0, 2.0]' END AS gpa_band,
           'Q' || (1 + (weekly_lms_logins > edges[1])::INT + (weekly_lms_logins > edges[2])::INT
                     + (weekly_lms_logins > edges[3])::INT) AS engagement_band
    FROM (SELECT *, quantile_cont(weekly_lms_logins, [0.25, 0.5, 0.75]) OVER () AS edges
          FROM students)
"""

DASHBOARD_SERIES = f"""
    SELECT panel, segment, count(*) AS n, 100 * avg(retained_to_year2) AS retention_pct
    FROM (SELECT retained_to_year2, gpa_band, engagement_band AS engagement_quartile,
                 if(first_gen IS NULL, NULL, student_type) AS first_gen,
                 entry_cohort::VARCHAR AS entry_cohort
          FROM ({STUDENT_SEGMENTS}) JOIN students USING (student_id))
    UNPIVOT (segment FOR panel IN (gpa_band, first_gen, engagement_quartile, entry_cohort))
    GROUP BY panel, segment
"""

_PANEL_QUERY_PREFIX = f"SELECT * FROM ({DASHBOARD_SERIES}) WHERE panel ="

GPA_BAND_SERIES = f"{_PANEL_QUERY_PREFIX} 'gpa_band'"
FIRST_GEN_SERIES = f"{_PANEL_QUERY_PREFIX} 'first_gen'"
ENGAGEMENT_SERIES = f"{_PANEL_QUERY_PREFIX} 'engagement_quartile'"
ENTRY_COHORT_SERIES = f"{_PANEL_QUERY_PREFIX} 'entry_cohort'"

_OVERVIEW = f"SELECT count(*) AS n, {RETENTION_PCT} AS retention_pct FROM students"

_FIGURES = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {segment}::VARCHAR AS segment, '{measure}' AS measure,"
    f" {measure}::DOUBLE AS value FROM ({query})"
    for report, query, segment, *measures in (
        ("overview", _OVERVIEW, "'all'", "n", "retention_pct"),
        ("Q1", RETENTION_BY_COHORT, "entry_cohort", "cohort_size", "retention_pct"),
        ("Q2", RETENTION_BY_FIRST_GEN, "first_gen", "n", "retention_pct"),
        (
            "Q3",
            RETENTION_BY_ENGAGEMENT,
            "engagement_quartile",
            "min_logins",
            "max_logins",
        ),
        ("Q3", RETENTION_BY_ENGAGEMENT, "engagement_quartile", "retention_pct"),
        ("Q4", HIGHEST_DROPOUT_MAJORS, "major", "n", "dropout_pct"),
        (
            "Q5",
            OUTCOME_PROFILE,
            "retained_to_year2",
            "avg_unmet_need_usd",
            "avg_first_term_gpa",
        ),
    )
    for measure in measures
)

REPORT_FIGURES = f"""
    WITH cohort_file AS ({STUDENTS_AFTER_CSV})
    SELECT * FROM (WITH students AS (SELECT * FROM cohort_file) {_FIGURES})
"""
