"""DuckDB reference queries for the outreach jobs."""

from cohortwatch.plans.shared_sql import HOLDOUT_CTE, SCORES_CTE, round_half_even_sql

_PER_BUDGET_CTE = """
    per_budget AS (
        SELECT *, place <= greatest(1, floor(share * m)) AS contacted, share::DOUBLE AS k_frac
        FROM (SELECT *, unnest([0.05, 0.10, 0.15, 0.20, 0.30]) AS share FROM holdout)
    )
"""

_THRESHOLD_CTE = """
    with_threshold AS (
        SELECT *, quantile_cont(risk, 0.8) OVER (PARTITION BY model_name) AS threshold,
               max(risk) FILTER (place = m - ceil(0.8 * (m - 1))) OVER (PARTITION BY model_name)
                   <= risk AS flagged
        FROM holdout
    )
"""

SHORTLISTS = f"""
    WITH {SCORES_CTE}
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY s.risk DESC, student_id)::INT
               AS list_rank,
           student_id, major, first_gen, round_even(hs_gpa * 1000, 0) / 1000 AS hs_gpa,
           round_even(first_term_gpa * 1000, 0) / 1000 AS first_term_gpa,
           weekly_lms_logins, unmet_need_usd, round_even(risk * 1000, 0) / 1000 AS risk
    FROM scores s WHERE entry_cohort = 2023 QUALIFY list_rank <= 20
"""

LISTS_BY_MAJOR = f"""
    WITH {SCORES_CTE}
    SELECT model_name, student_id, entry_cohort, major, count(*) OVER department AS group_size,
           row_number() OVER (department ORDER BY risk DESC, student_id) AS major_rank, risk
    FROM scores WINDOW department AS (PARTITION BY model_name, entry_cohort, major)
    QUALIFY major_rank <= greatest(1, group_size // 5)
"""

TOP_FIFTH_FLAGS = f"""
    WITH {HOLDOUT_CTE}
    SELECT model_name, student_id, risk, place AS risk_rank, place <= greatest(1, m // 5) AS flagged
    FROM holdout
"""

THRESHOLD_FLAGS = f"""
    WITH {HOLDOUT_CTE}, {_THRESHOLD_CTE}
    SELECT model_name, student_id, risk, threshold, flagged FROM with_threshold
"""

BUDGET_CURVE = f"""
    WITH {HOLDOUT_CTE}, {_PER_BUDGET_CTE}
    SELECT model_name, k_frac, count(*) FILTER (contacted) AS n_contacted,
           count(*) FILTER (contacted AND dropout = 1) AS n_hits,
           {round_half_even_sql("n_hits", "n_contacted", 3)} AS "precision",
           {round_half_even_sql("n_hits", "greatest(1, sum(dropout))", 3)} AS recall
    FROM per_budget GROUP BY model_name, k_frac
"""

PLANNED_BUDGET = f"SELECT * FROM ({BUDGET_CURVE}) WHERE k_frac = 0.2"

LISTS_FOR_RECALL_TARGETS = f"""
    WITH {HOLDOUT_CTE},
    running AS (
        SELECT *, sum(dropout) OVER (PARTITION BY model_name ORDER BY place)::BIGINT AS hits,
               sum(dropout) OVER (PARTITION BY model_name) AS dropouts
        FROM holdout
    )
    SELECT model_name, target_pct, place AS n_contacted, hits AS n_hits, place / m AS k_frac,
           hits / place AS "precision", risk AS risk_cutoff
    FROM (SELECT *, unnest([25, 50, 75, 90]) AS target_pct FROM running)
    WHERE dropouts > 0 AND 100 * hits >= target_pct * dropouts
    QUALIFY place = min(place) OVER (PARTITION BY model_name, target_pct)
"""

DECILE_GAINS = f"""
    WITH {HOLDOUT_CTE}
    SELECT model_name, decile, count(*) AS n, sum(dropout)::BIGINT AS n_dropouts,
           avg(risk) AS mean_risk, avg(dropout) AS dropout_rate,
           sum(n_dropouts) OVER (PARTITION BY model_name ORDER BY decile)
               / greatest(1, sum(n_dropouts) OVER (PARTITION BY model_name)) AS cumulative_recall
    FROM (SELECT *, ntile(10) OVER (PARTITION BY model_name ORDER BY place)::INT AS decile
          FROM holdout)
    GROUP BY model_name, decile
"""

LIST_OVERLAP = f"""
    WITH {HOLDOUT_CTE},
    lists AS (
        SELECT model_name, list(student_id) AS listed,
               coalesce(list(student_id) FILTER (dropout = 1), []) AS caught
        FROM holdout WHERE place <= greatest(1, m // 5) GROUP BY model_name
    )
    SELECT a.model_name AS model_a, b.model_name AS model_b,
           len(list_intersect(a.listed, b.listed)) AS n_both,
           len(a.listed) - n_both AS n_only_a, len(b.listed) - n_both AS n_only_b,
           len(list_intersect(a.caught, b.caught)) AS dropouts_both,
           len(a.caught) - dropouts_both AS dropouts_only_a,
           len(b.caught) - dropouts_both AS dropouts_only_b
    FROM lists a JOIN lists b ON a.model_name < b.model_name
"""

RECALL_PARITY = f"""
    WITH {HOLDOUT_CTE}, {_THRESHOLD_CTE}
    SELECT model_name, first_gen, if(first_gen = 1, 'first_gen', 'continuing_gen') AS group_name,
           threshold, count(*) FILTER (dropout = 1) AS n_dropouts,
           count(*) FILTER (dropout = 1 AND flagged) AS n_caught,
           {round_half_even_sql("n_caught", "greatest(1, n_dropouts)", 3)} AS recall
    FROM with_threshold WHERE first_gen IS NOT NULL GROUP BY model_name, first_gen, threshold
"""

REACH_BY_BUDGET_AND_GROUP = f"""
    WITH {HOLDOUT_CTE}, {_PER_BUDGET_CTE}
    SELECT model_name, k_frac, first_gen, count(*) AS n, count(*) FILTER (contacted) AS n_contacted,
           count(*) FILTER (dropout = 1) AS n_dropouts,
           count(*) FILTER (contacted AND dropout = 1) AS n_hits, n_contacted / n AS contact_rate,
           n_hits / greatest(1, n_contacted) AS "precision",
           n_hits / greatest(1, n_dropouts) AS recall
    FROM per_budget GROUP BY model_name, k_frac, first_gen
"""
