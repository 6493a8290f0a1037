"""DuckDB reference queries for the evaluation jobs."""

from cohortwatch.plans.outreach_sql import BUDGET_CURVE, RECALL_PARITY
from cohortwatch.plans.shared_sql import HOLDOUT_CTE, round_half_even_sql


def _build_auc_sql(by: str) -> str:
    """Build the query for per-group ROC AUC terms and PR AUC from student-level rows.

    ROC AUC is derived from the dropouts' mid-ranks (Mann-Whitney U).
    """
    return f"""
    WITH {HOLDOUT_CTE}
    SELECT {by}, count(*) AS n, sum(dropout)::BIGINT AS n_dropouts,
           sum(dropout * twice_mid_rank) - n_dropouts * (n_dropouts + 1) AS half_pairs_won,
           2 * n_dropouts * (n - n_dropouts) AS half_pairs,
           avg(share_at_or_above) FILTER (dropout = 1) AS pr_area
    FROM (SELECT *, rank() OVER rising + count(*) OVER rising AS twice_mid_rank,
                 avg(dropout) OVER (PARTITION BY {by} ORDER BY risk DESC) AS share_at_or_above
          FROM holdout WINDOW rising AS (PARTITION BY {by} ORDER BY risk))
    GROUP BY {by}
    """


SCORE_COVERAGE = """
    SELECT model_name, entry_cohort, count(risk) AS n_scored, count(*) - n_scored AS n_failed,
           cohort_size - count(*) AS n_untried, n_scored / cohort_size AS scored_share
    FROM (SELECT DISTINCT * FROM model_scores)
    JOIN (SELECT *, count(*) OVER (PARTITION BY entry_cohort) AS cohort_size FROM students)
        USING (student_id)
    GROUP BY model_name, entry_cohort, cohort_size
"""

ROC_AUC = f"""
    SELECT model_name, n, n_dropouts, {round_half_even_sql("half_pairs_won", "half_pairs", 4)} AS roc_auc
    FROM ({_build_auc_sql("model_name")})
"""

PR_AUC = f"""
    SELECT model_name, n, n_dropouts,
           round_even(round(pr_area * 10000, 8), 0) / 10000 AS pr_auc_dropout
    FROM ({_build_auc_sql("model_name")})
"""

AUC_BY_MAJOR = f"""
    SELECT model_name, major, n, n_dropouts, half_pairs_won / nullif(half_pairs, 0) AS roc_auc,
           pr_area AS pr_auc_dropout
    FROM ({_build_auc_sql("model_name, major")})
"""

BEST_MODEL = f"""
    SELECT model_name AS best_model, roc_auc, count(*) OVER () AS n_models
    FROM ({ROC_AUC}) WHERE roc_auc IS NOT NULL ORDER BY roc_auc DESC, model_name LIMIT 1
"""

ROC_POINTS = f"""
    WITH {HOLDOUT_CTE},
    steps AS (
        SELECT model_name, risk, sum(dropout) AS across, sum(1 - dropout) AS up
        FROM holdout GROUP BY ALL
    ),
    candidates AS (
        SELECT model_name, risk,
               sum(across) OVER rising / nullif(sum(across) OVER whole, 0) AS fpr,
               sum(up) OVER rising / nullif(sum(up) OVER whole, 0) AS tpr,
               row_number() OVER rising = 1
                   OR [across, up] IS DISTINCT FROM lead([across, up]) OVER rising AS kept
        FROM steps
        WINDOW whole AS (PARTITION BY model_name), rising AS (PARTITION BY model_name ORDER BY risk)
    )
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY risk) AS point_no,
           risk AS risk_cutoff, fpr, tpr
    FROM candidates WHERE kept
    UNION ALL
    SELECT model_name, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM candidates GROUP BY model_name
"""

SUMMARY_FIGURES = f"""
    WITH roc AS ({ROC_AUC}),
    winner AS (SELECT model_name FROM roc ORDER BY roc_auc DESC, model_name LIMIT 1),
    figures AS (
        SELECT 'models' AS section, model_name AS item, 'roc_auc' AS measure, roc_auc AS value
        FROM roc
        UNION ALL
        SELECT 'models', model_name, 'pr_auc_dropout', pr_auc_dropout
        FROM ({PR_AUC})
        UNION ALL
        SELECT 'intervention_budget', printf('%.2f', k_frac),
               unnest(['n_contacted', 'precision', 'recall']),
               unnest([n_contacted, "precision", recall])
        FROM ({BUDGET_CURVE}) JOIN winner USING (model_name)
        UNION ALL
        SELECT 'fairness_dropout_recall', group_name, 'recall', recall
        FROM ({RECALL_PARITY}) JOIN winner USING (model_name) WHERE first_gen IN (0, 1)
    )
    SELECT *, (SELECT model_name FROM winner) AS best_model FROM figures
"""
