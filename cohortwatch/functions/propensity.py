"""Fixed-coefficient retention propensity formula, used as the baseline for trained models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Intercept: the retention log-odds when every feature is at its reference value.
BASE_LOG_ODDS = 1.9

# Formula terms as (feature, weight, reference value, power).
# Each adds weight * (value - reference value) ** power to the log-odds.
FACTORS = (
    ("first_term_gpa", 1.7, 2.5, 1),
    ("hs_gpa", 0.9, 3.3, 1),
    ("weekly_lms_logins", 0.08, 6, 1),
    ("first_gen", -0.45, 0, 1),
    ("unmet_need_usd", -0.00006, 0, 1),
    ("credits_attempted", -0.04 / 3, 15, 2),
)


def retention_log_odds() -> Column:
    """Return the baseline retention log-odds for each row, or null if any input is null."""
    log_odds = lit(BASE_LOG_ODDS)
    for feature, weight, reference, power in FACTORS:
        log_odds += weight * (col(feature).cast("double") - reference) ** power
    return log_odds
