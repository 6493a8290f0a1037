"""Project-wide defaults. Functions that use a default also accept an argument to override it."""

# Models are trained on earlier entry years and evaluated on this one.
HOLDOUT_YEAR = 2023

# Random seed for folds, random forests, hyperparameter search, shuffling and resampling.
SEED = 23

# Candidate outreach budgets and the planned budget, as fractions of a cohort advisors can contact.
BUDGETS = (0.05, 0.10, 0.15, 0.20, 0.30)
OUTREACH_SHARE = 0.20

# Risk quantile at or above which a student is flagged in group comparisons.
FLAG_QUANTILE = 0.80

# Number of students on the short list that advisors call first.
SHORT_LIST_LENGTH = 20

# Decimal places for published ROC AUC and PR AUC, and for published rates and risk scores.
AUC_DECIMALS = 4
RATE_DECIMALS = 3

# Values for a typical student, used to impute features missing from a scoring request.
FEATURE_DEFAULTS = {
    "major": "Business",
    "age": 19,
    "first_gen": 0,
    "hs_gpa": 3.2,
    "credits_attempted": 15,
    "weekly_lms_logins": 6,
    "unmet_need_usd": 5000,
    "distance_from_home_mi": 100,
    "first_term_gpa": 2.8,
}
