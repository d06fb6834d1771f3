"""Key and label column names. These columns are never used as model features."""

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
TARGET = "target"

# Distinguishes labelled applications from those to be scored when a table contains both.
SOURCE = "source"
