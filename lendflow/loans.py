"""The credit-application preset: record schema, column roles and sender rules.

Operators elsewhere take schemas and column lists as arguments; this module
holds the values used for the loan-application data set.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record schema of one application message, in wire order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("person_income", T.IntegerType()),
        T.StructField("person_home_ownership", T.StringType()),
        T.StructField("loan_amnt", T.IntegerType()),
        T.StructField("loan_intent", T.StringType()),
        T.StructField("loan_int_rate", T.DoubleType()),
        T.StructField("loan_percent_income", T.DoubleType()),
        T.StructField("previous_loan_defaults_on_file", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# Column roles used by the feature steps, in slot order.
CATEGORICAL = ["person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
NUMERIC = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]
LABEL = "label"

# Category values the application sender produces, in the sender's list order
# (the order matters for the synthetic generator, which indexes into them).
HOME_OWNERSHIP = ["RENT", "OWN", "MORTGAGE", "OTHER"]
LOAN_INTENT = ["PERSONAL", "EDUCATION", "MEDICAL", "VENTURE", "HOMEIMPROVEMENT", "DEBTCONSOLIDATION"]
PRIOR_DEFAULT = ["Yes", "No"]

# Inclusive value ranges of the numeric fields as the sender produces them.
SENDER_RANGES = {
    "person_income": (12000.0, 72000.0),
    "loan_amnt": (1000.0, 35000.0),
    "loan_int_rate": (10.0, 20.0),
    "loan_percent_income": (0.01, 2.92),
}

# The sender's labelling scorecard: (rule name, points). Every comparison is strict.
#   prior_default        previous_loan_defaults_on_file = 'Yes'   50
#   high_ratio           loan_percent_income > 0.4                25
#   high_rate            loan_int_rate > 15                       15
#   low_income           person_income < 30000                    20
#   renter               person_home_ownership = 'RENT'           10
#   personal_or_medical  loan_intent in ('PERSONAL', 'MEDICAL')    5
SCORECARD_POINTS = [
    ("prior_default", 50),
    ("high_ratio", 25),
    ("high_rate", 15),
    ("low_income", 20),
    ("renter", 10),
    ("personal_or_medical", 5),
]
# A score above this threshold is labelled a default; otherwise noise decides.
DEFAULT_SCORE_THRESHOLD = 60
# Share of non-threshold rows the sender labels as defaults, in percent.
NOISE_PERCENT = 15

# Default learning settings of the incremental trainer.
STEPS_PER_BATCH = 5
LEARNING_RATE = 1.0
L2_ALPHA = 1e-4

# Kafka-style topic schema as a stream source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
