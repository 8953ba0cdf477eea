"""The crime-incident preset: record schemas, vocabularies, feature order and
hyperparameters.

Everything here is data, not logic. The learners and jobs take these values as
parameters, so another table or stream only needs its own preset.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 incident categories; a category's code is its zero-based position.
CATEGORY_NAMES = [
    "FRAUD", "SUICIDE", "SEX OFFENSES FORCIBLE", "LIQUOR LAWS", "SECONDARY CODES",
    "FAMILY OFFENSES", "MISSING PERSON", "OTHER OFFENSES", "DRIVING UNDER THE INFLUENCE",
    "WARRANTS", "ARSON", "SEX OFFENSES NON FORCIBLE", "FORGERY/COUNTERFEITING", "GAMBLING",
    "BRIBERY", "ASSAULT", "DRUNKENNESS", "EXTORTION", "TREA", "WEAPON LAWS", "LOITERING",
    "SUSPICIOUS OCC", "ROBBERY", "PROSTITUTION", "EMBEZZLEMENT", "BAD CHECKS",
    "DISORDERLY CONDUCT", "RUNAWAY", "RECOVERED VEHICLE", "VANDALISM", "DRUG/NARCOTIC",
    "PORNOGRAPHY/OBSCENE MAT", "TRESPASS", "VEHICLE THEFT", "NON-CRIMINAL",
    "STOLEN PROPERTY", "LARCENY/THEFT", "KIDNAPPING", "BURGLARY",
]

# The 10 police districts; code = zero-based position.
DISTRICT_NAMES = [
    "MISSION", "BAYVIEW", "CENTRAL", "TARAVAL", "TENDERLOIN", "INGLESIDE", "PARK",
    "SOUTHERN", "RICHMOND", "NORTHERN",
]

# Weekday names as filed; code = zero-based position (not calendar order).
WEEKDAY_NAMES = ["Wednesday", "Tuesday", "Friday", "Thursday", "Saturday", "Monday", "Sunday"]

DEFAULT_VOCABULARIES = {
    "category": CATEGORY_NAMES,
    "district": DISTRICT_NAMES,
    "weekday": WEEKDAY_NAMES,
}

# Order of the seven numeric features every model sees.
FEATURE_NAMES = ["weekday", "district", "x", "y", "hour", "month", "year"]

# Wire fields of a labelled record, in order, with the names used in tables.
LABELLED_FIELDS = [
    ("feature0", "occurred_at", T.StringType()),
    ("feature1", "category", T.StringType()),
    ("feature2", "description", T.StringType()),
    ("feature3", "weekday", T.StringType()),
    ("feature4", "district", T.StringType()),
    ("feature5", "resolution", T.StringType()),
    ("feature6", "address", T.StringType()),
    ("feature7", "x", T.DoubleType()),
    ("feature8", "y", T.DoubleType()),
]

# Wire fields of an unlabelled record; the same wire name means something else here.
UNLABELLED_FIELDS = [
    ("feature0", "id", T.StringType()),
    ("feature1", "occurred_at", T.StringType()),
    ("feature2", "weekday", T.StringType()),
    ("feature3", "district", T.StringType()),
    ("feature4", "address", T.StringType()),
    ("feature5", "x", T.DoubleType()),
    ("feature6", "y", T.DoubleType()),
]


def wire_schema(fields) -> T.StructType:
    """Struct type of one envelope record, bound by wire field name."""
    return T.StructType([T.StructField(wire, dtype, True) for wire, _, dtype in fields])


LABELLED_RECORD = wire_schema(LABELLED_FIELDS)
UNLABELLED_RECORD = wire_schema(UNLABELLED_FIELDS)

FEED_SCHEMA = "line_id BIGINT, received_at TIMESTAMP_NTZ, value STRING"

MODEL_NAMES = ["nb", "sgd", "pac", "mbk"]


class Hyper:
    """Hyperparameters of the four learners and of the split."""

    seed = "0"              # seed text of the row hash
    holdout_percent = 20    # share of rows held out, in percent
    var_smoothing = 1e-4    # naive Bayes: share of the largest variance added to every variance
    eps_floor = 1e-12       # naive Bayes: smallest variance smoothing
    alpha = 1e-4            # SGD: L2 strength
    sgd_t0 = 1000.0         # SGD: offset of the optimal learning-rate schedule, alpha ** -0.75
    pa_c = 1.0              # passive-aggressive: aggressiveness cap C
    shards = 16             # linear models: shards for parameter mixing
    clusters = 39           # k-means: number of centres
    batch_seconds = 3       # stream: length of a training or scoring batch

    @classmethod
    def as_dict(cls) -> dict:
        return {k: getattr(cls, k) for k in (
            "seed", "holdout_percent", "var_smoothing", "eps_floor", "alpha", "sgd_t0",
            "pa_c", "shards", "clusters", "batch_seconds")}
