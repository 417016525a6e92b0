"""Temporary overrides of the Spark session configuration."""

from contextlib import contextmanager

from grantbook.plans.ordering import MIN_SLICE_ROWS_CONF

# Force small inputs through the large-input code paths, in a time zone with daylight saving.
CLUSTER_LIKE_CONF = {
    MIN_SLICE_ROWS_CONF: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Berlin",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
