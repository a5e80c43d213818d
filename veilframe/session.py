"""Create a Spark session and manage its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from veilframe.functions.keyed import KEY_PATTERN, new_secret

# Spark redacts the value of any setting with "secret" in its name.
SECRET_SETTING = "spark.veilframe.secret"

REDACTION_SETTING = "spark.sql.redaction.string.regex"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Redact keys derived from seeds and secrets in query plan output and event logs.
    REDACTION_SETTING: KEY_PATTERN,
    # Enlarge the codegen cache so jobs with many small steps don't keep recompiling the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "veilframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_or_create_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret, generating a session-scoped one if none is set."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, new_secret())
    return spark.conf.get(SECRET_SETTING)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def redact_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Redact derived keys from query plans logged within the context. Works with any session."""
    patterns = filter(None, [spark.conf.get(REDACTION_SETTING, None), KEY_PATTERN])
    return session_settings(spark, {REDACTION_SETTING: "|".join(patterns)})
