"""SparkSession helpers. The library runs in the caller's session and preserves its configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from threading import Lock

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SETTINGS_LOCK = Lock()


def create_cli_session() -> SparkSession:
    """Get or create the CLI session. Settings from ``spark-submit`` or ``spark-defaults.conf`` take precedence."""
    conf = (
        SparkConf()
        .setIfMissing("spark.app.name", "covercast")
        .setIfMissing("spark.ui.enabled", "false")
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same configuration for use with an ``Observation``.

    In Spark 4.1 an observation makes its session unserializable, which breaks MLlib models trained in that session.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level settings cannot be modified at runtime and already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
