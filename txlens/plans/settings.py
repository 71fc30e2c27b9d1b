"""Temporary Spark session configuration."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
# Number of active contexts using each (session ID, config key).
_ref_counts: Counter[tuple[str, str]] = Counter()


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any `settings` not already set on the session, until the last context using them in any thread exits."""
    session_id = spark._jsparkSession.sessionUUID()
    acquired_keys = []
    try:
        with _lock:
            for key, value in settings.items():
                if (session_id, key) in _ref_counts or spark.conf.get(
                    key, None
                ) is None:
                    spark.conf.set(key, value)
                    _ref_counts[session_id, key] += 1
                    acquired_keys.append(key)
        yield
    finally:
        with _lock:
            for key in acquired_keys:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    del _ref_counts[session_id, key]
                    spark.conf.unset(key)
