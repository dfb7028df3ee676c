"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickflow.plans import activity, clickstream, exports, streams

_MODULES = (clickstream, exports, activity, streams)

# Table readers that share the (spark, data_dir) signature but are not jobs.
_READERS = {"click_events", "messages"}

# Jobs whose name differs from their function's.
_RENAMED = {"probe_records_per_interval": streams.probe_records_per_interval_stream,
            "feed_lines_to_topic": streams.feed_lines_to_topic}


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``(spark, data_dir)`` function of a job."""
    if name in _RENAMED:
        return _RENAMED[name]
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")


def names() -> list[str]:
    """All public job names."""
    found = set(_RENAMED)
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.startswith("_") or attr in _READERS or not callable(value) or getattr(value, "__module__", "") != module.__name__:
                continue
            code = getattr(value, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                found.add(attr)
    return sorted(found)
