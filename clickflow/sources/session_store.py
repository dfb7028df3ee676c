"""A stored session table that grows by deliveries of events.

Every delivery adds the gap sessions of its own events to a log, one row per session and product. Where
sessions of several deliveries touch or overlap, they are parts of one session, and are joined when the
table is read. So a delivery costs no more than its own events, and their order does not matter: a late
one may lengthen a session, come before its first event, or join two into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from clickflow.functions.columns import floor_seconds
from clickflow.operators import timeline as tl
from clickflow.operators.sessions import GAP_SECONDS, KEYS, sessionize_by_gap
from clickflow.schemas import CLICK_EVENTS
from clickflow.sources.change_log import ChangeLog

#: Events of one product in one session, and the last of them.
PARTS = StructType([CLICK_EVENTS["userId"], CLICK_EVENTS["category"], StructField("sessionStart", TimestampType()),
                    CLICK_EVENTS["product"], StructField("lastEvent", TimestampType()), StructField("events", LongType())])


def _in_order() -> WindowSpec:
    """Sessions of one key. However busy it is, a delivery has at most one of them in a gap's time."""
    return Window.partitionBy(tl.KEY).orderBy("sessionStart")


class SessionStore:
    """Gap sessions of all events that were added to the store at ``path``."""

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP_SECONDS):
        self.gap = gap
        self.added, self.merged = (ChangeLog(spark, f"{path}/{name}", PARTS) for name in ("added", "merged"))

    def add(self, events: DataFrame, delivery: int | None = None) -> None:
        """Add the sessions of ``events``. A ``delivery`` that is added again under its number, as after
        a failure, counts once. Events without a time are left out."""
        sessions = sessionize_by_gap(events, self.gap, end="last_event")
        self.added.append(sessions.groupBy(*KEYS, F.col("sessionStartTime").alias("sessionStart"), "product").agg(
            F.max("eventTime").alias("lastEvent"), F.count("*").alias("events")), delivery)

    def _parts(self) -> DataFrame:
        """One row per product of every session, after joining the sessions that belong together."""
        merged = max(self.merged.folders(), default=-1)
        stored = self.added.read([n for n in self.added.folders() if n > merged]).union(self.merged.read([merged]))
        rows = stored.select(F.struct(*KEYS).alias(tl.KEY), "sessionStart", "product", "lastEvent", "events")
        spans = rows.groupBy(tl.KEY, "sessionStart").agg(F.max("lastEvent").alias("_last"))
        spans = spans.withColumn("_reach", F.max("_last").over(tl.before(_in_order())))
        apart = F.col("_reach").isNull() | (floor_seconds("sessionStart") - floor_seconds("_reach") > self.gap)
        spans = spans.select(tl.KEY, "sessionStart", F.last(F.when(apart, F.col("sessionStart")), ignorenulls=True)
                             .over(tl.upto(_in_order())).alias("_start"))
        return rows.join(spans, [tl.KEY, "sessionStart"]).groupBy(tl.KEY, F.col("_start").alias("sessionStart"), "product").agg(
            F.max("lastEvent").alias("lastEvent"), F.sum("events").alias("events"))

    def sessions(self) -> DataFrame:
        """One row per session, with the columns of ``session_table``; a session ends when the next
        one of its user and category starts, the last one at its last event."""
        table = self._parts().groupBy(tl.KEY, "sessionStart").agg(
            F.max("lastEvent").alias("lastEvent"), F.sum("events").alias("events"), F.count("product").alias("products"))
        following = F.lead("sessionStart").over(_in_order())
        table = table.withColumn("sessionEnd", F.coalesce(following, "lastEvent"))
        return table.select(*[F.col(tl.KEY)[k].alias(k) for k in KEYS], "sessionStart", "lastEvent", "sessionEnd", "events",
                            "products", (floor_seconds("sessionEnd") - floor_seconds("sessionStart")).alias("durationSeconds"))

    def merge(self) -> None:
        """Store the joined sessions, so that reading no longer goes through all deliveries."""
        last = max(self.added.folders(), default=-1)
        if last > max(self.merged.folders(), default=-1):
            self.merged.append(self._parts().select(*[F.col(tl.KEY)[k].alias(k) for k in KEYS], "sessionStart", "product", "lastEvent", "events"), last)
