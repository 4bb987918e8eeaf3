"""Quick withdrawals reported while the bus streams.

Whether a "no" follows a "yes" directly can only be told once no earlier message can come in between. So each
micro-batch keeps the messages of the last while, and settles those that are older than the newest by
``LATENESS_US``: by so much, one bus partition may be read ahead of another. What a batch keeps covers a fixed time,
however long the stream runs. Readers add the withdrawals that aren't settled yet, so the
result is complete at any batch, and the same however the stream is cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.flatten import flatten_valid
from rsvpflow.operators.validation import validate_messages
from rsvpflow.operators.withdrawals import HOUR_US, quick_withdrawals
from rsvpflow.streaming.aggregates import start_stream
from rsvpflow.streaming.epochs import BatchLog, CommitLog, batch_folder

LATENESS_US = 600_000_000
FIELDS = ["id", "event_id", "response", "guests"]


@dataclass(frozen=True)
class WithdrawalLog:
    """Withdrawals found so far and the messages that may still make one, under ``root``."""

    root: str
    max_gap_us: int = HOUR_US
    lateness_us: int = LATENESS_US

    @property
    def settled(self) -> BatchLog:
        return BatchLog(f"{self.root}/settled", lambda parts: parts)

    @property
    def commits(self) -> CommitLog:
        return CommitLog(f"{self.root}/commits")

    def _recent(self, spark: SparkSession, epoch: int) -> tuple[DataFrame, int | None]:
        """The messages a batch has seen or kept, and the time up to which it settled them."""
        rows = spark.read.parquet(batch_folder(f"{self.root}/recent", epoch))
        newest = rows.agg(F.unix_micros(F.max("bus_time"))).first()[0]
        return rows, None if newest is None else newest - self.lateness_us

    def write(self, messages: DataFrame, epoch: int) -> None:
        """Add a micro-batch of bus records. Adding it again replaces what it wrote."""
        spark = messages.sparkSession
        rows = flatten_valid(validate_messages(messages, FIELDS), FIELDS).select("bus_time", "bus_partition", "bus_offset", *FIELDS)
        before = None
        if epoch:
            kept, before = self._recent(spark, epoch - 1)
            if before is not None:
                rows = rows.unionByName(kept.where(F.unix_micros("bus_time") > before - self.max_gap_us))
        rows.write.mode("overwrite").parquet(batch_folder(f"{self.root}/recent", epoch))
        rows, until = self._recent(spark, epoch)
        at = F.unix_micros("no_time")
        found = quick_withdrawals(rows, self.max_gap_us).where(F.lit(False) if until is None else at <= until)
        self.settled.write(found if before is None else found.where(at > before), epoch)
        self.commits.record(spark, epoch)

    def read(self, spark: SparkSession) -> DataFrame:
        """All withdrawals of the complete batches."""
        newest = self.commits.newest(spark)
        if newest is None:
            columns = "bus_partition INT, bus_offset BIGINT, id STRING, event_id STRING, yes_time TIMESTAMP, no_time TIMESTAMP, places BIGINT"
            return spark.createDataFrame([], columns)
        rows, until = self._recent(spark, newest)
        pending = quick_withdrawals(rows, self.max_gap_us)
        if until is not None:
            pending = pending.where(F.unix_micros("no_time") > until)
        return self.settled.read(spark, newest).unionByName(pending)


def run_quick_withdrawals(
    messages: DataFrame, log: WithdrawalLog, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Keep ``log`` current while the bus streams."""
    return start_stream(messages.writeStream.foreachBatch(log.write), f"{log.root}/checkpoint", trigger, available_now)
