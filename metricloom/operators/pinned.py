"""Join per-group summaries, such as means or bounds, back to their detail rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.sources.scratch import materialize

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20
SALTS = 8


@dataclass(frozen=True)
class Pinned:
    """A materialized summary that stays consistent across reuse and task retries."""

    rows: DataFrame
    is_small: bool

    def select(self, *columns: Column | str) -> "Pinned":
        """Project the summary onto the given columns."""
        return Pinned(self.rows.select(*columns), self.is_small)

    def join_to(
        self, details: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Add the summary's columns to ``details`` using an 'inner' or 'left' join.

        A small summary is broadcast. For a large one the join keys are salted, which spreads a hot
        key over several tasks and still lets adaptive query execution split those further.
        """
        if self.is_small:
            return details.join(F.broadcast(self.rows), list(on), how)
        salted = details.withColumn("_salt", F.spark_partition_id() % SALTS)
        replicated = self.rows.withColumn("_salt", F.explode(F.lit(list(range(SALTS)))))
        return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def materialize_summary(summary: DataFrame) -> Pinned:
    """Materialize a summary in memory if it fits the broadcast limits, otherwise in a table."""
    head = summary.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_BYTES:
        return Pinned(materialize(summary), is_small=False)
    return Pinned(
        summary.sparkSession.createDataFrame(head, summary.schema), is_small=True
    )
