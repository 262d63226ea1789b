"""State tables for streaming aggregations: an order line changelog and additive totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, stack, struct
from pyspark.sql.types import StructType

from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.history import prune_history
from tillhouse.sources.schemas import INT, LINE_KEY, ORDER_FEED, MESSAGE_ORDER_COLUMNS
from tillhouse.sources.store import Load, Snapshot


@dataclass(frozen=True)
class OrderLineChangelog:
    """A changelog that tracks the earliest-sent message for each order line.

    A message is logged with ``sign`` 1 when it is the earliest seen for its line, and retracted
    with -1 if an earlier one arrives late. A sum weighted by ``sign`` gives the deduplicated
    totals. ``payload`` lists the feed columns to store.
    """

    name: str
    payload: tuple[str, ...]

    @property
    def feed_columns(self) -> tuple[str, ...]:
        return (*LINE_KEY, *MESSAGE_ORDER_COLUMNS, *self.payload)

    @property
    def schema(self) -> StructType:
        return StructType([ORDER_FEED[name] for name in self.feed_columns]).add(
            "sign", INT
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read_or_empty(self.name, self.schema)

    def advance(
        self, load: Load, messages: DataFrame, loaded_keys: DataFrame | None = None
    ) -> DataFrame:
        """Append and return the changes from a batch, excluding the lines in ``loaded_keys``."""

        def compute_changes() -> DataFrame:
            changes = self._changes(self.read(load), messages)
            if loaded_keys is None:
                return changes
            existing_keys = prune_history(loaded_keys, messages, *LINE_KEY).distinct()
            return changes.join(existing_keys, list(LINE_KEY), "left_anti")

        return load.append(self.name, compute_changes)

    def _changes(self, changelog: DataFrame, messages: DataFrame) -> DataFrame:
        message = struct(*MESSAGE_ORDER_COLUMNS, *self.payload)
        incoming = messages.select(*LINE_KEY, message.alias("message"))
        existing = prune_history(changelog, messages, *LINE_KEY).select(
            *LINE_KEY, message.alias("logged")
        )
        lines = (
            union_all([incoming, existing])
            .groupBy(*LINE_KEY)
            .agg(F.min("message").alias("message"), F.min("logged").alias("logged"))
        )
        changed_lines = lines.filter(
            isnull("logged") | (col("message") < col("logged"))
        )
        insert_and_retract = stack(lit(2), "message", lit(1), "logged", lit(-1)).alias(
            "message", "sign"
        )
        changes = changed_lines.select(*LINE_KEY, insert_and_retract).filter(
            isnotnull("message")
        )
        return changes.select(*LINE_KEY, "message.*", "sign")


@dataclass(frozen=True)
class AggregateState:
    """Additive measures per group. Grouping by hour, day or file keeps the table small."""

    name: str
    by: Sequence[str]
    schema: StructType

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read_or_empty(self.name, self.schema)

    def add(self, load: Load, increments: DataFrame) -> None:
        """Add ``increments`` to the stored totals, dropping groups whose measures are all zero."""
        measures = [field for field in self.schema if field.name not in self.by]
        sums = {
            field.name: zero_if_null(F.sum(field.name)).cast(field.dataType)
            for field in measures
        }
        combined = union_all([self.read(load), increments])
        totals = combined.groupBy(*self.by).agg(*alias_columns(sums))
        load.write(
            self.name, lambda: totals.filter(any_of(col(name) != 0 for name in sums))
        )
