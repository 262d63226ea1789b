"""Deduplicate and upsert members of the location, product and customer dimensions.

A full build is an upsert into an empty dimension, so full and incremental loads share their rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.frames import is_small, max_surrogate_key, materialize
from tillhouse.operators.history import prune_history
from tillhouse.operators.ordering import with_global_positions
from tillhouse.sources.schemas import LOCATION_COLUMNS, WAREHOUSE_TABLES

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
_INCOMPLETE = "incomplete"


@dataclass(frozen=True)
class Dimension:
    """Rules for deriving a dimension from order lines.

    Conflicts resolve to the smallest combination of ``attributes``, compared in the given order
    with nulls last. Members whose ``required`` attribute is null are excluded.
    """

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]
    required: str | None = None

    @property
    def table(self) -> str:
        return f"wh_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def schema(self) -> StructType:
        return WAREHOUSE_TABLES[self.table]

    def keys(
        self, table: DataFrame, lines: DataFrame
    ) -> dict[tuple[str, ...], DataFrame]:
        """Return a natural-to-surrogate key lookup from ``table``, pruned for ``lines``."""
        key_lookup = table.select(self.key, *self.natural_key)
        return {self.natural_key: prune_history(key_lookup, lines, *self.natural_key)}

    def variants(self, lines: DataFrame) -> DataFrame:
        """Return the line ``count`` for each non-null natural key and attribute combination."""
        keyed_lines = lines.dropna(subset=list(self.natural_key))
        return keyed_lines.groupBy(*self.natural_key, *self.attributes).count()

    def members(self, lines: DataFrame) -> DataFrame:
        """Deduplicate to one row per natural key, adding ``variant_count`` and ``line_count``.

        Counting the variants first uses a hash aggregation, which reduces the rows of a skewed key
        before the sort-based aggregation needed to take the minimum of strings.
        """
        sort_keys = [
            expr for name in self.attributes for expr in (isnull(name), col(name))
        ]
        deduplicated = (
            self.variants(lines)
            .groupBy(*self.natural_key)
            .agg(
                F.min(struct(*sort_keys)).alias("winner"),
                count("*").alias("variant_count"),
                F.sum("count").alias("line_count"),
            )
        )
        attributes = (f"winner.{name}" for name in self.attributes)
        return deduplicated.select(
            *self.natural_key, *attributes, "variant_count", "line_count"
        )


LOCATION = Dimension("location", LOCATION_COLUMNS, ("market2", "region"))
PRODUCT = Dimension(
    "product",
    ("product_id",),
    ("product_name", "sub_category", "category"),
    "product_name",
)
CUSTOMER = Dimension("customer", ("customer_id",), ("customer_name",))
DIMENSIONS = (LOCATION, PRODUCT, CUSTOMER)


class DimensionMerge:
    """An upsert (SCD Type 1) of a batch of order lines into the existing dimension, ``standing``.

    Existing members keep their surrogate key and take the batch's attributes. New members get
    sequential keys after the current maximum, or after ``used_key`` if a fact row references a
    higher key. The join is computed once, on first use.
    """

    def __init__(
        self,
        dimension: Dimension,
        standing: DataFrame,
        lines: DataFrame,
        used_key: int = 0,
    ):
        self.dimension = dimension
        self.standing = standing
        self.lines = lines
        self.used_key = used_key
        self._once = Lock()

    def merged(self) -> DataFrame:
        """Return the full dimension after the upsert."""
        updated = self._matched.filter(col("change") == UPDATED)
        unchanged = self.standing.join(updated, self.dimension.key, "left_anti")
        return unchanged.unionByName(self._members(INSERTED, UPDATED))

    def inserted(self) -> DataFrame:
        """Return only the new members, for insert-only loads."""
        return self._members(INSERTED)

    def changes(self) -> DataFrame:
        """Return the natural key and ``change`` type of each inserted or updated member."""
        changed = self._matched.filter(col("change").isin(INSERTED, UPDATED))
        return changed.select(*self.dimension.natural_key, "change")

    def conflicts(self) -> DataFrame:
        """Return members with conflicting attributes in the batch, with their resolved values."""
        columns = (*self.dimension.natural_key, *self.dimension.attributes)
        conflicting = self._matched.filter(col("variant_count") > 1)
        return conflicting.select(*columns, "variant_count", "line_count")

    def left_out(self) -> DataFrame:
        """Return new natural keys that were not inserted because the required attribute is null."""
        is_new = col(self.dimension.key).isNull()
        incomplete = self._matched.filter((col("change") == _INCOMPLETE) & is_new)
        return incomplete.select(*self.dimension.natural_key, "line_count")

    def sizes(self) -> DataFrame:
        """Return the line ``count`` for each natural key in the batch."""
        return self._matched.select(
            *self.dimension.natural_key, col("line_count").alias("count")
        )

    def _members(self, *change_types: str) -> DataFrame:
        key = self.dimension.key
        new_key = greatest(
            max_surrogate_key(self.standing, key), lit(self.used_key)
        ) + col("position")
        members = self._matched.filter(col("change").isin(*change_types))
        return members.withColumn(key, coalesce(key, new_key)).select(
            self.dimension.schema.names
        )

    @property
    def _matched(self) -> DataFrame:
        with self._once:
            return self._match

    @cached_property
    def _match(self) -> DataFrame:
        dimension = self.dimension
        members = dimension.members(self.lines)
        if not is_small(self.standing):
            # Pruning the dimension rereads the member keys; materialize to avoid a batch rescan.
            members = materialize(members)
        pruned = prune_history(self.standing, members, *dimension.natural_key)
        existing = pruned.withColumn("before", struct(*dimension.attributes))
        joined = members.join(
            existing.drop(*dimension.attributes), list(dimension.natural_key), "left"
        )
        joined = joined.withColumn("change", self._change()).drop("before")
        return with_global_positions(joined, within="change")

    def _change(self) -> Column:
        dimension = self.dimension
        is_incomplete = isnull(dimension.required) if dimension.required else lit(False)
        return (
            when(is_incomplete, _INCOMPLETE)
            .when(isnull(dimension.key), INSERTED)
            .when(struct(*dimension.attributes).eqNullSafe(col("before")), UNCHANGED)
            .otherwise(UPDATED)
        )
