"""Build the staging table: validate raw records, parse dates and derive delivery times."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, get, lit, when

from tillhouse.functions.amounts import finite_or_null, zero_if_null
from tillhouse.functions.dates import date_column
from tillhouse.functions.records import parse_field, detect_record_error, split_record
from tillhouse.operators.frames import materialize
from tillhouse.sources.inputs import with_line_no, with_read_order
from tillhouse.sources.schemas import (
    AMOUNT_TYPES,
    DATE_COLUMNS,
    EXPORTER_COLUMNS,
    ORDER_LINES,
    STAGING,
    TEXT,
)

ACCEPTED, SKIPPED = "accepted", "skipped"
HEADER_PREFIX = "row_id,"
SOURCE_POSITION_COLUMNS = ("file_name", "line_no")

# Exporter-specific columns are dropped, so they accept any string.
_FIELD_TYPES = {
    field.name: TEXT if field.name in EXPORTER_COLUMNS else field.dataType
    for field in ORDER_LINES
}
_STAGED_FIELDS = [name for name in ORDER_LINES.names if name not in EXPORTER_COLUMNS]


def stage(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the flat source table without dropping any rows.

    Parse dates (null if invalid), replace NaN and infinite amounts with null, and add
    ``delivery_time``. Columns outside the staging schema, including exporter-specific ones, are
    dropped unless listed in ``keep``. Text values are left unchanged.
    """
    typed_lines = lines.withColumns(
        {
            **{name: date_column(lines, name) for name in DATE_COLUMNS},
            **{name: finite_or_null(col(name)) for name in AMOUNT_TYPES},
        }
    )
    return typed_lines.withColumn(
        "delivery_time", datediff("ship_date", "order_date")
    ).select(*STAGING.names, *keep)


@dataclass(frozen=True)
class ParsedCsvRecords:
    """CSV export records, validated and parsed once and reused for every output."""

    judged: DataFrame

    @classmethod
    def of(cls, raw_lines: DataFrame, parse: bool = True) -> ParsedCsvRecords:
        """Validate raw CSV lines and optionally parse their fields.

        With ``parse=False``, only :meth:`faulty` and :meth:`skipped` are available.
        """
        lines = with_read_order(raw_lines).withColumn(
            "verdict", _get_validation_status()
        )
        is_accepted = col("verdict") == ACCEPTED
        raw_text = col("raw_text")
        fields = when(is_accepted, split_record(raw_text))
        split_lines = lines.withColumns(
            {"fields": fields, "raw_text": when(~is_accepted, raw_text)}
        )
        parsed_columns = (
            _parse_field(col("fields"), name) for name in _STAGED_FIELDS if parse
        )
        return cls(materialize(split_lines.select(*lines.columns, *parsed_columns)))

    def accepted(self, with_position: bool = False) -> DataFrame:
        """Return valid records as rows of the flat source table, with dates still as strings."""
        valid_records = self.judged.filter(col("verdict") == ACCEPTED)
        if with_position:
            return with_line_no(valid_records, self.judged).select(
                *_STAGED_FIELDS, *SOURCE_POSITION_COLUMNS
            )
        return valid_records.select(_STAGED_FIELDS)

    def skipped(self) -> DataFrame:
        """Return the headers and empty lines."""
        return self.judged.filter(col("verdict") == SKIPPED)

    def faulty(self) -> DataFrame:
        """Return invalid records with their source position and rejection reason."""
        invalid_records = self.judged.filter(~col("verdict").isin(ACCEPTED, SKIPPED))
        reason = col("verdict").alias("reason")
        return with_line_no(invalid_records, self.judged).select(
            *SOURCE_POSITION_COLUMNS, reason, "raw_text"
        )

    def file_tally(self) -> DataFrame:
        """Count accepted, rejected and skipped records and sum the accepted quantity per file."""
        status = col("verdict")
        return self.judged.groupBy("file_name").agg(
            count_if(status == ACCEPTED).alias("accepted"),
            count_if(~status.isin(ACCEPTED, SKIPPED)).alias("rejected"),
            count_if(status == SKIPPED).alias("skipped"),
            F.sum(zero_if_null("quantity")).alias("accepted_quantity"),
        )


def _get_validation_status() -> Column:
    """Return ``skipped`` for an empty line or header, otherwise the first error or ``accepted``."""
    raw_text = col("raw_text")
    skipped_status = when(
        (raw_text == "") | raw_text.startswith(HEADER_PREFIX), SKIPPED
    )
    return coalesce(
        skipped_status,
        detect_record_error(raw_text, list(_FIELD_TYPES.values())),
        lit(ACCEPTED),
    )


def _parse_field(fields: Column, name: str) -> Column:
    return parse_field(
        get(fields, ORDER_LINES.names.index(name)), _FIELD_TYPES[name]
    ).alias(name)
