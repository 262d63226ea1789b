"""Strict validation and parsing of one CSV record per row.

Spark's CSV reader silently repairs stray quotes and short records. Loads must reject them
with a reason, so records are validated with regular expressions instead. A valid record needs
only one regex match, and only valid records are split into fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_TEXT = r'[^"]*(?:""[^"]*)*+'
_UNQUOTED_TEXT = r'[^",]*'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_FIELD_CONTENT = f'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_MAX_VALUE_BY_TYPE = {IntegerType(): 2**31 - 1, LongType(): 2**63 - 1}


def detect_record_error(record: Column, field_types: Sequence[DataType]) -> Column:
    """Return the first error among ``bad_quotes``, ``field_count`` and ``bad_number``, or null.

    A numeric field must be empty or a plain number that fits its type, with no whitespace,
    plus sign or exponent.
    """

    def matches(pattern: str) -> Column:
        return record.rlike(rf"\A{pattern}\z")

    return (
        when(matches(",".join(map(_typed_field_pattern, field_types))), None)
        .when(~matches(f"{_FIELD}(?:,{_FIELD})*+"), "bad_quotes")
        .when(~matches(",".join([_FIELD] * len(field_types))), "field_count")
        .otherwise("bad_number")
    )


def split_record(record: Column) -> Column:
    """Split a valid record into fields, stripping their enclosing quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field from :func:`split_record` as ``data_type``, returning null if it is empty."""
    is_string = data_type == StringType()
    value = (
        replace(field, lit('""'), lit('"')) if is_string else field.try_cast(data_type)
    )
    return when(field != "", value)


def _typed_field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _FIELD
    if data_type == DoubleType():
        number_pattern = _DECIMAL
    else:
        max_value = _MAX_VALUE_BY_TYPE[data_type]
        number_pattern = f"{_bounded_integer_pattern(max_value)}|-{_bounded_integer_pattern(max_value + 1)}"
    # The atomic group prevents backtracking over leading zeros when a later field fails to match.
    return f'(?>(?:{number_pattern}|"(?:{number_pattern})?"|)(?![^,]))'


def _bounded_integer_pattern(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``.

    A match has fewer digits, has a smaller digit after a common prefix, or equals ``max_value``.
    """
    digits = str(max_value)
    smaller_patterns = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(smaller_patterns)}|{digits})"
