"""Decoding received CSV lines into typed record fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+\z"
_BAD = "_bad_record"
# A field wrapped in double quotes with no quote or comma inside.
_WRAPPED_FIELD = r'(^|,)"([^",]*)"(?=,|\z)'
# More fields than any record has, yet fewer than make the CSV parser fail the job.
_MOST_FIELDS = 20_000


def csv_fields(line: Column, stripped: Column, n: int) -> Column:
    """Struct of ``n`` text fields plus a marker that is non-null when the field count is wrong.

    ``stripped`` is ``strip_wrapping_quotes(line)`` and column ``_parts`` its
    split on commas, both computed once in earlier projections.  Most lines hold no quote except around whole fields; for them
    the line is split on commas in generated code.  Lines with a quote inside a
    field (for example a quoted comma) go through Spark's CSV parser instead.
    Both paths give the same fields.
    """
    names = [f"f{i}" for i in range(n)]
    parts = F.col("_parts")
    fast = F.struct(*[F.try_element_at(parts, F.lit(i + 1)).alias(names[i]) for i in range(n)],
                    F.when(F.size(parts) != n, line).alias(_BAD))
    ddl = ", ".join(f"`{name}` string" for name in names) + f", `{_BAD}` string"
    parsed = F.from_csv(_parseable(line), ddl, {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _BAD,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1",
        "escape": '"',
    })
    return F.when(~F.coalesce(stripped.contains('"'), F.lit(False)), fast).otherwise(parsed)


def _parseable(line: Column) -> Column:
    """The line, cut short if it has so many fields that the parser would give up.

    What is left of such a line still has too many fields to be a record.
    Commas inside quoted fields don't count, so a long text field stays whole.
    """
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^|,)"[^"]*"(?=,|\z)', "$1")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    many = (F.length(line) > _MOST_FIELDS) & (fields > _MOST_FIELDS)
    return F.when(many, F.substring_index(line, ",", _MOST_FIELDS)).otherwise(line)


def strip_wrapping_quotes(line: Column) -> Column:
    """The line with the quotes around whole fields removed."""
    return F.regexp_replace(line, _WRAPPED_FIELD, "$1$2")


def typed_fields(line: Column, fields_struct: Column,
                 fields: list[tuple[str, T.DataType]]) -> tuple[Column, Column]:
    """Typed record struct and validity flag from the text fields of ``csv_fields``.

    A line is valid when it has exactly ``len(fields)`` fields and every
    integer field is an optional '-' and decimal digits that fit its type.
    Empty text fields become null; other text is kept exactly.
    """
    typed = []
    checks = [line.isNotNull(), fields_struct[_BAD].isNull()]
    for i, (name, dtype) in enumerate(fields):
        raw = fields_struct[f"f{i}"]
        if isinstance(dtype, T.StringType):
            typed.append(F.when(raw != "", raw).alias(name))
        else:
            value = F.when(raw.rlike(_INTEGER_TEXT), raw).try_cast(dtype)
            typed.append(value.alias(name))
            checks.append(F.coalesce(value.isNotNull(), F.lit(False)))
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    return F.struct(*typed), F.coalesce(valid, F.lit(False))


def decode_csv_lines(df: DataFrame, line: str, fields: list[tuple[str, T.DataType]],
                     record: str = "_rec", valid: str = "_valid") -> DataFrame:
    """Add a typed ``record`` struct and a ``valid`` flag decoded from column ``line``.

    Each line is read as one CSV record: fields are comma-separated and may be
    wrapped in double quotes, which are removed; a quoted comma stays inside
    its field.  The work is staged over three projections so that every step
    is computed once per row (the optimizer does not merge a projection whose
    costly expressions are used more than once).  Works the same on a batch or
    a streaming frame.
    """
    c = F.col(line)
    staged = df.withColumn("_stripped", strip_wrapping_quotes(c))
    staged = staged.withColumn("_parts", F.split(F.col("_stripped"), ",", -1))
    staged = staged.withColumn("_fields", csv_fields(c, F.col("_stripped"), len(fields)))
    rec, ok = typed_fields(c, F.col("_fields"), fields)
    return staged.withColumn(record, rec).withColumn(valid, ok).drop("_stripped", "_parts", "_fields")
