"""Read manually maintained CSV files with an explicit schema and strict type validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from vitrine.functions.expressions import quote_name

REJECTION = "rejection"
RECORD = "record"

_MALFORMED = "_malformed"

# A quote is escaped by doubling it, and there is no other escape character.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's line-ending detection would rewrite line breaks inside quoted fields, and only inspects the first line
# of a file. Split records on LF instead, then strip the CR of a CRLF from the last field.
_DIALECT_OPTIONS = {
    **_QUOTE_OPTIONS,
    "multiLine": True,
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_NO_TRIM_OPTIONS = {
    **_QUOTE_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Slightly below Spark's column limit. A single record over that limit makes the parser fail the whole file.
_MAX_FIELDS = 20_000

# A record ends at the first line break outside quotes. It is valid if every quoted field ends at its closing quote.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_ANY_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_NEXT_RECORD = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD}){{0,{_MAX_FIELDS}}}+\z"

# Required format for each type. Spark's casts are more lenient and accept padding, "yes", "2024-1", etc.
_TYPE_PATTERNS = {
    IntegralType: r"[+-]?[0-9]+",
    FractionalType: r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    BooleanType: r"(?i:true|false)",
    DateType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    header: bool = True,
    crlf: bool = True,
) -> DataFrame:
    """Read all records from the CSV files at ``path``, mapping fields to ``schema_ddl`` by position.

    Empty lines are skipped, whitespace is preserved and empty fields become null. For a record with the wrong
    number of fields, or a value that is invalid for its type, ``rejection`` holds the reason and ``record``
    holds its text; both are null otherwise. Records end in LF. With ``crlf``, CRLF is also accepted, but
    a trailing CR in the last field's value is lost.
    """
    schema = StructType.fromDDL(schema_ddl)
    raw_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, _MALFORMED)]
    )
    records = spark.read.csv(
        path,
        raw_schema,
        header=header,
        columnNameOfCorruptRecord=_MALFORMED,
        **_DIALECT_OPTIONS,
    )
    raw_columns = [F.col(quote_name(name)) for name in schema.names]
    if crlf:
        raw_columns[-1] = F.regexp_replace(raw_columns[-1], r"\r\z", "")
    fields = [
        (field, F.nullif(value, F.lit(""))) for field, value in zip(schema, raw_columns)
    ]
    malformed = F.regexp_replace(_MALFORMED, r"\A\n+|\r?\n?\z", "")
    rejection_reason = F.coalesce(
        F.when(malformed.isNotNull(), "wrong number of fields"),
        *(
            F.when(~_is_valid_for_type(value, field.dataType), f"bad {field.name}")
            for field, value in fields
        ),
    )
    serialized_record = F.to_csv(
        F.struct(*(value.alias(field.name) for field, value in fields)),
        _NO_TRIM_OPTIONS,
    )
    return records.where(~malformed.eqNullSafe("")).select(
        *(value.try_cast(field.dataType).alias(field.name) for field, value in fields),
        rejection_reason.alias(REJECTION),
        F.when(
            rejection_reason.isNotNull(), F.coalesce(malformed, serialized_record)
        ).alias(RECORD),
    )


def compact_files(files: DataFrame, path: str, file_id: str, content: str) -> None:
    """Compact the ``content`` of many small CSV files into a few large, headerless files at ``path``.

    Small files would take far longer to create, list and open than to read. Each record is prefixed with its
    numeric ``file_id``. A record with malformed quoting or too many fields is escaped as a single field, so that
    `read_compacted_csv` rejects only that record instead of failing or consuming another file's records.
    """
    lines = F.array_remove(F.regexp_extract_all(content, F.lit(_NEXT_RECORD)), "")
    records = files.select(
        file_id, F.posexplode(lines).alias("_position", RECORD)
    ).where("_position > 0")
    record = F.col(RECORD)
    sanitized = F.when(record.rlike(_VALID_RECORD), record).otherwise(
        F.to_csv(F.struct(record), _NO_TRIM_OPTIONS)
    )
    records.select(F.concat_ws(",", file_id, sanitized)).hint("rebalance").write.text(
        path
    )


def read_compacted_csv(
    spark: SparkSession, path: str, file_id: str, schema_ddl: str
) -> DataFrame:
    """Read the output of `compact_files` using `read_csv`."""
    return read_csv(
        spark, path, f"{file_id} BIGINT, {schema_ddl}", header=False, crlf=False
    )


def _is_valid_for_type(value: Column, data_type: DataType) -> Column:
    """Return false if the string ``value`` is not valid for ``data_type``. Nulls are not rejected."""
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        pattern = rf"[+-]?[0-9]{{0,{max(integer_digits, 1)}}}(\.[0-9]{{0,{data_type.scale}}})?"
    else:
        pattern = next(
            (
                regex
                for base_type, regex in _TYPE_PATTERNS.items()
                if isinstance(data_type, base_type)
            ),
            None,
        )
    is_castable = value.isNull() | value.try_cast(data_type).isNotNull()
    return (
        is_castable if pattern is None else value.rlike(rf"\A{pattern}\z") & is_castable
    )
