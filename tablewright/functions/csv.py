"""Column expressions for strict CSV parsing and encoding.

Commas separate fields. A quoted field may contain commas, line breaks and doubled quotes; any other quote is malformed
input, which Spark's built-in CSV parser would silently repair. An unquoted empty field is null and ``""`` is ``''``.
A *token* is the raw text of a field, including its quotes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from tablewright.functions.logic import prevent_filter_pushdown

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class Dialect:
    """CSV parsing patterns for a single-character separator."""

    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"not a usable CSV separator: {self.separator!r}")

    @property
    def _comma(self) -> str:
        return re.escape(self.separator)

    @property
    def _token(self) -> str:
        return rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^"{self._comma}]*+)'

    def with_tokens(self, records: DataFrame, column: str) -> DataFrame:
        """Add ``tokens`` and ``field_count`` columns, ignoring a trailing carriage return in each record.

        If a record has malformed quoting or invalid UTF-8, the count is null and the tokens are undefined.
        """
        record = col(column)
        text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
            record
        )
        # Each match is anchored to the end of the previous one, so matching stops at malformed quoting.
        matches = regexp_extract_all(
            concat(text, lit(self.separator)), lit(rf"\G({self._token}){self._comma}")
        )
        has_quotes = record.contains('"')
        tokens = when(has_quotes, matches).otherwise(split(text, self._comma))
        is_valid = (
            ~has_quotes | (concat_ws(self.separator, "tokens") == text)
        ) & is_valid_utf8(record)
        tokenized = records.withColumn("tokens", prevent_filter_pushdown(tokens))
        return tokenized.withColumn("field_count", when(is_valid, array_size("tokens")))

    def opens_field(self, line: Column) -> Column:
        """Check whether a line that starts a record ends inside a quoted field."""
        return line.rlike(
            rf'^(?:{self._token}{self._comma})*+"{_QUOTED_TEXT_PATTERN}\z'
        )

    def continues_field(self, line: Column) -> Column:
        """Check whether a line that starts inside a quoted field also ends inside one."""
        reopen_pattern = (
            rf'"{self._comma}(?:{self._token}{self._comma})*+"{_QUOTED_TEXT_PATTERN}'
        )
        # Checking the character after the first quote short-circuits the regex for nearly every line.
        after_first_quote = substr(line, instr(line, '"') + 1, lit(1))
        ends_in_quoted_field = after_first_quote.isin('"', self.separator) & line.rlike(
            rf"^{_QUOTED_TEXT_PATTERN}(?:{reopen_pattern})?\z"
        )
        return ~line.contains('"') | ends_in_quoted_field

    def closes_field(self, line: Column) -> Column:
        """Check whether a line that starts inside a quoted field ends the record with valid quoting."""
        return line.rlike(
            rf'^{_QUOTED_TEXT_PATTERN}"(?:{self._comma}{self._token})*+\r?\z'
        )


COMMA_DIALECT = Dialect()


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which a line needs in order to open or close a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def unquote_field_sql(token_sql: str) -> str:
    """Build a SQL expression that decodes the token in ``token_sql`` to its field value."""
    # Strip the quotes at the byte level to avoid counting the characters of a long field twice.
    inner_sql = f"string(substr(binary({token_sql}), 2, octet_length({token_sql}) - 2))"
    unquoted_sql = f"""replace({inner_sql}, '""', '"')"""
    return f"""CASE WHEN startswith({token_sql}, '"') THEN {unquoted_sql} WHEN {token_sql} != '' THEN {token_sql} END"""


def encode_csv_field(text: Column) -> Column:
    """Encode a string as a field of a comma-separated record, quoting and escaping as needed."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))
