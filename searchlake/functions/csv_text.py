"""Parse and serialize CSV text. The delimiter can be a column, so one job can handle multiple CSV dialects.

There are two parsing modes, neither of which Spark's CSV reader supports:

* Lenient, for raw exports: nothing is trimmed, quoted fields may contain line breaks, and no record is rejected.
* Strict, for table loads: padding is trimmed, null tokens apply, and lines with malformed quoting are rejected.

All quantifiers are possessive, so matching takes linear time and constant stack space for any field length. Text
without quotes, the common case, uses a plain split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
PADDING = " \t\r"
# Field values that are loaded as null.
NULL_TOKENS = ("NULL", "")

# In these patterns, <D> is a placeholder for the delimiter.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_EXPORT_RECORD = rf'(?:[^"\r\n]++|(?<![^<D>\r\n])"{_QUOTED_TEXT}"?+|")++'
_EXPORT_FIELD = rf'<D>((?:"{_QUOTED_TEXT}"?+)?+[^<D>]*+)'
_CLEAN_FIELD = r'(?:"[^"<D>\r\n]*+(?:[<D>\r]|"")[^"\n]*+(?:""[^"\n]*+)*+"|[^"<D>]*+)'
_CLEAN_LINE = rf"\A{_CLEAN_FIELD}(?:<D>{_CLEAN_FIELD})*+\z"
_PADDING = r"[ \t\r&&[^<D>]]*+"
_LINE_FIELD = rf'\G<D>({_PADDING}(?:"{_QUOTED_TEXT}"{_PADDING}|(?!")[^<D>]*+))'


def split_records(text: Column, delimiter: Column | str) -> Column:
    """Split export text into raw records without line terminators. The text must start outside a quoted field.

    CR or LF ends a record, and empty lines are skipped. If `text` ends in LF, the last record keeps that LF if and
    only if it has an unclosed quote.
    """
    return F.regexp_extract_all(text, _build_pattern(_EXPORT_RECORD, delimiter), 0)


def record_fields(record: Column, delimiter: Column | str) -> Column:
    """Parse an export record into field values. A field is quoted only if its first character is a quote."""

    def parse_field(field: Column) -> Column:
        quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
        after_closing_quote = F.regexp_extract(
            field, rf'(?s)\A"{_QUOTED_TEXT}"?+(.*+)', 1
        )
        return F.when(
            field.startswith(QUOTE),
            F.concat(_unescape_quotes(quoted_text), after_closing_quote),
        ).otherwise(field)

    parsed_fields = F.transform(
        _extract_raw_fields(record, _EXPORT_FIELD, delimiter), parse_field
    )
    return F.when(record.contains(QUOTE), parsed_fields).otherwise(
        _plain_split(record, delimiter)
    )


def split_line(line: Column, delimiter: Column | str = ",") -> Column:
    """Split a line into trimmed, unquoted fields. Return null on an unclosed quote or text after a closing quote."""
    plain_fields = _plain_split(line, delimiter)
    # Trimming each field costs more than the split, and most lines have nothing to trim.
    plain_fields = F.when(
        _may_have_padding(line, delimiter), F.transform(plain_fields, _strip_padding)
    ).otherwise(plain_fields)
    raw_fields = _extract_raw_fields(line, _LINE_FIELD, delimiter)
    # Matching stops at the first malformed field, so rejoining the fields reproduces only a well-formed line.
    is_well_formed = _join(raw_fields, delimiter) == line
    return F.when(~line.contains(QUOTE), plain_fields).when(
        is_well_formed, F.transform(F.transform(raw_fields, _strip_padding), _unquote)
    )


def field_value(field: Column) -> Column:
    """Return a field from `split_line` unchanged, or null if it is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def line_fields(line: Column, delimiter: Column | str = ",") -> Column:
    """Parse a line into an array of fields, mapping null tokens to null. Return null if its quoting is malformed."""
    return F.transform(split_line(line, delimiter), field_value)


def csv_field(value: Column, delimiter: Column | str = ",") -> Column:
    """Serialize a value as a CSV field, quoting it only if it contains the delimiter, a quote, CR or LF."""
    needs_quoting = (
        value.contains(F.lit(delimiter))
        | value.contains(QUOTE)
        | value.contains("\r")
        | value.contains("\n")
    )
    escaped = F.replace(value, F.lit(QUOTE), F.lit(QUOTE * 2))
    return F.when(
        needs_quoting, F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
    ).otherwise(value)


def csv_line(values: Column, delimiter: Column | str = ",") -> Column:
    """Serialize an array of non-null values as a record. A single empty value is quoted, as empty lines are skipped."""
    line = _join(
        F.transform(values, lambda value: csv_field(value, delimiter)), delimiter
    )
    return F.regexp_replace(line, r"\A\z", QUOTE * 2)


def is_clean_line(record: Column, delimiter: Column | str) -> Column:
    """Check whether an export record is a single line with the same minimal quoting that `csv_line` produces."""
    # Unlike rlike, regexp_instr doesn't recompile a column-valued pattern for every row.
    return ~record.contains(QUOTE) | (
        F.regexp_instr(record, _build_pattern(_CLEAN_LINE, delimiter)) > 0
    )


def _build_pattern(template: str, delimiter: Column | str) -> Column:
    return F.replace(F.lit(template), F.lit("<D>"), _escape_delimiter(delimiter))


def _escape_delimiter(delimiter: Column | str) -> Column:
    if isinstance(delimiter, str) and (
        len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\r\n'
    ):
        raise ValueError(f"{delimiter!r} cannot be a delimiter")
    return F.concat(F.lit("\\"), F.lit(delimiter))


def _plain_split(text: Column, delimiter: Column | str) -> Column:
    return F.split(text, _escape_delimiter(delimiter))


def _extract_raw_fields(text: Column, template: str, delimiter: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(delimiter), text), _build_pattern(template, delimiter), 1
    )


def _join(fields: Column, delimiter: Column | str) -> Column:
    return F.call_function("array_join", fields, F.lit(delimiter))


def _may_have_padding(line: Column, delimiter: Column | str) -> Column:
    delimiter_col = F.lit(delimiter)
    space = F.lit(" ")
    space_at_ends = line.startswith(space) | line.endswith(space)
    space_at_delimiter = line.contains(F.concat(delimiter_col, space)) | line.contains(
        F.concat(space, delimiter_col)
    )
    return (
        space_at_ends
        | space_at_delimiter
        | line.contains("\r")
        | ((delimiter_col != "\t") & line.contains("\t"))
    )


def _strip_padding(field: Column) -> Column:
    return F.btrim(field, F.lit(PADDING))


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith(QUOTE),
        _unescape_quotes(F.substring(field, 2, F.length(field) - 2)),
    ).otherwise(field)


def _unescape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit(QUOTE * 2), F.lit(QUOTE))
