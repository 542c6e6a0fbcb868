"""Clean and decode raw bytes. Strip NUL first: it can occur inside a multibyte character or before an opening quote."""

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_ENCODING = "utf-8"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_nul(raw: Column) -> Column:
    """Remove all NUL (0x00) bytes. Casts and `replace` operate on bytes, so invalid UTF-8 passes through unchanged."""
    return F.replace(raw.cast("string"), F.lit("\0")).cast("binary")


def nul_count(raw: Column) -> Column:
    """Count the NUL (0x00) bytes."""
    return F.octet_length(raw) - F.octet_length(strip_nul(raw))


def decode(raw: Column, encoding: str = DEFAULT_ENCODING) -> Column:
    """Decode bytes to a string, replacing each invalid byte sequence with U+FFFD."""
    if validate_encoding(encoding) == "utf-8":
        return F.make_valid_utf8(raw.cast("string"))
    return _decode_with_codec(raw, encoding, "replace")


def has_invalid_bytes(raw: Column, encoding: str = DEFAULT_ENCODING) -> Column:
    """Check for invalid byte sequences that `decode` would replace."""
    if validate_encoding(encoding) == "utf-8":
        return ~F.is_valid_utf8(raw.cast("string"))
    return _decode_with_codec(raw, encoding, "replace") != _decode_with_codec(
        raw, encoding, "ignore"
    )


def flatten(text: Column) -> Column:
    """Replace each LF with a space, leaving CR unchanged."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def validate_encoding(encoding: str) -> str:
    """Return the encoding's canonical name. Raise ValueError if it is unknown or cannot be split on the LF byte."""
    try:
        canonical_name = codecs.lookup(encoding).name
    except LookupError as exc:
        raise ValueError(str(exc)) from None
    if "a\n".encode(encoding) != b"a\n":
        raise ValueError(
            f"{encoding} does not keep ASCII as it is, so its lines cannot be cut at LF"
        )
    return canonical_name


def _decode_with_codec(raw: Column, encoding: str, errors: str) -> Column:
    """Decode with Python's codecs, since Spark's `decode` supports few encodings and raises on invalid bytes."""

    def decode_series(values: pd.Series) -> pd.Series:
        return values.str.decode(encoding, errors)

    return F.pandas_udf(decode_series, StringType())(raw)
