"""Bundle short string columns into a single column to reduce shuffle size.

Each column in a shuffled row carries an offset, a length and padding, which take more space than a short string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUNDLE_COLUMN = "_bundle"
SEPARATOR = "\x1f"
# A bare ESCAPE encodes null. Strings containing SEPARATOR, ESCAPE or invalid UTF-8 are hex-encoded after it.
ESCAPE = "\x1b"


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def bundle_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string `columns` with BUNDLE_COLUMN. Bundles are equal iff all columns are null-safe equal."""
    return df.withColumn(
        BUNDLE_COLUMN,
        F.concat_ws(SEPARATOR, *[_escape(F.col(name)) for name in columns]),
    ).drop(*columns)


def unbundle_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `bundle_columns`, restoring the columns byte for byte at the end of the schema."""
    split_df = df.withColumn(BUNDLE_COLUMN, F.split(BUNDLE_COLUMN, SEPARATOR))
    return split_df.withColumns(
        {
            name: _unescape(F.get(BUNDLE_COLUMN, index))
            for index, name in enumerate(columns)
        }
    ).drop(BUNDLE_COLUMN)


def _escape(text: Column) -> Column:
    is_plain = (
        ~text.contains(SEPARATOR) & ~text.contains(ESCAPE) & F.is_valid_utf8(text)
    )
    return F.when(is_plain, text).otherwise(F.concat_ws("", F.lit(ESCAPE), F.hex(text)))


def _unescape(field: Column) -> Column:
    decoded = F.unhex(F.substr(field, F.lit(2))).cast("string")
    return F.when(~field.startswith(ESCAPE), field).when(field != ESCAPE, decoded)
