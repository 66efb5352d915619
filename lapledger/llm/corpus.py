"""Shared helpers for corpus operators: word splitting, document keys and input column passthrough."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element processed by a lambda in ``body``.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the added ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def pack_with_document_key(documents: DataFrame) -> DataFrame:
    """Pack the documents with ``pack_columns`` and add the ``DOCUMENT_KEY`` columns."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return pack_columns(documents, doc=doc_id, variant=F.xxhash64(text_or_empty()))


def unpack_columns(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct, keeping the intermediate columns in ``names`` and adding ``columns``."""
    result_cols = {name: F.col(name) for name in names} | columns
    input_cols = [
        result_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *input_cols, *(value.alias(name) for name, value in result_cols.items())
    )
