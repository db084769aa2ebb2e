"""Helpers for sanitizing, keying and filtering document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.scratch import prepare_lookup_table


def sanitize_text(column: str | Column = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `document` key and the full sanitized `text` of each row."""
    return docs.select(
        document_key(docs).alias("document"), sanitize_text().alias("text")
    )


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup_df = prepare_lookup_table(keys_df.select("document").distinct())
    return docs.join(lookup_df, document_key(docs) == lookup_df["document"], how)


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `document` column of `keys_df`."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def keep_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in the `document` column of `keys_df`."""
    return _join_on_document_key(docs, keys_df, "left_semi")
