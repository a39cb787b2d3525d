"""Document key and tokenization helpers shared by the operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named

# ``doc`` is the sort key, and ``variant`` distinguishes texts with a duplicate or null id.
DOC_KEY = ["doc", "variant"]
_KEY_COLUMNS = {
    "doc": f"coalesce(CAST(doc_id AS bigint), {2**63 - 1})",
    "variant": "xxhash64(coalesce(text, ''))",
}
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key, ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *named(
            **_KEY_COLUMNS, doc_id="CAST(doc_id AS bigint)", text="coalesce(text, '')"
        )
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*named(**_KEY_COLUMNS, row="struct(*)"))


def split_on_whitespace(text_expr: str) -> str:
    """Return a SQL expression that splits text on ASCII whitespace into an array of non-empty tokens."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), {literal(_WORD_PATTERN)}, 0)"


def lower_ascii(text_expr: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
