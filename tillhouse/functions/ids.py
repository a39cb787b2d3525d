"""Deterministic UUIDs for source system identifiers in any format."""

from __future__ import annotations

from uuid import NAMESPACE_URL

from tillhouse.functions.sql import let, literal
from tillhouse.functions.text import or_empty

_UUID_PATTERN = r"r'^(\p{XDigit}{8})-?(\p{XDigit}{4})-?(\p{XDigit}{4})-?(\p{XDigit}{4})-?(\p{XDigit}{12})\z'"


def normalize_uuid(raw_id: str) -> str:
    """Normalize a UUID to lowercase, hyphenated form, or return null if the value is not a UUID."""
    hyphenated = f"IF(octet_length({raw_id}) = 36, {raw_id}, regexp_replace({raw_id}, {_UUID_PATTERN}, '$1-$2-$3-$4-$5'))"
    return f"CASE WHEN {raw_id} RLIKE {_UUID_PATTERN} THEN lower({hyphenated}) END"


def uuid5(name: str) -> str:
    """Return the version 5 UUID of ``name`` in the URL namespace (RFC 4122)."""
    digest = f"sha1(concat(X'{NAMESPACE_URL.hex}', CAST({name} AS binary)))"
    variant_digit = (
        "translate(substr(digest, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    return let(
        "digest",
        digest,
        "concat(substr(digest, 1, 8), '-', substr(digest, 9, 4), '-5', substr(digest, 14, 3), '-', "
        f"{variant_digit}, substr(digest, 18, 3), '-', substr(digest, 21, 12))",
    )


def derived_id(entity_type: str, *key_parts: str) -> str:
    """Return the version 5 UUID of ``entity_type:part:part...``, treating null parts as empty strings."""
    return uuid5(
        f"concat_ws(':', {literal(entity_type)}, {', '.join(map(or_empty, key_parts))})"
    )


def uuid_or_derived(raw_id: str, entity_type: str, *key_parts: str) -> str:
    """Normalize ``raw_id`` if it is a UUID; otherwise derive one from the entity type and key parts."""
    return f"coalesce({normalize_uuid(raw_id)}, {derived_id(entity_type, *key_parts)})"


def entity_id(raw_id: str, entity_type: str) -> str:
    """Return the UUID of an ``org``, ``product``, ``category`` or ``customer``, or null if ``raw_id`` is null or empty."""
    return f"CASE WHEN {raw_id} <> '' THEN {uuid_or_derived(raw_id, entity_type, raw_id)} END"
