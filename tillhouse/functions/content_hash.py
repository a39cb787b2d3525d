"""Content hashing for JSON payloads, independent of key order, whitespace and escaping."""

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def content_hash(payload_column: str) -> Column:
    """Return the SHA-256 of a payload's canonical JSON, or null if the payload is null or invalid JSON.

    The canonical form has sorted keys, no whitespace, minimal escaping and numbers exactly as
    written. Spark's JSON functions normalize numbers (``12.50`` becomes ``12.5``), so this step
    runs as a Python Arrow UDF. The UDF is self-contained, so executors do not need this package.
    """
    # Preserve numbers through the encoder as strings wrapped in a lone surrogate, which valid text never contains.
    sentinel = "\udfff"
    wrap_number = f"{sentinel}{{}}{sentinel}".format

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def hash_json(text: str) -> str | None:
        try:
            parsed = json.loads(
                text,
                parse_int=wrap_number,
                parse_float=wrap_number,
                parse_constant=reject_constant,
            )
            encoded = json.dumps(
                parsed, sort_keys=True, ensure_ascii=False, separators=(",", ":")
            )
        except (ValueError, RecursionError):
            return None
        canonical = encoded.replace(f'"{sentinel}', "").replace(f'{sentinel}"', "")
        return hashlib.sha256(canonical.encode("utf-8", "surrogatepass")).hexdigest()

    @arrow_udf("string")
    def payload_hash(payloads: pa.Array) -> pa.Array:
        dict_encoded = payloads.dictionary_encode()
        return pa.array(
            [hash_json(text.as_py()) for text in dict_encoded.dictionary], pa.string()
        ).take(dict_encoded.indices)

    return payload_hash(payload_column)
