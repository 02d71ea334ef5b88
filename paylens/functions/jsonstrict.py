"""Strict JSON checks, evaluated inside the JVM.

A delivered body counts only if it is valid UTF-8 holding exactly one JSON
object, with no byte-order mark, single quotes, comments or trailing text.
``NaN`` and ``Infinity`` are accepted as numbers and a repeated key is allowed.

Spark's JSON reader is lenient about what follows the first value, and its
partial-result recovery can skip a syntax error inside a typed field.  So the
check parses the body wrapped as ``{"doc": <body>, <end>: true}`` into a
``map<string,string>``: string values never fail to convert, so any syntax
error nulls the whole map, and requiring exactly the two keys ``doc`` and
``<end>``, a hash of the body, catches text after the document (``}garbage``, ``,"k":1``, a second
document).  Once the body is known to be a single value, its first
non-blank character tells whether that value is an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options that make Spark's JSON parser as strict as the JSON grammar;
# non-numeric numbers (NaN, Infinity) stay allowed.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}


def body_text(body: Column | str = "body") -> Column:
    """The body decoded as UTF-8 text, or NULL when the bytes are not UTF-8."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(F.is_valid_utf8(b), b.cast("string"))


def _starts_with_object(text: Column) -> Column:
    return text.rlike("^[ \\t\\n\\r]*\\{")


def with_reject_reason(df: DataFrame, body: str = "body", out: str = "reason") -> DataFrame:
    """Add ``out``: why a body is set aside, or NULL when it is one strict JSON object.

    ``empty`` for zero bytes, ``not_utf8`` for invalid UTF-8, ``not_object``
    when the body is one strict JSON value that is not an object, else
    ``bad_json`` (syntax error, truncation, byte-order mark, trailing text).

    The wrapper parse is materialised as its own column first; Spark keeps a
    non-trivial expression that is referenced several times in its own
    projection rather than inlining it into every CASE branch.
    """
    text_col, wrap_col = f"__{out}_text", f"__{out}_wrap"
    # The closing key depends on the body, so no body can close the wrapper itself.
    end = F.hex(F.xxhash64(text_col))
    wrapped = F.concat(F.lit('{"doc":'), F.col(text_col), F.lit(',"'), end, F.lit('":true}'))
    staged = df.withColumn(text_col, body_text(body)).withColumn(
        wrap_col, F.from_json(wrapped, "map<string,string>", STRICT_JSON_OPTIONS)
    )
    m = F.col(wrap_col)
    single = (
        m.isNotNull()
        & (F.map_keys(m) == F.array(F.lit("doc"), end))
        & (F.try_element_at(m, end) == F.lit("true"))
    )
    reason = (
        F.when(F.octet_length(body) == 0, F.lit("empty"))
        .when(F.col(text_col).isNull(), F.lit("not_utf8"))
        .when(single & _starts_with_object(F.col(text_col)), F.lit(None).cast("string"))
        .when(single, F.lit("not_object"))
        .otherwise(F.lit("bad_json"))
    )
    return staged.withColumn(out, reason).drop(text_col, wrap_col)
