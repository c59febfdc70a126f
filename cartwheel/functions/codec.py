"""Message body codecs as JVM-side column expressions.

Spark's own base64 decoder skips characters outside the alphabet and accepts
missing padding, and its JSON reader accepts trailing text after a value;
both are tightened here so that only well-formed messages pass.
"""

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4648 base64 with '=' padding: whole quanta of four characters.
BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Strict JSON: double quotes only, no NaN or Infinity literals, no leading zeros,
# no comments, no unquoted control characters.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

# Field of the marker object appended after a payload, new in every run so that no payload can contain it.
_END_MARK = f"payload_end_{uuid4().hex}"


def decode_base64_utf8(data: Column) -> Column:
    """Text of a base64 body of UTF-8 bytes; NULL when the body is NULL, not base64 or not UTF-8."""
    text = F.when(data.rlike(BASE64_PATTERN), F.unbase64(data).cast("string"))
    return F.when(F.is_valid_utf8(text), text)


def encode_utf8_base64(text: Column) -> Column:
    """Base64 of the UTF-8 bytes of ``text``, on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def parse_wrapped(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` wrapped as ``[text,{marker}]`` into an array of ``schema`` structs.

    The wrapper only reads as a two-element array ending in the marker when
    ``text`` is a single strict JSON value with nothing after it, and the
    first element is a non-NULL struct only when that value is an object.
    String fields holding other JSON values receive their JSON text; a
    mistyped number field reads as NULL.
    """
    element = T.StructType(schema.fields + [T.StructField(_END_MARK, T.IntegerType())])
    wrapped = F.concat(F.lit("["), text, F.lit(',{"' + _END_MARK + '":1}]'))
    return F.from_json(wrapped, T.ArrayType(element), STRICT_JSON)


def wrapped_is_object(parsed: Column) -> Column:
    """True when a ``parse_wrapped`` result holds exactly one JSON object."""
    is_object = (
        parsed.isNotNull()
        & (F.size(parsed) == 2)
        & (parsed[1][_END_MARK] == 1)
        & parsed[0].isNotNull()
    )
    return F.coalesce(is_object, F.lit(False))


def wrapped_fields(parsed: Column) -> Column:
    """The object's fields from a ``parse_wrapped`` result, NULL when it is not one object."""
    return F.when(wrapped_is_object(parsed), parsed[0].dropFields(_END_MARK))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``struct<is_object, fields>`` of ``text`` parsed as exactly one strict JSON object."""
    parsed = parse_wrapped(text, schema)
    return F.struct(wrapped_is_object(parsed).alias("is_object"), wrapped_fields(parsed).alias("fields"))


def one_line(text: Column) -> Column:
    """Replace raw line breaks by spaces; strict JSON only allows them between tokens."""
    return F.regexp_replace(text, r"[\r\n]", " ")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
