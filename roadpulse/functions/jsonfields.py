"""JSON access through Spark's Variant type.

Feed responses and stored alerts are JSON with a loose, changing shape, so
they are parsed once into ``VARIANT`` and fields are read by path. Typed reads
check the JSON type first: Variant casts would otherwise turn the string
``"7"`` into the number 7 or the number 5 into the string ``"5"``.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_JSON_WS = " \t\r\n"

#: A key, a type or the end of a nested type in the text that ``schema_of_variant`` gives. Unusual keys stand in backquotes.
_SCHEMA_TOKEN = re.compile(r"(?:`((?:[^`]|``)*)`|([A-Za-z0-9_]+)): |(OBJECT<|ARRAY<|[A-Z]+)|(>)")
_SCHEMA_TYPES = {"OBJECT<": "object", "ARRAY<": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

# Workers need no installed copy of the package, as the module's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_json(text: Column) -> Column:
    """Parse text that is exactly one JSON value (whitespace around allowed)
    into a Variant; anything else, including text after the first value, gives null.

    The Variant parser stops after the first value, so ``'{} junk'`` or
    ``'[1] [2]'`` would parse. The text is therefore parsed as the array
    ``[<text>,"<hash of the text>"]``: that array has two elements, the second the
    hash, exactly when the text is one value, and no text holds its own hash.
    Objects with a repeated key parse (the last occurrence wins) when the
    session allows it, as the jobs' readers arrange
    (:data:`roadpulse.session.JOB_CONF`).
    """
    marker = F.concat(F.lit("end "), F.xxhash64(text).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    whole = (
        (F.try_variant_get(wrapped, "$[1]", "string") == marker)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def _strip_ws(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_WS))


def is_json_document(text: Column, parsed: Column | None = None) -> Column:
    """True when the whole text is one valid JSON value (whitespace around
    allowed); null text gives null. ``parsed`` may pass :func:`parse_json` of ``text``."""
    v = parse_json(text) if parsed is None else parsed
    return F.when(text.isNotNull(), v.isNotNull())


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the text is one valid JSON object. ``parsed`` may pass
    :func:`parse_json` of ``text``."""
    starts = _strip_ws(text).startswith("{")
    return is_json_document(text, parsed) & starts


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``,
    ``VOID`` for JSON null); SQL null when the path is absent."""
    return F.schema_of_variant(_at(v, path))


def schema_entries(schema: str) -> list[tuple[str, str]]:
    """(path, JSON type) of each key in the text that ``schema_of_variant`` gives for an object. A nested object's keys follow
    its own path after a dot; arrays are not entered."""
    entries, parents, path = [], [], None
    for token in _SCHEMA_TOKEN.finditer(schema):
        quoted, plain, kind, end = token.groups()
        if end:
            parents.pop()
        elif kind:
            if path is not None:
                entries.append((path, _SCHEMA_TYPES.get(kind, "number")))
            if kind.endswith("<"):
                inner = None if path is None or kind == "ARRAY<" else f"{path}."
                parents.append(inner if parents else "")
            path = None
        elif parents[-1] is not None:
            path = parents[-1] + (plain if quoted is None else quoted.replace("``", "`"))
    return entries


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string (possibly empty), else null."""
    x = _at(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def json_number(v: Column, path: str, dtype: str) -> Column:
    """The value at ``path`` as ``dtype`` if it is a JSON number, else null.

    Fractions are truncated toward zero for integral types; values out of the
    type's range give null.
    """
    x = _at(v, path)
    return F.when(F.schema_of_variant(x).rlike(_NUMERIC_TYPES), F.try_variant_get(x, "$", dtype))


def json_scalar_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, everything else
    (numbers, booleans, objects, arrays) as JSON text; missing or JSON null give null."""
    x = _at(v, path)
    kind = F.schema_of_variant(x)
    return (
        F.when(x.isNull() | (kind == "VOID"), None)
        .when(kind == "STRING", F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def json_envelope(status: Column, doc: Column) -> Column:
    """The lookup service's response body, ``{"status":<status>,"evento":<doc>}``.

    ``status`` is a plain word (``hit`` or ``miss``); ``doc`` is the text of a
    valid JSON object, spliced in unchanged so every field survives, or null,
    which is written as an explicit JSON ``null``.
    """
    return F.concat(
        F.lit('{"status":"'), status, F.lit('","evento":'), F.coalesce(doc, F.lit("null")), F.lit("}")
    )


#: A string, a number, or what lies between them, in JSON text without escaped quotes.
_TOKEN = r'"[^"]*"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
#: Escaped backslashes and quotes, and characters that JSON text can't hold to stand for them.
_ESCAPES = {"\\\\": "\x01", '\\"': "\x02"}


def same_json(text: Column) -> Column:
    """JSON text written from a Variant, with numbers spelt plainly, so that equal values have equal texts.

    ``1.0`` and ``1e0`` become ``1``. Numbers that no decimal holds exactly keep their spelling.
    """

    def spelt(token: Column) -> Column:
        held = [F.when(d.cast("double") == token.try_cast("double"), d.cast("string")) for d in (token.try_cast("decimal(38,18)"), token.try_cast("decimal(38,0)"))]
        plain = F.coalesce(F.regexp_replace(held[0], r"\.?0+$", ""), held[1], token)
        return F.when(token.rlike(r"^-?[0-9].*[eE.]"), plain).otherwise(token)

    # With escapes out of the way, a string of any length is matched in one step of the pattern.
    plain_quotes = text
    for escape, mark in _ESCAPES.items():
        plain_quotes = F.replace(plain_quotes, F.lit(escape), F.lit(mark))
    respelt = F.array_join(F.transform(F.regexp_extract_all(plain_quotes, F.lit(_TOKEN), F.lit(0)), spelt), "")
    for escape, mark in _ESCAPES.items():
        respelt = F.replace(respelt, F.lit(mark), F.lit(escape))
    return F.when(text.rlike(r"[0-9.][eE][0-9+-]|\.[0-9]*0(?![0-9])"), respelt).otherwise(text)
