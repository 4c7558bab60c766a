"""Column expressions used by the jobs. All run inside the JVM; none is a Python UDF."""

from roadpulse.functions.jsonfields import (
    is_json_document,
    is_json_object,
    json_envelope,
    json_number,
    json_scalar_text,
    json_string,
    json_type,
    parse_json,
    same_json,
)
from roadpulse.functions.numbers import epoch_day, lenient_float, lenient_integral, lenient_number
from roadpulse.functions.text import blank_to_null, default_if_null, empty_to_null, lower_text, trim_text

__all__ = [
    "blank_to_null",
    "default_if_null",
    "empty_to_null",
    "epoch_day",
    "is_json_document",
    "is_json_object",
    "json_envelope",
    "json_number",
    "json_scalar_text",
    "json_string",
    "json_type",
    "lenient_float",
    "lenient_integral",
    "lenient_number",
    "lower_text",
    "parse_json",
    "same_json",
    "trim_text",
]
