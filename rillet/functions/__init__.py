"""Column expressions shared by the jobs; all run inside the JVM."""

from rillet.functions.parsing import (
    LENIENT_DEFAULT_MS,
    int32_or_null,
    is_int_text,
    long_or_default,
    long_or_fail,
    long_or_null,
    trim_control,
)
from rillet.functions.text import field, space_tokens, split_fields

__all__ = [
    "LENIENT_DEFAULT_MS",
    "field",
    "int32_or_null",
    "is_int_text",
    "long_or_default",
    "long_or_fail",
    "long_or_null",
    "space_tokens",
    "split_fields",
    "trim_control",
]
