"""Column expressions shared by the operators; all run inside Spark's code generation."""

from feedlens.functions.text import (
    is_blank_free,
    jvm_trim,
    lowercase,
    token_set,
    utf16_length,
    valid_post,
)
from feedlens.functions.json import json_kind, json_text, text_like

__all__ = [
    "is_blank_free",
    "jvm_trim",
    "lowercase",
    "token_set",
    "utf16_length",
    "valid_post",
    "json_kind",
    "json_text",
    "text_like",
]
