"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from plume.functions.json import (
    decimal_text_to_double,
    is_json_object,
    sealed_json,
    sealed_reading,
    seals_object,
    whole_number,
)
from plume.functions.text import describe, request_url
from plume.functions.time import instant_literal, parse_instant, utc_second_text

__all__ = [
    "decimal_text_to_double",
    "describe",
    "instant_literal",
    "is_json_object",
    "parse_instant",
    "request_url",
    "sealed_json",
    "sealed_reading",
    "seals_object",
    "utc_second_text",
    "whole_number",
]
