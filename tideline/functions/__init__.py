"""Column expressions shared by the operators (all JVM-side)."""

from tideline.functions.text import (
    split_on_space, split_on_whitespace, strip_control, utf8_text,
)
from tideline.functions.times import day_bucket

__all__ = ["day_bucket", "split_on_space", "split_on_whitespace", "strip_control",
           "utf8_text"]
