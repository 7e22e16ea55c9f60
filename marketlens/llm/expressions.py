"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lower,
    octet_length,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
