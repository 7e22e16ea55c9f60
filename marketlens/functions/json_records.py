"""Strict JSON record parsing with Spark's built-in parser.

Parsing JSON as map<string,string> loses the distinction between true and "true", and between an
object and a string containing its JSON. To preserve it, every string (including keys) is tagged with
a leading space before parsing. A parsed value starting with `{` is then an object, and `true` a boolean.
The functions below take and return these tagged objects; `numeric_fields` strips the tags.
"""

from collections.abc import Iterable

from marketlens.functions.expressions import text_literal

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MARKED_STRING_TOKEN = r'(?s)" ((?:[^"\\]++|\\.)*+")'
_DECIMAL_NUMBER = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_object(text: str) -> str:
    """Parse the text into a tagged object; null unless it is exactly one valid JSON object."""
    tagged = f"""regexp_replace({text}, r'{_STRING_TOKEN}', '" $1')"""
    # The parser ignores content after the first value, so append a sentinel element and check that
    # it directly follows the input. The sentinel's key is untagged, so it cannot come from the input.
    parsed = f"""from_json('[' || {tagged} || ',{{"end":0}}]', 'array<map<string,string>>', {_STRICT})"""
    is_single_object = "size(parts) = 2 AND map_contains_key(get(parts, 1), 'end')"
    return f"transform(array({parsed}), parts -> if({is_single_object}, get(parts, 0), NULL))[0]"


def element_list(tagged_object: str, key: str) -> str:
    """Extract the elements of the array under `key` as tagged text; null if the value is not an array."""
    text = _last_value(tagged_object, text_literal(f" {key}"))
    return f"from_json(if(startswith({text}, '['), {text}, NULL), 'array<string>')"


def element_object(element: str) -> str:
    """Parse an element of `element_list` into a tagged object; null if it is not an object."""
    return f"if(startswith({element}, '{{'), from_json({element}, 'map<string,string>'), NULL)"


def element_json(element: str) -> str:
    """Convert an element of `element_list` back to untagged JSON."""
    # The parser turns numbers that overflow a double into "Infinity" or "-Infinity", the only untagged strings.
    with_numbers = (
        f"""regexp_replace({element}, '"(-?)Infinity"', '$1' || r'\\1e999')"""
    )
    return f"""CASE WHEN {element} IS NULL THEN 'null'
                    WHEN startswith({element}, ' ') THEN to_json(CAST(substr({element}, 2) AS variant))
                    ELSE regexp_replace({with_numbers}, r'{_MARKED_STRING_TOKEN}', '"$1') END"""


def numeric_fields(tagged_object: str, field_names: Iterable[str]) -> str:
    """Map each of `field_names` present in the object to its value as a double, or null if not numeric.

    Numeric values are finite numbers, booleans and strings containing a finite decimal number.
    """
    requested_keys = ", ".join(text_literal(f" {name}") for name in field_names)
    present_keys = f"array_distinct(filter(map_keys({tagged_object}), name -> name IN ({requested_keys})))"
    entries = f"transform({present_keys}, name -> struct(substr(name, 2), {_last_value(tagged_object, 'name')}))"
    number = f"""CASE WHEN raw = 'true' THEN 1D
                      WHEN raw = 'false' THEN 0D
                      WHEN raw RLIKE r'{_DECIMAL_NUMBER}' AND abs(try_cast(raw AS double)) < double('inf')
                      THEN try_cast(raw AS double) END"""
    return f"transform_values(map_from_entries({entries}), (name, raw) -> {number})"


def _last_value(tagged_object: str, tagged_key: str) -> str:
    """Look up a key's value, using the last occurrence if the key is duplicated."""
    position_from_end = (
        f"int(array_position(reverse(map_keys({tagged_object})), {tagged_key}))"
    )
    return (
        f"get(map_values({tagged_object}), size({tagged_object}) - {position_from_end})"
    )
