"""String handling for category names and review comments."""

from collections.abc import Iterable

from marketlens.functions.expressions import text_literal

# Word characters used to tokenise Portuguese comments.
WORD_LETTERS = "a-záàâãéèêíïóôõöúçñ"
MIN_WORD_LENGTH = 3


def to_title_case(name: str) -> str:
    """Replace underscores with spaces and capitalise each run of letters, e.g. 3d_add-ons becomes 3D Add-Ons."""
    runs = rf"regexp_extract_all(replace({name}, '_', ' '), r'\p{{L}}+|\P{{L}}+', 0)"
    return f"array_join(transform({runs}, run -> upper(left(run, 1)) || lower(substr(run, 2))), '')"


def content_words(text: str, stop_words: Iterable[str]) -> str:
    """Tokenise the text into lowercase words, preserving order and dropping short words and stop words."""
    words = f"regexp_extract_all(lower({text}), '[{WORD_LETTERS}]{{{MIN_WORD_LENGTH},}}', 0)"
    excluded = ", ".join(map(text_literal, stop_words))
    return f"filter({words}, word -> word NOT IN ({excluded}))" if excluded else words


def bigrams(words: str) -> str:
    """Build space-separated bigrams from a non-empty array of words."""
    count = f"size({words}) - 1"
    return f"zip_with(slice({words}, 1, {count}), slice({words}, 2, {count}), (a, b) -> a || ' ' || b)"
