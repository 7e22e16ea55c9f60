"""SQL expressions that generate a keyed surrogate with the same type, script and format as the original value."""

import hmac
from functools import partial
from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from marketlens.llm import personal_data as kinds
from marketlens.llm.expressions import let

# Each character is replaced by one from the same class, which preserves the script and keeps names pronounceable.
_CHAR_CLASS_ALPHABETS = {
    r"\p{N}": digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsHan}": kinds.HAN_FAMILY_NAMES,
    r"\p{IsHangul}": kinds.HANGUL_FAMILY_NAMES,
    r"\p{L}": "bcdfghklmnprstvz",
}
# Name suffixes that indicate gender.
_GENDERED_ENDING = "ова|ева|ина|ская|ский|ов|ев|ин|ova|ová|ska|ski|ov|ος|ης|ας|ου|ة|ה"
# Typical final letters of (female, male) given names, by script.
_GIVEN_NAME_ENDINGS = {
    r"\p{IsCyrillic}": ("а", "н"),
    r"\p{IsGreek}": ("α", "ς"),
    r"\p{L}": ("a", "o"),
}

# After this many collisions, a value's format is considered exhausted and its surrogate may be longer.
SAME_FORMAT_ATTEMPTS = 8


def given_name_surrogates(key: str) -> dict[str, str]:
    """Map each known name to a unique, different name of the same script and gender using a keyed cyclic permutation."""
    mapping = {}
    for names in kinds.GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def generate_candidate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a candidate surrogate for a normalized entity value, seeded by the key and attempt number."""
    pad_count = max(attempt - SAME_FORMAT_ATTEMPTS + 1, 0)
    name_map = create_map(
        *(lit(name) for pair in given_name_surrogates(key).items() for name in pair)
    )

    def build_candidate(seed: Column) -> Column:
        def randomize(
            prefix_regex: str,
            suffix_regex: str,
            padding: str | Column,
            alphabet_fn=_char_class,
        ) -> Column:
            pattern = f"^({prefix_regex})(.*?)({suffix_regex})$"
            prefix, body, suffix = (
                regexp_extract(value, pattern, group) for group in (1, 2, 3)
            )
            return concat(
                prefix,
                _randomize_chars(
                    concat(body, repeat(lit(padding), pad_count)), seed, alphabet_fn
                ),
                suffix,
            )

        is_hex = value.rlike("^[0-9a-fA-F:-]+$")
        name_padding = left(value, lit(2))
        code_alphabet_fn = partial(_code_char_class, is_hex=is_hex)
        return (
            when(kind == kinds.GIVEN_NAME, name_map[value])
            .when(
                kind.isin(kinds.FEMALE_NAME, kinds.MALE_NAME),
                _with_gender_suffix(kind, randomize("", "", name_padding)),
            )
            .when(
                kind.isin(kinds.FAMILY_NAME, kinds.UNCASED_NAME),
                randomize("", f"(?<=..)(?:{_GENDERED_ENDING})|", name_padding),
            )
            .when(kind == kinds.EMAIL, randomize("", r"\.[^.]+", "a"))
            .when(
                kind == kinds.IP_ADDRESS,
                _randomize_ip_address(value, seed, any_width=pad_count > 0),
            )
            .when(kind == kinds.CARD, let(randomize(".", ".", "0"), _with_luhn_digit))
            .when(kind == kinds.PHONE, randomize(".", "", "0"))
            .when(kind == kinds.NATIONAL_ID, randomize("", "", "0"))
            .when(
                kind == kinds.IBAN,
                let(
                    randomize("....", "", "0", code_alphabet_fn),
                    _with_iban_check_digits,
                ),
            )
            .when(
                kind == kinds.IPV6_ADDRESS,
                randomize("fe80|f.|.", "", "0", code_alphabet_fn),
            )
            .otherwise(randomize(f"{kinds.SECRET_PREFIX}|", "", "0", code_alphabet_fn))
        )

    inner_hash = sha2(concat_ws("\n", lit(key), lit(str(attempt)), kind, value), 256)
    return let(sha2(concat(lit(key), inner_hash), 256), build_candidate)


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply a mention's separators or capitalization to a normalized surrogate."""

    def substitute_char(char: Column, index: Column) -> Column:
        new_char = substring(
            surrogate, regexp_count(left(mention, index + 1), lit(r"\w")), 1
        )
        return (
            when(char.rlike("[A-Z]"), upper(new_char))
            .when(char.rlike(r"\w"), new_char)
            .otherwise(char)
        )

    def match_case(char: Column, index: Column) -> Column:
        return when(
            substring(mention, index + 1, 1).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    extra_chars = substr(surrogate, regexp_count(mention, lit(r"\w")) + 1)
    return (
        when(
            kind.isin(*kinds.SEPARATED_KINDS),
            concat(_map_chars(mention, substitute_char), extra_chars),
        )
        .when(kind == kinds.SECRET, surrogate)
        .otherwise(_map_chars(surrogate, match_case))
    )


def _map_chars(text: Column, transform_fn) -> Column:
    return array_join(transform(split(text, ""), transform_fn), "")


def _random_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _randomize_chars(text: Column, seed: Column, alphabet_fn) -> Column:
    def randomize_char(char: Column, index: Column) -> Column:
        return let(
            alphabet_fn(char),
            lambda alphabet: substring(
                alphabet, _random_index(seed, index, length(alphabet)) + 1, 1
            ),
        )

    return _map_chars(text, randomize_char)


def _char_class(char: Column) -> Column:
    return coalesce(
        *(
            when(char.rlike(pattern), alphabet)
            for pattern, alphabet in _CHAR_CLASS_ALPHABETS.items()
        ),
        char,
    )


def _with_gender_suffix(kind: Column, base_name: Column) -> Column:
    """Replace the name's last letter with a suffix that matches its script and the gender of `kind`."""

    def replace_suffix(name: Column) -> Column:
        suffixes = (
            when(
                name.rlike(script),
                when(kind == kinds.FEMALE_NAME, female).otherwise(male),
            )
            for script, (female, male) in _GIVEN_NAME_ENDINGS.items()
        )
        return concat(left(name, length(name) - 1), coalesce(*suffixes))

    return let(base_name, replace_suffix)


def _code_char_class(char: Column, is_hex: Column) -> Column:
    letters = when(is_hex, "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")
    cased_letters = when(char.rlike("[a-z]"), letters).when(
        char.rlike("[A-Z]"), upper(letters)
    )
    return cased_letters.when(char.rlike(r"\d"), digits).otherwise(char)


def _randomize_ip_address(value: Column, seed: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        width = lit(0) if any_width else length(octet)
        low = lit([0, 1, 10, 100])[width]
        high = lit([256, 10, 100, 255])[width]
        return (low + _random_index(seed, index, high - low)).cast("string")

    return array_join(transform(split(value, r"\."), randomize_octet), ".")


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two mod-97 check digits that follow the IBAN's country code (ISO 13616)."""
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    char_values = transform(
        split(concat(account, country, lit("00")), ""),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        char_values,
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def _with_luhn_digit(number: Column) -> Column:
    """Replace the number's last digit with the Luhn check digit."""
    payload = left(number, length(number) - 1)
    terms = transform(
        split(reverse(payload), ""),
        lambda digit, index: when(
            index % 2 == 0, translate(digit, digits, "0246813579")
        )
        .otherwise(digit)
        .cast("int"),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))
