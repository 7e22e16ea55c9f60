"""Patterns and SQL expressions for detecting personal data (PII) in text.

Identifiers are matched by regex. A person's name is detected where a title or a known given name
precedes a capitalised word or, in uncased scripts, next to an honorific. Each part of a detected
name is then matched throughout the same text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from marketlens.llm.expressions import let

EMAIL = "email"
IP_ADDRESS = "ip_address"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
IBAN = "iban"
IPV6_ADDRESS = "ipv6_address"
MAC_ADDRESS = "mac_address"
SECRET = "secret"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
# Unlisted given names whose gender is inferred from a title, and names in uncased scripts.
FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
UNCASED_NAME = "name"
NUMBER_KINDS = (CARD, NATIONAL_ID, PHONE)
# Kinds where the same value can be written with different separators.
SEPARATED_KINDS = (*NUMBER_KINDS, IBAN, MAC_ADDRESS)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "alice amelia anna camille carmen charlotte chloé claire elena elizabeth emily emma hannah "
    "isabel jane jennifer jessica julia laura linda lucía maria marie mary olivia patricia sarah sofia sophie susan",
    (
        "latin",
        "male",
    ): "alexander andreas antonio carlos charles daniel david françois hans jacques james javier jean "
    "john josé joseph juan jürgen luis lukas michael miguel paul peter pierre richard robert stefan thomas william",
    (
        "cyrillic",
        "female",
    ): "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван максим михаил николай павел пётр сергей",
    (
        "greek",
        "female",
    ): "αικατερίνη αναστασία βασιλική δήμητρα ειρήνη ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora г-жа".split()
MALE_TITLES = "Mr Herr Monsieur Sr Señor г-н".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

# Common Chinese and Korean family names, which come first in a full name.
HAN_FAMILY_NAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹彭曾肖田董潘袁蔡蒋余"
)
HANGUL_FAMILY_NAMES = "김이박최정강조윤장임한오서신권황안송전홍"

# Published prefixes of access keys and tokens.
SECRET_PREFIX = r"AKIA|ASIA|AIza|gh[opsur]_|xox[abpr]-|sk_live_|sk-"

_KNOWN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# Uncased letters count as word boundaries, since Chinese and Japanese put no spaces around numbers.
_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"
_HEX = "[0-9a-fA-F]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_PATTERNS_BY_KIND = {
    EMAIL: r"(?:[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+|(?<!\p{Lo})\p{Lo}[\p{Lo}\p{N}._%+-]{0,63}+)"
    r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})",
    IBAN: r"(?![\dA-F]{32})[A-Z]{2}\d{2}(?=(?: ?[A-Z\d]){11}) ?[A-Z\d]{4}"
    r"(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?",
    MAC_ADDRESS: rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
    # Global, private and link-local addresses, written in full or with "::".
    IPV6_ADDRESS: rf"(?:[23]{_HEX}{{3}}|(?i:f[cd]){_HEX}{{2}}|(?i:fe80))"
    rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
    IP_ADDRESS: rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    CARD: r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}",
    NATIONAL_ID: r"\d{3}-\d{2}-\d{4}",
    PHONE: r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}|\d{3}-\d{4}",
}
_NUMBER = "|".join(_PATTERNS_BY_KIND[kind] for kind in (IP_ADDRESS, *NUMBER_KINDS))
_CODE = "|".join(_PATTERNS_BY_KIND[kind] for kind in (IBAN, MAC_ADDRESS, IPV6_ADDRESS))
_PREFIXED_SECRET = rf"(?:{SECRET_PREFIX})[\w-]{{16,}}+"
# Require a digit to distinguish an assigned secret from an ordinary word after a colon.
_ASSIGNED_SECRET = r"""(?<=(?i:key|token|secret|password|passwd)["']?\s?[:=]\s?["']?)(?=[a-zA-Z_+/-]*+\d)[\w+/-]{8,}+"""
_HEX_SECRET = r"(?=[a-f]*+\d)[0-9a-f]{32,}+|(?=[A-F]*+\d)[0-9A-F]{32,}+"
# The lookaheads make the match fail fast on ordinary words.
_IDENTIFIER = (
    rf"{_PATTERNS_BY_KIND[EMAIL]}|(?=\w\w(?:[\d:-]|\w\w:))(?:{_CODE})|(?=[\d+(])(?:{_NUMBER})"
    rf"|(?=[\w-]{{19}})(?:{_PREFIXED_SECRET}|{_HEX_SECRET})"
    rf"""|(?<=[:="']|[:=]\s){_ASSIGNED_SECRET}"""
)
_NAME_PART = r"\p{Lu}(?:\p{Ll}{1,30}+|'(?=\p{Lu}))(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}"
_TITLE = "(?:" + "|".join(TITLES) + r")\.?"
_PERSON = (
    rf"(?=[\p{{Lu}}г][\p{{L}}.-]{{1,12}}+ \p{{Lu}}){_START}"
    rf"(?:(?:{_TITLE} )?{_TITLE}|{'|'.join(map(str.capitalize, _KNOWN_NAMES))})(?: {_NAME_PART}){{1,2}}{_END}"
)
_UNCASED_PERSON = "|".join(
    [
        rf"[{HAN_FAMILY_NAMES}]\p{{IsHan}}{{0,2}}?(?=先生|女士|小姐|太太)",
        r"(?<!\p{IsHan})\p{IsHan}{2,5}(?=さん|様)",
        rf"(?<!\p{{L}})[{HANGUL_FAMILY_NAMES}]\p{{IsHangul}}{{2}}(?= ?[씨님])",
        r"(?<=(?<!\p{L})(?:السيد|السيدة|الدكتور|الدكتورة|מר|גברת) )\p{Lo}{2,20}+",
    ]
)
# Unicode ranges from Hebrew to Hangul. Texts without these characters skip the search for uncased names.
_UNCASED_SCRIPTS = r"[\u0590-\u06FF\u3040-\uD7AF]"


def split_at_mentions(text: Column) -> Column:
    """Split a text into a struct of PII `mentions`, the `gaps` around them, and detected `people` including titles."""

    def split_on_pattern(pattern: Column, people: Column) -> Column:
        def build_struct(mentions: Column) -> Column:
            gaps = when(size(mentions) > 0, split(text, pattern)).otherwise(array(text))
            return struct(
                mentions.alias("mentions"), gaps.alias("gaps"), people.alias("people")
            )

        return let(
            coalesce(regexp_extract_all(text, pattern, 0), array()), build_struct
        )

    def split_with_names(people: Column) -> Column:
        pattern = concat(
            let(_name_parts(people), _mention_pattern), _uncased_name_pattern(text)
        )
        return let(
            pattern, lambda bound_pattern: split_on_pattern(bound_pattern, people)
        )

    return let(
        array_distinct(regexp_extract_all(text, lit(_PERSON), 0)), split_with_names
    )


def gender_vote(person: Column) -> Column:
    """Extract the given name in "Mrs Given Family" as `value`, with a `vote` of 1 for a female title and -1 for a male one."""
    titled_name_pattern = rf"^(\S+?)\.? (?:{_TITLE} )?+(\S+) \S+$"
    title, given_name = (
        regexp_extract(person, titled_name_pattern, group) for group in (1, 2)
    )
    vote = when(title.isin(FEMALE_TITLES), 1).when(title.isin(MALE_TITLES), -1)
    return struct(lower(given_name).alias("value"), vote.alias("vote"))


def classify_mention(mention: Column) -> Column:
    """Classify a mention by kind of personal data."""
    kind = when(lower(mention).isin(_KNOWN_NAMES), GIVEN_NAME).when(
        mention.rlike(r"^\p{Lo}+$"), UNCASED_NAME
    )
    for kind_name, pattern in _PATTERNS_BY_KIND.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), kind_name)
    return kind.when(
        mention.rlike(rf"^(?!{_PREFIXED_SECRET})\p{{Lu}}[\p{{L}}'-]*$"), FAMILY_NAME
    ).otherwise(SECRET)


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical form: lowercased unless it is a secret, and without separators for `SEPARATED_KINDS`."""
    without_separators = regexp_replace(lower(mention), r"\W", "")
    return (
        when(kind.isin(*SEPARATED_KINDS), without_separators)
        .when(kind == SECRET, mention)
        .otherwise(lower(mention))
    )


def _name_parts(people: Column) -> Column:
    return array_except(split(array_join(people, " "), r"\.? "), lit(["", *TITLES]))


def _uncased_name_pattern(text: Column) -> Column:
    """Build the mention pattern's alternatives for uncased names. Single-character names match only next to an honorific."""

    def build_alternatives(names: Column) -> Column:
        multi_char_names = array_join(
            sort_array(F.filter(names, lambda name: length(name) > 1), asc=False), "|"
        )
        standalone_pattern = format_string(
            r"|(?:(?=\p{IsHan})|(?<!\p{L}))(?:%s)(?![\p{IsArabic}\p{IsHebrew}&&\p{L}])",
            multi_char_names,
        )
        return concat(
            lit(f"|{_UNCASED_PERSON}"),
            when(multi_char_names != "", standalone_pattern).otherwise(""),
        )

    names = array_distinct(regexp_extract_all(text, lit(_UNCASED_PERSON), 0))
    return when(text.rlike(_UNCASED_SCRIPTS), let(names, build_alternatives)).otherwise(
        ""
    )


def _mention_pattern(name_parts: Column) -> Column:
    names_pattern = concat(
        lit(r"|(?=\p{Lu})(?iu:"),
        array_join(sort_array(name_parts, asc=False), "|"),
        lit(")"),
    )
    name_alternatives = when(size(name_parts) > 0, names_pattern).otherwise("")
    return concat(lit(f"{_START}(?:{_IDENTIFIER}"), name_alternatives, lit(f"){_END}"))
