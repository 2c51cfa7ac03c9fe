"""PII type definitions: a detection pattern and a surrogate generator for each type.

Everything here is a Spark expression, and patterns use Java regex syntax. Scan time is linear in
text length: keys and secrets may be arbitrarily long, but each run of their characters is read a
bounded number of times, and all other quantifiers are bounded.
"""

import hmac
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    repeat,
    reverse,
    rpad,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from riskframe.functions.literals import typed_literal
from riskframe.llm.pii_names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    HAN_FAMILY_NAMES,
    HANGUL_FAMILY_NAMES,
    STREET_ENDINGS,
    STREET_TYPE_SUFFIXES,
    STREET_TYPE_PREFIXES,
    TITLES,
)


def _build_word_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation of ``words``, grouped so each initial is compared only once."""
    suffixes_by_initial = defaultdict(list)
    for word in words:
        suffixes_by_initial[word[0]].append(word[1:])
    return "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )


# In Thai, Japanese, Chinese and Korean, a mention may adjoin the surrounding text without a space.
_UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\uD7AF"
_HAN = r"[\u4E00-\u9FFF]"
_HANGUL = r"[\uAC00-\uD7A3]"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
WORD_START = f"(?<!{_WORD_CHAR})"
WORD_END = f"(?!{_WORD_CHAR})"

_NAME = r"\p{Lu}(?:'\p{Lu}|a?c\p{Lu})?\p{Ll}{1,30}+"
_GIVEN_NAME = rf"(?=\p{{Lu}})(?:{_build_word_alternation(name for names in GIVEN_NAMES.values() for name in names)})"
_TITLE = rf"(?=\p{{Lu}})(?:{_build_word_alternation(TITLES)})\.?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SURNAME = rf"{_NAME}(?:-{_NAME})?"
_SURNAME_PREFIX = f"(?:{_TITLE}|{_GIVEN_NAME}) "

# Group 1 captures one or two surnames that follow titles or given names and an optional initial.
PREFIXED_SURNAME_PATTERN = (
    rf"(?=\p{{Lu}}){WORD_START}(?:{_SURNAME_PREFIX}){{1,4}}+(?:\p{{Lu}}\. )?"
    rf"({_SURNAME}(?: (?!{_SURNAME_PREFIX}){_SURNAME})?){WORD_END}"
)

_HONORIFIC = "(?:先生|女士|小姐|さん|様| ?씨)"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+(?![ .-]?\d)"
_STREET_NAME = f"{_SURNAME}(?: {_SURNAME})?"
_STREET_TYPE_SUFFIX = f" (?:{'|'.join(STREET_TYPE_SUFFIXES)})"
_STREET_TYPE_PREFIX = f"(?iu:{'|'.join(STREET_TYPE_PREFIXES)})(?: de la| de[ls]?| du)? "
_STREET_ENDING = f"(?:{'|'.join(STREET_ENDINGS)})"

_SECRET_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? {0,3}"
)
_TOKEN_PREFIX = "(?:gh[oprsu]_|[rs]k_live_)"
_DATE = r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
_BIRTH_DATE_LABEL = (
    "(?iu:born(?: on)?|date of birth|dob|geboren(?: am)?|née? le|nacid[ao] el):? {1,3}"
)


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed random source for one attempt. ``extra`` widens outputs after repeated collisions."""

    key: str
    seed: Column
    extra: int

    def roll(self, index: Column, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(self.seed, index), upper_bound).cast("int")


def keyed_hash(key: str, *parts: Column) -> Column:
    """Return a nested SHA-256 that cannot be computed or length-extended without ``key``."""
    inner_hash = sha2(concat_ws("\0", lit(key), *parts), 256)
    return sha2(concat(lit(key), inner_hash), 256)


def split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def copy_case(text: Column, template: Column) -> Column:
    """Uppercase ``text`` at the positions where ``template`` is uppercase."""

    def match_case(char: Column, template_char: Column) -> Column:
        return when(template_char.rlike(r"\p{Lu}"), upper(char)).otherwise(char)

    return array_join(
        zip_with(split_chars(text), split_chars(template), match_case), ""
    )


def _randomize_chars(text: Column, dice: KeyedRandom) -> Column:
    """Lowercase ``text`` and randomize each character within its class (digit, vowel, etc.)."""

    def get_alphabet(char: Column) -> Column:
        cases = (
            when(char.rlike(char_class), alphabet)
            for char_class, alphabet in ALPHABETS.items()
        )
        return coalesce(*cases, char)

    def sample_char(alphabet: Column, index: Column) -> Column:
        return substring(alphabet, dice.roll(index, length(alphabet)) + 1, 1)

    last_alnum = regexp_extract(concat(lit("0"), text), r".*([\p{L}\p{N}])", 1)
    padded = lower(concat(text, repeat(last_alnum, dice.extra)))
    return array_join(
        transform(transform(split_chars(padded), get_alphabet), sample_char), ""
    )


def _generate_secret(value: Column, dice: KeyedRandom) -> Column:
    hex_digits = rpad(lit(""), length(value) + dice.extra, sha2(dice.seed, 512))
    return (
        when(value.rlike(r"^\d*[a-f][\da-f]*$"), hex_digits)
        .when(value.rlike(r"^\d*[A-F][\dA-F]*$"), upper(hex_digits))
        .otherwise(copy_case(_randomize_chars(value, dice), value))
    )


def _generate_email(address: Column, dice: KeyedRandom) -> Column:
    """Generate an email address, mapping each domain consistently and preserving the TLD."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*)(@.*)(\.[^.]*)", group) for group in (1, 2, 3)
    )
    domain_rng = KeyedRandom(dice.key, keyed_hash(dice.key, domain), extra=0)
    return concat(
        _randomize_chars(local_part, dice), _randomize_chars(domain, domain_rng), tld
    )


def _generate_phone(digits: Column, dice: KeyedRandom) -> Column:
    """Generate a phone number starting with 2-9, as national numbers never start with 0 or 1."""
    first_digit = (dice.roll(lit(-1), 8) + 2).cast("string")
    return overlay(_randomize_chars(digits, dice), first_digit, 1)


def _generate_card_number(digits: Column, dice: KeyedRandom) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""
    middle_digits = substring(digits, 2, length(digits) - 2)
    payload = concat(substring(digits, 1, 1), _randomize_chars(middle_digits, dice))

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    luhn_sum = aggregate(
        transform(split_chars(reverse(payload)), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-luhn_sum, 10).cast("string"))


def _generate_iban(account: Column, dice: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and recomputed mod-97 check digits."""
    country_code = substring(account, 1, 2)
    bban = upper(_randomize_chars(substr(account, lit(5)), dice))

    def mod97_step(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split_chars(concat(bban, country_code, lit("00"))), lit(0), mod97_step
    )
    return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _generate_ipv4(address: Column, dice: KeyedRandom) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        if dice.extra:
            return dice.roll(index, 256)
        range_start, range_size = (
            lit(values)[length(octet) - 1] for values in ([1, 10, 100], [9, 90, 155])
        )
        return range_start + dice.roll(index, range_size)

    return array_join(
        transform(split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _generate_hex_address(address: Column, dice: KeyedRandom) -> Column:
    def randomize_digit(char: Column, index: Column) -> Column:
        return when(char == ":", char).otherwise(substring(dice.seed, index + 1, 1))

    return array_join(transform(split_chars(address), randomize_digit), "")


def _generate_given_name(name: Column, dice: KeyedRandom) -> Column:
    """Map to the next name of the same script and gender in a keyed cycle, avoiding collisions."""
    successors = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda given_name: hmac.digest(
                dice.key.encode(), given_name.encode(), "sha256"
            ),
        )
        successors |= dict(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return try_element_at(typed_literal(successors, "map<string, string>"), name)


def _generate_surname(name: Column, dice: KeyedRandom) -> Column:
    pattern = f"^(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)$"
    return concat(
        _randomize_chars(regexp_extract(name, pattern, 1), dice),
        regexp_extract(name, pattern, 2),
    )


def _generate_honorific_name(name: Column, dice: KeyedRandom) -> Column:
    """Randomize the name but preserve the honorific, which indicates gender."""
    base_name, honorific = (
        regexp_extract(name, f"^(.+?)({_HONORIFIC})$", group) for group in (1, 2)
    )
    return concat(_randomize_chars(base_name, dice), honorific)


def _generate_street_address(address: Column, dice: KeyedRandom) -> Column:
    """Generate an address with the same street type. Repeated collisions widen the house number."""
    template = regexp_replace(address, r"\d+", "1" * dice.extra + "$0")
    randomized = copy_case(_randomize_chars(template, replace(dice, extra=0)), template)
    street_type_pattern = rf"{_STREET_TYPE_SUFFIX}$|{WORD_START}{_STREET_TYPE_PREFIX}|{_STREET_ENDING}(?= \d)"
    street_type = regexp_extract(template, street_type_pattern, 0)
    position = regexp_instr(template, lit(street_type_pattern))
    return regexp_replace(overlay(randomized, street_type, position), r"(?<!\d)0", "1")


def _generate_birth_date(date: Column, dice: KeyedRandom) -> Column:
    """Generate a date within a few years of the original.

    Any field that could be a month stays in 1-12, so the date is valid in the same field order.
    """
    max_year_offset = 5 * 2**dice.extra

    def randomize_field(field: Column, index: Column) -> Column:
        number, width = field.cast("int"), length(field)
        year = 1000 + pmod(
            number - 1000 - max_year_offset + dice.roll(index, 2 * max_year_offset + 1),
            9000,
        )
        new_value = (
            when(width == 4, year)
            .when(width == 1, 1 + dice.roll(index, 9))
            .when(number <= 12, 1 + dice.roll(index, 12))
            .otherwise(13 + dice.roll(index, 16))
        )
        return lpad(new_value.cast("string"), width, "0")

    new_date = array_join(transform(split(date, r"\D"), randomize_field), "-")
    return F.replace(new_date, lit("-"), regexp_extract(date, r"\D", 0))


class Normalization(Enum):
    """Which differences to ignore when resolving mentions to the same entity."""

    EXACT = auto()
    ANY_CASE = auto()
    ANY_SEPARATORS = auto()


@dataclass(frozen=True)
class PiiType:
    """A PII type. Mentions are a preserved ``label`` prefix and a ``value`` replaced by ``draw``.

    ``clue`` is a prefilter pattern. It must match somewhere in every text with a mention of this
    type, starting at a character other than a space or lowercase letter. Types whose mentions never
    start with those characters can omit it, in which case the full pattern is used.
    """

    name: str
    value: str
    draw: Callable[[Column, KeyedRandom], Column]
    spelling: Normalization = Normalization.EXACT
    label: str = ""
    clue: str = ""


PHONE = PiiType(
    "phone",
    r"(?:\(\d{3}\)[^\p{L}\p{N}]{0,4}|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|(?<=\+\d{1,3}[ .-]?)\d(?:[ -]?\d){6,11}",
    _generate_phone,
    Normalization.ANY_SEPARATORS,
    label=r"(?:\+(?:\d{1,3}[ .-]|[17]|\d\d))?",
)
GIVEN_NAME = PiiType("given_name", _GIVEN_NAME, _generate_given_name)
# A surname follows a title or a given name, and given names already trigger the prefilter.
SURNAME = PiiType(
    "surname", _SURNAME, _generate_surname, Normalization.ANY_CASE, clue=f"{_TITLE} "
)

# Ordered by precedence: at any position in a text, the first matching type wins.
PII_TYPES = (
    PiiType(
        "secret",
        r"(?=[^\s\"']{0,8}[\p{L}\p{N}])[^\s\"',;]{5,}[^\s\"',;.)!*#$%&]",
        _generate_secret,
        label=_SECRET_NAME + r"(?:= {0,3}[\"']?|: {0,3}(?:[\"']|(?=[^\s\d]{0,32}\d)))",
        clue=f"[=:](?<={_SECRET_NAME}.)",
    ),
    PiiType(
        "email",
        rf"(?:{_WORD_CHAR}[\p{{L}}\p{{N}}._%+\-&&[^{_UNSPACED_SCRIPTS}]]{{0,63}}+|[{_UNSPACED_SCRIPTS}]{{1,8}}+)"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}"
        rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,24}}|[{_UNSPACED_SCRIPTS}]{{2,4}})",
        _generate_email,
        Normalization.ANY_CASE,
        clue="@",
    ),
    PiiType("access_key", "[0-9A-Z]{16}", _generate_secret, label="AKIA"),
    PiiType(
        "access_token",
        "[0-9A-Za-z]{24,}+",
        _generate_secret,
        label=_TOKEN_PREFIX,
        clue=f"_(?<={_TOKEN_PREFIX})",
    ),
    # The JWT header is unbounded only at the start of a run; otherwise "eyJ-eyJ-..." is quadratic.
    PiiType(
        "web_token",
        r"(?:(?<![\w-]eyJ)[\w-]{8,}+|[\w-]{8,512}+)\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        _generate_secret,
        label="eyJ",
        clue=r"\.eyJ",
    ),
    PiiType(
        "birth_date",
        _DATE,
        _generate_birth_date,
        label=_BIRTH_DATE_LABEL,
        clue=f"(?={_DATE})(?<={_BIRTH_DATE_LABEL})",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d{2}(?:[0-9A-Z]{4}\d{7}[0-9A-Z]{0,19}| [0-9A-Z]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        _generate_iban,
        Normalization.ANY_SEPARATORS,
    ),
    PiiType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _generate_ipv4),
    PiiType(
        "ipv6",
        r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}"
        r"|(?:\p{XDigit}{1,4}+:){2,6}(?::\p{XDigit}{1,4}){1,5}",
        _generate_hex_address,
        Normalization.ANY_CASE,
        clue=r":\p{XDigit}{1,4}+:\p{XDigit}{0,4}+:",
    ),
    PiiType(
        "mac_address",
        r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}",
        _generate_hex_address,
        Normalization.ANY_CASE,
        clue=r":(?:\p{XDigit}{2}:){4}",
    ),
    # The network prefix and Luhn checksum are not validated: a mistyped number is still sensitive.
    PiiType(
        "card",
        r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
        Normalization.ANY_SEPARATORS,
    ),
    PiiType(
        "social_security",
        r"\d{3}-\d{2}-\d{4}",
        _randomize_chars,
        Normalization.ANY_SEPARATORS,
    ),
    PHONE,
    PiiType("quoted_key", r"\p{XDigit}{32,}+", _generate_secret, label="[\"']"),
    PiiType(
        "street_address",
        rf"{_HOUSE_NUMBER}(?:(?: {_NAME}){{1,3}}{_STREET_TYPE_SUFFIX}|,? {_STREET_TYPE_PREFIX}{_STREET_NAME})"
        rf"|(?=\p{{Lu}})(?:{_STREET_TYPE_PREFIX}{_STREET_NAME},?|{_NAME}(?<={_STREET_ENDING})) {_HOUSE_NUMBER}",
        _generate_street_address,
    ),
    PiiType(
        "honoured_name",
        f"(?=[{_UNSPACED_SCRIPTS}])(?:[{HAN_FAMILY_NAMES}]{_HAN}{{0,2}}|{_HAN}{{2,4}}(?=さん|様)"
        f"|[{HANGUL_FAMILY_NAMES}]{_HANGUL}{{2}}){_HONORIFIC}",
        _generate_honorific_name,
    ),
    GIVEN_NAME,
    SURNAME,
)
