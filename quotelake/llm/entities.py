"""PII entity types and the rules to detect, normalize and generate surrogates for each.

A *mention* is a text span such as ``+1 (212) 555-0147``. Its prefix, or *lead* (``+1``, ``password=``), is
preserved and its *value* is replaced. The *identity* is the normalized value, so differently formatted
mentions of the same entity map to the same surrogate. Everything is implemented as column expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quotelake.llm.columns import let
from quotelake.llm.person_names import (
    PERSON_PATTERN,
    extract_name_words,
    other_name,
    choose_by_hash,
)

# (character class, alphabet) pairs. A character's replacement comes from the first pair whose class matches.
DIGITS = ((r"\p{N}", string.digits),)
HEX_DIGITS = (*DIGITS, ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF"))
LETTERS_AND_DIGITS = (
    *DIGITS,
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"\p{IsArabic}", "ابتثجحخدذرزسشصضطعغفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"\p{IsThai}", "กขคงจชดตทนบปพมยรลวสห"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてとなにぬねの"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテトナニヌネノ"),
    (r"\p{IsHan}", "丁万中云仁光冬千华南天山川平文明星春月林水江海田白石秋花金青"),
    (r"\p{Lu}", string.ascii_uppercase),
    (r"\p{L}", string.ascii_lowercase),
)
# Thai, kana, Han and Hangul: scripts that don't put spaces around embedded numbers or foreign words.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{AC00}-\x{D7AF}"
)
WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"\p{XDigit}{1,4}"
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _scramble(
    text: Column, seed: Column, alphabets: tuple[tuple[str, str], ...]
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        choices = [
            when(character.rlike(char_class), choose_by_hash(alphabet, seed, index))
            for char_class, alphabet in alphabets
        ]
        return coalesce(*choices, character)

    return array_join(transform(_split_characters(text), replace_character), "")


def _pad_with_zeros(text: Column, slack: int) -> Column:
    return concat(text, lit("0" * slack))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(_split_characters(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character <= "9", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    return aggregate(
        _split_characters(concat(substr(iban, lit(5)), F.substring(iban, 1, 4))),
        lit(0),
        update_remainder,
    )


def _fake_number(number: Column, seed: Column, slack: int) -> Column:
    return _scramble(_pad_with_zeros(number, slack), seed, DIGITS)


def _fake_secret(secret: Column, seed: Column, slack: int) -> Column:
    is_hex = secret.rlike(r"\A\p{XDigit}+\z")
    padded = _pad_with_zeros(secret, slack)
    return when(is_hex, _scramble(padded, seed, HEX_DIGITS)).otherwise(
        _scramble(padded, seed, LETTERS_AND_DIGITS)
    )


def _fake_key_block(block: Column, seed: Column, slack: int) -> Column:
    """Generate a key block, preserving line lengths and line breaks, including JSON-escaped ones."""
    lines = split(_pad_with_zeros(block, slack), r"\\n")
    return array_join(
        transform(
            lines, lambda line, index: _fake_secret(line, xxhash64(seed, index), 0)
        ),
        r"\n",
    )


def _fake_email(email: Column, seed: Column, slack: int) -> Column:
    """Generate an email address, preserving only the punctuation and top-level domain."""
    without_tld = _pad_with_zeros(regexp_replace(email, r"\.[^.]+\z", ""), slack)
    return concat_ws(
        ".",
        _scramble(without_tld, seed, LETTERS_AND_DIGITS),
        substring_index(email, ".", -1),
    )


def _fake_card(card: Column, seed: Column, slack: int) -> Column:
    """Generate a card number with the same network digit and length, and a valid Luhn check digit."""
    payload = concat(
        F.substring(card, 1, 1),
        _scramble(F.substring(card, 2, length(card) - 2), seed, DIGITS),
    )
    return let(
        payload,
        lambda digits: concat(
            digits, pmod(-_luhn_sum(_pad_with_zeros(digits, 1)), lit(10)).cast("string")
        ),
    )


def _fake_iban(iban: Column, seed: Column, slack: int) -> Column:
    """Generate an IBAN with the same country code and length, and valid check digits."""

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    country = F.substring(iban, 1, 2)
    return let(_scramble(substr(iban, lit(5)), seed, LETTERS_AND_DIGITS), build_iban)


def _fake_ipv4(address: Column, seed: Column, slack: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``slack`` widens the range."""

    def replace_octet(octet: Column, index: Column) -> Column:
        bounds = lit([0, 10, 100, 256])
        low, high = (
            (lit(0), lit(256))
            if slack
            else (bounds[length(octet) - 1], bounds[length(octet)])
        )
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _fake_hex_address(address: Column, seed: Column, slack: int) -> Column:
    return _scramble(address, seed, HEX_DIGITS)


def _fake_street_address(address: Column, seed: Column, slack: int) -> Column:
    """Generate a street address, preserving the house number's length and the street suffix."""
    digits = _scramble(substr(substring_index(address, " ", 1), lit(2)), seed, DIGITS)
    street = other_name(split(address, " ")[1], seed, slack)
    return concat_ws(
        " ",
        concat(choose_by_hash("123456789", seed), digits),
        street,
        substring_index(address, " ", -1),
    )


def _fake_passport(number: Column, seed: Column, slack: int) -> Column:
    return _scramble(_pad_with_zeros(number, slack), seed, LETTERS_AND_DIGITS)


def _match_case(value: Column, surrogate: Column) -> Column:
    def copy_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    return array_join(
        zip_with(_split_characters(surrogate), _split_characters(value), copy_case), ""
    )


def _match_uppercase(value: Column, surrogate: Column) -> Column:
    return when(value == upper(value), upper(surrogate)).otherwise(surrogate)


def _strip_separators(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Z]", "")


def _restore_separators(value: Column, surrogate: Column) -> Column:
    """Insert the separators from ``value`` into ``surrogate`` at the same positions."""

    def replace_character(old_char: Column, index: Column) -> Column:
        new_char = F.substring(
            surrogate, length(_strip_separators(left(value, index + 1))), 1
        )
        return when(_strip_separators(old_char) == "", old_char).otherwise(new_char)

    suffix = substr(surrogate, length(_strip_separators(value)) + 1)
    return concat(
        array_join(transform(_split_characters(value), replace_character), ""), suffix
    )


class EntityFormat(NamedTuple):
    """Functions that strip a value's formatting and reapply it to a surrogate."""

    strip: Callable[[Column], Column]
    apply: Callable[[Column, Column], Column]


EXACT = EntityFormat(lambda value: value, lambda value, surrogate: surrogate)
CASE_INSENSITIVE = EntityFormat(lower, _match_case)
GROUPED = EntityFormat(_strip_separators, _restore_separators)
PROPER_NOUN = EntityFormat(lambda value: initcap(upper(value)), _match_uppercase)


class EntityKind(NamedTuple):
    """A PII entity type. ``invent(identity, seed, slack)`` generates a surrogate; more slack widens its value space."""

    name: str
    lead: str
    value: str
    format: EntityFormat
    invent: Callable[[Column, Column, int], Column]
    is_sound: Callable[[Column], Column] = isnotnull


STRUCTURED_KINDS = (
    EntityKind(
        "email",
        "",
        rf"(?:{WORD_CHARACTER}[{WORD_CHARACTER}._%+-]{{0,63}}+|[{UNSPACED_SCRIPT_RANGES}]{{1,16}}+)@"
        rf"[\p{{L}}\p{{N}}-]{{1,63}}\.(?:[{WORD_CHARACTER}-]{{1,63}}\.){{0,7}}"
        rf"(?:[\p{{L}}&&[^{UNSPACED_SCRIPT_RANGES}]]{{2,24}}|[{UNSPACED_SCRIPT_RANGES}]{{2,3}})",
        CASE_INSENSITIVE,
        _fake_email,
    ),
    EntityKind(
        "secret",
        r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"""
        r"""(?:["']? {0,3}= {0,3}["']?|["']?: {0,3}["']|: {1,3}(?=\S{0,64}\d))""",
        r"""[^\s"',;&<>]{5,4096}[\p{L}\p{N}]""",
        EXACT,
        _fake_secret,
    ),
    EntityKind(
        "access_key",
        "AKIA|gh[opsu]_|sk-|[sr]k_live_",
        "[A-Za-z0-9]{16,255}",
        EXACT,
        _fake_secret,
    ),
    EntityKind(
        "access_key",
        r"(?:Bearer )?(?:eyJ|xox[abps]-|AIza|glpat-|github_pat_)|Bearer (?=[\w.+/-]{0,64}\d)",
        r"[\w.+/-]{16,8192}[A-Za-z0-9]",
        EXACT,
        _fake_secret,
    ),
    EntityKind(
        "private_key",
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----(?:\s|\\n){1,4}+",
        r"[A-Za-z0-9+/\\\s]{32,16384}[A-Za-z0-9]",
        EXACT,
        _fake_key_block,
    ),
    EntityKind(
        "iban",
        "",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
        GROUPED,
        _fake_iban,
        lambda iban: _iban_remainder(iban) == 1,
    ),
    EntityKind(
        "card",
        "",
        r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})",
        GROUPED,
        _fake_card,
        lambda card: _luhn_sum(card) % 10 == 0,
    ),
    EntityKind("social_security", "", r"\d{3}-\d{2}-\d{4}", GROUPED, _fake_number),
    EntityKind(
        "passport",
        r"(?i:passport(?: number| no\.?)?(?: is|:)?) {1,3}#?",
        r"(?=[A-Z]{0,8}\d)[A-Z0-9]{7,12}",
        EXACT,
        _fake_passport,
    ),
    # The prefix is required to avoid false positives such as "in 1929 Wall Street".
    EntityKind(
        "street_address",
        r"(?i:(?:liv|resid)(?:e|es|ed|ing) at|address(?: is|:)|(?:ship|deliver|mail) to:?) {1,3}",
        rf"\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}{{1,30}}){{1,3}} (?:{'|'.join(STREET_SUFFIXES)})",
        EXACT,
        _fake_street_address,
    ),
    EntityKind("ipv4", "", rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.\d)", EXACT, _fake_ipv4),
    EntityKind(
        "device_address",
        "",
        rf"{HEXTET}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{1,5}}:(?::{HEXTET}){{1,5}}|(?::\p{{XDigit}}{{2}}){{5}})",
        CASE_INSENSITIVE,
        _fake_hex_address,
    ),
    EntityKind(
        "phone",
        r"(?:\+?1[ .-]|\+1)?",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        GROUPED,
        _fake_number,
    ),
    EntityKind(
        "phone",
        r"\+(?:[17]|\d{2,3}(?=[ .-])|\d{2})[ .-]?",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
        GROUPED,
        _fake_number,
    ),
)
KINDS = (*STRUCTURED_KINDS, EntityKind("name", "", ".+", PROPER_NOUN, other_name))

# A mention can't start or end inside a word, or start in the fractional part of a number.
START = rf"(?<!{WORD_CHARACTER})(?!(?<=\d\.)\d)"
END = f"(?!{WORD_CHARACTER})"
STRUCTURED_PATTERN = "|".join(
    f"(?:{kind.lead}){kind.value}" for kind in STRUCTURED_KINDS
)
# Every structured mention contains one of these, and substring checks are much faster than the full regex.
PREFILTER_SUBSTRINGS = (
    *string.digits,
    "@",
    "=",
    ":",
    "_",
    "AKIA",
    "sk-",
    "eyJ",
    "xox",
    "AIza",
    "glpat-",
    "KEY-",
)


def has_mentions(text: Column) -> Column:
    passes_prefilter = greatest(
        *[text.contains(substring) for substring in PREFILTER_SUBSTRINGS]
    )
    return coalesce(
        passes_prefilter & text.rlike(f"{START}(?:{STRUCTURED_PATTERN}){END}")
        | text.rlike(PERSON_PATTERN),
        lit(False),
    )


def mention_pattern(text: Column) -> Column:
    """Build the regex for mentions in ``text``. Each word of a detected person name also matches on its own."""
    alternatives = array_join(
        array_prepend(extract_name_words(text), STRUCTURED_PATTERN), "|"
    )
    return concat(lit(f"{START}(?:"), alternatives, lit(f"){END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``value`` and ``identity``, or null if its checksum is invalid."""

    def parse_as_kind(kind: EntityKind) -> Column:
        pattern = rf"\A(?:{kind.lead})({kind.value})\z"
        value = regexp_extract(mention, pattern, 1)
        identity = kind.format.strip(value)
        fields = struct(
            lit(kind.name).alias("kind"),
            value.alias("value"),
            identity.alias("identity"),
        )
        return when(
            mention.rlike(pattern), array(when(kind.is_sound(identity), fields))
        )

    return coalesce(*map(parse_as_kind, KINDS))[0]


def dispatch_by_kind(
    kind_name: Column, build_expression: Callable[[EntityKind], Column]
) -> Column:
    """Return the result of ``build_expression`` for the entity kind in each row's ``kind_name``."""
    kinds_by_name = {kind.name: kind for kind in KINDS}
    return coalesce(
        *[
            when(kind_name == kind.name, build_expression(kind))
            for kind in kinds_by_name.values()
        ]
    )
