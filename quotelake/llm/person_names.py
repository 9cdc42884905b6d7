"""Person name detection and surrogate generation for Cyrillic, Greek and Latin text, preserving script and gender."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    flatten,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    transform,
    upper,
    when,
    xxhash64,
)


class GenderedNames(NamedTuple):
    """Common given names for one gender, and the suffixes for synthetic given and family names."""

    given_names: str
    given_ending: str
    family_ending: str


class Script(NamedTuple):
    """Name data for one writing system. ``female_family`` is a regex for female family name suffixes."""

    letters: str
    consonants: str
    vowels: str
    female_family: str
    female: GenderedNames
    male: GenderedNames


# Given names that are also common words (Mark, Rose, Вера) are excluded.
SCRIPTS = (
    Script(
        r"\p{IsCyrillic}",
        "бвгдзклмнпрст",
        "аеиоу",
        "[ая]$",
        GenderedNames(
            "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "на",
            "рова",
        ),
        GenderedNames(
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
            "мир",
            "ров",
        ),
    ),
    Script(
        r"\p{IsGreek}",
        "βγδκλμνπρτ",
        "αειο",
        "[^ς]$",
        GenderedNames("Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία", "νία", "πούλου"),
        GenderedNames(
            "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης", "νός", "πουλος"
        ),
    ),
    Script(
        r"\p{L}",
        "bdfgklmnprstv",
        "aeiou",
        "(?:ova|ová|eva|ska|dóttir)$",
        GenderedNames(
            "Alice Amélie Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane "
            "Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika "
            "Nathalie Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan Ursula",
            "na",
            "rova",
        ),
        GenderedNames(
            "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James "
            "Javier Jean John Jorge José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed "
            "Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
            "bert",
            "ner",
        ),
    ),
)
GIVEN_NAMES = [
    name
    for script in SCRIPTS
    for gender in (script.female, script.male)
    for name in gender.given_names.split()
]
FEMALE_TITLES = "Mrs Ms Frau Mme Mlle Madame Госпожа Κυρία".split()
MALE_TITLES = "Mr Herr Herrn Monsieur Господин Κύριος".split()
# These can't be used to infer a given name's gender; the Spanish titles just as often precede two family names.
OTHER_TITLES = "Dr Prof Sr Sra Señor Señora".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES]

NAME_WORD_PATTERN = (
    r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?(?![\p{L}\p{N}])"
)
INITIAL_PATTERN = r"(?:\p{Lu}\. )?"
# A person mention is a title or a known given name, followed by one or two capitalised words.
PERSON_PATTERN = (
    r"(?=\p{Lu}\p{Ll}{1,12}+\.? \p{Lu})(?<![\p{L}\p{N}])"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?:{'|'.join(GIVEN_NAMES)}) )"
    rf"{INITIAL_PATTERN}{NAME_WORD_PATTERN}(?: {INITIAL_PATTERN}{NAME_WORD_PATTERN})?"
)


def extract_name_words(text: Column) -> Column:
    """Return the distinct given and family names mentioned in ``text``, plus their upper-case forms."""
    mentions = array_join(regexp_extract_all(text, lit(PERSON_PATTERN), 0), " ")
    names = array_except(
        regexp_extract_all(mentions, lit(NAME_WORD_PATTERN), 0), _word_array(TITLES)
    )
    return flatten(transform(names, lambda name: array(name, upper(name))))


def extract_titled_given_names(titles: Sequence[str], text: Column) -> Column:
    """Return the words in ``text`` that appear between one of ``titles`` and a family name."""
    title_pattern = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{'|'.join(titles)})\.? (?:(?:{'|'.join(TITLES)})\.? ){{0,2}}+"
    return regexp_extract_all(
        text,
        lit(
            f"{title_pattern}({NAME_WORD_PATTERN}) {INITIAL_PATTERN}{NAME_WORD_PATTERN}"
        ),
        1,
    )


def resolve_known_name(name: Column, is_female: Column) -> Column:
    """Return ``name`` if it is a known given name, otherwise a default for its script and the specified gender."""

    def get_default_name(script: Script) -> Column:
        return when(is_female, script.female.given_names.split()[0]).otherwise(
            script.male.given_names.split()[0]
        )

    return when(name.isin(GIVEN_NAMES), name).otherwise(
        _dispatch_by_script(name, get_default_name)
    )


def choose_by_hash(choices: Sequence[str], *hash_cols: Column) -> Column:
    """Select one of ``choices`` deterministically by hashing ``hash_cols``."""
    return _word_array(choices)[
        pmod(xxhash64(*hash_cols), lit(len(choices))).cast("int")
    ]


def other_name(name: Column, seed: Column, slack: int) -> Column:
    """Generate a surrogate from ``seed`` with the same script, gender and type (given or family) as ``name``.

    When ``slack`` is zero, given names map to known given names. All other surrogates are built from
    ``2 + slack`` syllables, so increasing ``slack`` keeps a corpus from exhausting the available names.
    """

    def generate_synthetic_name(script: Script, suffix: Column) -> Column:
        def generate_syllable(index: Column) -> Column:
            return concat(
                choose_by_hash(script.consonants, seed, index),
                choose_by_hash(script.vowels, seed, -index),
            )

        syllables = transform(sequence(lit(1), lit(2 + slack)), generate_syllable)
        return initcap(concat(array_join(syllables, ""), suffix))

    def build_surrogate(script: Script) -> Column:
        given_name_cases = [
            when(
                name.isin(gender.given_names.split()),
                (
                    generate_synthetic_name(script, lit(gender.given_ending))
                    if slack
                    else choose_by_hash(gender.given_names.split(), seed)
                ),
            )
            for gender in (script.female, script.male)
        ]
        is_female = name.rlike(script.female_family)
        family_suffix = when(is_female, script.female.family_ending).otherwise(
            script.male.family_ending
        )
        return coalesce(
            *given_name_cases, generate_synthetic_name(script, family_suffix)
        )

    return _dispatch_by_script(name, build_surrogate)


def _dispatch_by_script(name: Column, build_expr: Callable[[Script], Column]) -> Column:
    return coalesce(
        *[when(name.rlike(script.letters), build_expr(script)) for script in SCRIPTS]
    )


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")
