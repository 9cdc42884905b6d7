"""All persons, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re

import pytest

from quotelake.llm import queries
from quotelake.llm.person_names import SCRIPTS
from quotelake.llm.surrogates import replace_entities
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.tables import collect_row_counts, get_query_plan, collect_rows

KEY_BEGIN, KEY_END = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
# Maps each input text to the pattern its output must match. Backreferences check that repeated entities share a surrogate.
SURROGATE_PATTERNS = {
    "Write to Ada.Q7@Mail.example.org, ada.q7@mail.example.org.": (
        r"Write to ([A-Z][a-z]{2}\.[A-Z]\d@[A-Z][a-z]{3}\.[a-z]{7}\.org), (?i:\1)\."
    ),
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (212) 555-0147 or 212.555.0147": r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or \1\.\2\.\3",
    "+49 30 23125 000": r"\+49 \d\d \d{5} \d{3}",
    "4111 1111 1111 1111 = 4111111111111111": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) = \1\2\3\4",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
    "from 192.0.2.17.": r"from (1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.[1-9]\d\.",
    "2001:DB8::ff00:42": r"\d{4}:[A-F]{2}\d::[a-f]{2}\d\d:\d\d",
    "(987-65-4321)": r"\(\d{3}-\d\d-\d{4}\)",
    'password=Madeup-99; token = "00ff00ff"': r'password=[A-Z][a-z]{5}-\d\d; token = "(\d\d[a-f]{2}){2}"',
    "AKIA" + "MADEUP00" * 2: r"AKIA([A-Z]{6}\d\d){2}",
    "Dr. Mary Quill met John Quill. Quill thanked Mary.": r"Dr\. (\w+) (\w+) met \w+ \2\. \2 thanked \1\.",
    "Ольга Пробова и Иван Пробов": r"[А-Я][а-я]+ [А-Я][а-я]+ова и [А-Я][а-я]+ [А-Я][а-я]+ов",
    "Νίκος Δοκιμάκης": r"[Α-Ω][ά-ώ]+ [Α-Ω][ά-ώ]+ος",
    "QUILL, MARY: ask Mary Quill": r"([A-Z]+), ([A-ZÀ-Ü]+): ask (?=[A-Z][a-z])(?i:\2 \1)",
    "Herr Weißgerb, WEISSGERB": r"Herr ([A-Z][a-z]+), (?=[A-Z]+$)(?i:\1)",
    "Mrs Zenobia K. Nib, Herr Dr. Ottokar Nib, Госпожа Агния Пробова": (
        r"Mrs \w+ K\. (?!Nib)(\w+), Herr Dr\. \w+ \1, Госпожа [А-Я][а-я]+ [А-Я][а-я]+ова"
    ),
    "Bearer eyJmadeUP00.made-UP.00madeUP": (
        r"Bearer eyJ[a-z]{4}[A-Z]{2}\d\d\.[a-z]{4}-[A-Z]{2}\.\d\d[a-z]{4}[A-Z]{2}"
    ),
    "电话是212-555-0147请联系ada.q7@mail.example.org谢谢. 212.555.0147": (
        r"电话是(?!212-555)(\d{3})-(\d{3})-(\d{4})请联系(?!ada)[a-z]{3}\.[a-z]\d@[a-z.]{12}\.org谢谢\. \1\.\2\.\3"
    ),
    "サーバーは192.0.2.17です": r"サーバーは\d{3}\.\d\.\d\.\d\dです",
    "ada@example.org입니다.감사합니다": r"[a-z]{3}@[a-z]{7}\.org입니다\.감사합니다",
    "用户@例子.测试, テスト@れい.jp, 시험@예시.한국": r"[一-鿿]{2}@[一-鿿]{2}\.测试, [ア-ノ]{3}@[あ-の]{2}\.jp, [가-하]{2}@[가-하]{2}\.한국",
    "דוגמה@example.org": r"[א-ת]{5}@[a-z]{7}\.org",
    "Passport no. AB0000001; her passport is AB0000001": r"Passport no\. ([A-Z]{2}\d{7}); her passport is \1",
    "She lives at 120 Made Up Lane. Ship to: 120 Made Up Lane": (
        r"She lives at ([1-9]\d\d (?!Made)[A-Z][a-z]+ Lane)\. Ship to: \1"
    ),
    **{
        newline.join([KEY_BEGIN, "madeUP/0" * 5, "madeUP==", KEY_END]): re.escape(
            newline
        ).join(
            [
                KEY_BEGIN,
                r"((?!madeUP)[a-z]{4}[A-Z]{2}/\d){5}",
                "(?!madeUP)[a-z]{4}[A-Z]{2}==",
                KEY_END,
            ]
        )
        for newline in ("\n", r"\n")
    },
}
CLEAN_TEXTS = [
    None,
    "",
    "Version 4.0 of 1.2.3.4.5 at 10:30, 0.4111111111111111",
    "The secret: patience. Mary slept.",
]
CLEAN_TEXTS += [
    "Order 4111111111111112 for 999.1.1.1",
    "Bearer of-extraordinarily-bad-news",
    "QUILL PENS",
]
CLEAN_TEXTS += [
    "In 1929 Wall Street crashed",
    "The passport is EXPIRED since 2015",
    "版本1.2.3发布于2015年",
    "x212-555-0147y",
]
LONG_TEXT = generate_text(100_000, 1)
TEXTS = [
    *SURROGATE_PATTERNS,
    *CLEAN_TEXTS,
    f"{LONG_TEXT} Mrs Quill {LONG_TEXT} 192.0.2.17",
]


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])]
    docs = add_conflicting_columns(
        documents(spark, rows), ["digest", "match", "replaced", "kind", "count"]
    )
    return replace_entities(docs, "test key", count_as="count").cache()


@pytest.fixture(scope="module")
def rewritten(replaced):
    return {
        TEXTS[doc_id]: text
        for doc_id, text in collect_rows(replaced, "doc_id", "text")
        if doc_id is not None
    }


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_surrogates_preserve_entity_type_script_and_format(rewritten, text):
    assert rewritten[text] != text
    assert re.fullmatch(SURROGATE_PATTERNS[text], rewritten[text])


def test_texts_without_pii_are_unchanged(rewritten):
    assert [rewritten[text] for text in CLEAN_TEXTS] == CLEAN_TEXTS


def test_card_and_iban_check_digits_are_valid(rewritten):
    card = rewritten[TEXTS[4]][-16:]
    iban = rewritten[TEXTS[5]].replace(" ", "")
    assert (
        sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(card)
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_preserve_gender_and_are_consistent_across_documents(rewritten):
    _, female_name, surname, _, male_name, *_ = rewritten[TEXTS[11]].split()
    for name, gender in (
        (female_name, SCRIPTS[-1].female),
        (male_name, SCRIPTS[-1].male),
    ):
        assert name in gender.given_names.split() or name.endswith(gender.given_ending)
    assert {female_name, surname, male_name}.isdisjoint({"Mary", "Quill", "John"})
    assert (
        rewritten[TEXTS[-1]]
        == f"{LONG_TEXT} Mrs {surname} {LONG_TEXT} {rewritten[TEXTS[6]][5:-1]}"
    )


def test_infers_gender_from_title_for_unknown_given_names(rewritten):
    words = rewritten[TEXTS[16]].split()
    for name, gender in (
        (words[1], SCRIPTS[-1].female),
        (words[6], SCRIPTS[-1].male),
        (words[9], SCRIPTS[0].female),
    ):
        assert name in gender.given_names.split() or name.endswith(gender.given_ending)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(replaced, rewritten):
    row_counts = collect_row_counts(replaced.where("doc_id = 0 OR doc_id IS NULL"))
    expected_values = (
        rewritten[TEXTS[0]],
        "digest",
        "match",
        "replaced",
        "kind",
        2,
        "odd. name",
    )
    assert row_counts == {(0, *expected_values): 2, (None, *expected_values): 1}


def test_surrogates_are_unique_and_disjoint_from_originals_in_a_small_value_space(
    spark,
):
    addresses = [".".join(f"{number:04}") for number in range(0, 10_000, 4)]
    docs = documents(spark, [(0, " ".join(addresses[::2])), (1, " ".join(addresses))])
    subset, surrogates = (
        text.split()
        for _, text in sorted(collect_rows(replace_entities(docs, "test key")))
    )
    assert subset == surrogates[::2]
    assert len(set(surrogates) - set(addresses)) == len(addresses)


def test_surrogates_are_deterministic_per_key(spark, rewritten):
    docs = documents(spark, [(9, TEXTS[0])])
    same_key_text, other_key_text = (
        replace_entities(docs, key).first().text for key in ("test key", "other key")
    )
    assert same_key_text == rewritten[TEXTS[0]] != other_key_text


def test_replaces_all_sample_addresses_and_credentials_without_python_udfs(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|[0-9a-f]{18,}"
    )
    result = queries.surrogate_texts(spark, sample_dir)
    texts = dict(collect_rows(result, "doc_id", "text"))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))
    for row in read_sample_rows(sample_dir, "documents"):
        before, after = row["text"], texts[row["doc_id"]]
        assert not any(mention in after for mention in pii_pattern.findall(before))
        assert len(after) == len(before)
        assert after == before or re.search(r"\d", before)


def test_empty_input_returns_no_rows(spark):
    assert replace_entities(documents(spark, []), "test key").collect() == []
