"""Tests that pseudonymization preserves format, validity and equality, and is reversible with the key.

All PII and keys in this module are synthetic.
"""

import random
import re
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df
from touchline.llm.feistel import FeistelPermutation
from touchline.llm.inputs import SECRET_CONF_KEY, get_pseudonym_key
from touchline.llm.personal_formats import HIGH_RECALL_FORMATS
from touchline.llm.pseudonyms import derive_corpus_key, pseudonymise, rewrite_text

KEY = b"a key for tests only"
PII_SAMPLES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "078-05-1120": "ssn",
    "192.0.2.255": "ipv4",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "02/03/2001": "date",
    "25/03/2001": "date",
    "+1 (202) 555-0143": "phone",
    "1-202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "+44 (0)20 7946 0958": "phone",
    "Jo.Doe+7@mail.example.com": "email",
}


def pseudonymize_text(text, key=KEY):
    return rewrite_text(text, key)[0]


def passes_luhn(card):
    return (
        sum(
            map(
                int,
                "".join(str(int(digit) * (2 - i % 2)) for i, digit in enumerate(card)),
            )
        )
        % 10
        == 0
    )


def find_cards_and_ibans(text):
    """Yield each valid four-group card number or IBAN by checking every contiguous sequence of words."""
    words = text.split()
    for candidate in (
        " ".join(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    ):
        compact = candidate.replace(" ", "")
        if re.fullmatch(r"[2-6]\d{3}( \d{4}){3}", candidate) and passes_luhn(compact):
            yield candidate
        elif (
            re.fullmatch(r"[A-Z]{2}\d\d( [A-Z\d]{4})+ [A-Z\d]{1,4}", candidate)
            and 15 <= len(compact) <= 34
        ):
            if (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            ):
                yield candidate


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 101, 1000])
def test_feistel_permutes_allowed_values_without_fixed_points(size):
    permutation = FeistelPermutation(KEY, "test", size)
    allowed = [number for number in range(size) if number % 7 != 5]
    permuted = [
        permutation.neighbour(number, allowed.__contains__, 1) for number in allowed
    ]
    assert sorted(permuted) == allowed and all(
        new != old for new, old in zip(permuted, allowed)
    )
    assert [
        permutation.neighbour(number, allowed.__contains__, -1) for number in permuted
    ] == allowed


@pytest.mark.parametrize("value, kind", PII_SAMPLES.items())
def test_pseudonym_preserves_format_and_is_reversible(value, kind):
    text = f"é🙂 {value}, said."
    rewritten, spans = rewrite_text(text, KEY)
    assert spans == [(kind, 3, 3 + len(value))]
    assert value not in rewritten and shape(rewritten) == shape(text)
    assert rewritten != pseudonymize_text(text, b"another key for tests")
    assert rewrite_text(rewritten, KEY, step=-1) == (text, spans)


def test_pseudonyms_have_valid_checksums():
    card = pseudonymize_text("4111111111111111")
    iban = pseudonymize_text("DE89370400440532013000")
    assert passes_luhn(card)
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonym_is_consistent_across_formats():
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
        "%B %-d, %Y",
        "%-d %B %Y",
    ]
    pseudonyms_by_format = {
        fmt: pseudonymize_text(datetime(1987, 6, 5).strftime(fmt))
        for fmt in date_formats
    }
    assert (
        len(
            {
                datetime.strptime(text, fmt.replace("%-", "%"))
                for fmt, text in pseudonyms_by_format.items()
            }
        )
        == 1
    )
    for variants in (
        ["4111111111111111", "4111 1111 1111 1111"],
        ["+12025550143", "(202) 555-0143", "202.555.0143"],
    ):
        assert (
            len(
                {
                    re.sub(r"\D", "", pseudonymize_text(variant))[-10:]
                    for variant in variants
                }
            )
            == 1
        )
    assert (
        pseudonymize_text("JO@EXAMPLE.COM")
        == pseudonymize_text("jo@example.com").upper()
    )


def test_date_pseudonym_is_unique_and_independent_of_day_month_order():
    dates = [datetime(1999, 1, 1) + timedelta(offset) for offset in range(731)]
    pseudonym_dates = set()
    for date in dates:
        date_formats = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d %B %Y")
        (pseudonym_date,) = {
            datetime.strptime(pseudonymize_text(date.strftime(fmt)), fmt)
            for fmt in date_formats
        }
        assert pseudonym_date != date
        pseudonym_dates.add(pseudonym_date)
    assert len(pseudonym_dates) == len(dates)


@pytest.mark.parametrize(
    "around, value",
    [
        ("In 2024 {} was used", "4111 1111 1111 1111"),
        ("In 2003 {} 2027 123", "4111 1111 1111 1111"),
        ("{} 25 EUR", "BE68 5390 0754 7034"),
        ("NO12 {} FROM 2024", "BE68 5390 0754 7034"),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("请联系{}谢谢", "jo@example.com"),
    ],
)
def test_surrounding_text_is_preserved_and_does_not_affect_pseudonym(around, value):
    assert (
        pseudonymize_text(around.format(value))
        == around.format(pseudonymize_text(value))
        != around.format(value)
    )


def test_preceding_year_is_not_matched_as_card_prefix():
    card = "4111 1111 1111 1111"
    assert all(
        pseudonymize_text(f"{year} {card}") == f"{year} {pseudonymize_text(card)}"
        for year in range(1990, 2050)
    )


def test_cards_and_ibans_surrounded_by_numbers_are_replaced():
    rng = random.Random(1)
    pii_values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "GB82 WEST 1234 5698 7654 32",
    ]
    for _ in range(300):
        words = [str(rng.randrange(10 ** rng.choice([2, 4, 4, 4]))) for _ in range(10)]
        words.insert(rng.randrange(11), rng.choice(pii_values))
        text = " ".join(words)
        assert (matches := list(find_cards_and_ibans(text))) and not any(
            value in pseudonymize_text(text) for value in matches
        )


def test_first_format_takes_precedence_for_overlapping_matches():
    assert rewrite_text("4111111111111111@example.com", KEY)[1] == [("email", 0, 28)]


@pytest.mark.parametrize(
    "address",
    [
        "иван.петров@почта.ru",
        "Zoë@bücher.example",
        "δοκιμή@παράδειγμα.ελ",
        "用户@例子.中国",
    ],
)
def test_non_ascii_emails_are_pseudonymized_and_restored(address):
    rewritten, spans = rewrite_text(address, KEY)
    assert (
        spans == [("email", 0, len(address))]
        and rewritten.split("@")[0] != address.split("@")[0]
    )
    assert rewrite_text(rewritten, KEY, step=-1)[0] == address


@pytest.mark.parametrize(
    "text",
    "_@-.com 4111111111111112 DE00370400440532013000 000-12-3456 1.2.3.256 1.2.3.4.5 2023-02-29 v4.0 a@b".split(),
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, KEY) == (text, [])


@pytest.mark.parametrize(
    "digits", ["4111111111111112", "0000000000000000", "9807000011112222"]
)
def test_high_recall_formats_pseudonymize_card_like_numbers_as_accounts(digits):
    variants = [
        separator.join(re.findall("....", digits)) for separator in ("", " ", "-")
    ]
    results = [rewrite_text(variant, KEY, HIGH_RECALL_FORMATS) for variant in variants]
    for variant, (rewritten, spans) in zip(variants, results):
        assert rewritten != variant and spans == [("account", 0, len(variant))]
        assert rewrite_text(rewritten, KEY, HIGH_RECALL_FORMATS, step=-1) == (
            variant,
            spans,
        )
    assert len({re.sub(r"\D", "", rewritten) for rewritten, _ in results}) == 1


@pytest.mark.parametrize(
    "text",
    [
        *PII_SAMPLES,
        "1998 2002 2006 2010",
        "0.9807000011112222",
        "9807000011112222.5",
        "9" * 17,
        "ab9807000011112222c3",
    ],
)
def test_high_recall_formats_match_defaults_for_other_values(text):
    assert rewrite_text(text, KEY, HIGH_RECALL_FORMATS) == rewrite_text(text, KEY)


def test_dataframe_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(PII_SAMPLES),
        "1" * 100_000,
        "@" * 20_000,
        "word " * 100_000 + "4111111111111111",
    ]
    pseudonymized_df = pseudonymise(make_documents_df(spark, texts), KEY)
    assert [len(row.replaced) for row in collect_sorted_by_id(pseudonymized_df)] == [
        0
    ] * len(EDGE_CASE_TEXTS) + [len(PII_SAMPLES), 0, 0, 1]
    assert [
        row.text
        for row in collect_sorted_by_id(
            pseudonymise(pseudonymized_df, KEY, restore=True)
        )
    ] == texts
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymise(pseudonymized_df, b"short")


def test_key_is_read_from_spark_conf_or_derived_from_corpus(spark):
    docs = make_documents_df(spark, ["a", "b", None])
    assert (
        get_pseudonym_key(docs)
        == derive_corpus_key(docs.repartition(1))
        != derive_corpus_key(docs.limit(2))
    )
    spark.conf.set(SECRET_CONF_KEY, KEY.decode())
    try:
        assert get_pseudonym_key(docs) == KEY
    finally:
        spark.conf.unset(SECRET_CONF_KEY)
