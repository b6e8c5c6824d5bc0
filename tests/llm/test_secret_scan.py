"""Test the fixed secret patterns against reference regexes, and novelty detection on generated credentials.

All credentials in this module are synthetic.
"""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    FAST_SETTINGS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    vocabulary,
)
from tests.support import settings, track_shuffle_reads
from touchline.llm.secret_scan import (
    CODE_WORDS,
    MASK,
    NoveltyThresholds,
    SecretScanner,
    find_common_identifiers,
    find_secrets,
    mask_secrets,
)

FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſword",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCDEF0",
    "0a1b2c3d",
    "é🙂",
    "\n",
]
SECRET_TEMPLATES = [
    'client_credential = "{}"',
    "Authorization: Bearer {}",
    "db://app:{}@host/x",
    "{{'signingKey': '{}'}}",
]
NON_SECRET_IDENTIFIERS = [
    "getDefaultPasswordProvider",
    "DATABASE_PASSWORD",
    "settings.SECRET_KEY",
    "x" * 24,
    "generate_refresh_token",
]


def find_base_spans(text, part=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(part))
        for match in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner([], NoveltyThresholds())


@FAST_SETTINGS
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_base_spans_match_reference_regexes(scanner, text):
    assert [
        span for span in scanner.spans(text) if span[0] != "novel"
    ] == find_base_spans(text)


@FAST_SETTINGS
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_whole_match_spans_match_reference_regexes(scanner, text):
    assert [
        span for span in scanner.spans(text, whole_matches=True) if span[0] != "novel"
    ] == find_base_spans(text, part=0)


def test_detects_random_credentials_but_not_identifiers(scanner):
    rng, words = random.Random(2), vocabulary(2)

    def is_detected(value):
        text = f"{generate_prose(rng, words, rng.randint(1, 200))}\n{rng.choice(SECRET_TEMPLATES).format(value)}\nagain {value}"
        return (
            "novel",
            text.index(value),
            text.index(value) + len(value),
        ) in scanner.spans(text)

    alphabets = [
        string.digits + letters
        for letters in (string.ascii_letters + "+/", string.ascii_lowercase, "ABCDEF")
    ]
    assert (
        sum(
            is_detected("".join(rng.choices(alphabet, k=rng.randint(14, 120))))
            for alphabet in alphabets * 70
        )
        >= 0.97 * 210
    )
    assert sum(map(is_detected, NON_SECRET_IDENTIFIERS * 20)) <= 5


@pytest.mark.parametrize(
    "place", ['db_password = "{}"', "secret: '{}',", "DB_PASSWORD={}\n"]
)
def test_passwords_with_symbols_are_matched_in_full(scanner, place):
    rng = random.Random(3)
    words = vocabulary(3)
    num_matched = 0
    for _ in range(300):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits + "!@#$%^&*?", k=16)
        )
        text = (
            f"{generate_prose(rng, words, rng.randint(1, 60))}\n{place.format(value)}"
        )
        num_matched += (text.index(value), text.index(value) + 16) in [
            span[1:] for span in scanner.spans(text)
        ]
    assert num_matched >= 0.95 * 300
    assert (
        scanner.spans('auth_url = "https://qzx.example/v?w=1"; token = "${QZX_VW:-jk}"')
        == []
    )


def test_value_is_novel_when_compressed_size_is_close_to_reversed_value(scanner):
    naming_styles = [
        "_".join(CODE_WORDS).upper(),
        "".join(word.capitalize() for word in CODE_WORDS),
        "_".join(CODE_WORDS),
    ]
    zstd_dict = zstandard.ZstdCompressionDict(
        "\n".join(naming_styles).encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=19)
    rng = random.Random(4)
    words = vocabulary(4)
    outcomes = set()
    for _ in range(200):
        noise = "".join(rng.choices(string.ascii_letters, k=rng.randint(0, 14)))
        value = ("_".join(rng.choices(CODE_WORDS, k=rng.randint(0, 2))) + noise).ljust(
            12, "x"
        )
        before, after = (
            f'{generate_prose(rng, words, 20)}\ncookie = "',
            f'"\n{generate_prose(rng, words, 20)}',
        )
        baseline_size, forward_size, reversed_size = (
            len(
                zstandard.ZstdCompressor(
                    19, zstd_dict, write_content_size=False
                ).compress(text.encode())
            )
            for text in (
                "\n" * 64 + f"{before}\n{after}\n{suffix}"
                for suffix in ("", value, value[::-1])
            )
        )
        outcomes.add(
            is_novel := forward_size - baseline_size
            >= max(10, 0.85 * (reversed_size - baseline_size))
        )
        assert (
            scanner.spans(before + value + after)
            == [("novel", len(before), len(before + value))] * is_novel
        )
    assert outcomes == {False, True}


def test_masking_merges_overlapping_secrets_and_skips_exempt_spans(spark):
    digits = "0123456789012345"
    rows = [
        (0, f"token=AKIA{digits}x and {digits}.", [(0, 12)]),
        (1, f"card {digits} é", [(5, 21)]),
        (2, digits, None),
        (3, None, []),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, kept array<struct<start: long, end: long>>"
    )
    masked = [
        (row.text, row.n_masked)
        for row in collect_sorted_by_id(mask_secrets(docs, spared="kept"))
    ]
    assert masked == [
        (f"token={MASK} and {MASK}.", 2),
        (rows[1][1], 0),
        (MASK, 1),
        (None, 0),
    ]


def test_context_and_corpus_dictionary_each_suppress_false_positives(scanner):
    line = "cache_key = quokkazephyr_jubjubbird"
    assert scanner.spans(line) == [("novel", 12, 35)]
    assert scanner.spans(f"def jubjubbird(quokkazephyr):\n    {line}") == []
    assert (
        SecretScanner(["quokkazephyr", "jubjubbird"], NoveltyThresholds()).spans(line)
        == []
    )
    assert scanner.spans("checksum of q8Zr2LmX0vTn4KpW7yHs") == []


def test_common_identifiers_counts_subwords_across_documents(spark):
    docs = make_documents_df(
        spark,
        ["retryCount retry_limit", "Retry é limit of", "x9" * 20, "ab", "cd", None],
    )
    assert find_common_identifiers(docs) == ["retry", "limit", "count"]


def test_common_identifiers_are_exact_with_many_shuffle_partitions(spark):
    rng = random.Random(5)
    texts = [
        " ".join("".join(rng.choices("abcde", k=4)) for _ in range(50))
        for _ in range(100)
    ]
    words = " ".join(texts).split()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), track_shuffle_reads(spark) as stages:
        actual = find_common_identifiers(make_documents_df(spark, texts), size=5)
    assert actual == sorted(set(words), key=lambda word: (-words.count(word), word))[:5]
    ranking_tasks = min(
        (tasks for tasks in stages if any(records_read for records_read, _ in tasks)),
        key=len,
    )
    assert (
        len(ranking_tasks) <= 16
        and sum(records_read for records_read, _ in ranking_tasks) <= 40 * 5
    )


def test_find_secrets_handles_edge_case_and_long_texts(spark, scanner):
    texts = [*EDGE_CASE_TEXTS, "🙂 " * 400_000 + "AKIA" + "Q7" * 8, "key " * 100_000]
    texts += [template.format("q8Zr2LmX0vTn4KpW") for template in SECRET_TEMPLATES]
    rows = collect_sorted_by_id(find_secrets(make_documents_df(spark, texts)))
    assert [row.secrets for row in rows] == [
        scanner.spans(text or "") for text in texts
    ]
