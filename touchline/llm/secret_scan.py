"""Detect secrets with regex patterns and a compression test on strings in sensitive contexts.

An identifier such as ``defaultSessionTimeout`` consists of words found in the surrounding code or the corpus, so
it compresses well when zstandard is primed with both. A randomly generated credential does not.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.documents import annotate, clean_text_column, unique_column_name

# (kind, pattern, minimum secret length). A match that is too short still consumes the text it matched.
BASE_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
NOVEL_KIND = "novel"
KINDS = [*(kind for kind, _, _ in BASE_PATTERNS), NOVEL_KIND]

# Prefixes that mark the next string as sensitive: a credential name, an authorisation scheme, or a URL username.
_SENSITIVE_NAME_PATTERN = (
    r"""(?i:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth|signature|salt|cookie|session)"""
    r"""[A-Za-z0-9_.-]{0,24}["'\]]{0,2}(?:[ \t]{0,8}(?:=>|:=|[:=(,>])[ \t]{0,8}| is )["'`]?"""
    r"""|(?:bearer|basic|token|password) |://[A-Za-z0-9_.%-]{1,64}:)"""
)
# A value that fills its quotes or the rest of its line may contain arbitrary symbols, unless it is a URL or a
# template. Elsewhere punctuation may belong to the surrounding code, so only the usual symbols are allowed.
_QUOTED_VALUE_PATTERN = "|".join(
    f"(?<={quote})(?:(?!{quote})[!-~]){{12,}}+(?={quote})" for quote in "\"'`"
)
_CANDIDATE_PATTERN = (
    rf"((?![a-z]{{2,12}}://|[$%{{][{{(])(?:{_QUOTED_VALUE_PATTERN}|(?<==)[\w+/~!$%^*.@#&?|-]{{12,}}+={{0,2}}(?![^\r\n]))"
    r"|[A-Za-z0-9+/_~!$%^*-][A-Za-z0-9+/_~!$%^*.-]{10,}[A-Za-z0-9+/_~!$%^*-]={0,2})"
)
_PREFILTER_PATTERN = "|".join(
    [*(pattern for _, pattern, _ in BASE_PATTERNS), _SENSITIVE_NAME_PATTERN]
)
MASK = "[secret]"

# Compressible padding. Without it, zstandard stores a short text uncompressed, at one byte per character.
_PREFIX_PADDING = b"\n" * 64

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_PARTITION_ROWS = 1 << 33
_RANKING_TASKS = 16

# Words commonly used in identifiers, as a fallback for corpora that contain little code.
CODE_WORDS = """
    access account address admin application authentication authorization buffer builder cache callback certificate
    change client config configuration connection content context controller cookie create credentials current
    customer database default delete description development directory encrypted endpoint environment example
    expiration factory file format function generate handler hashed header here identifier information instance
    internal length local location manager message method name number object options parameter password path
    placeholder primary private process production property provider public refresh replace repository request
    required resource response result secret security server service session settings signature storage store
    string system temporary timeout timestamp token update user validate value variable version your
""".split()


@dataclass(frozen=True)
class NoveltyThresholds:
    """Compression thresholds for reporting a candidate as a secret.

    A candidate's compressed size must be at least ``least_bytes`` and at least ``least_ratio`` times that of the
    reversed candidate. Reversing keeps the characters but destroys the words, giving an incompressible baseline.
    Sizes are measured as the bytes added to the compressed ``context`` characters from either side.
    """

    least_ratio: float = 0.85
    least_bytes: int = 10
    context: int = 1000


def find_common_identifiers(
    docs: DataFrame, size: int = 2000, text: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent words in the corpus, splitting identifiers at capitals and underscores.

    Only words of 4 to 15 ASCII letters are counted, which keeps frequently copied secrets out. Ties are broken
    alphabetically. Each partition's top words are shuffled into a fixed number of tasks, which bounds the data
    collected to the driver.
    """

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(
            record_batches, 4 * batches.MEGABYTE
        ):
            data, offsets = batches.texts_to_bytes(batch["text"])
            is_lower = data - ord("a") < 26
            is_letter = (data | 0x20) - ord("a") < 26
            bounds = np.ones(len(data) + 1, bool)
            bounds[1:-1] = ~(is_letter[:-1] & is_lower[1:])
            bounds[offsets] = True
            (bounds,) = np.nonzero(bounds)
            words = batches.bytes_to_binary_array(data | 0x20, bounds).filter(
                (np.diff(bounds) >= 4) & (np.diff(bounds) <= 15)
            )
            distinct_words, counts = words.cast(pa.string()).value_counts().flatten()
            yield pa.record_batch({"word": distinct_words, "uses": counts})

    partial_counts = docs.select(clean_text_column(text).alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    total_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    sort_keys = (F.desc("uses"), "word")
    partition_rank = F.monotonically_increasing_id() % _PARTITION_ROWS
    top_words = (
        total_counts.sortWithinPartitions(*sort_keys)
        .filter(partition_rank < size)
        .repartition(_RANKING_TASKS)
    )
    return [row.word for row in top_words.orderBy(*sort_keys).take(size)]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    novelty: NoveltyThresholds = NoveltyThresholds(),
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start, then in ``KINDS`` order.

    Offsets are in code points, the end is exclusive, and a span covers the secret value, not its name. With
    ``whole_matches``, a base-pattern span covers the full match, so an ``assign`` span starts at the name. A
    ``novel`` span is omitted if base-pattern values fully cover it. A null or empty text has no secrets.
    """

    def scan_batch(texts: pa.Array) -> dict:
        scanner = SecretScanner(identifiers, novelty)
        spans_by_row = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            spans_by_row[row] = scanner.spans(texts[row].as_py(), whole_matches)
        return {"secrets": spans_by_row}

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, scan_batch, schema, text, portion=16 * batches.MEGABYTE)


def mask_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    spared: str | None = None,
    novelty: NoveltyThresholds = NoveltyThresholds(),
    text: str = "text",
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``MASK``, and add the mask count as ``n_masked``.

    Overlapping secrets share one mask. ``spared`` names a column of exempt spans, such as pseudonyms; a secret
    fully covered by them is not masked. Null texts and texts without secrets are unchanged.
    """
    masked_col = unique_column_name(docs)

    def mask_batch(texts: pa.Array, *exempt_arrays: pa.ListArray) -> dict:
        scanner = SecretScanner(identifiers, novelty)
        masked_texts = [None] * len(texts)
        counts = [0] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            exempt_spans = [
                (span["start"], span["end"])
                for spans in exempt_arrays
                for span in spans[row].as_py() or ()
            ]
            segments = scanner.between_secrets(texts[row].as_py(), exempt_spans)
            if len(segments) > 1:
                masked_texts[row], counts[row] = MASK.join(segments), len(segments) - 1
        return {masked_col: masked_texts, "n_masked": counts}

    annotated = annotate(
        docs,
        mask_batch,
        f"{masked_col} string, n_masked long",
        text,
        *([F.col(spared)] if spared else []),
    )
    return annotated.withColumn(text, F.coalesce(masked_col, text)).drop(masked_col)


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(self, identifiers: Sequence[str], novelty: NoveltyThresholds):
        self._identifiers = identifiers
        self._novelty = novelty

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        """Return the secret spans in a text, as described in ``find_secrets``."""
        matches = [
            (kind, match)
            for kind, pattern, min_length in BASE_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        secret_spans = [
            (kind, *match.span(0 if whole_matches else 1)) for kind, match in matches
        ]
        covered = np.zeros(len(text), bool)
        for _, match in matches:
            covered[match.start(1) : match.end(1)] = True
        for match in re.finditer(
            f"{_SENSITIVE_NAME_PATTERN}(?={_CANDIDATE_PATTERN})", text, re.ASCII
        ):
            start, end = match.span(1)
            if not covered[start:end].all() and self._is_novel(text, start, end):
                secret_spans.append((NOVEL_KIND, start, end))
                covered[start:end] = True
        return sorted(secret_spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def between_secrets(
        self, text: str, spared: Sequence[tuple[int, int]] = ()
    ) -> list[str]:
        """Split a text around its secrets, ignoring those fully covered by the ``spared`` spans."""
        is_exempt = np.zeros(len(text), bool)
        segments = []
        cursor = 0
        for start, end in spared:
            is_exempt[start:end] = True
        for _, start, end in self.spans(text):
            if not is_exempt[start:end].all():
                segments += [text[cursor:start]] * (start >= cursor)
                cursor = max(cursor, end)
        return [*segments, text[cursor:]]

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        """Return whether the candidate compresses poorly enough to be reported.

        Copies of the candidate are removed from the context; otherwise a repeated secret would compress well
        and go undetected.
        """
        candidate = text[start:end]
        window = self._novelty.context
        context = f"{text[max(0, start - window) : start]}\n{text[end : end + window]}\n".replace(
            candidate, ""
        )
        base_size, forward_size, reversed_size = (
            len(
                self._compressor.compress(_PREFIX_PADDING + (context + suffix).encode())
            )
            for suffix in ("", candidate, candidate[::-1])
        )
        return forward_size - base_size >= max(
            self._novelty.least_bytes,
            self._novelty.least_ratio * (reversed_size - base_size),
        )

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        """A dictionary compressor with the most useful words last, where back-references are shortest."""
        words = [*reversed(self._identifiers), *CODE_WORDS]
        case_variants = [
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "_".join(words),
        ]
        zstd_dict = zstandard.ZstdCompressionDict(
            "\n".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=19)
        return zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        )
