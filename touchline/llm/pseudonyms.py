"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Card numbers, IBANs, social security numbers, IPv4 addresses, dates, phone numbers and email addresses are
validated, encoded as integers within their format, and permuted by a Feistel network. A pseudonym passes the same
validation and depends only on the key and the value, so equal values stay linked across documents and formats
without a lookup table or a shuffle, and distinct values stay distinct.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns are preserved, including null values, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import annotate, clean_text_column, unique_column_name
from touchline.llm.feistel import FeistelPermutation
from touchline.llm.personal_formats import FORMATS, Field, Format


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[Format] = FORMATS,
    restore: bool = False,
    text: str = "text",
) -> DataFrame:
    """Pseudonymise the text and add ``replaced``: the ``kind``, ``start`` and ``end`` of each pseudonym in the output.

    Offsets are in code points and ``end`` is exclusive. A pseudonym never equals its original value. Invalid values
    and null texts are left unchanged. With ``restore``, the same key recovers the original values.
    Every value is assumed to contain a digit or an @. An adjacent number is excluded from a value unless the two are
    valid together. When valid values overlap, the format listed first takes precedence, then the leftmost value;
    ``restore`` can therefore misparse a pseudonym that happens to be valid together with adjacent text.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    temp_col = unique_column_name(docs)
    step = -1 if restore else 1

    def rewrite_batch(texts: pa.Array) -> dict:
        rewritten = [None] * len(texts)
        replaced = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            rewritten[row], replaced[row] = rewrite_text(
                texts[row].as_py(), key, formats, step
            )
        return {temp_col: rewritten, "replaced": replaced}

    schema = f"{temp_col} string, replaced array<struct<kind: string, start: long, end: long>>"
    return (
        annotate(docs, rewrite_batch, schema, text)
        .withColumn(text, F.coalesce(temp_col, text))
        .drop(temp_col)
    )


def derive_corpus_key(docs: DataFrame, text: str = "text") -> bytes:
    """Derive a key from all texts that is stable across reruns and cannot be computed without the original texts."""
    digests = docs.select(F.sha2(clean_text_column(text), 256).alias("digest"))
    sum_exprs = [
        f"sum(CAST(conv(substring(digest, {pos}, 16), 16, 10) AS decimal(28)))"
        for pos in (1, 17, 33, 49)
    ]
    return bytes(
        digests.selectExpr(
            f"unhex(sha2(concat_ws(',', {', '.join(sum_exprs)}), 256))"
        ).first()[0]
    )


def rewrite_text(
    text: str, key: bytes, formats: Sequence[Format] = FORMATS, step: int = 1
) -> tuple[str, list[tuple]]:
    """Return the text with its personal data replaced, and the kind and span of each replacement."""
    replaced_mask = bytearray(len(text))
    replacements = []
    for fmt in formats:
        for match in (
            _find_valid_matches(text, fmt, replaced_mask) if fmt.mark in text else ()
        ):
            if (pseudonym := _generate_pseudonym(match, fmt, key, step)) != match[0]:
                replaced_mask[match.start() : match.end()] = b"\1" * len(match[0])
                replacements.append((*match.span(), fmt.kind, pseudonym))

    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(replacements):
        parts += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _find_valid_matches(
    text: str, fmt: Format, replaced_mask: bytearray
) -> Iterator[re.Match]:
    """Yield the valid matches of a format that do not overlap an already replaced span.

    A greedy match may include adjacent text, so it is also tried truncated at each of its spaces. The candidate with
    the highest grade wins, with ties going to the longest. If none is valid, the search resumes at the match's
    second character.
    """
    pattern, pos = re.compile(fmt.pattern), 0
    while longest := pattern.search(text, pos):
        start = longest.start()
        space_positions = (
            end for end in reversed(range(*longest.span())) if text[end] == " "
        )
        candidates = filter(
            None,
            [
                longest,
                *(pattern.fullmatch(text, start, end) for end in space_positions),
            ],
        )
        graded = [
            (_grade_match(match, fmt), match)
            for match in candidates
            if 1 not in replaced_mask[start : match.end()]
        ]
        grade, best = max(graded, key=lambda candidate: candidate[0], default=(0, None))
        if grade:
            yield best
        pos = best.end() if grade else start + 1


def _get_choice_indices(match: re.Match, fields: Sequence[Field]) -> list[int] | None:
    """Return each field's index into its choices, or None if any field holds a value that is not allowed."""
    field_values = [
        (match.string[field.start : field.end], field.choices) for field in fields
    ]
    return (
        [choices.index(value) for value, choices in field_values]
        if all(value in choices for value, choices in field_values)
        else None
    )


def _grade_match(match: re.Match, fmt: Format) -> int:
    indices = _get_choice_indices(match, fmt.fields(match))
    return 0 if indices is None else fmt.grade(match[0], indices)


def _generate_pseudonym(match: re.Match, fmt: Format, key: bytes, step: int) -> str:
    """Map a valid value to its neighbour in the keyed permutation of values with the same format and grade."""
    fields = fmt.fields(match)
    grade = _grade_match(match, fmt)

    def decode_indices(encoded: int) -> list[int]:
        indices = []
        for field in reversed(fields):
            encoded, index = divmod(encoded, len(field.choices))
            indices.append(index)
        return indices[::-1]

    def render_value(indices: list[int]) -> str:
        value = match[0]
        for field, index in sorted(zip(fields, indices), reverse=True):
            value = (
                value[: field.start - match.start()]
                + field.choices[index]
                + value[field.end - match.start() :]
            )
        return value

    def has_same_grade(encoded: int) -> bool:
        return (
            fmt.grade(render_value(indices := decode_indices(encoded)), indices)
            == grade
        )

    encoded = 0
    for field, index in zip(fields, _get_choice_indices(match, fields)):
        encoded = encoded * len(field.choices) + index
    permutation = FeistelPermutation(
        key, fmt.kind, math.prod(len(field.choices) for field in fields)
    )
    return render_value(
        decode_indices(permutation.neighbour(encoded, has_same_grade, step))
    )
