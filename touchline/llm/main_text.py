"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each page is a sequence of blocks (``block_features``). The CRF (``chain_crf``) is trained on pages with known main
text and labels all blocks of a page jointly, so it can keep a short line between two paragraphs and drop a long
comment. Extraction requires no shuffle.

Pages are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless overwritten by an output column of the same name.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import batches
from touchline.llm.block_features import FEATURE_BITS, FEATURES, LINK_TYPES, describe
from touchline.llm.chain_crf import ChainCRFModel, LabelledSequences, fit_chain_crf
from touchline.llm.documents import annotate, clean_text_column

log = logging.getLogger(__name__)

BLOCK_SEPARATOR = "\n\n"
_FEATURE_BYTES = -(-len(FEATURES) // 8)
_SEQUENCES_SCHEMA = "draw long, features binary, links binary, labels binary"


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """CRF training settings. Training uses at most ``sample_pages`` pages and collects about 20 bytes per block."""

    sample_pages: int = 2000
    penalty: float = 0.5
    iterations: int = 100


def sample_pages(pages: DataFrame, sample_size: int, html: str = "html") -> DataFrame:
    """Sample up to ``sample_size`` distinct rows by page hash. Only about twice that many rows are shuffled."""
    page_hash = F.xxhash64(html)
    candidates = pages.filter(
        F.pmod(page_hash, F.lit(max(pages.count(), 1))) < 2 * sample_size
    )
    return candidates.distinct().orderBy(page_hash, *pages.columns).limit(sample_size)


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Return ``html`` and main ``text`` for pages with semantic markup, as a substitute for hand-labelled data.

    The main text is the content of the ``article`` element, falling back to ``main``, with boilerplate excluded.
    """

    def extract_from_markup(page_html: str) -> str:
        page = describe(page_html)
        content_features = [
            0 if bits & FEATURE_BITS["in furniture"] else bits for bits in page.features
        ]
        container_bit = FEATURE_BITS[
            (
                "in article"
                if any(bits & FEATURE_BITS["in article"] for bits in content_features)
                else "in main"
            )
        ]
        return BLOCK_SEPARATOR.join(
            compress(page.texts, (bits & container_bit for bits in content_features))
        )

    def label_batch(html_pages: pa.Array) -> dict:
        return {"text": list(map(extract_from_markup, html_pages.to_pylist()))}

    return annotate(
        pages.select(clean_text_column(html).alias("html")),
        label_batch,
        "text string",
        "html",
    ).filter("text <> ''")


def fit_extractor(
    labelled: DataFrame,
    config: ExtractorTrainingConfig = ExtractorTrainingConfig(),
    html: str = "html",
    text: str = "text",
) -> ChainCRFModel:
    """Train the CRF on pages and their main texts, whose blocks are separated by blank lines.

    Training rows are deduplicated. A page is skipped if its text is null or does not align with the page's blocks
    in order. If no usable page remains, a warning is logged and the model extracts nothing.
    """

    def encode_sequences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            sequences = []
            for page_html, main_text, row_hash in zip(*batch.to_pydict().values()):
                page = describe(page_html)
                if (labels := align_blocks(page.texts, main_text)) is not None:
                    sequences.append(
                        (
                            row_hash,
                            _pack_features(page.features),
                            bytes(page.links),
                            bytes(labels),
                        )
                    )
            if sequences:
                yield pa.record_batch(
                    list(map(list, zip(*sequences))),
                    ["draw", "features", "links", "labels"],
                )

    training_pages = labelled.filter(F.col(text).isNotNull()).select(
        clean_text_column(html).alias("text"), clean_text_column(text).alias("main")
    )
    sample = sample_pages(training_pages, config.sample_pages, "text").selectExpr(
        "*", "xxhash64(text, main) AS draw"
    )
    sequences = sorted(sample.mapInArrow(encode_sequences, _SEQUENCES_SCHEMA).collect())
    features, links, labels = (
        b"".join(row[name] for row in sequences)
        for name in ("features", "links", "labels")
    )
    if not any(labels):
        log.warning(
            "no labelled page shows a main text, so the model will extract nothing"
        )
    patterns, pattern_indices = np.unique(
        np.frombuffer(features, f"V{_FEATURE_BYTES}"), return_inverse=True
    )
    examples = LabelledSequences(
        _unpack_features(patterns.tobytes()),
        pattern_indices,
        *(np.frombuffer(buffer, np.uint8) for buffer in (links, labels)),
    )
    return fit_chain_crf(examples, len(LINK_TYPES), config.penalty, config.iterations)


def extract_main_text(
    pages: DataFrame, model: ChainCRFModel, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with the main text: the selected blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Null pages and pages with no
    main block produce an empty string. A block is dropped if keeping and dropping it are equally likely.
    """

    def extract_column(html_pages: pa.Array) -> dict:
        return {output: extract_batch(html_pages.to_pylist(), model)}

    return annotate(pages, extract_column, f"`{output}` string", html)


def extract_batch(html_pages: Iterable[str], model: ChainCRFModel) -> list[str]:
    """Extract the main text of each page in a batch. See ``extract_main_text``."""
    pages = list(map(describe, html_pages))
    patterns = list(set(chain.from_iterable(page.features for page in pages)))
    scores = dict(
        zip(
            patterns,
            (_unpack_features(_pack_features(patterns)) * model.weights)
            .sum(axis=1)
            .tolist(),
        )
    )
    return [
        BLOCK_SEPARATOR.join(
            compress(
                page.texts,
                model.decode([scores[bits] for bits in page.features], page.links),
            )
        )
        for page in pages
    ]


def align_blocks(blocks: Sequence[str], main_text: str) -> list[bool] | None:
    """Return a mask of the blocks that form ``main_text``, or None if they cannot be aligned.

    Among duplicate blocks, the occurrences closest together are selected.
    """
    target_blocks, end = [
        text
        for part in main_text.split(BLOCK_SEPARATOR)
        if (text := " ".join(part.split()))
    ], 0
    try:
        for text in target_blocks:
            end = blocks.index(text, end) + 1
    except ValueError:
        return None
    labels = [False] * len(blocks)
    for index in reversed(range(end)):
        if target_blocks and blocks[index] == target_blocks[-1]:
            labels[index] = bool(target_blocks.pop())
    return labels


def _pack_features(features: Iterable[int]) -> bytes:
    return b"".join(bits.to_bytes(_FEATURE_BYTES, "little") for bits in features)


def _unpack_features(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, _FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little").astype(
        float
    )
