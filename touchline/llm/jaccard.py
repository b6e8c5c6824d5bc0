"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Identical shingle sets are deduplicated, regardless of how many documents share them.
2. Sets with too many shingles unique to them cannot match and are pruned. Counting a fixed fraction of the
   hash space is enough to rule out most sets, so the expensive steps only run on the remaining candidates.
3. Candidate shingles are sorted by ascending frequency, and signatures are generated from each set's prefix:
   single rare tokens and combinations of frequent ones (``shingles.PrefixFilter``).
4. Sets that share a signature are verified (``set_tiles``), and matches are clustered into connected components.

No step approximates or caps its results. Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless overwritten by an output column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm import batches
from touchline.llm.documents import KEY, Corpus, releasing_shuffles
from touchline.llm.set_tiles import find_similarity_edges
from touchline.llm.shingles import PrefixFilter, shingle_sets
from touchline.operators.components import label_components
from touchline.operators.joins import null_safe_join
from touchline.operators.lineage import delete_checkpoints, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The other settings only affect performance: ``class_limits`` gives the maximum frequencies for indexing tokens
    individually and in pairs, and ``tile_tokens`` is the number of tokens per side of a verification tile.
    """

    words: int = 5
    threshold: float = 0.8
    class_limits: Sequence[int] = (64, 4096)
    tile_tokens: int = 1 << 19

    def __post_init__(self):
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component, including its own.

    ``count_links`` also adds ``n_links``, the number of other documents that the row matches. This requires
    verifying every borderline near-duplicate pair, which clustering alone does not. Null texts and texts
    without words match nothing. See ``Corpus`` for the handling of null and duplicate ids.
    """
    corpus = Corpus(docs, doc_id, text)
    clusters = _build_clusters(corpus.texts(), config, count_links)
    output_exprs = [
        "size AS n_shingles",
        "IF(leader.variant > 0, NULL, leader.id) AS component_id",
    ]
    return corpus.attach(
        clusters.selectExpr(*KEY, *output_exprs, *["n_links"] * count_links)
    )


def keep_one_per_group(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one unchanged row per ``cluster_near_duplicates`` cluster, keeping the smallest id."""
    corpus = Corpus(docs, doc_id, text)
    clusters = _build_clusters(corpus.texts(), config, count_links=False)
    return corpus.only(clusters.filter("leader = struct(id, variant)").select(*KEY))


def _build_clusters(
    texts: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each document's key, ``size``, ``n_links`` and ``leader``, the minimum key in its cluster."""
    with releasing_shuffles(texts.sparkSession):
        profiles = materialize(_profile_shingle_sets(texts, config))
        distinct_sets = materialize(_deduplicate_sets(profiles))
        candidates = materialize(
            _filter_candidate_sets(distinct_sets, profiles, config.fraction)
        )
        tokens = materialize(
            _explode_shingles(
                texts.join(candidates.select(*KEY, "node"), KEY), config.words
            )
        )
        with_signatures = materialize(
            _add_signatures(
                candidates, tokens, PrefixFilter(config.fraction, config.class_limits)
            )
        )
        delete_checkpoints(tokens)
        edges = find_similarity_edges(
            with_signatures, config.fraction, config.tile_tokens, count_links
        )

        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components = materialize(
            label_components(candidates.join(degrees, "node"), edges)
        )
        leaders = components.groupBy("component").agg(
            F.min(F.struct(*KEY)).alias("leader")
        )
        with_leaders = distinct_sets.join(
            null_safe_join(components, leaders, ["component"]).select(
                "node", "leader", "links"
            ),
            "node",
            "left",
        )
        set_cols = aliased_columns(
            leader="coalesce(leader, struct(id, variant))",
            n_links="copies - 1 + coalesce(links, 0)",
        )
        matched_sets = materialize(
            with_leaders.select("fingerprint", *set_cols).filter("n_links > 0")
        )
        doc_cols = aliased_columns(
            leader="coalesce(leader, struct(id, variant))",
            n_links="coalesce(n_links, 0)",
        )
        clusters = materialize(
            profiles.join(matched_sets, "fingerprint", "left").select(
                *KEY, "size", *doc_cols
            )
        )
    delete_checkpoints(
        profiles, distinct_sets, candidates, with_signatures, components, matched_sets
    )
    return clusters


def _profile_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set size, fingerprint and ``probes``, a sample of its lowest shingle hashes.

    The sampled fraction is slightly larger than the fraction of shingles that a matching set may be missing.
    """
    shingle_size = config.words
    max_probe_hash = min(int((1.1 - config.threshold) * 2**64) - 2**63, 2**63 - 1)

    def profile_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            sets = shingle_sets(batch["text"], shingle_size)
            shingles, offsets = sets.values.to_numpy(), sets.offsets.to_numpy()
            is_probe = shingles <= max_probe_hash
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in KEY},
                    "size": np.diff(offsets).astype(np.int64),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(doc_shingles)
                        for doc_shingles in np.split(shingles, offsets[1:-1])
                    ],
                    "probes": batches.to_list_array(
                        shingles[is_probe],
                        batches.lengths_to_offsets(is_probe)[offsets],
                    ),
                }
            )

    return texts.mapInArrow(
        profile_partition,
        "id long, variant long, size long, fingerprint binary, probes array<long>",
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its minimum document key, ``copies`` count and ``node`` id."""
    grouped = profiles.filter("size > 0").groupBy("fingerprint", "size")
    distinct_sets = grouped.agg(
        *aliased_columns(first="min(struct(id, variant))", copies="count(*)")
    )
    return distinct_sets.select(
        "first.*",
        "fingerprint",
        "size",
        "copies",
        F.monotonically_increasing_id().alias("node"),
    )


def _filter_candidate_sets(
    sets: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets that can still reach the threshold after excluding probes that occur in no other set."""
    probes = profiles.join(sets.select(*KEY, "node"), KEY).selectExpr(
        "node", "explode(probes) AS token"
    )
    unique_probes = (
        probes.groupBy("token")
        .agg(*aliased_columns(node="max(node)", holders="count(*)"))
        .filter("holders = 1")
    )
    with_counts = sets.join(
        unique_probes.groupBy("node").agg(*aliased_columns(lone="count(*)")),
        "node",
        "left",
    )
    can_reach_threshold = f"(size - coalesce(lone, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    return with_counts.filter(can_reach_threshold).drop("lone")


def _explode_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    def explode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            sets = shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "node": batch["node"].take(sets.value_parent_indices()),
                    "token": sets.values,
                }
            )

    return texts.mapInArrow(explode_partition, "node long, token long")


def _add_signatures(
    sets: DataFrame, tokens: DataFrame, prefix_filter: PrefixFilter
) -> DataFrame:
    """Add each set's ``signatures`` and the ``tokens`` it shares with other sets. Drop sets that lack either."""
    frequencies = (
        tokens.groupBy("token")
        .agg(*aliased_columns(frequency="count(*)"))
        .filter("frequency > 1")
    )
    tokens_by_node = (
        null_safe_join(tokens, frequencies, ["token"])
        .repartition("node")
        .groupBy("node")
    )
    shared_tokens = tokens_by_node.agg(
        *aliased_columns(shared="collect_list(struct(frequency, token))")
    )

    @F.arrow_udf("array<long>")
    def compute_signatures(sizes: pa.Array, token_lists: pa.Array) -> pa.Array:
        signatures = []
        for size, token_list in zip(sizes.to_pylist(), token_lists):
            counts, hashes = (
                column.to_numpy() for column in token_list.values.flatten()
            )
            order = np.lexsort((hashes, counts))
            signatures.append(
                np.array(
                    prefix_filter.signatures(
                        size, hashes[order].tolist(), counts[order].tolist()
                    ),
                    np.int64,
                )
            )
        return pa.array(signatures, pa.list_(pa.int64()))

    with_signatures = sets.join(shared_tokens, "node").withColumn(
        "signatures", compute_signatures.asNondeterministic()("size", "shared")
    )
    return with_signatures.filter("size(signatures) > 0").selectExpr(
        "node", "size", "copies", "shared.token AS tokens", "signatures"
    )
