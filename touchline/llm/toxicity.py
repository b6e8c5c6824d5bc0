"""Score toxicity with a support vector machine (SVM) on a subsequence string kernel.

A sentence is represented as a weighted set of subsequences: its words, plus the landmarks it matches across spaces
and inserted letters, down-weighted by gap size. The kernel of two sentences is the weighted sum of
``SubsequenceKernel`` over their pairs of subsequences. It is approximated on a few hundred landmarks (Williams and
Seeger, "Using the Nyström method to speed up kernel machines", 2001), so a sentence's margin is a sum over its
subsequences, and the results for recently seen words can be cached.

The SVM is trained on sentences. When a label covers a longer text, all sentences of a clean text are clean and
at least one sentence of a toxic text is toxic. Training alternates between estimating which ones and refitting
(Andrews, Tsochantaridis and Hofmann, "Support vector machines for multiple-instance learning", 2002).

Texts are never truncated, duplicate rows get identical results, and empty input produces empty output.
Other columns pass through, including nulls, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm import batches
from touchline.llm.documents import (
    annotate,
    sample_by_label,
    get_valid_labels,
    clean_text_column,
)
from touchline.llm.linear_models import (
    TrainingBatch,
    fit_linear,
    logistic,
    sigmoid,
    squared_hinge,
)
from touchline.llm.sentences import Sentences, split_sentences
from touchline.llm.shingles import shingle_sets
from touchline.llm.string_kernel import (
    SPACE_GAP,
    GappedSearch,
    LandmarkIndex,
    SubsequenceKernel,
)
from touchline.llm.word_memory import WordCache, worker_singleton
from touchline.operators.lineage import cached, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_BATCH_BYTES = batches.MEGABYTE
_TOXIC_SENTENCES, _CLEAN_SENTENCES = 4, 2
_STEM_LETTERS, _STRETCH_SENTENCES = 5, 20
_COPY_WORDS, _COPY_SIMILARITY = 4, 0.5
# Log-likelihood ratio (LLR) at which a word's association with toxic texts gets full confidence.
_SIGNIFICANT_LLR = 8
# Fitted weights are rounded because their last digits depend on the order of the examples.
_ROUNDING_DECIMALS = 5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the SVM.

    Training samples at most ``sample_per_label`` texts per label and collects up to five sentences per text in
    each iteration. Half the ``landmarks`` are words typical of toxic texts, and half are the clean words most
    similar to them. ``cost`` trades off training error against margin width. Allowing many inserted letters in
    a word adds false positives, so only the ``loose_words`` most predictive words allow that; the others allow
    two.
    """

    sample_per_label: int = 3000
    landmarks: int = 320
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 3.0
    turns: int = 2
    loose_words: int = 16
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """SVM landmark weights and intercept, plus the logistic calibration that maps a text's margins to a score.

    The first landmarks are the words of ``search``. Each matches only with gaps below its entry in ``tolerances``.
    """

    landmarks: LandmarkIndex
    search: GappedSearch
    tolerances: np.ndarray
    weights: np.ndarray
    intercept: float
    calibration: np.ndarray
    _memory: WordCache = field(
        default_factory=WordCache, init=False, repr=False, compare=False
    )

    def gapped(self, sentences: Sentences) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the sentence index, landmark and weight of the smallest-gap match per sentence and landmark."""
        matches = self.search.find(sentences.running)
        starts, word_ids, gaps = (
            column[matches.gaps < self.tolerances[matches.words]] for column in matches
        )
        order = np.lexsort((gaps, word_ids, sentences.owners[starts]))
        order = order[
            batches.row_change_mask(sentences.owners[starts[order]], word_ids[order])
        ]
        match_weights = self.landmarks.kernel.decay ** (
            gaps / self.search.lengths[word_ids] / 2
        )
        matched_words = pa.array(self.landmarks.words, pa.string()).take(
            word_ids[order]
        )
        return sentences.owners[starts[order]], matched_words, match_weights[order]

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the SVM decision value for each sentence."""

        def score_words(indices: np.ndarray) -> pa.Array:
            return pa.array(
                self.landmarks.similarities(
                    sentences.vocabulary.take(indices), self.weights
                )
            )

        word_scores = self._memory.results(sentences.vocabulary, score_words).to_numpy()
        margins = self.intercept + np.add.reduceat(
            word_scores[sentences.codes], sentences.offsets[:-1]
        )
        sentence_ids, matched_words, match_weights = self.gapped(sentences)
        np.add.at(
            margins,
            sentence_ids,
            match_weights * self.landmarks.similarities(matched_words, self.weights),
        )
        return margins

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two log-scaled features per text: the top sentence margin and the top windowed toxic sentence count.

        The margin is measured from the clean side. Both features are maxima, so text length neither dilutes a
        toxic passage nor accumulates weak signals in a clean text.
        """
        sentences = split_sentences(texts)
        margins = self.margins(sentences)
        features = np.zeros((len(texts), 2))
        prefix_sums = np.append(0, np.cumsum(np.clip(margins + 0.5, 0, 1)))
        lookback = np.minimum(
            batches.concat_ranges(0, np.bincount(sentences.rows)),
            _STRETCH_SENTENCES - 1,
        )
        window_sums = prefix_sums[1:] - prefix_sums[np.arange(len(margins)) - lookback]
        np.maximum.at(
            features, sentences.rows, np.column_stack([margins + 1, window_sums])
        )
        return np.log1p(features)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the texts (sentences or whole documents) whose id is labelled 1 for toxic or 0 for clean.

    Duplicates and near-duplicates count once. One text per label is enough to fit a model. If a label is missing,
    or no toxic text has a word that is rarer in clean texts, a warning is logged and the model scores everything
    0. Ties between equally toxic sentences go to the earlier one.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        clean_text_column(text_col).alias("text"),
    )
    labelled = get_valid_labels(labels, id_col, label).join(
        texts.select("id").distinct(), "id"
    )
    labelled, totals = materialize_with_metrics(
        labelled, toxic="count_if(label = 1)", clean="count_if(label = 0)"
    )
    sampled_labels = sample_by_label(
        labelled,
        config.sample_per_label * (totals["toxic"] * totals["clean"] > 0),
        config.seed,
    )
    sample = _build_training_sample(texts, sampled_labels)

    model, examples = _initialise_model(sample, config), []
    if not model.weights.any():
        log.warning(
            "%(toxic)d toxic and %(clean)d clean texts teach nothing, so every score will be 0",
            totals,
        )
        return model
    model = replace(
        model,
        tolerances=np.minimum(
            model.tolerances, _min_clean_gaps(sample, model.search) / 2
        ),
    )
    whitening = model.landmarks.whitening()
    for _ in range(config.turns):
        # Keep the hard negatives from earlier iterations; reselect the positives each time.
        examples = [batch for batch in examples if not batch.labels.any()]
        examples += _collect_training_batches(
            _mine_hard_examples(sample, model, whitening)
        )
        coefficients = fit_linear(examples, [config.cost] * 2, squared_hinge).round(
            _ROUNDING_DECIMALS
        )
        model = replace(
            model, weights=whitening @ coefficients[:-1], intercept=coefficients[-1]
        )
    return replace(model, calibration=_calibrate(sample, totals, model))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each text is toxic. Null and empty texts score like harmless ones."""
    get_model = worker_singleton(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        return {
            output_col: sigmoid(
                get_model().evidence(texts) @ model.calibration[:-1]
                + model.calibration[-1]
            ).round(9)
        }

    return annotate(
        docs, score_batch, f"`{output_col}` double", text_col, portion=_BATCH_BYTES
    )


def _build_training_sample(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return the deduplicated texts for the sampled ids, which are bounded in number.

    Near-duplicates would make every word of one toxic text look predictive. They usually share their minimum or
    maximum shingle hash, so each text is compared with the first text that shares one and is dropped if their
    Jaccard similarity is at least 0.5.
    """

    def compute_shingles(text_batch: pa.Array) -> dict:
        return {"shingles": shingle_sets(text_batch, _COPY_WORDS)}

    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    shingles = materialize(
        annotate(sample, compute_shingles, "shingles array<long>", "text").drop("text")
    )
    blocking_keys = shingles.selectExpr(
        "id",
        "label",
        "explode(array(array_min(shingles), array_max(shingles))) AS extreme",
    )
    pairs = blocking_keys.selectExpr(
        "id", "min(id) OVER (PARTITION BY label, extreme) AS first"
    ).filter("first < id")
    candidates = (
        pairs.distinct()
        .join(shingles, "id")
        .join(shingles.selectExpr("id AS first", "shingles AS others"), "first")
    )
    overlap_expr = "size(array_intersect(shingles, others))"
    duplicates = candidates.filter(
        f"{overlap_expr} >= {_COPY_SIMILARITY} * (size(shingles) + size(others) - {overlap_expr})"
    )
    return materialize(
        sample.join(duplicates, "id", "anti").repartition(
            texts.sparkSession.sparkContext.defaultParallelism
        )
    )


def _initialise_model(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Select the landmarks and initialise the weights so toxic landmarks score their confidence and clean ones 0."""

    def extract_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches):
            sentences = split_sentences(batch["text"])
            row_indices, codes = batches.distinct_pairs(
                np.repeat(sentences.rows, np.diff(sentences.offsets)), sentences.codes
            )
            yield batch.select(["id", "label"]).take(row_indices).append_column(
                "word", sentences.vocabulary.take(codes)
            )

    per_label = config.landmarks // 2
    with cached(
        sample.mapInArrow(extract_words, "id long, label int, word string")
    ) as doc_words:
        counts, metrics = materialize_with_metrics(
            _count_by_label(doc_words, "word"),
            share="sum(toxic) / sum(toxic + clean)",
            tested="count_if(toxic + clean > 2)",
        )
        confidence = _select_predictive_words(
            doc_words,
            _find_toxic_associated_words(doc_words, counts, metrics["share"] or 0.0),
            metrics["tested"],
            per_label,
        )
        toxic_index = LandmarkIndex(list(confidence), config.kernel)

        def compute_similarity(candidates: pa.Array) -> dict:
            return {
                "likeness": toxic_index.similarities(
                    candidates, np.ones(len(toxic_index.words))
                ).round(9)
            }

        clean_candidates = annotate(
            counts.filter("clean > toxic"),
            compute_similarity,
            "likeness double",
            "word",
        )
        clean_words = [
            row.word
            for row in clean_candidates.orderBy(
                F.desc(F.expr("likeness * log1p(clean)")), "word"
            ).take(per_label)
        ]
    landmarks = LandmarkIndex([*toxic_index.words, *clean_words], config.kernel)
    whitening = landmarks.whitening()
    targets = np.array(list(confidence.values()))
    gap_limits = np.where(
        np.arange(len(confidence)) < config.loose_words, np.inf, 2 + 2 * SPACE_GAP
    )
    weights = whitening @ (targets @ whitening[: len(confidence)])
    tolerances = np.where(targets < 1, 0, gap_limits)
    search = GappedSearch(toxic_index.words, config.kernel)
    return ToxicityModel(
        landmarks,
        search,
        tolerances,
        weights,
        intercept=-0.7,
        calibration=np.array([0, 0, -np.inf]),
    )


def _find_toxic_associated_words(
    doc_words: DataFrame, counts: DataFrame, toxic_share: float
) -> DataFrame:
    """Return the words that occur in toxic texts more often than the baseline ``toxic_share`` of all occurrences.

    ``surprise`` is the log-likelihood ratio against chance of the word or, for a rare inflection, of its stem.
    """
    expected = {"toxic": toxic_share, "clean": 1 - toxic_share}
    skews_toxic = f"toxic > {toxic_share}D * (toxic + clean)"
    llr_expr = " + ".join(
        f"IF({column} = 0, 0, {column} * ln({column} / (toxic + clean) / {share}D))"
        for column, share in expected.items()
    )
    stem_expr = f"left(word, {_STEM_LETTERS}) AS stem"
    stem_counts = _count_by_label(
        doc_words.filter(f"length(word) > {_STEM_LETTERS}")
        .selectExpr("id", "label", stem_expr)
        .distinct(),
        "stem",
    )
    stem_llrs = stem_counts.filter(f"{skews_toxic} AND toxic > clean").selectExpr(
        "stem", f"{llr_expr} AS backing"
    )
    candidates = (
        counts.filter(skews_toxic)
        .selectExpr("*", stem_expr)
        .join(stem_llrs, "stem", "left")
    )
    return candidates.selectExpr(
        "word", "toxic", "clean", f"round(greatest({llr_expr}, backing), 9) AS surprise"
    )


def _select_predictive_words(
    doc_words: DataFrame, candidates: DataFrame, num_tested: int, max_words: int
) -> dict[str, float]:
    """Select the best ``candidates`` by greedy coverage of the toxic texts, and return each word's confidence.

    Confidence is 1 for an LLR that is significant among ``num_tested`` words, or for the highest LLR, and decays
    below that. It ranks words rather than filtering them, so a small labelled set still yields landmarks.
    A low-confidence word gets credit for a text only to the extent that no confident word explains it.
    """
    candidates, metrics = materialize_with_metrics(candidates, greatest="max(surprise)")
    llr_threshold = min(
        max(_SIGNIFICANT_LLR, math.log1p(num_tested)), metrics["greatest"] or 0.0
    )
    with_confidence = candidates.selectExpr(
        "*", f"exp(least(surprise - {llr_threshold}D, 0)) AS trust"
    )
    scored = with_confidence.selectExpr(
        "*", "trust * pow(toxic / (toxic + clean + 1), 4) AS merit"
    )
    shortlist = scored.orderBy(
        F.desc(F.expr("toxic * merit")), F.desc(F.length("word")), "word"
    ).limit(32 * max_words)

    docs_by_word = (
        doc_words.filter("label = 1")
        .join(F.broadcast(shortlist), "word")
        .groupBy("word", "merit", "trust")
    )
    postings = (
        docs_by_word.agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .toArrow()
        .sort_by("word")
    )
    ids = postings["ids"].combine_chunks()
    scores = postings["merit"].to_numpy().copy()
    confidence = postings["trust"].to_numpy()
    doc_indices, distinct_ids = batches.factorize(ids.flatten())
    offsets = batches.lengths_to_offsets(ids.value_lengths().to_numpy())
    selected = []
    doc_weights, unexplained = np.ones((2, len(distinct_ids)))
    while len(selected) < max_words:
        gains = np.where(
            confidence < 1,
            *(
                np.add.reduceat(weights[doc_indices], offsets[:-1])
                for weights in (doc_weights * unexplained, doc_weights)
            ),
        )
        scores[gains < 0.02 * np.diff(offsets)] = 0
        if not scores.any():
            break
        selected.append(best := int(np.argmax(scores * gains)))
        covered, scores[best] = doc_indices[offsets[best] : offsets[best + 1]], 0
        doc_weights[covered] *= 0.7
        unexplained[covered] *= 1 - confidence[best]
    return {postings["word"][best].as_py(): confidence[best] for best in selected}


def _min_clean_gaps(sample: DataFrame, search: GappedSearch) -> np.ndarray:
    """Return each search word's smallest gap size among accidental matches in clean texts, or infinity if none."""

    def find_matches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches, _BATCH_BYTES):
            matches = search.find(split_sentences(batch["text"]).running)
            yield pa.record_batch({"word": matches.words, "gaps": matches.gaps})

    min_gaps = np.full(len(search.lengths), np.inf)
    clean_matches = sample.filter("label = 0").mapInArrow(
        find_matches, "word long, gaps double"
    )
    for word_id, gaps in clean_matches.groupBy("word").min("gaps").collect():
        min_gaps[word_id] = gaps
    return min_gaps


def _count_by_label(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(
        *aliased_columns(toxic="sum(label)", clean="sum(1 - label)")
    )


def _mine_hard_examples(
    sample: DataFrame, model: ToxicityModel, whitening: np.ndarray
) -> DataFrame:
    """Return the Nyström ``features`` of each text's highest-margin sentences, in single-label blocks.

    A toxic text always contributes its top sentence, and others only if the model classifies them as toxic. The
    top sentence is also augmented with an obfuscated copy, to make the SVM robust to altered spellings.
    """

    def mine_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches_by_text_size(record_batches, _BATCH_BYTES):
            sentences = split_sentences(batch["text"])
            margins = model.margins(sentences).round(9)
            is_toxic = batch["label"].to_numpy()[sentences.rows] == 1
            order = np.lexsort((-margins, sentences.rows))
            ranks = batches.concat_ranges(0, np.bincount(sentences.rows))
            sentence_ids, matched_words, match_weights = model.gapped(sentences)
            is_eligible = (ranks == 0) | ~is_toxic | (margins[order] > 0)
            (plain,) = np.nonzero(
                is_eligible
                & (ranks < np.where(is_toxic, _TOXIC_SENTENCES, _CLEAN_SENTENCES))
            )
            (obfuscated,) = np.nonzero((ranks == 0) & is_toxic & (margins[order] > 0))
            for selected, transform in (
                (order[plain], pa.array),
                (order[obfuscated], _obfuscate_words),
            ):
                for chunk in batches.slice_by_size(
                    np.diff(sentences.offsets)[selected], 1024
                ):
                    word_codes = batches.to_list_array(
                        sentences.codes, sentences.offsets
                    ).take(selected[chunk])
                    word_features = model.landmarks.similarities(
                        transform(sentences.vocabulary.take(word_codes.flatten()))
                    )
                    feature_rows, match_indices = np.nonzero(
                        selected[chunk, None] == sentence_ids
                    )
                    features = np.add.reduceat(
                        word_features, word_codes.offsets.to_numpy()[:-1]
                    )
                    np.add.at(
                        features,
                        feature_rows,
                        match_weights[match_indices, None]
                        * model.landmarks.similarities(
                            matched_words.take(match_indices)
                        ),
                    )
                    features = features @ whitening
                    for label in np.unique(is_toxic[selected[chunk]]):
                        block = features[is_toxic[selected[chunk]] == label].astype(
                            np.float32
                        )
                        yield pa.record_batch(
                            {
                                "label": [label],
                                "rows": [len(block)],
                                "features": [block.tobytes()],
                            }
                        )

    return sample.mapInArrow(
        mine_partition, "label boolean, rows long, features binary"
    )


def _collect_training_batches(blocks: DataFrame) -> list[TrainingBatch]:
    return [
        TrainingBatch(
            np.frombuffer(features, np.float32).reshape(num_rows, -1),
            np.full(num_rows, int(label)),
        )
        for label, num_rows, features in blocks.collect()
    ]


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert an out-of-vocabulary character in the middle of each word."""
    return pa.array(
        [
            f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}"
            for word in words.to_pylist()
        ],
        pa.string(),
    )


def _calibrate(
    sample: DataFrame, totals: dict[str, int], model: ToxicityModel
) -> np.ndarray:
    """Fit a logistic regression on the evidence features, weighting classes by their share of all labelled texts."""

    def compute_evidence(texts: pa.Array) -> dict:
        return dict(zip(("worst", "nearby"), model.evidence(texts).T))

    with_evidence = annotate(
        sample,
        compute_evidence,
        "worst double, nearby double",
        "text",
        portion=_BATCH_BYTES,
    )
    table = with_evidence.drop("text").toArrow().sort_by("id")
    labels = table["label"].to_numpy()
    class_priors = np.array([totals["clean"], totals["toxic"]]) / totals["rows"]
    batch = TrainingBatch(np.column_stack([table["worst"], table["nearby"]]), labels)
    return fit_linear(
        [batch], class_priors * len(labels) / np.bincount(labels), logistic
    ).round(_ROUNDING_DECIMALS)
