"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then assigns one language per word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tabwright.functions.draws import SEED, uniform
from tabwright.llm.batches import (
    SLICE_BYTES,
    map_text_batches,
    map_column_batches,
    sizes_to_offsets,
    broadcast_with_worker_cache,
)
from tabwright.llm.frames import with_struct_fields
from tabwright.llm.word_features import (
    MAX_ORDER,
    N_BUCKETS,
    N_SCRIPTS,
    Words,
    WordSplitter,
)
from tabwright.runtime import collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 200
TRAINING_DOCUMENTS = 10_000
SWITCH_PENALTY = 12.0
# A language is considered to use a script if it accounts for more than this fraction of its training letters.
MIN_SCRIPT_SHARE = 0.02
UNSEEN_FREQUENCY = 1e-7
# Cap on one word's penalty against a language that uses its script, so an isolated name cannot force a switch.
WORD_EVIDENCE = 8.0


def count_features(
    labelled_docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS, seed: int = SEED
) -> DataFrame:
    """Build the language model table: one row per ``lang`` with its ``features`` and their ``counts``.

    Rows with a null ``text`` or ``lang`` are ignored. Larger languages are downsampled to a seeded sample
    of about ``max_documents``. The features are the hashed n-grams, followed by the scripts.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = collect_bounded(
        valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    with_counts = valid_docs.join(
        broadcast(create_local_df(spark, doc_counts, "lang string, size long")), "lang"
    )
    sample = with_counts.filter(
        uniform("doc_id", "text", purpose="language", seed=seed) * col("size")
        < max_documents
    )
    get_splitter = broadcast_with_worker_cache(spark, None, lambda _: WordSplitter())

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = _feature_counts(
                    get_splitter()(batch["text"].filter(pc.equal(batch["lang"], lang)))
                )
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(feature_ids)),
                        "feature": feature_ids,
                        "n": counts[feature_ids],
                    }
                )

    partial_counts = map_text_batches(
        sample.select("text", "lang"),
        count_batch_features,
        "lang string, feature long, n long",
    )
    totals = partial_counts.groupBy("lang", "feature").agg(
        expr("struct(int(feature) AS feature, sum(n) AS n) AS total")
    )
    per_language = totals.groupBy("lang").agg(
        expr("sort_array(collect_list(total)) AS totals")
    )
    return per_language.selectExpr(
        "lang", "totals.feature AS features", "totals.n AS counts"
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of the n-gram buckets (``weights``) and a mask of the ``scripts`` in use."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> LanguageModel:
        """Build a model by collecting the output of ``count_features``, whose row count and row size are bounded."""
        rows = counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"More than {MAX_LANGUAGES} languages")
        counts = np.zeros((N_BUCKETS + N_SCRIPTS, len(rows)), np.float32)
        for lang_idx, (features, feature_counts) in enumerate(
            zip(rows["features"], rows["counts"])
        ):
            counts[features.values.to_numpy(), lang_idx] = (
                feature_counts.values.to_numpy()
            )
        ngram_counts = counts[:N_BUCKETS]
        script_counts = counts[N_BUCKETS:]
        weights = np.pad(
            np.log(ngram_counts / ngram_counts.sum(axis=0) + UNSEEN_FREQUENCY),
            ((0, 1), (0, 0)),
        )
        return cls(
            rows["lang"].to_pylist(),
            weights,
            script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
        )

    def word_scores(self, words: Words) -> np.ndarray:
        """Score each language relative to the best for each word form, or ``-inf`` if ruled out by its script."""
        position_scores = sum(
            self.weights.take(buckets, axis=0) for buckets in words.buckets()
        )
        uses_script = self.scripts[words.script]
        scores = np.where(
            uses_script,
            np.add.reduceat(position_scores, words.marks) / MAX_ORDER,
            -np.inf,
        )
        is_known_script = uses_script.any(axis=1)
        scores[~is_known_script] = 0
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(uses_script, np.maximum(scores, -WORD_EVIDENCE), scores)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``spans`` columns. Only ``text`` is read.

    Each span has a ``lang`` and runs from the ``start`` of its first word to the ``end`` of its last, as
    zero-based code point offsets. The prediction is the language with the most letters, with ties broken by
    name. The score is its fraction of the letters, weighting each span by the probability of its language.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model
    has no languages. Words in an unknown script add nothing to the score. All rows are returned, including
    duplicates, without a shuffle. Existing columns are preserved unless an output column has the same name.
    """
    model_fields = (model.languages, model.weights, model.scripts)
    get_model_and_splitter = broadcast_with_worker_cache(
        docs.sparkSession,
        model_fields,
        lambda fields: (LanguageModel(*fields), WordSplitter()),
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        worker_model, splitter = get_model_and_splitter()
        return _predict_languages(splitter(texts), worker_model, switch_penalty)

    result_schema = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 8)
    return with_struct_fields(
        docs,
        map_column_batches(docs, "text", result_schema, predict_batch, slice_bytes),
    )


def viterbi_decode_spans(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and label of each span on the Viterbi path through each text's ``scores``.

    Decoding is vectorized across texts, one word per step. Texts are sorted longest first so each step is one slice.
    """
    lengths = np.diff(text_offsets)
    word_positions = np.arange(len(scores)) - np.repeat(text_offsets[:-1], lengths)
    step_offsets = sizes_to_offsets(np.bincount(word_positions))
    packed_indices = step_offsets[word_positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    path_scores = np.empty_like(scores)
    prev_scores = np.zeros((len(lengths), 1), scores.dtype)
    path_scores[packed_indices] = scores
    for start, stop in pairwise(step_offsets.tolist()):
        step_scores = path_scores[start:stop]
        step_scores += np.maximum(prev_scores[: stop - start], -penalty)
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = step_scores
    path_scores = path_scores[packed_indices]

    # Backtrack: a span starts just after the last word where its label trailed the best by more than the penalty.
    last_switch = np.maximum.accumulate(
        np.where(
            path_scores < -penalty,
            np.arange(len(path_scores), dtype=np.int32)[:, None],
            -1,
        )
    )
    start_labels = np.full(len(path_scores), -1)
    text_starts = text_offsets[:-1][lengths > 0]
    ends = text_offsets[1:][lengths > 0] - 1
    while len(ends):
        labels = path_scores[ends].argmax(axis=1)
        starts = np.maximum(last_switch[ends, labels] + 1, text_starts)
        start_labels[starts] = labels
        text_starts, ends = (
            text_starts[starts > text_starts],
            starts[starts > text_starts] - 1,
        )
    span_starts = np.flatnonzero(start_labels >= 0)
    return span_starts, start_labels[span_starts]


def _feature_counts(words: Words) -> np.ndarray:
    form_counts = np.bincount(words.form, minlength=len(words.marks))
    weights = np.repeat(form_counts, np.diff(words.marks, append=len(words.spelled)))
    ngram_counts = sum(
        np.bincount(buckets, weights, N_BUCKETS + 1) for buckets in words.buckets()
    )
    return np.append(
        ngram_counts[:N_BUCKETS],
        np.bincount(words.script, form_counts * words.letters, N_SCRIPTS),
    ).astype(np.int64)


def _predict_languages(words: Words, model: LanguageModel, penalty: float) -> pa.Array:
    """Return the predicted language, score and spans for each text."""
    n_texts = len(words.bounds) - 1
    n_languages = len(model.languages)
    letters_per_word = words.letters[words.form]
    letters_per_text = np.diff(sizes_to_offsets(letters_per_word)[words.bounds])
    # The last column represents "und" and is only selected for texts with no labelled letters.
    letters_per_lang, weighted_letters = np.zeros((2, n_texts, n_languages + 1))
    letters_per_lang[:, -1] = 0.5
    span_starts = span_ends = labels = text_indices = np.empty(0, np.int64)
    if n_languages and len(letters_per_word):
        scores = model.word_scores(words).take(words.form, axis=0)
        span_starts, labels = viterbi_decode_spans(scores, words.bounds, penalty)
        span_ends = np.append(span_starts[1:], len(letters_per_word)) - 1
        text_indices = np.searchsorted(words.bounds, span_starts, "right") - 1
        span_scores = np.add.reduceat(scores, span_starts, dtype=float)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[np.arange(len(labels)), labels] / likelihoods.sum(
            axis=1
        )
        known_script_letters = (
            words.letters * model.scripts.any(axis=1)[words.script]
        )[words.form]
        np.add.at(
            letters_per_lang,
            (text_indices, labels),
            np.add.reduceat(letters_per_word, span_starts),
        )
        np.add.at(
            weighted_letters,
            (text_indices, labels),
            np.add.reduceat(known_script_letters, span_starts) * confidence,
        )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    predictions = letters_per_lang.argmax(axis=1)
    span_fields = [
        words.start[span_starts],
        words.end[span_ends],
        lang_names.take(labels),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"]).filter(
        letters_per_text[text_indices] > 0
    )
    spans_per_text = pa.ListArray.from_arrays(
        sizes_to_offsets(
            np.bincount(text_indices, minlength=n_texts) * (letters_per_text > 0)
        ),
        spans,
    )
    score = np.round(
        weighted_letters[np.arange(n_texts), predictions]
        / np.maximum(letters_per_text, 1),
        6,
    )
    return pa.StructArray.from_arrays(
        [lang_names.take(predictions), score, spans_per_text],
        ["lang_pred", "score", "spans"],
    )
