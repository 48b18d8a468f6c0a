"""Score document quality with the network in :mod:`waveloom.llm.attention`, treating documents as bags of passages."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waveloom.llm.arrays import (
    Words,
    to_utf8_buffer,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from waveloom.llm.attention import NetworkParams, forward, train
from waveloom.llm.columns import map_text_slices

DEFAULT_THRESHOLD = 0.3
PASSAGE_WORDS = 64

# Each byte is assigned to the first class that contains it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|<>/\\",
    b"#*$%&@~^=+_",
    string.punctuation.encode(),
    bytes(range(0x80, 0x100)),
    bytes(range(0x100)),
)
_BYTE_TO_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES].index(True) for byte in range(256)],
    np.uint8,
)
_WORD_BUCKETS = 32
_STYLE_FEATURE_COUNT = len(_BYTE_CLASSES) + 7
FEATURE_COUNT = _STYLE_FEATURE_COUNT + _WORD_BUCKETS


class Passages(NamedTuple):
    """A batch of encoded texts: each passage's ``features`` and start byte offset, and passage ``counts`` per text."""

    features: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class QualityModel(NamedTuple):
    """Network parameters, with the centre and scale used to standardize the input features."""

    network: NetworkParams
    centre: np.ndarray
    scale: np.ndarray


def _is_repeated(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + mix64(groups.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    return is_repeated


def _compute_class_fractions(
    lengths: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Compute the fraction of each class in consecutive segments of ``classes`` with the given ``lengths``."""
    bin_indices = np.repeat(np.arange(len(lengths)) * class_count, lengths)
    bin_indices += classes
    counts = np.bincount(bin_indices, minlength=len(lengths) * class_count).reshape(
        -1, class_count
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _extract_word_features(words: Words, sizes: np.ndarray) -> np.ndarray:
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)
    text_ids = np.repeat(np.arange(len(words.counts)), words.counts)
    words_after = np.repeat(words.counts, words.counts) - concat_ranges(1, words.counts)
    padded = np.append(words.hashes, np.zeros(2, np.uint64))
    is_repeated_trigram = np.zeros(len(passage_ids), bool)
    is_repeated_trigram[words_after >= 2] = _is_repeated(
        hash_windows(padded, 3)[words_after >= 2], text_ids[words_after >= 2]
    )
    metrics = (
        np.log(words.lengths),
        words.lengths <= 3,
        words.lengths > 20,
        (words.hashes == padded[1:-1]) & (words_after > 0),
        _is_repeated(words.hashes, passage_ids),
        is_repeated_trigram,
    )
    means = [
        np.bincount(passage_ids, metric, len(sizes)) / np.maximum(sizes, 1)
        for metric in metrics
    ]
    term_frequencies = _compute_class_fractions(
        sizes, (words.hashes % _WORD_BUCKETS).astype(np.uint8), _WORD_BUCKETS
    )
    return np.column_stack([*means, np.log1p(sizes), term_frequencies])


def encode_passages(texts: pa.Array) -> Passages:
    """Split each text evenly into one or more passages of about ``PASSAGE_WORDS`` words and extract their features.

    The features are byte class fractions, word length statistics, three repetition metrics, the word count, and hashed
    term frequencies.
    """
    data, offsets = to_utf8_buffer(texts)
    words = split_words(data, offsets)
    counts = np.maximum(np.rint(words.counts / PASSAGE_WORDS).astype(np.int64), 1)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(0, counts)
    first_words = (
        lengths_to_offsets(words.counts)[text_ids]
        + positions * words.counts[text_ids] // counts[text_ids]
    )
    starts = np.where(
        positions > 0, np.append(words.starts, 0)[first_words], offsets[text_ids]
    )
    byte_fractions = _compute_class_fractions(
        np.diff(starts, append=len(data)), _BYTE_TO_CLASS[data], len(_BYTE_CLASSES)
    )
    features = np.hstack(
        [
            byte_fractions,
            _extract_word_features(
                words, np.diff(first_words, append=len(words.starts))
            ),
        ]
    )
    return Passages(features.astype(np.float32), starts - offsets[text_ids], counts)


def _standardize(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - centre) / scale, -8, 8)


def fit_quality(examples: DataFrame, seed: int = 0) -> QualityModel:
    """Fit a quality model on the output of :func:`waveloom.llm.examples.sample_labelled_examples`.

    Passages are encoded on the executors and only their features are collected, so the limits on the examples also
    bound the data sent to the driver. With no examples, the model scores every text 0.5.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        passages = encode_passages(texts)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(passages.counts * FEATURE_COUNT),
                passages.features.ravel(),
            )
        ]

    bags = (
        map_text_slices(examples, "text", "features array<float>", encode_batch)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = bags["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    centre = np.zeros(FEATURE_COUNT, np.float32)
    scale = np.ones(FEATURE_COUNT, np.float32)
    if len(features):
        # Leave the small hashed term frequencies unscaled, so they only matter when many examples support them.
        centre = features.mean(axis=0)
        scale[:_STYLE_FEATURE_COUNT] = (
            features[:, :_STYLE_FEATURE_COUNT].std(axis=0) + 0.01
        )
    bag_sizes = feature_lists.value_lengths().to_numpy() // FEATURE_COUNT
    network = train(
        _standardize(features, centre, scale), bag_sizes, bags["label"].to_numpy(), seed
    )
    return QualityModel(network, centre, scale)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and ``passages`` columns.

    Each passage has its ``start`` byte offset and ``attention`` weight. The score depends only on the text and uses all
    of its passages. Each row is returned exactly once. A null, empty or blank text is treated as one passage with no
    words. Existing columns with the same names as the outputs are overwritten.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        passages = encode_passages(texts)
        result = forward(
            model.network,
            _standardize(passages.features, model.centre, model.scale),
            passages.counts,
        )
        # Floating-point error in a matrix product varies by batch, so round to give identical texts the same score.
        scores = result.probability.round(9)
        passage_structs = pa.StructArray.from_arrays(
            [passages.starts, result.attention], names=["start", "attention"]
        )
        passages_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(passages.counts), passage_structs
        )
        return [scores, (scores >= threshold).astype(np.int32), passages_by_text]

    schema = "score double, predicted int, passages array<struct<start: bigint, attention: double>>"
    return map_text_slices(documents, text, schema, score_batch)
