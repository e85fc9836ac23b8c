"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

The CRF is trained on token labels taken from annotated spans. Documents that only have a document-level label
are weakly labelled using *cues*: words, prefixes and bigrams that discriminate toxic documents from clean ones.
Tokens that match a cue in a toxic document are labelled toxic, and all other tokens clean.

A token's features are its word, its prefixes, and the bigrams it forms with its two neighbours, which capture
words that are only toxic in combination. A logistic calibration curve maps a text's marginals to its score.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.llm import arrays, crf
from tickstone.llm.arrays import Words
from tickstone.llm.corpus import stored, sanitize_text

logger = logging.getLogger(__name__)

_PREFIX_LENGTHS = range(3, 9)
_WORD_END = "$"
_PREDICTION_SCHEMA = "score double, spans array<struct<start: long, end: long>>"

# Minimum precision and evidence (log-likelihood ratio against the base rate) for a feature to be a cue.
_MIN_CUE_PRECISION = 0.8
_MIN_CUE_EVIDENCE = 7.0
# With a million features, noise alone nearly reaches this evidence. A weaker cue must score close to the best
# cue in several documents, so that it explains something the stronger cues do not.
_STRONG_CUE_EVIDENCE = 16.0
_MIN_FRACTION_OF_BEST = 1 / 3
_MIN_VOTES = 2
# Bigrams are far more numerous than words, so a bigram must be the best cue in this many documents.
_MIN_PAIR_VOTES = 5
# With at least this many examples per class, finding no toxic tokens to train on is an error.
_SUFFICIENT_EXAMPLES = 100
# Marginals below this are excluded from the score; otherwise any sufficiently long text would score as toxic.
_NOISE_MARGINAL = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """CRF feature weights and the calibration curve that maps marginals to a score.

    The default model flags nothing as toxic.
    """

    features: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -30.0
    cohesion: float = 0.0
    curve: tuple[float, ...] = (-4.0, 3.0, 2.0)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cues: Sequence[str] | None = None,
    max_documents: int = 1500,
    max_bytes: int = 4 << 20,
    spans: str | None = None,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Training uses a hash-based sample of at most ``max_documents`` documents and ``max_bytes`` of text per class,
    skipping documents larger than a quarter of ``max_bytes``. Scores are reweighted to the class distribution
    of the full label set. ``cues`` are lower-case prefixes of 3 to 8 characters, whole words followed by ``$``,
    or space-separated bigrams; by default they are learned from the sample.

    ``spans`` optionally names a column of ``labels`` with toxic spans in the format of :func:`score_toxicity`.
    In a toxic document that has spans, exactly the tokens that overlap them are labelled toxic. Null and
    empty spans are ignored, and spans are clipped to the text.

    Null labels and labels with null or unknown ids are ignored. Conflicting labels for an id resolve to toxic,
    and identical texts are deduplicated. If either class has no examples, the model flags nothing. If no feature
    separates the classes, raise ``ValueError`` given at least 100 examples of each, and otherwise log a warning.
    """
    sample = _sample_training_documents(docs, labels, max_documents, max_bytes)
    table = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    is_toxic = table["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    tokens = _TokenBatch(table["text"].combine_chunks())
    doc_idx = arrays.offsets_to_segment_ids(tokens.bounds)
    word_cues = (
        _find_cues(sample) if cues is None else [cue for cue in cues if " " not in cue]
    )
    has_word_cue = tokens.have_any(word_cues)
    pair_cues = (
        _find_pair_cues(tokens, is_toxic, has_word_cue) if cues is None else cues
    )
    tags = (has_word_cue | tokens.have_any(pair_cues)) & is_toxic[doc_idx]
    if spans is not None:
        sampling_keys, starts, ends = (
            column.to_numpy()
            for column in _get_labelled_spans(sample, labels, spans).toArrow().columns
        )
        span_doc_idx = np.searchsorted(table["draw"].to_numpy(), sampling_keys)
        tags = np.where(
            np.isin(doc_idx, span_doc_idx),
            tokens.overlap(span_doc_idx, starts, ends),
            tags,
        )
    if not tags.any():
        message = (
            f"no word or pair of words sets the {is_toxic.sum()} toxic examples apart"
        )
        if min(is_toxic.sum(), (~is_toxic).sum()) >= _SUFFICIENT_EXAMPLES:
            raise ValueError(f"{message}; check the labels, or give cues or spans")
        logger.warning("%s, so the model will find nothing toxic", message)
        return ToxicityModel()

    # As is standard, only features seen on a toxic token get a weight; the bias covers the rest.
    tagged_word_ids = np.unique(tokens.numbers[tags])
    word_features = pa.concat_arrays(
        [column.take(tagged_word_ids) for column in tokens.features]
    )
    pair_starts = tokens.pairs_among(tags)
    pair_features = tokens.pair_names(
        pair_starts[~(has_word_cue[pair_starts] & has_word_cue[pair_starts + 1])]
    )
    features = sorted(
        pa.concat_arrays([word_features, pair_features])
        .drop_null()
        .unique()
        .to_pylist()
    )
    weights, bias, cohesion = crf.fit(
        *tokens.feature_numbers(features), tags, tokens.bounds, 0.03, 40
    )
    model = ToxicityModel(tuple(features), tuple(weights.tolist()), bias, cohesion)
    doc_weights = table["in_class"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    summary = _summarize_marginals(tokens.marginals(model), tokens.bounds)
    return replace(
        model,
        curve=_fit_calibration_curve(
            summary, is_toxic, doc_weights / doc_weights.min(), model.curve
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for every row, without a shuffle.

    A span is a run of tokens with a toxic probability above 0.5, given in code points with an exclusive end.
    Null and empty texts score the same as a text with no toxic tokens. The score depends only on the text,
    so duplicate rows and rows without an id are scored like any other.
    """
    return docs.select("doc_id", toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    return docs.where(toxicity(model)["score"] < threshold)


def toxicity(model: ToxicityModel) -> Column:
    """Return a struct of ``score`` and ``spans`` for the ``text`` column."""

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(texts[chunk], model)
                for chunk in arrays.slice_by_bytes(texts)
            ]
        )

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(sanitize_text())


class _TokenBatch:
    """The alphanumeric tokens of a batch of texts. Features are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        data, self._text_bounds = arrays.flatten(texts)
        # Only non-ASCII bytes need decoding to check whether they are alphanumeric.
        is_alnum = arrays.is_ascii_alphanumeric(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        is_lead = arrays.is_code_point_start(data[non_ascii])
        characters = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
        )
        is_alnum[non_ascii] = np.strings.isalnum(characters)[np.cumsum(is_lead) - 1]
        words = Words.where(is_alnum, data, self._text_bounds)
        self.bounds = words.bounds
        self.starts = words.starts
        self.ends = words.ends
        self._trailing = non_ascii[~is_lead]
        self.numbers, vocabulary = words.numbered()
        self.lowered = lowered = pc.utf8_lower(vocabulary.cast(pa.string()))
        lengths = pc.utf8_length(lowered).to_numpy()
        self.features = [
            pc.binary_join_element_wise(lowered, _WORD_END, ""),
            *(
                pc.if_else(
                    lengths >= size, pc.utf8_slice_codeunits(lowered, 0, size), None
                )
                for size in _PREFIX_LENGTHS
            ),
        ]

    def code_points(self, offsets: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Convert batch byte offsets, such as ``starts`` and ``ends``, to code point offsets within each text."""
        text_starts = self._text_bounds[doc_idx]
        continuation_bytes = np.searchsorted(self._trailing, offsets) - np.searchsorted(
            self._trailing, text_starts
        )
        return offsets - text_starts - continuation_bytes

    def overlap(
        self, span_doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of tokens overlapping any span, given in code points within the texts at ``span_doc_idx``."""
        doc_idx = arrays.offsets_to_segment_ids(self.bounds)
        shift = self._text_bounds
        token_starts, token_ends = (
            self.code_points(offsets, doc_idx) + shift[doc_idx]
            for offsets in (self.starts, self.ends)
        )
        spans_started = np.searchsorted(
            np.sort(starts + shift[span_doc_idx]), token_ends
        )
        return spans_started > np.searchsorted(
            np.sort(ends + shift[span_doc_idx]), token_starts, "right"
        )

    def pairs_among(self, mask: np.ndarray) -> np.ndarray:
        """Return the start index of each bigram whose tokens are both in ``mask`` and in the same text."""
        can_end_pair = np.append(mask, False)
        can_end_pair[self.bounds] = False
        return np.flatnonzero(mask & can_end_pair[1:])

    def pair_names(self, pair_starts: np.ndarray) -> pa.Array:
        """Return the feature name of the bigram starting at each given token index."""
        return pc.binary_join_element_wise(
            *(self.lowered.take(self.numbers[pair_starts + i]) for i in (0, 1)), " "
        )

    def feature_numbers(self, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of feature indices into ``names`` (-1 if absent) and each token's row index.

        Tokens of the same word share a row, except for the few that are part of a bigram in ``names``.
        """

        def lookup_ids(features: pa.Array) -> np.ndarray:
            return (
                pc.index_in(features, pa.array(names, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )

        paired_words = pa.array(
            [word for name in names if " " in name for word in name.split(" ")],
            pa.string(),
        )
        pair_starts = self.pairs_among(
            pc.is_in(self.lowered, paired_words).to_numpy(False)[self.numbers]
        )
        pair_ids = lookup_ids(self.pair_names(pair_starts))
        pair_tokens = np.union1d(pair_starts, pair_starts + 1)
        word_rows = np.column_stack(
            [*map(lookup_ids, self.features), np.full((len(self.lowered), 2), -1)]
        )
        rows = np.concatenate([word_rows, word_rows[self.numbers[pair_tokens]]])
        row_idx = self.numbers.copy()
        row_idx[pair_tokens] = len(word_rows) + np.arange(len(pair_tokens))
        rows[row_idx[pair_starts], -2], rows[row_idx[pair_starts + 1], -1] = (
            pair_ids,
            pair_ids,
        )
        return rows, row_idx

    def have_any(self, names: Sequence[str]) -> np.ndarray:
        """Return a mask of tokens that have any of the named features."""
        rows, row_idx = self.feature_numbers(names)
        return (rows >= 0).any(axis=1)[row_idx]

    def marginals(self, model: ToxicityModel) -> np.ndarray:
        """Return each token's marginal probability of being toxic, given its whole text."""
        rows, row_idx = self.feature_numbers(model.features)
        emissions = model.bias + np.append(model.weights, 0.0)[rows].sum(axis=1)
        return crf.forward_backward(emissions[row_idx], model.cohesion, self.bounds)[0]


def _predict_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    tokens = _TokenBatch(texts)
    marginals = tokens.marginals(model)
    toxic_idx = np.flatnonzero(marginals > 0.5)
    doc_idx = np.searchsorted(tokens.bounds, toxic_idx, "right") - 1
    is_span_start = (np.diff(toxic_idx, prepend=-2) > 1) | (
        np.diff(doc_idx, prepend=-1) > 0
    )
    spans = arrays.build_list_array(
        np.searchsorted(toxic_idx[is_span_start], tokens.bounds),
        start=tokens.code_points(
            tokens.starts[toxic_idx[is_span_start]], doc_idx[is_span_start]
        ),
        end=tokens.code_points(
            tokens.ends[toxic_idx[np.roll(is_span_start, -1)]], doc_idx[is_span_start]
        ),
    )
    scores = _logistic(_summarize_marginals(marginals, tokens.bounds) @ model.curve)
    return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def _summarize_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and ``log1p`` of the expected toxic tokens, total and per 100 tokens."""
    above_noise = np.flatnonzero(marginals >= _NOISE_MARGINAL)
    expected = np.bincount(
        np.searchsorted(bounds, above_noise, "right") - 1,
        marginals[above_noise],
        len(bounds) - 1,
    )
    per_hundred = 100 * expected / np.maximum(np.diff(bounds), 100)
    return np.column_stack(
        [np.ones(len(expected)), np.log1p(expected), np.log1p(per_hundred)]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_calibration_curve(
    summary: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit a weighted logistic regression by damped Newton steps, regularized towards ``prior`` for small samples."""
    coefs = np.array(prior)
    l2_penalty = 0.1
    weighted = summary.T * weights
    for _ in range(60):
        scores = _logistic(summary @ coefs)
        hessian = weighted * (scores * (1 - scores)) @ summary + l2_penalty * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, weighted @ (is_toxic - scores) - l2_penalty * (coefs - prior)
        )
        coefs += step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample ``text``, ``toxic``, ``draw`` and ``in_class`` (class size) for training, shuffling only sampled text."""
    valid_labels = labels.where(F.isnotnull("toxic")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = stored(
        valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic")
        )
    )
    counts = dict(labelled.groupBy("toxic").count().collect())
    # Pre-filter on the sampling key so that the sort of each class stays close to the sample size.
    class_size = F.when(F.col("toxic"), counts.get(True, 0)).otherwise(
        counts.get(False, 0)
    )
    keyed = labelled.withColumn("draw", _sampling_key())
    window = Window.partitionBy("toxic").orderBy("draw")
    ranked = keyed.where(F.col("draw") * class_size < 2 * max_documents).withColumn(
        "turn", F.row_number().over(window)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).where(
        F.octet_length("text") <= max_bytes // 4
    )
    return stored(
        texts.join(F.broadcast(ranked.where(F.col("turn") <= max_documents)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(window))
        .where(F.col("bytes") <= max_bytes)
        .select("text", "toxic", "draw", class_size.alias("in_class"))
    )


def _sampling_key() -> Column:
    """Hash ``doc_id`` to a deterministic number in [0, 1), which also identifies the document in the sample."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53


def _get_labelled_spans(sample: DataFrame, labels: DataFrame, spans: str) -> DataFrame:
    """Return ``draw``, ``start`` and ``end`` for spans in the sample's toxic texts, at most one per start offset.

    Spans of an id that maps to several texts are ambiguous, so they are dropped.
    """
    per_key = sample.groupBy("draw").agg(
        F.max(F.when(F.col("toxic"), F.length("text"))), F.count("*")
    )
    lengths = (
        per_key.toDF("draw", "length", "texts").where(F.col("texts") == 1).dropna()
    )
    annotations = (
        labels.select(_sampling_key().alias("draw"), F.inline(spans))
        .select("draw", "start", "end")
        .dropna()
    )
    return (
        annotations.join(F.broadcast(lengths), "draw")
        .groupBy("draw", F.greatest("start", F.lit(0)).alias("start"))
        .agg(F.max(F.least("end", "length")).alias("end"))
        .where(F.col("start") < F.col("end"))
    )


def _find_cues(sample: DataFrame) -> list[str]:
    """Select the word and prefix features that discriminate the sample's toxic documents from its clean ones."""
    word, toxic = F.col("word"), F.col("toxic")
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    doc_words = sample.select("draw", toxic, F.explode(distinct_words).alias("word"))
    counts = stored(
        doc_words.groupBy(word).agg(
            F.count_if(toxic).alias("toxic_uses"), F.count("*").alias("uses")
        )
    )
    base_rate = counts.agg(F.try_divide(F.sum("toxic_uses"), F.sum("uses"))).first()[0]
    if base_rate in (None, 0, 1):
        return []

    prefixes = (
        F.when(F.length(word) >= size, F.substring(word, 1, size))
        for size in _PREFIX_LENGTHS
    )
    cue = F.explode(
        F.array_compact(F.array(F.concat(word, F.lit(_WORD_END)), *prefixes))
    ).alias("cue")
    # Score each prefix without its most toxic word, or any word sharing a prefix with an insult would be flagged.
    top_word = F.when(
        ~F.col("cue").endswith(_WORD_END), F.max(F.struct("toxic_uses", "uses"))
    )
    hits, total = (
        F.sum(count) - F.coalesce(top_word[count], F.lit(0))
        for count in ("toxic_uses", "uses")
    )
    rate = F.try_divide(hits, total)
    misses = total - hits
    evidence = hits * F.log(rate / base_rate) + F.coalesce(
        misses * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    precision = (rate - base_rate) / (1 - base_rate)
    candidates = (
        counts.select("toxic_uses", "uses", cue)
        .groupBy("cue")
        .agg(evidence.alias("evidence"), precision.alias("precision"))
        .where(
            (F.col("precision") >= _MIN_CUE_PRECISION)
            & (F.col("evidence") >= _MIN_CUE_EVIDENCE)
        )
    )
    best_cue = F.max(F.struct("evidence", F.length("cue"), "cue")).alias("best")
    votes = (
        doc_words.where(toxic)
        .select("draw", word, cue)
        .join(candidates, "cue")
        .groupBy("draw", word)
        .agg(best_cue)
        .select("draw", "best.cue", "best.evidence")
        .distinct()
        .withColumn("best", F.max("evidence").over(Window.partitionBy("draw")))
        .where(
            F.col("evidence")
            >= F.least(
                F.col("best") * _MIN_FRACTION_OF_BEST, F.lit(_STRONG_CUE_EVIDENCE)
            )
        )
    )
    return sorted(
        row.cue
        for row in votes.groupBy("cue")
        .count()
        .where(F.col("count") >= _MIN_VOTES)
        .collect()
    )


def _find_pair_cues(
    tokens: _TokenBatch, is_toxic: np.ndarray, has_word_cue: np.ndarray
) -> list[str]:
    """Select the bigrams that identify toxic documents among the sampled documents with no single-word cue."""
    doc_idx = arrays.offsets_to_segment_ids(tokens.bounds)
    pair_starts = tokens.pairs_among(
        arrays.sum_segments(has_word_cue, tokens.bounds)[doc_idx] == 0
    )
    encoded = tokens.pair_names(pair_starts).dictionary_encode()
    doc, pair = np.divmod(
        np.unique(doc_idx[pair_starts] << 32 | encoded.indices.to_numpy()), 1 << 32
    )
    if is_toxic[doc].all() or not is_toxic[doc].any():
        return []
    hits = np.bincount(pair, is_toxic[doc])
    total = np.bincount(pair)
    base_rate = is_toxic[doc].mean()
    outcomes = (hits, base_rate), (total - hits, 1 - base_rate)
    evidence = sum(
        count * np.log(np.maximum(count, 1) / (total * expected))
        for count, expected in outcomes
    )
    is_strong = ((hits / total - base_rate) / (1 - base_rate) >= _MIN_CUE_PRECISION) & (
        evidence >= _STRONG_CUE_EVIDENCE
    )
    matches = np.flatnonzero(is_toxic[doc] & is_strong[pair])
    matches = matches[np.argsort(-evidence[pair[matches]], kind="stable")]
    votes = np.bincount(pair[matches[np.unique(doc[matches], return_index=True)[1]]])
    return encoded.dictionary.take(np.flatnonzero(votes >= _MIN_PAIR_VOTES)).to_pylist()
