"""Score text toxicity from the clauses matched by the abuse grammar (see the ``abuse_grammar`` module).

The default model covers English and needs no labels. Training on labels learns additional insults, as word stems in
any language, and calibrates the score. A score depends only on the text. Texts with no matched clause, including null
and empty ones, get the base rate of toxicity among such texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tidebook.llm.abuse_grammar import (
    INSULTS,
    STEM_WILDCARD,
    build_abuse_grammar,
    tokenize_clauses,
    score_clauses,
    extract_stems,
)
from tidebook.llm.arrays import offsets_to_row_indices, run_offsets, text_slices
from tidebook.llm.logistic import fit_logistic
from tidebook.llm.words import TokenizedTexts, word_hashes
from tidebook.session import materialize

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 10)
_MAX_CANDIDATES = 2_000
_MAX_INSULTS = 500
# Minimum log-likelihood gain to select an entry, high enough that any candidate reaching it by chance is rare.
_MIN_GAIN = 6.0
# Insult density at which lexicon selection treats a text as toxic. Below it the probability falls quadratically,
# since any word can occasionally appear in a text by chance.
_DENSITY_THRESHOLD = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The insult lexicon, the logistic weights for ``clause_evidence``, and the baseline score of unmatched texts."""

    insults: Mapping[str, float] = field(default_factory=INSULTS.copy)
    weights: tuple[float, ...] = (-3.5, 2.5, 1.0, -0.2)
    floor: float = 0.01


def clause_evidence(text: Column | str, insults: Mapping[str, float]) -> Column:
    """Return a feature array: an intercept of 1, then log1p of total clause score, max clause score and word count."""
    grammar = build_abuse_grammar()

    def extract_features(texts: pa.Array) -> np.ndarray:
        words = tokenize_clauses(texts)
        text_indices, scores = score_clauses(words, insults, grammar)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_indices, scores)
        log_features = np.log1p(
            [
                np.bincount(text_indices, scores, len(texts)),
                max_scores,
                np.diff(words.bounds),
            ]
        )
        return np.vstack([np.ones(len(texts)), log_features]).T

    @arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for rows in text_slices(texts)
                for row in extract_features(texts[rows])
            ],
            pa.list_(pa.float64()),
        )

    return evidence(text)


def toxicity_score(
    text: Column | str, model: ToxicityModel = ToxicityModel()
) -> Column:
    """Return the probability that a text is toxic, from 0 to 1."""

    def predict_probability(features: Column) -> Column:
        logit = sum(weight * features[i] for i, weight in enumerate(model.weights))
        return model.floor + when(
            features[1] > 0, (1 - model.floor) / (1 + exp(-logit))
        ).otherwise(0.0)

    return transform(array(clause_evidence(text, model.insults)), predict_probability)[
        0
    ]


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents.filter(toxicity_score("text", model) < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``max_labels`` documents, joined to 0/1 ``toxic`` labels on ``doc_id``.

    Null labels and IDs are ignored, texts are deduplicated, and conflicting labels resolve to toxic. Returns the
    default model unless both classes are present.
    """
    labels = labels.filter("doc_id IS NOT NULL AND CAST(toxic AS INT) IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = broadcast(labels.orderBy(xxhash64("doc_id")).limit(max_labels))
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    num_examples, num_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not 0 < (num_toxic or 0) < num_examples:
        return ToxicityModel()

    insults = INSULTS | _learn_insults(examples, num_toxic / num_examples)
    table = examples.select(
        clause_evidence("text", insults).alias("evidence"), "toxic"
    ).toArrow()
    features = np.array(table["evidence"].to_pylist())
    targets = table["toxic"].to_numpy()
    has_match = features[:, 1] > 0
    prior = ToxicityModel()
    weights = fit_logistic(
        features[has_match], targets[has_match], prior=np.array(prior.weights)
    )
    floor = (targets[~has_match].sum() + 1) / ((~has_match).sum() + 1 / prior.floor)
    return ToxicityModel(insults, tuple(np.round(weights, 6).tolist()), float(floor))


def _learn_insults(examples: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Count all words and stems in Spark, then select lexicon entries from those most associated with toxic texts."""
    counts = examples.mapInArrow(_count_entries, "entry string, texts long, toxic long")
    counts = counts.groupBy("entry").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    association_score = (col("toxic") - toxic_rate * col("texts")) / sqrt("texts")
    eligible_entries = counts.filter(
        (col("toxic") >= 2) & (col("toxic") / col("texts") >= min(2 * toxic_rate, 0.9))
    )
    top_entries = (
        eligible_entries.orderBy(association_score.desc(), "entry")
        .limit(_MAX_CANDIDATES)
        .collect()
    )
    candidates = pa.array(sorted({row.entry for row in top_entries} | INSULTS.keys()))

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, words in _tokenize_batches(batches):
            word_rows, hashes = offsets_to_row_indices(words.bounds), word_hashes(words)
            prev_hashes, next_hashes = (
                np.roll(hashes, shift) * (np.roll(word_rows, shift) == word_rows)
                for shift in (1, -1)
            )
            for forms in _entry_forms(words):
                positions, pair_keys = _find_occurrences(words, forms, candidates)
                pair_keys, first_indices, term_counts = np.unique(
                    pair_keys, return_index=True, return_counts=True
                )
                text_indices, entry_indices = np.divmod(pair_keys, len(candidates))
                yield pa.record_batch(
                    {
                        "example": chunk["example"].take(text_indices),
                        "toxic": chunk["toxic"].take(text_indices),
                        "words": np.diff(words.bounds)[text_indices],
                        "entry": candidates.take(entry_indices),
                        "times": term_counts,
                        "context": prev_hashes[positions[first_indices]]
                        - next_hashes[positions[first_indices]],
                    }
                )

    occurrences = examples.withColumn("example", xxhash64("text")).mapInArrow(
        count_occurrences,
        "example long, toxic int, words long, entry string, times long, context long",
    )
    return _select_lexicon_entries(
        occurrences.toArrow().sort_by(
            [("entry", "descending"), ("example", "ascending")]
        )
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, words in _tokenize_batches(batches):
        for forms in _entry_forms(words):
            entries = forms.drop_null().unique()
            pair_keys = np.sort(_find_occurrences(words, forms, entries)[1])
            text_indices, entry_indices = np.divmod(
                pair_keys[run_offsets(pair_keys)[:-1]], len(entries)
            )
            is_toxic = chunk["toxic"].to_numpy()[text_indices] > 0
            counts = [
                np.bincount(indices, minlength=len(entries))
                for indices in (entry_indices, entry_indices[is_toxic])
            ]
            yield pa.record_batch([entries, *counts], ["entry", "texts", "toxic"])


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch[rows], tokenize_clauses(batch["text"][rows])


def _entry_forms(words: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary as whole words and as stems of each length."""
    return [
        words.vocabulary,
        *(extract_stems(words.vocabulary, length) for length in _STEM_LENGTHS),
    ]


def _find_occurrences(
    words: TokenizedTexts, forms: pa.Array, entries: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and key of each word whose form is in ``entries``.

    The key is ``text_index * len(entries) + entry_index``.
    """
    entry_indices = pc.index_in(forms, entries).fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(entry_indices >= 0)
    return (
        positions,
        offsets_to_row_indices(words.bounds)[positions] * len(entries)
        + entry_indices[positions],
    )


def _select_lexicon_entries(occurrences: pa.Table) -> dict[str, float]:
    """Run greedy forward selection on log-likelihood gain, starting from the known insults.

    A word that only co-occurs with an insult adds no gain once that insult is selected, so it is left out. Each
    entry's weight is the smoothed fraction of its occurrences that are in toxic texts.
    """
    if not len(occurrences):
        return {}
    encoded = occurrences["entry"].combine_chunks().dictionary_encode()
    entries = encoded.dictionary.to_pylist()
    entry_indices = encoded.indices.to_numpy()
    example_indices = np.unique(occurrences["example"].to_numpy(), return_inverse=True)[
        1
    ]
    is_toxic = occurrences["toxic"].to_numpy() > 0
    term_counts = occurrences["times"].to_numpy()
    scaled_density = np.minimum(
        1, term_counts / occurrences["words"].to_numpy() / _DENSITY_THRESHOLD
    )
    # Near-duplicates of a toxic text would inflate the gain of all its words, so toxic texts that contain an entry
    # between the same two words share a total sample weight of 1.
    context_keys = np.column_stack(
        [entry_indices, occurrences["context"].to_numpy(), is_toxic]
    )
    _, group_indices, group_sizes = np.unique(
        context_keys, axis=0, return_inverse=True, return_counts=True
    )
    sample_weights = np.where(is_toxic, 1 / group_sizes[group_indices], 1)
    is_selected = np.isin(entries, list(INSULTS))
    # Exclude entries that overlap a selected one to avoid double counting words.
    is_excluded = np.array(
        [
            any(_entries_overlap(entry, insult) for insult in INSULTS)
            for entry in entries
        ]
    )
    while is_selected.sum() < _MAX_INSULTS:
        selected_density = np.bincount(
            example_indices, scaled_density * is_selected[entry_indices]
        )[example_indices]
        old_prob, new_prob = (
            np.minimum(0.995, 0.005 + density**2)
            for density in (selected_density, selected_density + scaled_density)
        )
        gains = (
            np.bincount(
                entry_indices,
                sample_weights
                * np.log(
                    np.where(
                        is_toxic, new_prob / old_prob, (1 - new_prob) / (1 - old_prob)
                    )
                ),
            )
            * ~is_excluded
        )
        if gains.max() < _MIN_GAIN:
            break
        # Break ties by specificity: prefer whole words to stems, and longer stems to shorter ones.
        tied_indices = np.flatnonzero(gains >= gains.max() - 1e-9)
        best_index = max(
            tied_indices,
            key=lambda i: (not entries[i].endswith(STEM_WILDCARD), len(entries[i])),
        )
        is_selected[best_index] = True
        is_excluded |= [
            _entries_overlap(entry, entries[best_index]) for entry in entries
        ]
    prior = np.array([INSULTS.get(entry, 0.5) for entry in entries])
    weights = (np.bincount(entry_indices, term_counts * is_toxic) + prior) / (
        np.bincount(entry_indices, term_counts) + 1
    )
    return {
        entries[i]: round(float(weights[i]), 3) for i in np.flatnonzero(is_selected)
    }


def _entries_overlap(left: str, right: str) -> bool:
    pairs = ((left, right), (right, left))
    return left == right or any(
        stem.endswith(STEM_WILDCARD) and other.startswith(stem[:-1])
        for stem, other in pairs
    )
