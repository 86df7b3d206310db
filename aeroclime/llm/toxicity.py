"""Score documents for toxicity after deobfuscating their text.

Texts are deobfuscated first (see `deobfuscation`). The score is a logistic regression over a lexicon of words and
prefix stems learned from labelled documents. Weights are non-negative, so an insult counts as much in a long text as
in a short one and cannot be diluted with harmless words. Terms that also occur in clean texts are normalized by their
expected count in a clean text of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroclime.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    count_distinct_pairs,
    flatten,
    parent_indices,
    lookup_indices,
    split_batches,
    split_words,
    slices_by_bytes,
)
from aeroclime.llm.deobfuscation import Deobfuscator, train_character_model, restore
from aeroclime.llm.relations import TEXT, bounded_sample, select_id_and_text, stored
from aeroclime.operators.frames import summarize
from aeroclime.session import materialize

THRESHOLD = 0.3
STEM_LENGTH, STEM_MARK = 5, "-"
MAX_TERM_LENGTH = 64
PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Non-ASCII punctuation to trim from both ends of a word.
UNICODE_PUNCTUATION = " ¡«»¿–—‘’‚“”„…"
RESTORED_WORD = r"[a-z0-9\P{ASCII}]+"
# A text adds 1 to a term's document frequency if it uses the term at least once per this many words, and
# proportionally less below that rate.
WITNESS_WORDS = 100
# Word usage is bursty, so a clean text may contain a term far more often than the mean rate suggests.
CHANCE_MARGIN = 10
FITTING_STEPS = 200
PRIOR_LOG_ODDS = -4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the labelled sample and `max_terms` caps the lexicon size.

    A term needs a precision of at least `min_precision`, by weighted document frequency, and a likelihood-ratio
    statistic of at least `min_evidence`. `lasso` and `ridge` are the L1 and L2 penalties on the weights.
    """

    max_examples: int = 200_000
    max_terms: int = 20_000
    min_precision: float = 0.3
    min_evidence: float = 6.0
    lasso: float = 0.1
    ridge: float = 0.1


class Lexicon(NamedTuple):
    """Terms and their frequency per word of clean text."""

    terms: pa.Array
    clean_rates: np.ndarray


class ToxicityModel(NamedTuple):
    """The character model, lexicon, term weights and intercept (the log-odds of a document with no matching terms)."""

    characters: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Extract words and stems from deobfuscated texts.

    Returns the distinct terms, the document and term index of each occurrence, and the word count of each text.
    """
    data, offsets = flatten(texts)
    unpunctuated = to_binary_array(
        np.frombuffer(data.tobytes().translate(PUNCTUATION_TO_SPACE), np.uint8), offsets
    )
    words, offsets = split_words(unpunctuated.view(pa.string()))
    words = words.dictionary_encode()
    trimmed_words = pc.utf8_trim(words.dictionary, UNICODE_PUNCTUATION)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(trimmed_words, 0, STEM_LENGTH), "", STEM_MARK
    )
    terms = pa.concat_arrays([trimmed_words, stems]).dictionary_encode()
    term_idx = terms.indices.to_numpy().reshape(2, -1)[:, words.indices.to_numpy()]
    return (
        terms.dictionary,
        np.tile(parent_indices(offsets), 2),
        term_idx.ravel(),
        np.diff(offsets),
    )


def _match_lexicon(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term index and log-scaled strength of each lexicon term found in each text."""
    terms, doc_idx, term_idx, n_words = _extract_terms(texts)
    lexicon_idx = lookup_indices(terms, lexicon.terms)[term_idx]
    doc_idx, term_idx, counts = count_distinct_pairs(
        doc_idx[lexicon_idx >= 0], lexicon_idx[lexicon_idx >= 0]
    )
    baseline_counts = CHANCE_MARGIN * lexicon.clean_rates[term_idx] * n_words[doc_idx]
    return doc_idx, term_idx, np.log2(1 + counts / (1 + baseline_counts))


def _count_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        terms, doc_idx, term_idx, n_words = _extract_terms(batch["text"])
        doc_idx, term_idx, counts = count_distinct_pairs(doc_idx, term_idx)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        weights = np.minimum(1, WITNESS_WORDS * counts / n_words[doc_idx])
        stats = {
            "n_toxic": weights * is_toxic,
            "n_clean": weights * ~is_toxic,
            "clean_times": counts * ~is_toxic,
        }
        sums = {
            name: pa.array(np.bincount(term_idx, values, len(terms)), pa.float64())
            for name, values in stats.items()
        }
        yield pa.record_batch({"term": terms, **sums})


def _select_candidate_terms(examples: DataFrame, config: TrainingConfig) -> Lexicon:
    """Select the terms that are significantly associated with toxic documents."""
    n_toxic, n_total, n_clean_words = examples.selectExpr(
        "count_if(toxic)",
        "count(*)",
        f"sum(regexp_count(text, r'{RESTORED_WORD}')) FILTER (WHERE NOT toxic)",
    ).first()
    base_rate = (n_toxic + 0.5) / (n_total + 1)
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, n_toxic double, n_clean double, clean_times double"
    )
    totals = summarize(
        partial_counts,
        ["term"],
        *(f"sum({name}) AS {name}" for name in partial_counts.columns[1:]),
    )
    scored_terms = totals.selectExpr(
        "*",
        "n_toxic / (n_toxic + n_clean) AS share",
        f"""2 * (n_toxic * ln(share / {base_rate})
                 + coalesce(n_clean * ln((1 - share) / {1 - base_rate}), 0)) AS evidence""",
    )
    is_significant = f"share > {max(config.min_precision, base_rate)} AND evidence >= {config.min_evidence}"
    candidates = scored_terms.filter(
        f"{is_significant} AND length(term) <= {MAX_TERM_LENGTH}"
    )
    top_terms = (
        candidates.orderBy(F.round("evidence", 6).desc(), "term")
        .limit(config.max_terms)
        .collect()
    )
    clean_rates = np.array([row.clean_times for row in top_terms]) / (
        n_clean_words or 1
    )
    return Lexicon(pa.array([row.term for row in top_terms], pa.string()), clean_rates)


def _fit_weights(
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    strength: np.ndarray,
    is_toxic: np.ndarray,
    n_terms: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative term weights, using adaptive gradient steps (Rprop).

    The lasso penalty zeroes out terms that only co-occur with stronger predictors, such as a rare word in a heavily
    duplicated toxic text. The intercept is fitted as an extra term present in every document.
    """
    all_doc_idx = np.arange(len(is_toxic))
    doc_idx = np.append(doc_idx, all_doc_idx)
    term_idx = np.append(term_idx, np.full_like(all_doc_idx, n_terms))
    strength = np.append(strength, np.ones(len(all_doc_idx)))
    weights = np.zeros(n_terms + 1)
    step_sizes = np.full(n_terms + 1, 0.1)
    prev_signs = np.zeros(n_terms + 1)
    for _ in range(FITTING_STEPS):
        errors = (
            _sigmoid(np.bincount(doc_idx, weights[term_idx] * strength, len(is_toxic)))
            - is_toxic
        )
        penalties = np.append(
            config.lasso + config.ridge * weights[:-1],
            0.1 * (weights[-1] - PRIOR_LOG_ODDS),
        )
        signs = np.sign(
            np.bincount(term_idx, errors[doc_idx] * strength, n_terms + 1) + penalties
        )
        step_sizes = np.clip(
            step_sizes * np.where(signs == prev_signs, 1.2, 0.5), 1e-4, 0.5
        )
        weights = weights - signs * step_sizes
        prev_signs = signs
        weights[:-1].clip(min=0, out=weights[:-1])
    return weights[:-1], float(weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the character model on all `docs`, and the lexicon on those listed in `labels` (doc_id, toxic).

    Null labels are ignored, and a document with conflicting labels is treated as toxic. Duplicate texts count once.
    Without toxic examples, every score is near 0.
    """
    char_model = train_character_model(docs)
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = summarize(
        valid_labels, ["bigint(doc_id) AS doc_id"], "max(boolean(toxic)) AS toxic"
    )
    sample = F.broadcast(
        materialize(bounded_sample(doc_labels, "doc_id", config.max_examples))
    )
    deobfuscated = restore(
        select_id_and_text(docs).join(sample, "doc_id", "left_semi"), char_model
    )
    examples = stored(
        deobfuscated.join(sample, "doc_id").select("text", "toxic").distinct(),
        "examples",
    )
    lexicon = _select_candidate_terms(examples, config)

    def match_terms(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            doc_idx, term_idx, strength = _match_lexicon(batch["text"], lexicon)
            offsets = pa.array(
                sizes_to_offsets(np.bincount(doc_idx, minlength=len(batch))), pa.int32()
            )
            terms, strengths = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_idx, strength)
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "terms": terms, "strengths": strengths}
            )

    matches = examples.mapInArrow(
        match_terms, "toxic boolean, terms array<bigint>, strengths array<double>"
    ).toArrow()
    term_idx, strength = (
        pc.list_flatten(matches[column]).to_numpy() for column in ("terms", "strengths")
    )
    doc_idx = pc.list_parent_indices(matches["terms"]).to_numpy()
    weights, intercept = _fit_weights(
        doc_idx,
        term_idx,
        strength,
        matches["toxic"].to_numpy(),
        len(lexicon.terms),
        config,
    )
    is_nonzero = weights > 0
    pruned_lexicon = Lexicon(
        lexicon.terms.filter(is_nonzero), lexicon.clean_rates[is_nonzero]
    )
    return ToxicityModel(char_model, pruned_lexicon, weights[is_nonzero], intercept)


def _toxicity_column(model: ToxicityModel) -> Column:
    def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.characters)
        for texts in text_batches:
            log_odds = np.full(len(texts), model.intercept)
            for row_slice in slices_by_bytes(texts):
                doc_idx, term_idx, strength = _match_lexicon(
                    deobfuscator.restore(texts[row_slice]), model.lexicon
                )
                np.add.at(
                    log_odds,
                    row_slice.start + doc_idx,
                    model.weights[term_idx] * strength,
                )
            yield pa.array(_sigmoid(log_odds))

    return F.arrow_udf(score_batches, "double")(F.expr(TEXT))


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's doc_id, `score` (0 to 1) and `predicted` (1 if score >= `threshold`, else 0).

    The score depends only on the text. Null or empty text scores the same as text with no matching terms. Long texts
    are not truncated, and duplicate rows and null doc_ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", _toxicity_column(model).alias("score")
    )
    return scored.selectExpr("*", f"int(score >= {threshold}) AS predicted")


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, keeping all columns."""
    return docs.filter(_toxicity_column(model) < threshold)
