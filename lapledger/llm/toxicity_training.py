"""Train the toxicity grammar on labelled documents: select its terms, then fit its weights.

Spark counts words and matches. Only the document counts per match set are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import decoded
from lapledger.llm.corpus import let, text_or_empty
from lapledger.llm.toxicity import ToxicityModel
from lapledger.llm.toxicity_grammar import (
    LETTERS_PATTERN,
    NEGATED_WORDS_PATTERN,
    SLURS,
    VIOLENT_VERBS,
    WORD_CLASSES,
    Lexicon,
)
from lapledger.sources.tables import materialize_scratch_table

MAX_TRAINING_ROWS = 100_000
MAX_CANDIDATE_TERMS = 5_000

STEM_LENGTHS = range(4, 10)
TERMS_PER_DOCUMENT = 4
# Expected and minimum precision of a term: the fraction of its documents that are toxic.
EXPECTED_PRECISION, LEAST_PRECISION = 0.9, 0.6
# Prior strength: a weight's initial value counts as this many documents.
PRIOR_DOCUMENTS = 2

_SHINGLE_WORDS = 5
_COORDINATE_ASCENT_PASSES = 4
_WEIGHT_GRID = 1 / (1 + np.exp(-np.linspace(-7, 7, 57)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_CANDIDATE_TERMS,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` hash-sampled documents labelled 0 or 1 in ``labels.toxic``.

    Rows with a null id or label are ignored, and an id with both labels counts as toxic. Without
    labels, the untrained model is returned. At most ``max_terms`` new terms are considered.
    """
    examples = _sample_training_examples(documents, labels, max_rows)
    base_model = ToxicityModel()
    candidates = list(
        dict.fromkeys([*SLURS, *_select_candidate_terms(examples, max_terms)])
    )
    # Negated terms in clean documents do not count as false positives.
    text = F.lower("text")
    filtered_text = F.when(F.col("toxic") == 1, text).otherwise(
        F.regexp_replace(text, NEGATED_WORDS_PATTERN, " ")
    )
    term_weights = _select_covering_terms(
        _MatchCounts(examples, _match_terms(filtered_text, candidates), candidates)
    )
    initial_model = ToxicityModel({**base_model.weights, **term_weights})
    patterns = F.transform(
        initial_model.clauses(F.col("text")).pattern,
        lambda names: F.array_join(names, "+"),
    )
    return _fit_map_model(_MatchCounts(examples, patterns), initial_model)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and deduplicate by MinHash, since duplicates would make all their words look toxic."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def compute_minhash(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.array_min(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
            )
        )

    hashed_df = labelled_df.withColumn(
        "sketch", let(F.split("text", " "), compute_minhash)
    )
    return materialize_scratch_table(
        hashed_df.groupBy("sketch", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("sketch")
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return words and stems significantly overrepresented in toxic documents, correcting for vocabulary size."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(LETTERS_PATTERN), 0)
    )
    vocabulary = examples.select("toxic", F.explode(words).alias("word")).groupBy(
        "word"
    )
    vocabulary = materialize_scratch_table(
        vocabulary.agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        )
    )
    vocabulary_size, toxic, clean = vocabulary.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic or not clean:
        return []

    base_rate = min(toxic / (toxic + clean), LEAST_PRECISION)
    log_likelihood_ratio = F.sum("toxic") * log(EXPECTED_PRECISION / base_rate)
    log_likelihood_ratio += F.sum("clean") * log(
        (1 - EXPECTED_PRECISION) / (1 - base_rate)
    )
    stems = (
        F.expr(f"IF(length(word) >= {length}, concat(left(word, {length}), '*'), NULL)")
        for length in STEM_LENGTHS
    )
    terms_df = vocabulary.filter(~F.col("word").isin(*WORD_CLASSES, *VIOLENT_VERBS))
    terms_df = terms_df.withColumn("term", F.explode(F.array("word", *stems))).filter(
        "term IS NOT NULL"
    )
    significant_df = (
        terms_df.groupBy("term")
        .agg(log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") > log(vocabulary_size))
    )
    top_terms = [
        row.term
        for row in significant_df.orderBy(F.desc("evidence"), "term").take(max_terms)
    ]
    return sorted(top_terms, key=lambda term: (term.endswith("*"), -len(term), term))


def _match_terms(text: Column, terms: Sequence[str]) -> Column:
    @F.arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for texts in batches:
            yield pa.array(
                [list(set(lexicon.terms_in(document))) for document in decoded(texts)],
                pa.list_(pa.string()),
            )

    return find_terms(text.cast("binary"))


class _MatchCounts:
    """Counts of ``toxic`` and ``clean`` examples per distinct match set, with a sparse index of each set's ``names``."""

    def __init__(
        self, examples: DataFrame, matches: Column, names: Sequence[str] | None = None
    ):
        match_sets = examples.select(
            "toxic", F.sort_array(F.array_distinct(matches)).alias("matches")
        ).groupBy("matches")
        rows = sorted(
            match_sets.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect()
        )
        self.names = names or sorted({name for row in rows for name in row.matches})
        self.toxic, self.clean = (
            np.array([row[i] for row in rows], float) for i in (1, 2)
        )
        name_to_index = {name: i for i, name in enumerate(self.names)}
        entries = [
            (set_index, name_to_index[name])
            for set_index, row in enumerate(rows)
            for name in row.matches
        ]
        self.set_nos, self.name_nos = np.array(entries, int).reshape(-1, 2).T

    def per_name(self, selection: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """Return toxic and clean example counts per name over the selected (set, name) entries."""
        name_indices = self.name_nos[selection]
        set_indices = self.set_nos[selection]
        return [
            np.bincount(name_indices, counts[set_indices], len(self.names))
            for counts in (self.toxic, self.clean)
        ]


def _select_covering_terms(counts: _MatchCounts) -> dict[str, float]:
    """Return the seed terms and the best new terms, with their smoothed precisions.

    Terms are selected greedily by precision, with ties going to the earlier name. Each toxic document
    supports only a few terms, and one variant of each, which excludes words that merely co-occur with them.
    """
    stems = [name.removesuffix("*") for name in counts.names]
    selected = list(SLURS)
    coverage = np.zeros(len(counts.toxic))
    active_mask = np.ones(len(counts.set_nos), bool)
    while True:
        toxic, clean = counts.per_name(
            active_mask & (coverage[counts.set_nos] < TERMS_PER_DOCUMENT)
        )
        is_eligible = (toxic >= 2) & (toxic >= LEAST_PRECISION * (toxic + clean))
        if not is_eligible.any():
            break
        best_index = np.argmax(is_eligible * toxic / (toxic + clean + PRIOR_DOCUMENTS))
        covered_sets, best_stem = (
            counts.set_nos[counts.name_nos == best_index],
            stems[best_index],
        )
        is_variant = np.array(
            [best_stem.startswith(stem) or stem.startswith(best_stem) for stem in stems]
        )
        active_mask &= ~(
            is_variant[counts.name_nos] & np.isin(counts.set_nos, covered_sets)
        )
        coverage[covered_sets] += 1
        selected.append(counts.names[best_index])
    priors, (toxic, clean) = (
        np.array([SLURS.get(name, LEAST_PRECISION) for name in counts.names]),
        counts.per_name(),
    )
    precisions = (toxic + PRIOR_DOCUMENTS * priors) / (toxic + clean + PRIOR_DOCUMENTS)
    return {term: precisions[counts.names.index(term)].item() for term in selected}


def _fit_map_model(counts: _MatchCounts, initial_model: ToxicityModel) -> ToxicityModel:
    """Fit maximum a posteriori (MAP) weights by coordinate ascent, using ``initial_model`` as the prior."""
    if not len(counts.toxic):
        return initial_model
    patterns = [name.split("+") for name in counts.names]
    weights = dict(initial_model.weights)
    background = initial_model.background

    def estimate_map_weight(
        prior: float, set_indices: np.ndarray, log_prob_clean: np.ndarray
    ) -> float:
        log_likelihood = counts.clean[set_indices] @ log_prob_clean + counts.toxic[
            set_indices
        ] @ np.log(-np.expm1(log_prob_clean))
        return _WEIGHT_GRID[
            np.argmax(
                log_likelihood
                + PRIOR_DOCUMENTS
                * (prior * np.log(_WEIGHT_GRID) + (1 - prior) * np.log1p(-_WEIGHT_GRID))
            )
        ].item()

    def compute_log_prob_clean(toxic_probs: np.ndarray) -> np.ndarray:
        return np.bincount(counts.set_nos, np.log1p(-toxic_probs), len(counts.toxic))[
            :, None
        ]

    for _ in range(_COORDINATE_ASCENT_PASSES):
        for name in sorted({name for pattern in patterns for name in pattern}):
            toxic_probs = _compute_pattern_weights(patterns, weights | {name: 1.0})[
                counts.name_nos
            ]
            uses_weight = np.array([name in pattern for pattern in patterns])[
                counts.name_nos
            ]
            set_indices, set_offsets = np.unique(
                counts.set_nos[uses_weight], return_index=True
            )
            fixed_log_probs = compute_log_prob_clean(toxic_probs * ~uses_weight)[
                set_indices
            ] + np.log1p(-background)
            grid_log_probs = np.add.reduceat(
                np.log1p(-np.outer(toxic_probs[uses_weight], _WEIGHT_GRID)), set_offsets
            )
            weights[name] = estimate_map_weight(
                initial_model.weights[name],
                set_indices,
                fixed_log_probs + grid_log_probs,
            )
        set_log_probs = compute_log_prob_clean(
            _compute_pattern_weights(patterns, weights)[counts.name_nos]
        )
        background = estimate_map_weight(
            initial_model.background,
            np.arange(len(set_log_probs)),
            set_log_probs + np.log1p(-_WEIGHT_GRID),
        )
    return ToxicityModel(weights, background)


def _compute_pattern_weights(
    patterns: Sequence[Sequence[str]], weights: Mapping[str, float]
) -> np.ndarray:
    return np.array(
        [np.prod([weights[name] for name in pattern]) for pattern in patterns], float
    )
