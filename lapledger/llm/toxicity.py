"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar.

Scores use a noisy-OR model: each distinct clause pattern is an independent cause of toxicity, with its
weight as the probability. The grammar works untrained; training on labelled documents adds terms and
fits all weights.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lapledger.llm.arrays import decoded
from lapledger.llm.corpus import pack_columns, text_or_empty, unpack_columns
from lapledger.llm.toxicity_grammar import (
    SLURS,
    TRAITS,
    VIOLENT_VERBS,
    ClauseMatcher,
    build_clause_grammar,
)

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "pattern": pa.list_(pa.string()),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A model with term and trait ``weights`` and the ``background`` probability that unmatched text is toxic."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: SLURS | VIOLENT_VERBS | TRAITS
    )
    background: float = 0.02

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the matched ``clauses`` and a ``score`` from 0 to 1 for each full ``text``. Requires no shuffle.

        The score depends only on the text. Null or empty text has no clauses and gets the background probability.
        """
        patterns_sql = "array_distinct(transform(clauses, clause -> struct(clause.pattern, clause.weight)))"
        non_toxic_prob = F.aggregate(
            F.expr(patterns_sql),
            F.lit(1 - self.background),
            lambda acc, pattern: acc * (1 - pattern.weight),
        )
        return unpack_columns(
            pack_columns(documents, clauses=self.clauses(text_or_empty())),
            "clauses",
            score=1 - non_toxic_prob,
        )

    def clauses(self, text: Column) -> Column:
        """Return the matched clauses with ``start`` and ``stop`` code point offsets, ``pattern`` and ``weight``."""
        grammar = build_clause_grammar()
        weights = dict(self.weights)

        @F.arrow_udf(from_arrow_type(pa.list_(_CLAUSE_TYPE)))
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = ClauseMatcher(grammar, weights)
            for texts in batches:
                yield pa.array(
                    [list(matcher.clauses(doc_text)) for doc_text in decoded(texts)],
                    pa.list_(_CLAUSE_TYPE),
                )

        return match_clauses(text.cast("binary"))
