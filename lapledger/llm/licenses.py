"""Detect the licence of every file in a directory tree, using only Spark SQL functions.

Notices and licence files are matched against templates by cosine similarity of sparse TF-IDF vectors.
A file without a notice of its own inherits from the licence file in its nearest ancestor directory.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.llm.corpus import let, pack_columns, text_or_empty, unpack_columns
from lapledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lapledger.operators.joins import lookup, salted_lookup
from lapledger.sources.folders import checkpoint_dataframe

MIN_SIMILARITY = 0.5
UNKNOWN_LICENSE = "NOASSERTION"

# Cosine similarities are rounded to nine decimal places, so bounds on them need this tolerance.
_ROUNDING_TOLERANCE = 1e-8
# English stop words in ascending order of frequency, ranked from 1.
_COMMON_WORDS = "if you at from or are this not on by be with was as it for that is a in to and of the".split()
_COMMON_WORD_RANKS = {word: rank for rank, word in enumerate(_COMMON_WORDS, 1)}

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
# Paragraphs split on lines that are blank apart from comment markers; sentences on end punctuation or newlines.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|[.!?] "


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_path`` to rows of ``path`` and ``text``, and drop the text.

    ``license_path`` is the file that declares the licence, and ``inherited`` flags whether that is a
    different file. Notices are detected anywhere in the text. The most similar template is selected.
    Ties are broken by the earlier paragraph, since notices for bundled code follow a project's own, and
    then by licence name. Any licence in the same file or directory takes precedence over "All rights reserved".
    A licence file that matches no template gives ``NOASSERTION`` and still overrides those in ancestor
    directories. All four columns are null if no licence applies. A null text has no notice, and a null
    path has no ancestors. Outside licence files, an abbreviation alone does not count as a notice,
    since "MIT" is also a German word.
    """
    index = checkpoint_dataframe(_build_inverted_index(files.sparkSession, templates))
    prefilter = _PassagePrefilter(index.collect(), templates, min_similarity)
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    df = pack_columns(
        files,
        path=F.col("path"),
        variant=F.xxhash64("path", "text"),
        is_license_file=is_license_file,
        passages=let(
            F.lower(text_or_empty()),
            lambda text: _extract_candidate_passages(text, is_license_file, prefilter),
        ),
    )
    directory = F.regexp_replace(
        F.regexp_replace(F.concat(F.lit("/"), "path"), "/+", "/"), "/[^/]*$", ""
    )
    df = df.withColumns(
        {"row": F.col("row").dropFields("text"), "file": F.struct("path", "variant")}
    )
    df = checkpoint_dataframe(df.withColumn("directory", directory))

    declared_df = checkpoint_dataframe(
        _detect_declared_licenses(df, index, len(templates), min_similarity)
    )
    inherited_df = _find_nearest_ancestor_license(
        df.select("directory").dropna().distinct(),
        declared_df.filter("is_license_file"),
    )
    df = salted_lookup(
        df.drop("passages"), inherited_df, ["directory"], "left", "variant"
    )
    df = lookup(df, declared_df.select("file", "own"), ["file"]).withColumn(
        "found", F.coalesce("own", "above")
    )
    return unpack_columns(
        df,
        license=F.col("found.license"),
        similarity=-F.col("found.distance"),
        license_path=F.col("found.path"),
        inherited=F.when(F.isnotnull("found"), F.isnull("own")),
    )


class _PassagePrefilter:
    """Prunes passages that cannot reach the similarity threshold for any template, before any shuffle.

    Abbreviations of up to three letters can also be ordinary words. They count as template terms only
    when a distinctive term is also present: a long word, a number, or a title prefix such as "cc by".
    """

    def __init__(
        self,
        index: Sequence[Row],
        templates: Mapping[str, Sequence[str]],
        min_similarity: float,
    ):
        self._least_square = max(min_similarity - _ROUNDING_TOLERANCE, 0) ** 2
        # Inverse document frequencies, relative to the IDF of an out-of-vocabulary term.
        self._rarity = {
            row.term: math.log(1 + len(templates) / row.licenses, 1 + len(templates))
            for row in index
        }

        template_texts = [text for texts in templates.values() for text in texts]
        mixed_case_text = " ".join(
            text for text in template_texts if not text.isupper()
        )
        abbreviations = {
            word.lower() for word in re.findall(r"\b[A-Z]{2,3}\b", mixed_case_text)
        }
        self._abbreviated = {
            term for term in self._rarity if abbreviations.intersection(term.split())
        }
        title_prefixes = self._abbreviated & {
            " ".join(re.findall(r"[^\W_]+", text.lower())[:2])
            for text in template_texts
        }
        words = (term for term in self._rarity if " " not in term)
        self._distinctive = title_prefixes | {
            word for word in words if len(word) > 4 or not word.isalpha()
        }

        keywords = {max(term.split(), key=len) for term in self._distinctive}
        self._cues = keywords | _select_additional_keywords(
            index, keywords | abbreviations, self._least_square
        )

    def has_cue(self, words: Column) -> Column:
        """Check whether ``words`` contains a keyword. Without one, no passage of the text can match."""
        return F.arrays_overlap(words, _array_literal(self._cues))

    def may_match(self, passage: Column) -> Column:
        """Check whether ``passage`` contains a keyword and has enough TF-IDF weight on template terms.

        Cosine similarity is bounded by the norm of the passage's unit vector restricted to those terms.
        """
        idf = F.map_from_arrays(
            _array_literal(self._rarity),
            _array_literal(self._rarity.values()).cast("array<double>"),
        )

        def drop_ambiguous_terms(known_terms: Column) -> Column:
            unabbreviated = F.array_except(
                known_terms, _array_literal(self._abbreviated)
            )
            return F.when(
                F.arrays_overlap(known_terms, _array_literal(self._distinctive)),
                known_terms,
            ).otherwise(unabbreviated)

        def can_reach_threshold(terms: Column) -> Column:
            def add_squared_weight(acc: Column, term: Column) -> Column:
                return (
                    acc
                    + (
                        (1 + F.log(F.size(terms) - F.size(F.array_remove(terms, term))))
                        * idf[term]
                    )
                    ** 2
                )

            def has_enough_weight(known_terms: Column) -> Column:
                known_squared_norm = F.aggregate(
                    known_terms, F.lit(0.0), add_squared_weight
                )
                min_other_squared_norm = F.size(F.array_except(terms, known_terms))
                return (
                    known_squared_norm * (1 - self._least_square)
                    >= min_other_squared_norm * self._least_square
                )

            return let(
                let(F.array_intersect(F.map_keys(idf), terms), drop_ambiguous_terms),
                has_enough_weight,
            )

        def is_candidate(words: Column) -> Column:
            return self.has_cue(words) & let(_extract_terms(words), can_reach_threshold)

        return let(_words(passage), is_candidate)


def _array_literal(values: Iterable[object]) -> Column:
    """Build an array from a single string literal; ``lit`` on a list would call the JVM once per element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "")


def _select_additional_keywords(
    index: Sequence[Row], existing_keywords: set[str], min_squared_similarity: float
) -> set[str]:
    """Return the words to add to ``existing_keywords`` so that every template match requires a keyword.

    The squared weights of a template's remaining terms then sum to less than ``min_squared_similarity``.
    That sum bounds the squared cosine similarity of a passage that shares only those terms.
    """
    squared_weights = defaultdict(dict)
    keywords = set(existing_keywords)
    for row in index:
        for posting in row.postings:
            squared_weights[posting.license, posting.wording][row.term] = (
                posting.share**2
            )

    for _, term_weights in sorted(squared_weights.items()):
        while uncovered := {
            term: term_weights[term]
            for term in sorted(term_weights)
            if keywords.isdisjoint(term.split())
        }:
            if math.fsum(uncovered.values()) < min_squared_similarity:
                break
            word_weights = Counter()
            for term, squared_weight in uncovered.items():
                word_weights.update(dict.fromkeys(term.split(), squared_weight))
            # Any choice is correct, but a stop word would make the prefilter less selective.
            keywords.add(
                max(
                    word_weights,
                    key=lambda word: (
                        -_COMMON_WORD_RANKS.get(word, 0),
                        word_weights[word] * len(word),
                    ),
                )
            )
    return keywords - existing_keywords


def _extract_candidate_passages(
    text: Column, is_license_file: Column, prefilter: _PassagePrefilter
) -> Column:
    """Return the paragraphs and sentences that pass the prefilter, plus one file-level passage.

    The file-level passage is the full text for a licence file, and the joined candidate sentences otherwise.
    """

    def split_and_filter(separator: str) -> Column:
        return F.filter(F.split(text, separator), prefilter.may_match)

    def combine_passages(sentences: Column) -> Column:
        file_passage = F.when(is_license_file, text).when(
            F.size(sentences) > 0, F.array_join(sentences, " ")
        )
        return F.array_distinct(
            F.array_compact(
                F.concat(
                    F.array(file_passage), split_and_filter(_PARAGRAPH_BREAK), sentences
                )
            )
        )

    return F.when(
        is_license_file | prefilter.has_cue(_words(text)),
        let(split_and_filter(_SENTENCE_BREAK), combine_passages),
    )


def _detect_declared_licenses(
    df: DataFrame, index: DataFrame, num_licenses: int, min_similarity: float
) -> DataFrame:
    """Return the licence each file declares, as a struct ``own`` that sorts the best match first."""
    passages = df.select(
        "file",
        "directory",
        "is_license_file",
        F.posexplode("passages").alias("place", "passage"),
    )
    passages = passages.withColumn("digest", F.unhex(F.md5("passage")))
    # Deduplicate by digest so that a header shared by many files is scored only once.
    scores = _compute_cosine_distances(
        passages.select("digest", "passage").dropDuplicates(["digest"]),
        index,
        num_licenses,
    )
    match = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).cast("int").alias("weakness"),
        "distance",
        "license",
    )
    matches = (
        scores.filter(F.col("distance") <= -min_similarity)
        .groupBy("digest")
        .agg(F.min(match).alias("match"))
    )

    fallback = F.expr(
        f"struct(2 AS weakness, double(NULL) AS distance, '{UNKNOWN_LICENSE}' AS license)"
    )
    fallback = F.when(F.col("is_license_file"), fallback)
    matched_df = lookup(passages.drop("passage"), matches, ["digest"]).withColumn(
        "match", F.coalesce("match", fallback)
    )
    by_file = matched_df.dropna(subset="match").groupBy(
        "file", "directory", "is_license_file"
    )
    best_match = F.min_by(
        "match", F.struct("match.weakness", "match.distance", "place")
    )
    return by_file.agg(best_match.withField("path", F.col("file.path")).alias("own"))


def _compute_cosine_distances(
    passages: DataFrame, index: DataFrame, num_licenses: int
) -> DataFrame:
    """Compute ``distance``, the negated cosine similarity, for each passage and template that share a term.

    IDF comes from the templates alone, so a file's result does not depend on the other files.
    """
    vectors = _compute_term_frequencies(passages, ["digest"]).join(
        F.broadcast(index), "term", "left"
    )
    products = _with_normalised_tfidf(vectors, ["digest"], num_licenses).select(
        "digest", "weight", F.inline("postings")
    )
    return products.groupBy("digest", "license", "wording").agg(
        F.expr("-round(sum(weight * share), 9) AS distance")
    )


def _build_inverted_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each term's document frequency (``licenses``) and ``postings``. The templates bound the index size."""
    template_structs = (
        F.struct(
            F.lit(name).alias("license"),
            F.lit(i).alias("wording"),
            F.lit(text.lower()).alias("passage"),
        )
        for name, texts in templates.items()
        for i, text in enumerate(texts)
    )
    terms = _compute_term_frequencies(
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*template_structs))),
        ["license", "wording"],
    )
    terms = terms.withColumn(
        "licenses", F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    postings = F.collect_list(
        F.struct("license", "wording", F.col("weight").alias("share"))
    ).alias("postings")
    return (
        _with_normalised_tfidf(terms, ["license", "wording"], len(templates))
        .groupBy("term", "licenses")
        .agg(postings)
    )


def _words(text: Column) -> Column:
    """Tokenise lowercase text, normalising variants such as "2.0" to "2" and "v3" to "version 3"."""
    # Patterns that start with a literal are searched much faster.
    normalised = F.regexp_replace(
        F.replace(text, F.lit("licenc"), F.lit("licens")), r"\.0(?<=\d\.0)\b", ""
    )
    normalised = F.regexp_replace(normalised, r"v(?<=\bv)\.? ?(?=\d)", "version ")
    return F.regexp_extract_all(
        normalised, F.lit(r"\d++(?:\.\d++)?|\p{L}[\p{L}\d]*+"), 0
    )


def _extract_terms(words: Column) -> Column:
    """Return the unigrams and bigrams of ``words``."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms = passages.select(
        *keys, F.explode(let(_words(F.col("passage")), _extract_terms)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _with_normalised_tfidf(
    terms: DataFrame, keys: Sequence[str], num_licenses: int
) -> DataFrame:
    """Add the L2-normalised TF-IDF ``weight``. Out-of-vocabulary terms get a document frequency of 1."""
    weight = F.col("frequency") * F.log(
        1 + num_licenses / F.coalesce("licenses", F.lit(1))
    )
    return terms.withColumn(
        "weight",
        weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys))),
    )


def _find_nearest_ancestor_license(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """For each ``directory``, return the best licence file from the deepest directory on its path that has one."""

    def build_path_prefixes(segments: Column) -> Column:
        return F.transform(
            segments,
            lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/"),
        )

    ancestor = F.posexplode(let(F.split("directory", "/"), build_path_prefixes)).alias(
        "depth", "ancestor"
    )
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(F.min("own").alias("own"))
    ancestor_licenses = lookup(
        directories.select("*", ancestor), directory_licenses, ["ancestor"], "inner"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("own", "depth").alias("above")
    )
