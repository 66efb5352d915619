"""Deduplicate runs of lines with a suffix array over line ids, keeping the first occurrence.

By default, duplicate runs of any length are removed, from a one-word footer to a pasted passage.
Set a minimum run size to preserve short isolated lines, such as braces in source code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.corpus import (
    DOCUMENT_KEY,
    pack_with_document_key,
    let,
    text_or_empty,
    unpack_columns,
)
from lapledger.llm.prefix_doubling import (
    build_lcp_array,
    find_longest_earlier_matches,
    with_sparse_ranks,
    build_suffix_array,
)
from lapledger.operators.joins import lookup, salted_lookup
from lapledger.sources.folders import checkpoint_dataframe

MIN_LINES, MIN_CHARS = 1, 0

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from ``text`` each maximal run of lines that also starts earlier, and list them in ``removed_runs``.

    Earlier means in a preceding document or on a preceding line of the same one. A run needs at least
    ``min_lines`` lines and ``min_chars`` characters; the defaults accept every run. Lines are trimmed and
    compared by 128-bit hash. Blank lines are ignored when matching and removed only inside a run. Runs never
    span documents, are detected on the original input and may overlap; each has a zero-based ``first_line``
    and ``last_line``. The first occurrence of a line is always kept. A null text stays null, and a fully
    duplicated text becomes empty.
    """
    packed_df = pack_with_document_key(documents)
    lines = _find_repeated_lines(packed_df)
    matches = find_longest_earlier_matches(
        build_lcp_array(build_suffix_array(lines), lines), lines.count()
    )
    doc_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "chars", "chars_left", "longest"))
    )
    doc_runs = let(
        doc_lines,
        lambda sorted_lines: _find_maximal_runs(sorted_lines, min_lines, min_chars),
    ).alias("runs")
    runs = lines.join(matches, "place").groupBy(*DOCUMENT_KEY).agg(doc_runs)

    joined_df = lookup(packed_df, runs, DOCUMENT_KEY, "left")
    deduplicated_text = let(
        F.split("row.text", "\n"),
        lambda text_lines: _remove_runs(text_lines, F.col("runs")),
    )
    text = F.when(F.size("runs") > 0, deduplicated_text).otherwise(F.col("row.text"))
    return unpack_columns(
        joined_df, text=text, removed_runs=F.coalesce("runs", F.array())
    )


def _find_repeated_lines(df: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as sequences of ids in corpus order.

    A unique line cannot be part of a repeated run, so unique lines only delimit sequences and are never sorted.
    """

    def trim_line(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("text"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split(text_or_empty("row.text"), "\n"), trim_line),
        lambda line: line.text != "",
    )
    lines = df.select(
        *DOCUMENT_KEY, F.posexplode(non_blank_lines).alias("filled_no", "line")
    )
    digest_exprs = (
        f"xxhash64({seed}, line.text) AS {name}"
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    lines = lines.selectExpr(
        *DOCUMENT_KEY,
        "filled_no",
        "line.line_no",
        "length(line.text) AS chars",
        *digest_exprs,
    )
    lines = checkpoint_dataframe(lines)

    line_ids = with_sparse_ranks(
        lines.groupBy(*_DIGEST_COLUMNS).count().filter("count > 1").drop("count"),
        _DIGEST_COLUMNS,
        "symbol",
    )
    repeated_df = (
        salted_lookup(lines, line_ids, _DIGEST_COLUMNS, "inner", "doc")
        .drop(*_DIGEST_COLUMNS)
        .distinct()
    )
    sorted_df = repeated_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY, "filled_no"
    )
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    suffix_window = Window.partitionBy(
        *DOCUMENT_KEY, F.expr("place - filled_no")
    ).orderBy(F.desc("place"))
    suffix_columns = {
        "stop": F.max("place").over(suffix_window) + 1,
        "chars_left": F.sum("chars").over(suffix_window),
    }
    return checkpoint_dataframe(
        indexed_df.withColumns(suffix_columns).drop("filled_no")
    )


def _find_maximal_runs(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return the maximal matches among a document's repeated ``lines`` that meet the size thresholds.

    A match is maximal if it is not contained in the match that starts on the previous line.
    """

    def build_run(line: Column, position: Column) -> Column:
        last_line = F.get(lines, (position + line.longest - 1).cast("int"))
        is_maximal = (
            F.coalesce(F.get(lines, position - 1).longest, F.lit(0)) <= line.longest
        )
        meets_min_size = (line.longest >= max(min_lines, 1)) & (
            line.chars_left - last_line.chars_left + last_line.chars >= min_chars
        )
        run = F.struct(
            line.line_no.alias("first_line"), last_line.line_no.alias("last_line")
        )
        return F.when(is_maximal & meets_min_size, run)

    return F.array_compact(F.transform(lines, build_run))


def _remove_runs(lines: Column, runs: Column) -> Column:
    def slice_before_run(run_index: Column) -> Column:
        start = F.coalesce(F.get(runs, run_index - 1).last_line + 1, F.lit(0))
        stop = F.coalesce(F.get(runs, run_index).first_line, F.size(lines))
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    return F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), slice_before_run)),
        "\n",
    )
