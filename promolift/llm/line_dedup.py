"""Deduplication of repeated runs of lines with a suffix array over line hashes, using only DataFrame operations.

Each line becomes a symbol. A line that occurs once cannot be part of a repeat, so it ends a candidate sequence just
as a document boundary does, and only sequences long enough to contain a run are kept. Their suffixes are ranked by
prefix doubling (Manber and Myers 1993): a suffix's rank by 2h lines follows from its rank by h lines and that of
the suffix h lines later. The ranks from all iterations then give the longest common prefix (LCP) of adjacent
suffixes in a few jumps.

A maximal range of the suffix array whose LCPs reach the threshold is an LCP interval (Abouelhoda, Kurtz and
Ohlebusch 2004). Its suffixes are all the occurrences of one run, whose length is the minimum LCP in the interval.
All but the earliest are removed. With a threshold of one line, an isolated duplicate of a line would truncate every
run that starts with it to that line, so the intervals for a threshold of two lines are included as well.

Equal suffixes are counted rather than collected, so a run with a million occurrences is one row in every sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.llm.corpus import DOC_KEY_COLUMNS, Corpus, doc_id_from_key
from promolift.operators.joins import lookup
from promolift.operators.running import greatest, with_running_aggregates, total
from promolift.operators.shaping import union_all
from promolift.sources.storage import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Above this many tied suffixes, break ties with a distributed running total instead of a single-task window.
MAX_WINDOW_ROWS = 100_000
TRIM_CHARS = " \t\r\f\v"
LINE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "position")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line in a run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Text is split on line feeds, and lines are compared by a 128-bit hash after trimming whitespace. Blank lines
    neither count towards a run nor interrupt it, and are removed only from inside one. Runs may overlap and repeat
    within a document, but never span documents, and are detected on the original input. A null or empty text is
    unchanged, and a text that loses all its lines becomes empty. Rows with the same id and text are one document.

    Returns:
        The input rows with the deduplicated text; ``n_lines_removed``, which excludes blank lines; and
        ``removed_runs``. The latter lists the maximal runs, each with its ``position`` among the non-blank lines,
        its ``length``, its number of ``copies`` in the corpus, and the ``first_id`` and ``first_position`` of the
        retained occurrence.
    """
    if min_lines < 1:
        raise ValueError("a run must hold at least one line")
    corpus = Corpus(docs, id_col, text_col)

    def build_output_columns(removals: Column) -> dict[str, Column]:
        output_runs = F.transform(
            removals["runs"], lambda run: run.dropFields("covered")
        )
        return {
            text_col: F.when(removals.isNull(), corpus.text).otherwise(
                _remove_line_runs(corpus.text, removals["runs"])
            ),
            "n_lines_removed": F.coalesce(removals["removed"], F.lit(0)),
            "removed_runs": F.coalesce(output_runs, F.array()),
        }

    return corpus.with_findings(
        _find_runs_to_remove(corpus, min_lines), build_output_columns
    )


@frees_scratch
def _find_runs_to_remove(corpus: Corpus, min_lines: int) -> DataFrame:
    suffixes = build_suffix_array(_find_candidate_sequences(corpus, min_lines))
    return materialize(_select_maximal_runs(_find_duplicate_runs(suffixes, min_lines)))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _find_candidate_sequences(corpus: Corpus, min_lines: int) -> DataFrame:
    """Return sequences of at least ``min_lines`` consecutive non-unique lines, as input for ``build_suffix_array``."""
    non_blank_lines = F.filter(
        F.transform(F.split(corpus.text, "\n"), _trim_line), lambda line: line != ""
    )
    line_hashes = F.transform(
        non_blank_lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")
        ),
    )
    exploded = corpus.select(ids=line_hashes).select(
        *DOC_KEY_COLUMNS, F.posexplode("ids").alias("position", "id")
    )
    lines = materialize(exploded.select(*LINE_KEY_COLUMNS, "id.*"))
    duplicate_hashes = materialize(lines.groupBy("a", "b").count().filter("count > 1"))
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("position")
    sequences = materialize(
        lookup(lines, duplicate_hashes, "a", "b", how="left_semi")
        .repartition(*DOC_KEY_COLUMNS)
        .distinct()
        .withColumn("stretch", F.col("position") - F.row_number().over(doc_window))
        .withColumn(
            "end",
            F.max("position").over(Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")) + 1,
        )
        .withColumn(
            "lines", F.count("*").over(Window.partitionBy(*DOC_KEY_COLUMNS, "stretch"))
        )
        .filter(F.col("lines") >= min_lines)
        .select(*LINE_KEY_COLUMNS, "end", F.struct("a", "b").alias("symbol"))
    )
    release_scratch_tables(lines, duplicate_hashes)
    return sequences


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes of sequences by prefix doubling.

    A sequence drops out of the loop as soon as all its suffixes have their final rank, so the extra iterations for
    one long sequence process only that sequence's rows.

    Args:
        symbols: One row per element, with its document key, its ``position``, its ``symbol`` of any orderable
            type, and the exclusive ``end`` position of its sequence.

    Returns:
        One row per input position, with ``rank``, the number of smaller suffixes; ``ties``, the number of equal
        ones; and ``ranks``, the ranks by the first 1, 2, 4, ... symbols, up to the final rank.
    """
    initial_columns = {
        "rank": F.lit(0).cast("long"),
        "ties": F.lit(0).cast("long"),
        "ranks": F.array().cast("array<long>"),
    }
    active = symbols.withColumns(initial_columns).withColumnRenamed(
        "symbol", "tiebreak"
    )
    steps = []
    prefix_length = 1
    largest_tie = symbols.count()
    while largest_tie or not steps:
        step, metrics = materialize_with_metrics(
            _with_lookahead_rank(_break_ties(active, largest_tie), prefix_length),
            partition_by=["goes_on"],
            largest_tie=F.max(F.when(F.col("tiebreak").isNotNull(), F.col("ties"))),
        )
        steps.append(step)
        active = step.filter("goes_on = 1")
        prefix_length = 2 * prefix_length
        largest_tie = metrics["largest_tie"]
    ranked = materialize(
        union_all(steps)
        .filter("goes_on = 0")
        .select(*LINE_KEY_COLUMNS, "end", "rank", "ties", "ranks")
    )
    release_scratch_tables(*steps)
    return ranked


def _break_ties(suffixes: DataFrame, largest_tie: int) -> DataFrame:
    """Re-rank the suffixes within each rank by ``tiebreak``. A null ``tiebreak`` means the rank is already final."""
    tie_groups = (
        suffixes.filter("tiebreak IS NOT NULL")
        .groupBy("rank", "tiebreak")
        .agg(F.count("*").alias("equal"))
    )
    if largest_tie > MAX_WINDOW_ROWS:
        tie_groups = with_running_aggregates(
            tie_groups, ["tiebreak"], {"through": total("equal")}, by=["rank"]
        )
    else:
        tie_groups = tie_groups.withColumn(
            "through",
            F.sum("equal").over(Window.partitionBy("rank").orderBy("tiebreak")),
        )
    new_rank = F.col("rank") + F.coalesce(F.col("through") - F.col("equal"), F.lit(0))
    updated_columns = {
        "rank": new_rank,
        "ties": F.coalesce("equal", "ties"),
        "ranks": F.array_append("ranks", new_rank),
    }
    return lookup(suffixes, tie_groups, "rank", "tiebreak").withColumns(updated_columns)


def _with_lookahead_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Set each unresolved suffix's ``tiebreak`` to the rank ``prefix_length`` positions ahead, or -1 at the end."""
    sequence_window = Window.partitionBy(*DOC_KEY_COLUMNS, "end")
    is_unresolved = (F.col("ties") > 1) & (
        F.col("end") - F.col("position") >= prefix_length
    )
    tiebreak = F.when(
        is_unresolved,
        F.lead("rank", prefix_length, -1).over(sequence_window.orderBy("position")),
    )
    with_tiebreak = suffixes.select(
        *LINE_KEY_COLUMNS, "end", "rank", "ties", "ranks", tiebreak.alias("tiebreak")
    )
    return with_tiebreak.withColumn(
        "goes_on", F.max(is_unresolved.cast("int")).over(sequence_window)
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per distinct suffix from ``build_suffix_array``, with its ``lcp`` with the preceding suffix.

    The other columns are its ``rank``, ``ties``, ``length`` and ``first`` occurrence. If two suffixes match in
    exactly their first n ``ranks``, they share at least 2**(n-1) symbols and fewer than twice that. Both advance by
    that many symbols and are compared again, so an LCP takes one join per set bit.
    """
    distinct_suffixes = materialize(
        suffixes.groupBy(
            "rank", "ties", (F.col("end") - F.col("position")).alias("length")
        ).agg(
            F.min(F.struct(*LINE_KEY_COLUMNS)).alias("first"),
            F.max("ranks").alias("ranks"),
        )
    )
    predecessors = distinct_suffixes.selectExpr(
        "rank + ties AS rank", "first AS other", "ranks AS other_ranks"
    )
    pairs = distinct_suffixes.join(predecessors, "rank", "left").withColumn(
        "lcp", F.lit(0)
    )
    finished = []
    matching_rank_count = F.expr(
        "coalesce(array_size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same)), 0)"
    )
    lcp_updates = {
        "lcp": F.expr("lcp + shiftright(shiftleft(1, agreeing), 1)"),
        "goes_on": F.expr("int(agreeing > 1)"),
    }
    while True:
        advanced_pairs = (
            pairs.withColumn("agreeing", matching_rank_count)
            .withColumns(lcp_updates)
            .drop("ranks", "other_ranks", "agreeing")
        )
        step, metrics = materialize_with_metrics(
            advanced_pairs, going_on=F.sum("goes_on")
        )
        finished.append(
            step.filter("goes_on = 0").select("rank", "ties", "length", "first", "lcp")
        )
        if not metrics["going_on"]:
            return union_all(finished)
        pairs = _with_ranks_after_prefix(step.filter("goes_on = 1"), suffixes)


def _with_ranks_after_prefix(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the ranks at the position after the common prefix of both suffixes, or null where a sequence has ended."""
    for side, ranks_col in (("first", "ranks"), ("other", "other_ranks")):
        shifted = pairs.select("*", f"{side}.*").withColumn(
            "position", F.col("position") + F.col("lcp")
        )
        pairs = shifted.join(
            suffixes.select(*LINE_KEY_COLUMNS, F.col("ranks").alias(ranks_col)),
            list(LINE_KEY_COLUMNS),
            "left",
        ).drop(*LINE_KEY_COLUMNS)
    return pairs


def _find_duplicate_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return all but the ``first`` occurrence in each LCP interval, with the ``length`` and ``copies`` of its run."""
    thresholds = sorted({min_lines, max(min_lines, 2)})
    start_markers = {
        f"opening_{n}": F.when(F.col("lcp") < n, F.col("rank")) for n in thresholds
    }
    with_markers = (
        build_lcp_array(suffixes)
        .filter(F.col("length") >= min_lines)
        .withColumns(start_markers)
    )
    with_starts = with_running_aggregates(
        with_markers,
        ["rank"],
        {f"start_{n}": greatest(f"opening_{n}") for n in thresholds},
    )
    enclosing_intervals = F.array(
        *(
            F.struct(F.lit(n).alias("threshold"), F.col(f"start_{n}").alias("start"))
            for n in thresholds
        )
    )
    interval_members = with_starts.select("*", F.inline(enclosing_intervals)).filter(
        "length >= threshold"
    )
    interval_key = ("threshold", "start")
    is_interval_start = F.col("lcp") < F.col("threshold")
    intervals = interval_members.groupBy(*interval_key).agg(
        F.min("first").alias("first"),
        F.min(F.when(is_interval_start, F.col("length")).otherwise(F.col("lcp"))).alias(
            "length"
        ),
        F.sum("ties").alias("copies"),
    )
    runs = lookup(
        interval_members.select("rank", *interval_key),
        intervals.filter("copies > 1"),
        *interval_key,
        how="inner",
    )
    occurrences = lookup(
        suffixes.select(*LINE_KEY_COLUMNS, "rank"),
        materialize(runs),
        "rank",
        how="inner",
    )
    return occurrences.filter(F.struct(*LINE_KEY_COLUMNS) != F.col("first"))


def _select_maximal_runs(copies: DataFrame) -> DataFrame:
    """Return each document's ``runs`` that are not contained in another run, and the number of lines ``removed``."""
    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("position", F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = F.col("position") + F.col("length")
    first_occurrence = doc_id_from_key(F.col("first")).alias("first_id"), F.col(
        "first.position"
    ).alias("first_position")
    return (
        copies.withColumn(
            "covered", F.coalesce(F.max(run_end).over(preceding_window), F.lit(0))
        )
        .filter(run_end > F.col("covered"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "position", "length", "copies", *first_occurrence, "covered"
                    )
                )
            ).alias("runs"),
            F.sum(run_end - F.greatest("position", "covered")).alias("removed"),
        )
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    """Remove the lines covered by ``runs`` from a text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        removed_indices = _evaluate_once(
            F.filter(indices, lambda i: _trim_line(lines[i]) != ""), get_removed_indices
        )
        return F.array_join(
            F.transform(F.array_except(indices, removed_indices), lambda i: lines[i]),
            "\n",
        )

    def get_removed_indices(non_blank_indices: Column) -> Column:
        def get_run_indices(run: Column) -> Column:
            first = F.greatest(run["position"], run["covered"] - 1)
            last = run["position"] + run["length"] - 1
            return F.sequence(non_blank_indices[first], non_blank_indices[last])

        return F.flatten(F.transform(runs, get_run_indices))

    return _evaluate_once(F.split(text, "\n"), join_remaining_lines)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]
