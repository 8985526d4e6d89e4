"""Reassemble CSV records that span multiple lines because of quoted line breaks.

Spark's multiline mode reads each file in a single task, because a split cannot tell whether it starts inside quotes.
Only lines with an odd quote count toggle the quoting state, so the running parity of those few lines determines the
boundaries of every multiline record. The remaining lines are not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.functions.text import is_full_match, without
from firmlake.operators.merges import join_small_table
from firmlake.operators.ranking import with_running_aggregates
from firmlake.scratch import materialize

_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'


def ends_inside_quotes(line_column: str) -> Column:
    """Check whether a line, parsed as the start of a record, leaves a quote open. Ignore quotes in unquoted fields."""
    return _has_odd_quotes(line_column) & is_full_match(
        line_column,
        f'(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}',
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines (``file``, ``place``, ``text``) into records, each with the ``place`` of its first line.

    ``place`` is the line position and must be consecutive within a file. An unclosed quote affects only its own line.
    """
    odd_quote_lines = lines.filter(_has_odd_quotes("text")).select(
        "file", "place", ends_inside_quotes("text").alias("can_open")
    )
    odd_quote_lines = materialize(odd_quote_lines, "odd-lines")
    # No quoted field is open after a line that cannot open one, so reset the count there to isolate stray quotes.
    segmented_lines = with_running_aggregates(
        odd_quote_lines,
        ["file"],
        ["place"],
        {"resets": (~F.col("can_open")).cast("int")},
    ).fillna(0)
    numbered_lines = with_running_aggregates(
        segmented_lines, ["file", "resets_before"], ["place"], {"odd": F.lit(1)}
    ).fillna(0)
    boundary_pairs = numbered_lines.groupBy(
        "file", "resets_before", F.floor(F.col("odd_before") / 2)
    )
    spans = boundary_pairs.agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    multiline_positions = materialize(
        spans.select(
            "file", "first", F.explode(F.sequence("first", "last")).alias("place")
        ),
        "spread",
    )

    grouped_lines = join_small_table(
        lines, multiline_positions, ["file", "place"], "inner"
    ).groupBy("file", "first")
    merged_records = grouped_lines.agg(
        F.array_join(collect_ordered_list(F.col("text"), "place"), "\n")
    ).toDF("file", "place", "text")
    return join_small_table(
        lines, multiline_positions, ["file", "place"], "left_anti"
    ).unionByName(merged_records)


def _has_odd_quotes(line_column: str) -> Column:
    return (
        F.octet_length(line_column) - F.octet_length(without(line_column, '"'))
    ) % 2 == 1
