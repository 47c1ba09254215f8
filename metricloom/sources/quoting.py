"""Validate that every quoted field in a CSV export is properly terminated.

Spark's parser reads the records after an unterminated quote into that field, and the result can
still look well formed. The files are therefore also read as plain text, in parallel across input
splits. A line's state transition depends only on whether it starts inside a quoted field. It is
computed for both start states, and the transitions are composed in order: first within chunks of
lines, and then within each file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OUTSIDE, _INSIDE, _BROKEN = range(3)
_LINES_PER_CHUNK = 2**14

# A quote opens a field only as its first character. Inside, it is escaped ("") or closes the field.
_OPEN_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"[ \t]*+|(?!")[^,]*+)'
_ENDS_OUTSIDE_QUOTES = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_ENDS_INSIDE_QUOTES = rf"^(?:{_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"


def check_quoting(spark: SparkSession, path: str, multiline: bool) -> int:
    """Raise on an unterminated quote; return the number of empty lines outside quoted fields.

    Unless ``multiline`` is set, a quoted field must end on the line where it starts.
    """
    line, line_id = F.col("value"), F.col("number")
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        line,
    )

    def parse_line(text: Column) -> Column:
        state = F.when(text.rlike(_ENDS_OUTSIDE_QUOTES), _OUTSIDE)
        state = state.when(
            text.rlike(_ENDS_INSIDE_QUOTES) & multiline, _INSIDE
        ).otherwise(_BROKEN)
        return _build_outcome(state, (text == "").cast("long"))

    outcomes = F.array(parse_line(line), parse_line(F.concat(F.lit('"'), line)))
    transitions_df = (
        lines_df.filter(line.contains('"') | (line == ""))
        .withColumn("outcomes", outcomes)
        .withColumn("run", F.struct("block", F.floor(line_id / _LINES_PER_CHUNK)))
    )
    files_df = _compose_transitions(
        _compose_transitions(transitions_df, ["file", "run"], "number"), ["file"], "run"
    )
    final_outcome = F.col("outcomes")[_OUTSIDE]
    first_malformed = F.min(F.when(final_outcome["state"] != _OUTSIDE, F.col("file")))
    malformed_file, n_empty_lines = files_df.agg(
        first_malformed, F.sum(final_outcome["n_empty"])
    ).first()
    if malformed_file:
        raise ValueError(
            f"{malformed_file} has a quote that is never closed at the end of a field"
        )
    return n_empty_lines or 0


def _compose_transitions(
    transitions_df: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Compose each key's transitions, sorted by ``order_col``, into one ``outcomes`` array."""

    def apply_transition(acc: Column, transition: Column) -> Column:
        error_outcome = _build_outcome(F.lit(_BROKEN), F.lit(0))
        outcome = F.coalesce(F.get(transition["outcomes"], acc["state"]), error_outcome)
        return _build_outcome(outcome["state"], acc["n_empty"] + outcome["n_empty"])

    transitions = F.sort_array(F.collect_list(F.struct(order_col, "outcomes")))
    initial_values = (
        _build_outcome(F.lit(state), F.lit(0)) for state in (_OUTSIDE, _INSIDE)
    )
    outcomes = F.array(
        *(
            F.aggregate(transitions, initial, apply_transition)
            for initial in initial_values
        )
    )
    return transitions_df.groupBy(keys).agg(outcomes.alias("outcomes"))


def _build_outcome(state: Column, n_empty: Column) -> Column:
    return F.struct(state.alias("state"), n_empty.cast("long").alias("n_empty"))
