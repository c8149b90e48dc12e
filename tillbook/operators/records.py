"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on every preceding line, which is why Spark's own reader processes such a
file in a single task. Here each small block of lines is evaluated for both possible entry states, outside and inside
quotes. A scan over one summary row per block then resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.fields import ends_inside_quotes
from tillbook.operators.partitions import repartition_by_memory

# Stops an unclosed quote from pulling a whole file into one record. Lines past this limit become separate records.
MAX_RECORD_LINES = 1000

_BLOCK_LINES = 4096
# Per-line sort overhead in addition to the text, mostly for the file name.
_BYTES_PER_LINE = 256

_PART_KEYS = ("load_date", "name_length", "part")
_BLOCK_KEYS = (*_PART_KEYS, "split", "block")

# Line number, within the part file, at which a line's record starts. Null if the record starts in an earlier block.
_IN_BLOCK_RECORD_START_SQL = (
    "lines_before + if(entered_inside, start_if_inside, start_if_outside)"
)


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Combine lines split on line feeds (`load_date`, `position`, `line_text`) into records with the same columns.

    The input size is measured first, so that larger files get more tasks rather than larger tasks.
    """
    (memory_bytes,) = lines.selectExpr(
        f"coalesce(sum(octet_length(line_text) + {_BYTES_PER_LINE}L), 0)"
    ).first()
    transitions = lines.selectExpr(
        "load_date",
        "position.*",
        f"position.line div {_BLOCK_LINES} AS block",
        "line_text",
        f"{ends_inside_quotes('line_text', starts_inside=False)} AS opens",
        f"{ends_inside_quotes('line_text', starts_inside=True)} AS stays",
    )
    candidates = _add_candidate_record_starts(
        repartition_by_memory(transitions, _BLOCK_KEYS, memory_bytes)
    )
    line_no_sql = "lines_before + line_no"
    start_sql = f"coalesce({_IN_BLOCK_RECORD_START_SQL}, carried_start)"
    record_lines = candidates.join(
        _compute_block_entry_states(candidates), list(_BLOCK_KEYS)
    ).selectExpr(
        *_PART_KEYS,
        f"if({line_no_sql} - {start_sql} < {MAX_RECORD_LINES}, {start_sql}, {line_no_sql}) AS record",
        "struct(split, line, line_text) AS piece",
    )
    return (
        repartition_by_memory(record_lines, [*_PART_KEYS, "record"], memory_bytes)
        .groupBy(*_PART_KEYS, "record")
        .agg(F.expr("sort_array(collect_list(piece)) AS pieces"))
        .withColumn("text", F.array_join("pieces.line_text", "\n"))
        .selectExpr(
            "load_date",
            "struct(name_length, part, pieces[0].split AS split, pieces[0].line AS line) AS position",
            r"if(endswith(text, '\r'), left(text, len(text) - 1), text) AS line_text",
        )
    )


def _add_candidate_record_starts(transitions: DataFrame) -> DataFrame:
    """Add `line_no` within the block, and the record's starting line for each possible block entry state."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")

    def record_start_sql(entry_state_sql: str) -> str:
        return f"last(if({_starts_in_quotes_sql(entry_state_sql)}, NULL, line_no)) IGNORE NULLS"

    return _track_quote_state(
        transitions.withColumn("line_no", F.row_number().over(block_window)),
        block_window,
    ).select(
        "*",
        F.expr(record_start_sql("false")).over(block_window).alias("start_if_outside"),
        F.expr(record_start_sql("true")).over(block_window).alias("start_if_inside"),
    )


def _compute_block_entry_states(candidates: DataFrame) -> DataFrame:
    """Return each block's entry quote state, the number of preceding lines, and the last record start among them."""
    last_line_sql = f"""max(struct(
        line_no,
        if({_starts_in_quotes_sql("false")}, stays, opens) AS opens,
        if({_starts_in_quotes_sql("true")}, stays, opens) AS stays,
        start_if_outside,
        start_if_inside
    )) AS last_line"""
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("split", "block")
    return (
        _track_quote_state(
            candidates.groupBy(*_BLOCK_KEYS)
            .agg(F.expr(last_line_sql))
            .select(*_BLOCK_KEYS, "last_line.*"),
            part_window,
        )
        .withColumn("entered_inside", F.expr(_starts_in_quotes_sql("false")))
        .withColumn(
            "lines_before",
            F.coalesce(
                F.sum("line_no").over(_preceding_rows_window(part_window)), F.lit(0)
            ),
        )
        .withColumn(
            "carried_start",
            F.last(F.expr(_IN_BLOCK_RECORD_START_SQL), ignorenulls=True).over(
                _preceding_rows_window(part_window)
            ),
        )
        .select(*_BLOCK_KEYS, "entered_inside", "lines_before", "carried_start")
    )


def _track_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the `flipped` and `forced` columns that `_starts_in_quotes_sql` reads.

    `opens` and `stays` say whether a row ends inside quotes when it starts outside or inside them, respectively. Each
    row preserves the state, flips it, or forces it to a fixed value. The current state is therefore the last forced
    value with all subsequent flips applied.
    """
    flip_count = F.count_if(F.expr("opens AND NOT stays")).over(
        _preceding_rows_window(window)
    )
    forced_state = F.expr(
        "last(if(opens = stays, opens != flipped, NULL)) IGNORE NULLS"
    )
    return transitions.withColumn("flipped", flip_count % 2 == 1).withColumn(
        "forced", forced_state.over(_preceding_rows_window(window))
    )


def _starts_in_quotes_sql(entry_state_sql: str) -> str:
    return f"(coalesce(forced, {entry_state_sql}) != flipped)"


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
