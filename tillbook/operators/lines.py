"""Parse raw CSV lines into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.fields import is_not_null_token, split_fields, cast_field
from tillbook.schemas import Table


def get_field_types(*feeds: Table) -> dict[str, str]:
    """Map the feeds' data columns to their types. A column is assumed to have the same type in every feed."""
    return {name: feed.types[name] for feed in feeds for name in feed.data_columns}


def build_file_layout(header_expr: str, *feeds: Table) -> Column:
    """Build a struct of the feeds' column positions in a file, given a SQL expression for its comma-separated header.

    The struct holds the header's `names` and each column's zero-based index, or -1 if the column is missing. Compute it
    once per file, not once per line.
    """
    names_expr = f"split({header_expr}, ',')"
    index_exprs = (
        f"int(array_position({names_expr}, '{name}')) - 1 AS {name}"
        for name in get_field_types(*feeds)
    )
    return F.expr(f"struct({names_expr} AS names, {', '.join(index_exprs)})")


def parse_lines(lines: DataFrame, *feeds: Table, iso_times: bool = False) -> DataFrame:
    """Parse each `line_text` using its file's `layout`, so one scan can handle files with different headers.

    Adds the feeds' columns, null where missing from the header; other fields, such as the exporter's id, are ignored.
    Also adds `reason`: null for a valid line, `layout` for invalid quoting or the wrong number of fields, and `value`
    if a field cannot be parsed as its type. `bad_column` names the leftmost invalid field.
    """
    field_types = get_field_types(*feeds)
    input_columns = lines.columns
    error_index_exprs = ", ".join(
        f"if({name} IS NULL AND {is_not_null_token(f'{name}_text')}, layout.{name}, NULL)"
        for name, data_type in field_types.items()
        if data_type != "string"
    )
    return (
        lines.selectExpr("*", f"{split_fields('line_text')} AS fields")
        .selectExpr(
            *input_columns,
            "size(fields) <=> size(layout.names) AS fits",
            *(f"get(fields, layout.{name}) AS {name}_text" for name in field_types),
        )
        .selectExpr(
            "*",
            *(
                f"{cast_field(f'{name}_text', data_type, iso_times)} AS {name}"
                for name, data_type in field_types.items()
            ),
        )
        # The explode blocks predicate pushdown. Without it, a filter on `reason` would be pushed to the scan
        # and split the line again for every term of the validation checks.
        .selectExpr(
            *input_columns,
            *field_types,
            f"explode(array(if(fits, least({error_index_exprs}, NULL), -1))) AS fault",
        )
        .selectExpr(
            *input_columns,
            *field_types,
            "CASE WHEN fault < 0 THEN 'layout' WHEN fault >= 0 THEN 'value' END AS reason",
            "get(layout.names, fault) AS bad_column",
        )
    )
