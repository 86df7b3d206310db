"""Decode all optional groups in raw records, for analyses that need more than the eight standard measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions import records
from aeroclime.functions.optional_groups import (
    GROUPS,
    TAG_WIDTH,
    Layouts,
    group_columns,
    group_pattern,
)
from aeroclime.functions.text import literal
from aeroclime.operators.frames import with_column_exprs

MAX_LAYOUT_FIELDS = 20_000


def read_layouts(group_fields: DataFrame) -> Layouts:
    """Load layouts from a table of tag, field_no, column_name and pattern, for feeds with custom groups."""
    fields = (
        group_fields.select("tag", "field_no", "column_name", "pattern")
        .distinct()
        .take(MAX_LAYOUT_FIELDS + 1)
    )
    if len(fields) > MAX_LAYOUT_FIELDS:
        raise ValueError(f"Over {MAX_LAYOUT_FIELDS} fields do not make one table.")
    layouts = {}
    for tag, _, column, pattern in sorted(fields):
        layouts.setdefault(tag, {})[column] = pattern
    return layouts


def _with_groups(lines: DataFrame, layouts: Layouts) -> DataFrame:
    sections = with_column_exprs(
        lines.filter(records.is_record("record_text")),
        section=records.optional_section("record_text"),
    )
    extracted = with_column_exprs(
        sections,
        groups=f"regexp_extract_all(section, {literal(group_pattern(layouts))}, 0)",
    )
    return with_column_exprs(
        extracted, tags=f"transform(groups, text -> left(text, {TAG_WIDTH}))"
    )


def find_group_tags(lines: DataFrame, layouts: Layouts = GROUPS) -> list[str]:
    """Return the sorted, distinct tags of the groups in `layouts` that occur in `lines`."""
    tags = (
        _with_groups(lines, layouts).selectExpr("explode_outer(tags) AS tag").distinct()
    )
    return sorted(row.tag for row in tags.collect() if row.tag)


def decode_wide_records(
    lines: DataFrame,
    passthrough_cols: Sequence[str],
    tags: Sequence[str] | None = None,
    layouts: Layouts = GROUPS,
) -> DataFrame:
    """Decode each record into its fixed fields and one string column per field of each group in `tags`.

    If `tags` is omitted, an extra pass infers it from the data, as a pivot would. Missing groups yield nulls, and
    repeated groups use the first occurrence. After an unknown, malformed or truncated group, decoding resumes at
    the next complete, well-formed one; `undecoded` holds the skipped text.
    """
    tags = find_group_tags(lines, layouts) if tags is None else tags
    group_exprs = {
        f"group_{index}": f"get(groups, int(array_position(tags, {literal(tag)})) - 1)"
        for index, tag in enumerate(tags)
    }
    undecoded_expr = f"regexp_replace(section, {literal(group_pattern(layouts))}, '')"
    return with_column_exprs(_with_groups(lines, layouts), **group_exprs).selectExpr(
        *passthrough_cols,
        *(
            f"{records.fixed_field('record_text', name)} AS {name}"
            for name in records.ALL_FIXED_FIELDS
        ),
        *(
            column
            for group, tag in zip(group_exprs, tags)
            for column in group_columns(group, layouts[tag])
        ),
        f"CASE WHEN array_join(groups, '') <> section THEN {undecoded_expr} END AS undecoded",
    )
