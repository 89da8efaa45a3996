"""Stateless row-level cleaning transformations that work on both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wagescope.functions.dates import days_between
from wagescope.functions.lists import list_count
from wagescope.functions.parsing import (
    is_missing_marker,
    null_if_marker,
    parse_date,
    parse_number,
)
from wagescope.functions.text import (
    as_text,
    level_rank,
    match_flag,
    normalize_code,
    strip,
)
from wagescope.operators.columns import (
    ensure_columns,
    existing_columns,
    strip_column_names,
    union_by_name,
)
from wagescope.schema import (
    DATE_COLUMNS,
    EDUCATION,
    EDUCATION_LEVELS,
    EXPERIENCE,
    EXPERIENCE_LEVELS,
    JOB_ID,
    LOCATION,
    RAW_NUMERIC_COLUMNS,
    POSTING_COLUMNS,
    SKILLS,
    SOURCE,
)


class Derivation(NamedTuple):
    """Definition of a derived column: its typed input columns and the function that computes it."""

    inputs: Sequence[str]
    compute: Callable[..., Column]


DERIVATIONS = {
    "days_to_deadline": Derivation(DATE_COLUMNS, days_between),
    "skills_count": Derivation([SKILLS], list_count),
    "home_country_match": Derivation([LOCATION, "employee_residence"], match_flag),
    "experience_level_ord": Derivation(
        [EXPERIENCE], partial(level_rank, levels=EXPERIENCE_LEVELS)
    ),
    "education_required_ord": Derivation(
        [EDUCATION], partial(level_rank, levels=EDUCATION_LEVELS)
    ),
}


def parse_raw_column(name: str) -> Column:
    """Parse a raw posting column into its target type. Null markers and invalid numbers or dates become null."""
    text = as_text(col(name))
    if name in RAW_NUMERIC_COLUMNS:
        return parse_number(text)
    if name in DATE_COLUMNS:
        return parse_date(text)
    if name == JOB_ID:
        return null_if_marker(text)
    return when(
        ~is_missing_marker(text),
        normalize_code(text) if name == EXPERIENCE else strip(text),
    )


def prepare_postings(raw_df: DataFrame) -> DataFrame:
    """Parse and normalize the existing posting columns, and add derived columns whose inputs are present."""
    columns = existing_columns(raw_df, POSTING_COLUMNS)
    derived = {
        name: derive(*map(col, inputs))
        for name, (inputs, derive) in DERIVATIONS.items()
        if set(inputs) <= set(columns)
    }
    return raw_df.withColumns(
        {name: parse_raw_column(name) for name in columns}
    ).withColumns(derived)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw tables by trimmed column name, tagging each row with its source name."""
    tagged = (
        strip_column_names(df).withColumn(SOURCE, lit(name))
        for name, df in sources.items()
    )
    return ensure_columns(
        union_by_name(tagged), POSTING_COLUMNS, lit(None).cast("string")
    )
