"""DuckDB SQL equivalents of the cell parsing rules, used by the ``*_sql`` modules to build queries."""

from collections.abc import Callable, Iterable, Sequence

from wagescope.functions.parsing import MISSING_MARKERS

WHITE_SPACE = r"[\s\p{Z}\x0B\x85]"


def join_terms(
    names: Iterable[str], format_term: Callable[[str], str], separator: str = ", "
) -> str:
    """Format each name and join the results with ``separator``."""
    return separator.join(map(format_term, names))


def select_list(names: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list with one expression per column, aliased to the column's name."""
    return join_terms(names, lambda name: f"{build_expr(name)} AS {name}")


def quoted(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return join_terms(values, lambda value: f"'{value}'")


def strip(cell: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({cell}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def null_if_marker(cell: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {cell} NOT IN ({quoted(MISSING_MARKERS)}) THEN {cell} END"


def finite(value: str) -> str:
    """Return SQL that casts to double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def number(cell: str) -> str:
    """Return SQL that parses a cell as a finite double, or null if invalid."""
    matched = f"regexp_extract({strip(cell)}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')"
    return finite(f"TRY_CAST({matched} AS DOUBLE)")


def parse_date(cell: str) -> str:
    """Return SQL that parses a cell as a ``YYYY-MM-DD`` date, or null if invalid."""
    matched = f"regexp_extract({strip(cell)}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
    return f"CASE WHEN {matched} >= '0001' THEN TRY_CAST({matched} AS DATE) END"


def items(cell: str) -> str:
    """Return SQL that splits a cell on commas into stripped, non-empty items."""
    return f"[{strip('piece')} FOR piece IN string_split(coalesce({cell}, ''), ',') IF {strip('piece')} != '']"


def rank(text: str, levels: Sequence[str]) -> str:
    """Return SQL for the 1-based position of ``text`` in ``levels``, or null if not found."""
    return f"list_position([{quoted(levels)}], {text})::BIGINT"


def fences(value: str, window: str = "") -> tuple[str, str]:
    """Return SQL for the lower and upper IQR fences, as aggregates or as window functions over ``window``."""
    q1, q3 = (
        f"quantile_cont({value}, {quantile}) {window}" for quantile in (0.25, 0.75)
    )
    return f"({q1} - 1.5 * ({q3} - {q1}))", f"({q3} + 1.5 * ({q3} - {q1}))"


def clip_to_iqr_fences(value: str, window: str) -> str:
    """Return SQL that clips a value to the IQR fences of its window."""
    low, high = fences(value, window)
    return f"CASE WHEN {value} IS NOT NULL THEN least(greatest({value}, {low}), {high}) END"


def histogram(table: str) -> str:
    """Return a histogram query with 40 equal-width bins over the table's ``value`` column."""
    return f"""
        WITH span AS (
            SELECT min(value) - if(min(value) = max(value), 0.5, 0) AS low,
                   max(value) + if(min(value) = max(value), 0.5, 0) AS high
            FROM {table} HAVING count(*) > 0
        ), bins AS (
            SELECT bin::INT AS bin, low + bin * ((high - low) / 40) AS lower_edge,
                   if(bin = 39, high, low + (bin + 1) * ((high - low) / 40)) AS upper_edge
            FROM (SELECT *, unnest(range(40)) AS bin FROM span)
        )
        SELECT bin, lower_edge, upper_edge, count(value) AS row_count
        FROM bins LEFT JOIN {table} ON value >= lower_edge AND (value < upper_edge OR bin = 39)
        GROUP BY ALL"""


def kernel_sum(table: str, point: str) -> str:
    """Return SQL that sums Gaussian kernels at ``point``, one per ``value`` in the table, using Scott's bandwidth."""
    bandwidth = (
        f"(SELECT nullif(stddev_samp(value), 0) * pow(count(*), -0.2) FROM {table})"
    )
    return f"""(
        SELECT sum(exp(-0.5 * pow(({point} - value) / h, 2)) / (h * sqrt(2 * pi())))
        FROM (SELECT value, {bandwidth} AS h FROM {table}))"""
