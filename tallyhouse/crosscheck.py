"""DuckDB reference queries for validating Spark's results on small datasets.

The SQL files live in each package's `crosscheck/` folder, one per result, and run against views named after
the feeds. A statement may reference another by its file name, and may use the macros below with the
syntax `{name: argument; argument}`.
"""

import re
from pathlib import Path

from tallyhouse.functions.parsing import MISSING_MARKERS

SQL_MACROS = {
    "present": f"CASE WHEN {{0}} NOT IN {MISSING_MARKERS} THEN {{0}} END",
    "trimmed": r"nullif(regexp_replace({{present: {0}}}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')",
    "label": "coalesce({{trimmed: {0}}}, 'Unknown')",
    "class": "coalesce({{trimmed: {0}}}, 'Unclassified')",
    "is_number": r"regexp_full_match({0}, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')",
    "amount": "coalesce(CASE WHEN {{is_number: {0}}} THEN TRY_CAST({0} AS DECIMAL(18, 4)) END, 0)::DECIMAL(28, 4)",
    "moment": (
        r"CASE WHEN regexp_full_match({0}, ' *\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *') "
        "AND trim({0}) NOT LIKE '0000%' THEN TRY_CAST(trim({0}) AS TIMESTAMP) END"
    ),
    "ratio": "CASE WHEN {1} > 0 THEN (({0}) * 10000)::DOUBLE / (({1}) * 10000)::DOUBLE ELSE 0 END",
    "round": "round(({0})::DECIMAL(38, 9), {1})::DOUBLE",
    "tier": (
        "CASE WHEN {0} <= 35 THEN 'Critical' WHEN {0} <= 60 THEN 'Watchlist' "
        "WHEN {0} <= 80 THEN 'Stable' ELSE 'High Impact' END"
    ),
    "risk_score": (
        "(if(AdjustedProfit < 0, 3, 0) + if(PerformanceTier = 'Critical', 2, 0) "
        "+ if(InventoryAtRisk >= {0} - 1e-9, 2, 0) + if(SellThroughRate < 0.9, 1, 0))::BIGINT"
    ),
    "risk_reason": (
        "CASE WHEN AdjustedProfit < 0 THEN 'Negative adjusted profit' "
        "WHEN InventoryAtRisk >= {0} - 1e-9 THEN 'High inventory at risk' "
        "WHEN PerformanceTier IN ('Critical', 'Watchlist') THEN 'Low performance tier' ELSE 'Monitor' END"
    ),
    "fields": "UNPIVOT INCLUDE NULLS ({0} FOR ColumnName IN (COLUMNS(*)))",
}


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to their SQL files, searching this package and any extra root folders."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in root.glob("*/crosscheck/*.sql")
    }


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load the named SQL statement, with its dependencies included as CTEs."""
    files = find_statement_files(*extra_roots)
    cte_bodies: dict[str, str] = {}

    def add_cte(stem: str) -> None:
        sql = files[stem].read_text()
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in files and source not in cte_bodies:
                add_cte(source)
        cte_bodies[stem] = _expand_macros(sql)

    add_cte(name)
    ctes = ",\n".join(f"{stem} AS (\n{body})" for stem, body in cte_bodies.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        return _expand_macros(SQL_MACROS[match[1]].format(*match[2].split("; ")))

    return re.sub(r"\{(\w+): ([^{}]+)\}", expand_match, sql)
