"""DuckDB reference SQL that defines each exact query's result independently of the Spark code.

Statements are stored one per file in each package's ``sql`` directory. A ``-- uses: a, b``
directive lists the statements to include as CTEs. An ``{a}`` placeholder inlines statement ``a``
as a subquery, so that it can run on modified inputs. Input tables must be registered as views.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PLACEHOLDER_PATTERN = re.compile(r"(?<=\()\{(\w+)\}(?=\))")


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_expected_sql(name: str) -> str:
    """Return self-contained SQL for the named statement, with its dependencies prepended as CTEs."""
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
        ):
            add_cte(dependency)
        sql = _SUBQUERY_PLACEHOLDER_PATTERN.sub(
            lambda match: build_expected_sql(match[1]), sql
        )
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
