"""Plain SQL statements of what the queries compute, in DuckDB's dialect, against which they are tested.

Each file under ``sql`` defines one result under its file name, and may select from the others by theirs. A file
that mentions ``$rows`` is a template, used as ``FROM name(table)``. They are written to be plainly right, not fast.
A name in capitals after ``$`` stands for the salt in that environment variable, so they are not for real secrets.
"""

import re
from functools import cache
from importlib.resources import files

from staycourse.preparation.privacy import get_salt_from_env


@cache
def _load_sql_definitions() -> dict[str, str]:
    found = (
        file
        for topic in (files(__package__) / "sql").iterdir()
        for file in topic.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in found
    }


def names() -> list[str]:
    return sorted(_load_sql_definitions())


def _expand_templates(sql: str) -> str:
    def fill(use: re.Match) -> str:
        template = _load_sql_definitions().get(use["name"])
        return (
            f"FROM (\n{_expand_templates(template.replace('$rows', use['rows']))}\n)"
            if template
            else use[0]
        )

    return re.sub(r"\bFROM (?P<name>\w+)\((?P<rows>\w+)\)", fill, sql)


def _get_salt_literal(variable: re.Match) -> str:
    return "'" + get_salt_from_env(variable[1]).replace("'", "''") + "'"


def resolve_dependencies(sql: str) -> str:
    """``sql`` as one statement over the delivered tables, preceded by the definitions that it selects from."""
    needed: dict[str, str] = {}

    def resolve(text: str) -> str:
        text = re.sub(r"\$([A-Z_]+)", _get_salt_literal, _expand_templates(text))
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in _load_sql_definitions() and name not in needed:
                needed[name] = (
                    f"{name} AS MATERIALIZED (\n{resolve(_load_sql_definitions()[name])}\n)"
                )
        return text

    body = resolve(sql)
    return (
        "WITH " + ",\n".join(needed.values()) + f"\nSELECT * FROM (\n{body}\n)"
        if needed
        else body
    )


def build_statement(name: str) -> str:
    return resolve_dependencies(_load_sql_definitions()[name])
