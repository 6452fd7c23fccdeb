"""What the queries return, stated a second time in DuckDB SQL over the input tables. The tests compare the two.

Each file in `sql/` is named for what it computes. One that builds on others names them in a line `-- uses: a, b`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Whether there is SQL of that name."""
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """The named SQL as one statement, with everything that it uses as common table expressions."""
    texts: dict[str, str] = {}
    _read_with_dependencies(name, texts)
    parts = ",\n".join(f'"{part}" AS (\n{text})' for part, text in texts.items())
    return f'WITH {parts}\nSELECT * FROM "{name}"'


def _read_with_dependencies(name: str, texts: dict[str, str]) -> None:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for line in text.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for used in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _read_with_dependencies(used.strip(), texts)
    texts.setdefault(name, text)
