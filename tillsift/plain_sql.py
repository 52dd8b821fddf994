"""Reference implementations of the queries in plain DuckDB SQL over the loaded tables.

The statements are in each package's `sql` folder. They are written for clarity rather than scale, and the
tests compare the Spark jobs against them.
"""

from importlib.resources import files


def with_shared_relations(statement: str) -> str:
    """Prepend the relations defined in `shared_relations.sql` to a statement."""
    relations = (
        files("tillsift").joinpath("shared_relations.sql").read_text(encoding="utf-8")
    )
    return f"{relations}SELECT * FROM (\n{statement}\n)"


def load_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` with the shared relations prepended."""
    statement = (
        files("tillsift")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return with_shared_relations(statement)
