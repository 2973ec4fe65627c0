"""Reference DuckDB SQL for the exact (non-approximate) queries, used to cross-check results without Spark.

Each package keeps its statements in ``sql/<query>.sql``. They favour clarity and correctness over performance, and
may use the views in ``models/sql/shared_views.sql``, which `load_sql` prepends to each statement.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_VIEWS_PATH = PACKAGE_DIR / "models" / "sql" / "shared_views.sql"


def inline_shared_views(query: str) -> str:
    """Prepend the shared view definitions so the query depends only on the raw tables."""
    return f"{SHARED_VIEWS_PATH.read_text()}SELECT * FROM (\n{query})"


def load_sql(root_dir: Path = PACKAGE_DIR) -> dict[str, str]:
    """Return a self-contained SQL statement for each query in the packages under ``root_dir``, keyed by query name."""
    paths = sorted(root_dir.glob("*/sql/*.sql"))
    return {
        path.stem: inline_shared_views(path.read_text())
        for path in paths
        if path != SHARED_VIEWS_PATH
    }
