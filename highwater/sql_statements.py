"""Reference SQL implementations of the deterministic jobs, in DuckDB's dialect.

The statements live in `sql/` next to the jobs, one file per job. They share no logic with the Spark
code and are written for clarity rather than scale, so they serve as a compact specification and as an
independent check on small datasets.

In a statement, `$name` includes the fragment or statement of that name. `$name(relation)` also
substitutes `relation` for every `$input` in that fragment.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$([a-z]\w*)(?:\((\w+)\))?")


def load_statements() -> dict[str, str]:
    """Return each job's fully expanded SQL statement, which queries views named after the input tables."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")
    }

    def expand(name: str, relation: str | None = None) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand(*match.groups()),
            templates[name].replace("$input", relation or ""),
        )

    return {
        path.stem: expand(path.stem)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
