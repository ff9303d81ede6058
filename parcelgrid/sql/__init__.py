"""Expected results of queries written directly in SQL (DuckDB dialect).

Each ``<query>.sql`` file states what the query of that name returns, over the
source tables registered as views under their own names.  They use different
formulations from the Spark plans (for example, a per-cell crossing-parity
test instead of scanline span pairing) and serve as independent checks.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
