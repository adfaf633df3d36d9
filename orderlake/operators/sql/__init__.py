"""DuckDB statements stating what the order jobs return, used to test them.

A ``<name>.sql`` file may read ``parsed`` (raw orders with their parsed
order time, ``parsed_orders.sql``) and ``curated`` (curated rows with their
arrival columns, ``curated_orders.sql``); ``duckdb_statement`` prefixes those
statements so the result runs over a ``raw_orders`` table.  Files that read
other tables directly are returned unchanged.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in ("curated_orders", "parsed_orders"))


def duckdb_statement(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    body = _read(name)
    if not re.search(r"\b(curated|parsed)\b", body):
        return body
    prefix = f"WITH parsed AS (\n{_read('parsed_orders')}\n),\ncurated AS (\n{_read('curated_orders')}\n)"
    if re.match(r"(?i)with\s", body):
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"
