"""SQL statements of what the queries return, for cross-checking on DuckDB.

Each ``<query>.sql`` file lies beside the module that implements the query
and states its result over the source tables (``deliveries``,
``landed_days``, ``targets`` ...) in plain SQL, independently of the Spark
plan. A file may build on other queries by naming them in a first-line
comment ``-- uses: a, b``; they become common table expressions of the same
names. ``conformed`` (the deduplicated delivery rows) is always available.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["creamline.operators", "creamline.plans", "creamline.sources", "creamline.streaming"]


def _body(name: str) -> str | None:
    for pkg in PACKAGES:
        path = resources.files(pkg) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def _uses(body: str) -> list[str]:
    for line in body.splitlines():
        s = line.strip()
        if s.startswith("-- uses:"):
            return [u.strip() for u in s[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    body = _body(name)
    if body is None:
        raise KeyError(name)
    for dep in _uses(body):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def expected_sql(name: str) -> str | None:
    """Self-contained SQL for query ``name``, or None if it has no SQL file."""
    body = _body(name)
    if body is None:
        return None
    deps: list[str] = ["conformed_rows"]
    for dep in _uses(body):
        _order(dep, deps)
    ctes = [f"conformed AS (\n{_body('conformed_rows')}\n)"]
    ctes += [f"{d} AS (\nSELECT * FROM (\n{_body(d)}\n))" for d in deps if d != "conformed_rows"]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def all_expected_sql() -> dict[str, str]:
    names = []
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql") and entry.name != "conformed_rows.sql":
                names.append(entry.name[:-4])
    return {n: expected_sql(n) for n in sorted(names)}
