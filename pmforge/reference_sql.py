"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside a module states in plain SQL (DuckDB dialect,
over the raw tables registered under their own names) what the job of the
same name returns, with the packaged run date. The SQL is written
independently of the DataFrame code: it uses plain joins and a numbers
series where the jobs use arrays and per-row generators, so agreement checks
those rewrites too.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "streaming")


_OVER = "-- over: "
# A file starting ``-- stages: <name>`` selects from the common table
# expressions of ``<name>``'s SQL: it replaces that SQL's final SELECT.
_STAGES = "-- stages: "
_FINAL_SELECT = "\nSELECT\n"


def reference_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text.

    A file whose first line is ``-- over: <name>`` reads the result of the
    reference SQL of ``<name>`` as a table of that name; it is run with that
    SQL as a common table expression. A file whose first line is
    ``-- stages: <name>`` reads the intermediate stages of that SQL instead.
    """
    raw: dict[str, str] = {}
    root = resources.files("pmforge")
    for folder in _FOLDERS:
        for entry in sorted(root.joinpath(folder).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                raw[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    out = {}
    for name, text in raw.items():
        first = text.splitlines()[0] if text else ""
        if first.startswith(_OVER):
            base = first[len(_OVER):].strip()
            text = f"WITH {base} AS (\n{raw[base]}\n)\n{text}"
        elif first.startswith(_STAGES):
            base = raw[first[len(_STAGES):].strip()]
            text = base[: base.rindex(_FINAL_SELECT)] + "\n" + text
        out[name] = text
    return out
