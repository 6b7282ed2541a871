"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module reads the data folder's tables as views
of the same names and returns what the job of that name returns; tests compare the
two. Queries over messages use the relation ``decoded`` (``decoded_messages.sql``): the
topic with its payloads decoded, which is put in front of them as a common table
expression.
"""

from __future__ import annotations

from importlib import resources

SHARED = "decoded_messages.sql"


def _compose(body: str, decoded: str) -> str:
    if "decoded" not in body:
        return body
    lines = body.strip().splitlines()
    comments = []
    while lines and lines[0].lstrip().startswith("--"):
        comments.append(lines.pop(0))
    text = "\n".join(lines)
    lead = "\n".join([*comments, f"WITH decoded AS (\n{decoded}\n)"])
    if text[:4].upper() == "WITH":
        return f"{lead},\n{text[4:].lstrip()}"
    return f"{lead}\n{text}"


def reference_sql() -> dict[str, str]:
    folder = resources.files("orderpulse.plans")
    decoded = folder.joinpath(SHARED).read_text()
    return {
        entry.name[: -len(".sql")]: _compose(entry.read_text(), decoded)
        for entry in folder.iterdir()
        if entry.name.endswith(".sql") and entry.name != SHARED
    }
