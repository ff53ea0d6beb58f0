"""Secrets in texts: patterns that speak for themselves, and parts of a credential that lie close together.

Strong findings are assignments to a name such as ``password``, cloud access
keys and long hexadecimal strings.  A login name, a bare random-looking string
or a web address means little alone.  Such weak candidates are reported only if
the complementary parts of a credential (an identifier and a secret) lie within
one scope, a stretch of text without a blank line and of limited length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.storage import extended

#: Kinds of findings, in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "login", "opaque", "endpoint")
#: Longest distance in characters between linked parts.
SCOPE = 300

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LOGIN = re.compile(r"""(?<![^\W_])(?ai:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]*://[^\s\"'<>]+")

Finding = tuple[str, int, int, int]  # kind, start, end, start of the secret value


def strong_findings(text: str) -> list[Finding]:
    """Findings of the kinds assign, access and hex; matches that are too short are dropped."""
    lower = text.lower()
    found: list[Finding] = []
    if any(name in lower for name in _NAMES):
        found += [("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return found


def _merged(findings: list[Finding]) -> list[tuple[int, int]]:
    """Places of the findings in order, overlapping ones as one, so that the nearest is always a neighbour."""
    places: list[tuple[int, int]] = []
    for start, end in sorted(f[1:3] for f in findings):
        if places and start < places[-1][1]:
            places[-1] = (places[-1][0], max(end, places[-1][1]))
        else:
            places.append((start, end))
    return places


def linked_findings(text: str, strong: list[Finding]) -> list[Finding]:
    """Weak candidates that complete a credential within one scope."""
    logins = [("login", m.start(), m.end(), m.start(1)) for m in _LOGIN.finditer(text)] if "=" in text or ":" in text else []
    if not logins and not any(kind == "access" for kind, *_ in strong):
        return []
    taken = sorted((start, end) for _, start, end, _ in strong)
    opaque = []
    for m in _OPAQUE.finditer(text):
        at = bisect_left(taken, (m.end(), 0)) - 1
        if at < 0 or taken[at][1] <= m.start():
            opaque.append(("opaque", m.start(), m.end(), m.start()))
    endpoints = [("endpoint", m.start(), m.end(), m.start()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
    breaks = [m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)]
    identifiers = _merged([f for f in strong + logins if f[0] in ("access", "login")])
    secrets = _merged([f for f in strong + opaque if f[0] in ("assign", "hex", "opaque")])

    def near(finding: Finding, others: list[tuple[int, int]]) -> bool:
        _, start, end, _ = finding
        # Of the others, the last before and the first after are the nearest.
        at = bisect_right(others, (start, end))
        for other_start, other_end in others[max(0, at - 1) : at + 1]:
            low, high = min(end, other_end), max(start, other_start)
            if high - low <= SCOPE and bisect_left(breaks, low) == bisect_left(breaks, max(low, high)):
                return True
        return False

    linked = [f for f in logins if near(f, secrets)] + [f for f in opaque if near(f, identifiers)]
    return linked + [f for f in endpoints if near(f, secrets) and near(f, identifiers)]


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start``, ``end`` and ``value`` for every finding.

    Places count in characters; the end is exclusive, and ``value`` is where the
    secret itself begins within the finding.  Findings are in order of their
    start, then of ``KINDS``.  Null and empty texts have none; a column
    ``secrets`` in ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32())]))

    def findings(text: str) -> list[dict]:
        strong = strong_findings(text)
        found = sorted(strong + linked_findings(text, strong), key=lambda f: (f[1], KINDS.index(f[0])))
        return [dict(zip(("kind", "start", "end", "value"), f, strict=True)) for f in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([findings(text.as_py() or "") for text in batch[text_column]], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, extended(docs, "secrets array<struct<kind:string,start:int,end:int,value:int>>"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same documents with the value of every finding but endpoints replaced by ``mask``."""
    found = find_secrets(docs)
    hidden = F.filter("secrets", lambda s: s["kind"] != "endpoint")
    # Pieces of text between the hidden values; where values overlap, the later one adds nothing.
    pieces = F.aggregate(
        hidden,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda state, s: F.when(
            s["value"] >= state["at"],
            F.struct(
                F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, s["value"] - state["at"]), F.lit(mask)).alias("done"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))),
        lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size(hidden) > 0, pieces).otherwise(F.col("text"))).select(*docs.columns)
