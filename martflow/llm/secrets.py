"""Secrets in text, with the parts of a credential linked to each other.

Assigned passwords and keys, access identifiers and long hexadecimal runs are
reported wherever they stand. Weaker candidates mean little alone: a bare
40-character token, a user name, a service address. They are reported only when
the parts that complete the credential stand within the same scope, with at
most ``SCOPE`` characters between the end of one and the start of the other.

The parts meet in an interval join: a text is divided into cells as wide as the
scope, and each cell keeps only the first start and the last end of the parts of
each role that reach into it. A candidate reads the cells that it covers and the
one on either side, so no pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm import spans
from martflow.session import staged

BASE_KINDS = ("assign", "access", "hex")
SCOPE = 256

_ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
    "token": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "user": r"(?i:user_?name|user_?id|client_?id|login)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]+",
    "endpoint": r"[a-z][a-z0-9]{1,11}+://[^\s\"'<>]+",
}
# A text without this part has no such match, so the scan is skipped.
_NEEDS = {"access": "AKIA", "endpoint": "://"}

# What each kind is of a credential, and what a weak kind needs beside it.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "token": "secret", "user": "identifier", "endpoint": "endpoint"}
COMPLEMENTS = {"token": ["identifier"], "user": ["secret"], "endpoint": ["identifier", "secret"]}


def _of_kind(text, kind: str) -> F.Column:
    matches = spans.found(text, PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, lambda m: F.length(F.regexp_extract(m["hit"], _ASSIGN, 2)) >= 12)
    found = F.transform(matches, lambda m: spans.span(m, kind, list(PATTERNS).index(kind)))
    if kind in _NEEDS:
        found = F.when(F.contains(text, F.lit(_NEEDS[kind])), found)
    return F.coalesce(found, F.array().cast(spans.SPANS))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak parts whose complements stand within the scope, one row each.
    ``parts`` has columns row, role and span."""
    first, last = F.floor(F.col("span.start") / SCOPE), F.floor(F.col("span.end") / SCOPE)
    cells = (
        parts.withColumn("cell", F.explode(F.sequence(first, last)))
        .groupBy("row", "role", "cell")
        .agg(F.min("span.start").alias("first"), F.max("span.end").alias("last"))
    )
    needs = F.create_map(*[F.lit(x) for kind, roles in COMPLEMENTS.items() for x in (kind, roles)])
    weak = parts.where(F.col("span.kind").isin(list(COMPLEMENTS))).select("row", "span")
    wanted = weak.withColumn("role", F.explode(needs[F.col("span.kind")])).withColumn(
        "cell", F.explode(F.sequence(first - 1, last + 1))
    )
    # In the cells that a candidate covers both hold; beside them one decides.
    near = (F.col("last") >= F.col("span.start") - SCOPE) & (F.col("first") <= F.col("span.end") + SCOPE)
    met = wanted.join(cells, ["row", "role", "cell"]).where(near)
    return (
        met.groupBy("row", "span")
        .agg(F.count_distinct("role").alias("met"))
        .where(F.col("met") == F.size(needs[F.col("span.kind")]))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id as ``doc_id``, ``secrets`` (base spans) and
    ``linked`` (weak candidates whose complements co-occur).

    NULL and empty texts have no spans. Repeated rows and NULL ids are kept
    apart, each with its own result; other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    kinds = {True: [k for k in PATTERNS if k not in COMPLEMENTS], False: list(COMPLEMENTS)}
    rows = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{id_col}`").alias("doc_id"),
            F.concat(*[_of_kind(text, k) for k in kinds[True]]).alias("secrets"),
            F.concat(*[_of_kind(text, k) for k in kinds[False]]).alias("weak"),
        ),
        "secret-parts",
    )
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    parts = (
        rows.where(F.size("weak") > 0)
        .select("row", F.explode(F.concat("secrets", "weak")).alias("span"))
        .withColumn("role", roles[F.col("span.kind")])
    )
    linked = _linked(parts).groupBy("row").agg(F.collect_list("span").alias("linked"))
    return rows.join(linked, "row", "left").select(
        "doc_id", "secrets", F.coalesce("linked", F.array().cast(spans.SPANS)).alias("linked")
    )
