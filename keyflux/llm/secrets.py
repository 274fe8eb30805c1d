"""Finds credentials in texts and tells live-looking ones from examples that everybody copies.

A key from a manual turns up with many owners; a leaked one stays with its owner and a
few copies. Every candidate is therefore hashed, and its hash is counted by distinct
repositories and distinct owners over the whole corpus. Assignments, access keys and long
hexadecimal strings count as findings in any case. Looser patterns, which would raise many
false alarms alone, count only for values that few owners have.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.llm.text import let
from keyflux.session import materialize


class Kind(NamedTuple):
    """A pattern for one kind of credential; the value is its group `group`, of `least` characters or more."""

    name: str
    pattern: str
    group: int
    least: int
    sure: bool  # a finding whoever has it


KINDS = (
    Kind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
        True,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}+", 0, 20, True),
    Kind("hex", r"[0-9a-f]{24,}+", 0, 24, True),
    # Formats in which services issue tokens.
    Kind("issued", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza|glpat-|eyJ)[A-Za-z0-9_.-]{16,}+", 0, 20, False),
    # Long strings that hold both a digit and a capital.
    Kind(
        "opaque",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{32})(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]++",
        0,
        32,
        False,
    ),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Start, end and hashed value of each match, leftmost first and without overlap, in code points."""
    pattern = F.lit(kind.pattern)

    def located(matches: Column) -> Column:
        # Splitting at the matches gives what lies between them, and so their places.
        between = F.split(text, kind.pattern, -1)
        parts = F.arrays_zip(
            matches.alias("whole"),
            F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
            F.slice(between, F.lit(1), F.size(matches)).alias("before"),
        )
        none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,least:int>>")

        def add(acc: Column, part: Column) -> Column:
            start = acc["at"] + F.length(part["before"])
            end = start + F.length(part["whole"])
            span = F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                F.lit(kind.name).alias("kind"),
                F.sha2(part["value"], 256).alias("value"),
                F.length(part["value"]).alias("least"),
            )
            return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

        return F.when(
            F.size(matches) > 0,
            F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda acc: acc["found"]),
        )

    return F.filter(let(F.regexp_extract_all(text, pattern, F.lit(0)), located), lambda s: s["least"] >= kind.least)


def find_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    max_owners: int = 3,
) -> DataFrame:
    """Each document's `doc_id` with `findings`, an array ordered by place.

    A finding has `start` and `end` (code points, end exclusive), `kind`, `value` (SHA-256 of
    the credential), the number of distinct `repositories` and `owners` that have the value, and
    `live`: at most `max_owners` have it. Null texts have no findings. A null repository or owner
    is not counted, so a value that has no owner at all is live. Repeated rows stay.
    """
    body = F.coalesce(documents[text], F.lit(""))
    spans = [F.coalesce(_spans(body, kind), F.array()) for kind in KINDS]
    found = materialize(
        documents.select(
            documents[key].alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            documents[repository].alias("repository"),
            documents[owner].alias("owner"),
            F.concat(*spans).alias("spans"),
        )
    )
    seen = found.select("row", "repository", "owner", F.inline("spans"))
    counts = seen.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    owners = materialize(counts)  # written out, it leaves Spark free to split the join at a common value
    live = F.col("owners") <= max_owners
    finding = F.struct("start", "rank", "end", "kind", "value", "repositories", "owners", live.alias("live"))
    sure = [k.name for k in KINDS if k.sure]
    by_row = (
        seen.join(owners, "value")
        .where(F.col("kind").isin(sure) | live)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    empty = F.array().cast(by_row.schema["findings"].dataType)
    return found.join(by_row, "row", "left").select("doc_id", F.coalesce("findings", empty).alias("findings"))
