"""Spans of texts as text: ``kind:start:end``, joined by commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Column, kinds: list[str]) -> Column:
    """Spans (start, kind, end) of the named kinds by start, then by the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    kept = F.filter(spans, lambda s: F.array_contains(order, s["kind"]))
    ranked = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
