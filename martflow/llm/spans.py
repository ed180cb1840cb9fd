"""Spans of text matches as column expressions, evaluated inside Spark.

A span is a struct of ``start``, ``rank``, ``end`` and ``kind``. Offsets count
code points and the end is exclusive. Sorted spans are in order of their start,
then of their kind's rank.
"""

from __future__ import annotations

from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
# Characters on either side of a match that count as its context.
CONTEXT = 48

# Elements whose running totals are built in one list before the lists are joined.
RUN = 512


def bound(value, use) -> F.Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it,
    also for each element of another array."""
    return F.get(F.transform(F.array(value), use), 0)


def running(numbers, combine) -> F.Column:
    """For each element of an array of non-negative integers, ``combine`` (a sum
    or a maximum) over the elements up to it.

    Appending copies a list, so totals are built for short runs first and then
    shifted by what lies before: the time stays in proportion to the length."""
    none = F.array().cast("array<int>")

    def total(values):
        return F.coalesce(F.try_element_at(values, F.lit(-1)), F.lit(0))

    def add(done, one):
        return F.array_append(done, combine(total(done), one))

    def shifted(runs):
        ends = F.aggregate(F.transform(runs, total), none, add)
        before = F.concat(F.array(F.lit(0)), ends)
        return F.flatten(
            F.transform(
                F.arrays_zip(runs.alias("run"), F.slice(before, 1, F.size(runs)).alias("before")),
                lambda pair: F.transform(pair["run"], lambda value: combine(value, pair["before"])),
            )
        )

    def cut(values):
        starts = F.sequence(F.lit(1), F.size(values), F.lit(RUN))
        return bound(F.transform(starts, lambda at: F.aggregate(F.slice(values, at, RUN), none, add)), shifted)

    return bound(numbers, lambda values: F.when(F.size(values) > 0, cut(values)).otherwise(none))


def found(text, pattern: str) -> F.Column:
    """Every match of ``pattern``, leftmost first and not overlapping, with its
    start and the text around it up to the neighbouring matches.

    The text between the matches gives their positions, so a long text costs
    two scans, however many matches it has.
    """

    def located(matches):
        ends = running(F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["hit"])), lambda a, b: a + b)
        return F.transform(
            F.arrays_zip(matches.alias("match"), ends.alias("end")),
            lambda one: F.struct(
                (one["end"] - F.length(one["match"]["hit"])).alias("start"),
                one["match"]["hit"].alias("hit"),
                F.right(one["match"]["before"], F.lit(CONTEXT)).alias("before"),
                F.left(one["match"]["after"], F.lit(CONTEXT)).alias("after"),
            ),
        )

    def with_context(hits):
        n = F.size(hits)
        zipped = bound(
            F.split(text, pattern, -1),
            lambda between: F.arrays_zip(
                hits.alias("hit"), F.slice(between, 1, n).alias("before"), F.slice(between, 2, n).alias("after")
            ),
        )
        none = F.array().cast("array<struct<start:int,hit:string,before:string,after:string>>")
        return F.when(n > 0, bound(zipped, located)).otherwise(none)

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_context)


def span(match, kind: str, rank: int) -> F.Column:
    """The span of one element of :func:`found`."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        (match["start"] + F.length(match["hit"])).alias("end"),
        F.lit(kind).alias("kind"),
    )


def joined(spans) -> F.Column:
    """Sorted spans as text: ``kind:start:end``, separated by commas."""
    one = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(one, ",")


def count_of(spans, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
