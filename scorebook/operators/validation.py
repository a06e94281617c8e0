"""Checks of landed match documents before they feed the model.

Each check is a column that counts what is wrong in a document, 0 when it is
sound. All of them are evaluated over the document's own arrays in one pass,
without unnesting or shuffling anything, and only failures become rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket as C


def _count(items: Column, wrong) -> Column:
    return F.size(F.filter(F.coalesce(items, F.array()), lambda x: F.coalesce(wrong(x), F.lit(False))))


def document_checks() -> dict[str, Column]:
    """Failures of a document by check.

    - ``dates``: the first or last day is missing, or the last comes before the first.
    - ``teams``: there are not two different names.
    - ``toss_winner``, ``winner``: given, but neither team.
    - ``outcome``: neither a winner nor another result.
    - ``innings_team``: innings of a side that is neither team.
    - ``same_batters``: deliveries whose batter is also the non-striker.
    - ``landed_early``: the document landed before the match's last day.
    """
    info = F.col("info")
    start, end = C.as_date(C.first_element(info["dates"])), C.as_date(C.last_element(info["dates"]))
    teams = F.filter(F.coalesce(info["teams"], F.array().cast("array<string>")), lambda t: t.isNotNull())

    def stranger(name: Column) -> Column:
        return name.isNotNull() & ~F.array_contains(teams, name)

    def same_batters(innings: Column) -> Column:
        return F.aggregate(
            F.coalesce(innings["overs"], F.array()), F.lit(0),
            lambda n, over: n + _count(over["deliveries"], lambda d: d["batter"] == d["non_striker"]))

    wrong = {
        "dates": start.isNull() | end.isNull() | (end < start),
        "teams": (F.coalesce(F.size(info["teams"]), F.lit(0)) != 2) | (F.size(F.array_distinct(teams)) != 2),
        "toss_winner": stranger(info["toss"]["winner"]),
        "winner": stranger(info["outcome"]["winner"]),
        "outcome": info["outcome"]["winner"].isNull() & info["outcome"]["result"].isNull(),
        "landed_early": F.col("landed_at").cast("date") < end,
    }
    return {name: C.flag(condition) for name, condition in wrong.items()} | {
        "innings_team": _count(F.col("innings"), lambda i: stranger(i["team"])),
        "same_batters": F.aggregate(F.coalesce("innings", F.array()), F.lit(0), lambda n, i: n + same_batters(i)),
    }


def document_validation(docs: DataFrame, checks: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per document and failed check: ``match_id, check, failures``.

    ``checks`` replaces the default ones; add to ``document_checks()`` to extend them.
    """
    counted = [F.struct(F.lit(name).alias("check"), failures.cast("bigint").alias("failures"))
               for name, failures in (checks or document_checks()).items()]
    return docs.select("match_id", F.inline(F.filter(F.array(*counted), lambda c: c["failures"] > 0)))
