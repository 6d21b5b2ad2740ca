"""The fact sheet of a week: its main figures as text, then what readers should keep in mind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.config import SHEET_FIGURES

SHEET_TYPE = "struct<section:string,line:int,item:string,this_week:string,last_week:string,trend:string>"


def _written(kpi: Column, value: Column) -> Column:
    """A figure with its signs and decimals; a missing one is a dash."""
    text = F.lit(None).cast("string")
    for name, (_, decimals, before, after) in SHEET_FIGURES.items():
        text = F.when(kpi == name, F.concat(F.lit(before), F.format_number(value, decimals), F.lit(after))).otherwise(text)
    return F.coalesce(text, F.lit("-"))


def _trend(change_pct: Column) -> Column:
    """The change in words, such as ``up 4.2 %``; nothing if there is no earlier value to compare with."""
    size = F.round(F.abs(change_pct), 1)
    way = F.when(change_pct > 0, "up ").otherwise("down ")
    return F.when(size == 0, F.lit("unchanged")).when(size.isNotNull(), F.concat(way, F.format_number(size, 1), F.lit(" %")))


def fact_sheet(kpis: DataFrame, caveats: DataFrame, notes: DataFrame, most_remarks: int = 5) -> DataFrame:
    """One row per printed line: ``week_start, section, line, item, this_week, last_week, trend``.

    ``figures`` come in the order of ``SHEET_FIGURES``. ``remarks`` are the brief's ``data_caveats`` of the week, then
    the quality notes, each text once and ``most_remarks`` at most; they fill ``item`` alone.
    """
    names, empty = list(SHEET_FIGURES), F.array().cast("array<string>")
    place = F.array_position(F.array(*map(F.lit, names)), F.col("kpi")).cast("int")
    item = F.get(F.array(*(F.lit(SHEET_FIGURES[n][0]) for n in names)), place - 1)
    figure = F.struct(F.lit("figures"), place, item, _written(F.col("kpi"), F.col("current")), _written(F.col("kpi"), F.col("previous")), _trend(F.col("change_pct")))
    sheets = kpis.where(F.col("kpi").isin(names)).groupBy("week_start").agg(F.collect_list(figure.cast(SHEET_TYPE)).alias("figures"))

    # The quality notes are a few rows for all weeks together.
    noted = notes.agg(F.sort_array(F.collect_list(F.struct("note_order", "note")))["note"].alias("notes"))
    sheets = sheets.join(caveats, "week_start", "left").join(F.broadcast(noted))
    remarks = F.slice(F.array_distinct(F.concat(F.coalesce("data_caveats", empty), F.coalesce("notes", empty))), 1, most_remarks)
    none = F.lit(None)
    remark = lambda text, i: F.struct(F.lit("remarks"), i + 1, text, none, none, none).cast(SHEET_TYPE)
    return sheets.select("week_start", F.inline(F.concat("figures", F.transform(remarks, remark))))
