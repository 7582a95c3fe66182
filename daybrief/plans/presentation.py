"""Report outputs: rendered text, chart data and the ordered outbox."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.formats import format_change, format_count, format_ratio
from daybrief.functions.literals import typed_literal, lookup
from daybrief.operators.comparison import unpivot_metrics
from daybrief.plans.catalog import COMPARISON_TEMPLATE, METRIC_LINE_TEMPLATE, Report

_LINE_TYPE = "struct<position: int, lead: string, label: string, is_ratio: boolean, is_compared: boolean>"
_PANELS_TYPE = "array<struct<figure: string, figure_title: string, panel: int, panel_title: string>>"
_ITEMS_TYPE = "array<struct<seq: int, kind: string, name: string, title: string>>"


def render_report_text(scorecard_df: DataFrame, report: Report) -> DataFrame:
    """Render a scorecard as one (date, report, text) row per date."""
    value = F.when(F.col("is_ratio"), format_ratio("value")).otherwise(
        format_count("value")
    )
    changes = F.format_string(
        COMPARISON_TEMPLATE, format_change("change_day"), format_change("change_week")
    )
    line = F.concat_ws(
        "",
        "lead",
        F.format_string(METRIC_LINE_TEMPLATE, "label", value),
        F.when(F.col("is_compared"), changes),
    )
    body_sql = "listagg(line) WITHIN GROUP (ORDER BY position)"
    return (
        scorecard_df.withColumn("layout", lookup(_layout(report), "metric", _LINE_TYPE))
        .select("*", "layout.*")
        .withColumn("line", line)
        .groupBy("date")
        .agg(
            F.concat(F.lit(f"{report.title} "), "date", F.expr(body_sql)).alias("text")
        )
        .select("date", F.lit(report.name).alias("report"), "text")
    )


def chart_series(daily_df: DataFrame, report: Report) -> DataFrame:
    """Return one data point per panel and date, keeping null values so they render as gaps."""
    panels_by_metric: dict[str, list[dict]] = {}
    for figure in report.figures:
        for panel_number, metric in enumerate(figure.panels, start=1):
            panels_by_metric.setdefault(metric, []).append(
                {
                    "figure": figure.name,
                    "figure_title": figure.title,
                    "panel": panel_number,
                    "panel_title": report.label(metric),
                }
            )
    points_df = unpivot_metrics(daily_df, ["date"], list(panels_by_metric))
    return points_df.select(
        F.inline(lookup(panels_by_metric, "metric", _PANELS_TYPE)),
        "metric",
        "date",
        "value",
    )


def outbox(
    text_df: DataFrame, charts_df: DataFrame, report: Report, run_date: date
) -> DataFrame:
    """Build a run's items, numbered in send order: the text, then each figure with its point count."""
    items = [{"seq": 0, "kind": "text", "name": "report"}] + [
        {"seq": seq, "kind": "figure", "name": figure.name, "title": figure.title}
        for seq, figure in enumerate(report.figures, start=1)
    ]
    point_counts_df = charts_df.groupBy(F.expr("figure AS name")).count()
    return (
        text_df.select("report", "text", F.inline(typed_literal(items, _ITEMS_TYPE)))
        .join(point_counts_df, "name", "left")
        .withColumn("run_date", F.lit(run_date))
        .selectExpr(
            "run_date",
            "report",
            "seq",
            "kind",
            "name",
            "coalesce(title, text) AS body",
            "coalesce(count, 0) AS points",
        )
    )


def _layout(report: Report) -> dict[str, dict]:
    """Map each metric to its line position, formatting options and leading separator.

    Each section starts with a blank line, plus a heading if the report has multiple sections.
    """
    layout, previous_section = {}, None
    for position, metric in enumerate(report.metrics):
        heading = f"{metric.section}:\n" if len(report.sections) > 1 else ""
        layout[metric.name] = {
            "position": position,
            "lead": "\n" if metric.section == previous_section else f"\n\n{heading}",
            "label": metric.label,
            "is_ratio": metric.is_ratio,
            "is_compared": metric.is_compared,
        }
        previous_section = metric.section
    return layout
