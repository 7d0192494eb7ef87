"""A small semantic layer over the order fact.

The order model declares entities, dimensions, measures and metrics; a
request names metrics, group-by dimensions and an optional filter, and is
compiled to one `filter → groupBy → agg` plan over the order fact. Names
follow the `entity__dimension` convention (`order_id__channel`), and the
time dimension is `metric_time__<grain>`. Unknown names are refused with
the closest known names as suggestions.
"""

from __future__ import annotations

import difflib
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.money import exact_sum, to_double
from shopflow.plans.marts import order_facts


@dataclass(frozen=True)
class Measure:
    name: str
    agg: str
    expr: str


@dataclass(frozen=True)
class SemanticModel:
    name: str
    primary_entity: str
    time_dimension: str
    dimensions: tuple[str, ...]
    measures: tuple[Measure, ...]
    metrics: dict[str, str] = field(default_factory=dict)   # metric -> measure


ORDERS_MODEL = SemanticModel(
    name="cdc_orders", primary_entity="order_id", time_dimension="order_date",
    dimensions=("order_date", "status", "channel", "customer_region"),
    measures=(Measure("order_revenue", "sum", "order_revenue"),
              Measure("order_count", "count", "order_id")),
    metrics={"total_revenue": "order_revenue", "order_count": "order_count"})

GRAINS = ("day", "week", "month", "quarter", "year")


class SemanticError(ValueError):
    """A request named something the model does not declare."""


def _suggest(name: str, known: list[str]) -> str:
    close = difflib.get_close_matches(name, known, n=3, cutoff=0.4)
    return f"unknown name {name!r}; did you mean {close}?" if close else \
        f"unknown name {name!r}; known names: {sorted(known)}"


def dimension_names(model: SemanticModel) -> list[str]:
    names = [f"{model.primary_entity}__{d}" for d in model.dimensions]
    names += [f"metric_time__{g}" for g in GRAINS]
    names += [f"{model.primary_entity}__{model.time_dimension}__{g}" for g in GRAINS]
    return names


def _dimension_column(model: SemanticModel, name: str) -> Column:
    if name.startswith("metric_time__") or name.startswith(
            f"{model.primary_entity}__{model.time_dimension}__"):
        grain = name.rsplit("__", 1)[1]
        if grain not in GRAINS:
            raise SemanticError(_suggest(name, dimension_names(model)))
        col = F.col(model.time_dimension)
        return (col if grain == "day" else F.trunc(col, grain)).alias(name)
    prefix = f"{model.primary_entity}__"
    if name.startswith(prefix) and name[len(prefix):] in model.dimensions:
        return F.col(name[len(prefix):]).alias(name)
    raise SemanticError(_suggest(name, dimension_names(model)))


def _metric_column(model: SemanticModel, name: str) -> Column:
    if name not in model.metrics:
        raise SemanticError(_suggest(name, list(model.metrics)))
    measure = next(m for m in model.measures if m.name == model.metrics[name])
    if measure.agg == "sum":
        return to_double(F.coalesce(exact_sum(F.col(measure.expr)),
                                    F.lit(0).cast("decimal(38,6)"))).alias(name)
    if measure.agg == "count":
        return F.count(F.col(measure.expr)).alias(name)
    raise SemanticError(f"unsupported aggregation {measure.agg}")


_DIMENSION_REF = re.compile(r"\{\{\s*(?:Dimension|TimeDimension)\(\s*'([^']+)'\s*(?:,\s*'([^']+)')?\s*\)\s*\}\}")


def compile_where(model: SemanticModel, where: str) -> Column:
    """Replace {{ Dimension('order_id__channel') }} references by their columns."""
    def repl(m: re.Match) -> str:
        name = m.group(1) if not m.group(2) else f"{m.group(1)}__{m.group(2)}"
        if name.startswith("metric_time") and "__" not in name:
            name = "metric_time__day"
        _dimension_column(model, name)  # refuses unknown names
        return _sql_of(model, name)
    return F.expr(_DIMENSION_REF.sub(repl, where))


def _sql_of(model: SemanticModel, name: str) -> str:
    if name.startswith("metric_time__") or name.startswith(
            f"{model.primary_entity}__{model.time_dimension}__"):
        grain = name.rsplit("__", 1)[1]
        return model.time_dimension if grain == "day" else f"trunc({model.time_dimension}, '{grain}')"
    return name.split("__", 1)[1]


def semantic_query(spark: SparkSession, root: str,
                   metrics: list[str] | str = ("total_revenue", "order_count"),
                   group_by: list[str] | str = ("order_id__channel",),
                   where: str | None = None, order_by: list[str] | str | None = None,
                   limit: int | None = None, facts: DataFrame | None = None,
                   model: SemanticModel = ORDERS_MODEL) -> DataFrame:
    """Metrics by dimensions through the declared order model.

    `facts` is the written order fact, if there is one; otherwise it is built first.
    """
    metrics = [m.strip() for m in (metrics.split(",") if isinstance(metrics, str) else metrics) if m.strip()]
    group_by = [g.strip() for g in (group_by.split(",") if isinstance(group_by, str) else group_by) if g.strip()]
    if not metrics:
        raise SemanticError("at least one metric is required")
    dims = [_dimension_column(model, g) for g in group_by]
    aggs = [_metric_column(model, m) for m in metrics]
    df = order_facts(spark, root) if facts is None else facts
    if where:
        df = df.filter(compile_where(model, where))
    out = df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)
    if order_by:
        keys = order_by.split(",") if isinstance(order_by, str) else order_by
        cols = []
        for k in keys:
            k = k.strip()
            desc = k.startswith("-")
            k = k.lstrip("-")
            if k not in group_by and k not in metrics:
                raise SemanticError(_suggest(k, group_by + metrics))
            cols.append(F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_last())
        out = out.orderBy(*cols)
    if limit is not None:
        out = out.limit(int(limit))
    return out
