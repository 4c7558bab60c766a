"""Incident reports over clean incidents.

Both reports group on two keys and use only COUNT and AVG, which Spark runs as
a partial aggregate before the shuffle and a final one after it, so a hot
commune (one holds about a tenth of all rows) costs one partial row per input
partition rather than a skewed reducer.

Semantics kept from the file-based pipeline: a ``''`` commune or type becomes
null before grouping (the clean file stores both as empty fields), the count
skips rows whose commune is null, and the means run over all rows of a group,
defaulted zeros included, unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.numbers import epoch_day
from roadpulse.functions.text import blank_to_null


def blank_keys_to_null(clean: DataFrame) -> DataFrame:
    """Treat empty commune and type as null, as a round trip through the clean file does."""
    return clean.withColumns({
        "comuna": blank_to_null(F.col("comuna")),
        "tipo_incidente": blank_to_null(F.col("tipo_incidente")),
    })


def report_by_commune_type(clean: DataFrame) -> DataFrame:
    """(comuna, tipo_incidente, cantidad_eventos, avg_votos, avg_confiabilidad)."""
    return (
        blank_keys_to_null(clean)
        .groupBy("comuna", "tipo_incidente")
        .agg(
            F.count("comuna").alias("cantidad_eventos"),
            F.avg(F.col("votos_positivos").cast("double")).alias("avg_votos"),
            F.avg(F.col("confiabilidad").cast("double")).alias("avg_confiabilidad"),
        )
    )


def with_epoch_day(clean: DataFrame) -> DataFrame:
    """Project commune, type, UTC day number, votes and reliability."""
    return clean.select(
        "comuna",
        "tipo_incidente",
        epoch_day(F.col("timestamp")).alias("dias_desde_epoch"),
        "votos_positivos",
        "confiabilidad",
    )


def report_by_day_type(clean: DataFrame) -> DataFrame:
    """(dia, tipo_incidente, total_eventos, avg_votos), days as UTC day numbers."""
    return (
        blank_keys_to_null(clean)
        .transform(with_epoch_day)
        .groupBy(F.col("dias_desde_epoch").alias("dia"), "tipo_incidente")
        .agg(
            F.count("comuna").alias("total_eventos"),
            F.avg(F.col("votos_positivos").cast("double")).alias("avg_votos"),
        )
    )


def report_by_commune_day_type(clean: DataFrame) -> DataFrame:
    """(comuna, dia, tipo_incidente, cantidad_eventos, avg_votos, avg_confiabilidad): where and when a type peaks."""
    return (
        blank_keys_to_null(clean)
        .groupBy("comuna", epoch_day(F.col("timestamp")).alias("dia"), "tipo_incidente")
        .agg(
            F.count("comuna").alias("cantidad_eventos"),
            F.avg(F.col("votos_positivos").cast("double")).alias("avg_votos"),
            F.avg(F.col("confiabilidad").cast("double")).alias("avg_confiabilidad"),
        )
    )


def build_reports(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both reports from one clean input."""
    return report_by_commune_type(clean), report_by_day_type(clean)


def tag_reports(by_commune: DataFrame, by_day: DataFrame) -> DataFrame:
    """Both reports as one table tagged by report name.

    (report, comuna, dia, tipo_incidente, eventos, avg_votos, avg_confiabilidad);
    columns a report lacks are null.
    """
    a = by_commune.select(
        F.lit(schemas.REPORT_BY_COMMUNE_TYPE).alias("report"),
        "comuna",
        F.lit(None).cast("long").alias("dia"),
        "tipo_incidente",
        F.col("cantidad_eventos").alias("eventos"),
        "avg_votos",
        "avg_confiabilidad",
    )
    b = by_day.select(
        F.lit(schemas.REPORT_BY_DAY_TYPE).alias("report"),
        F.lit(None).cast("string").alias("comuna"),
        "dia",
        "tipo_incidente",
        F.col("total_eventos").alias("eventos"),
        "avg_votos",
        F.lit(None).cast("double").alias("avg_confiabilidad"),
    )
    return a.unionByName(b)


def approx_distinct_alerts_by_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct alert ids per (UTC day, type) with HyperLogLog++.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01 an
    estimate off by 5% is a five-sigma event, and small groups are counted
    almost exactly by the sketch's linear-counting range.
    """
    return (
        blank_keys_to_null(clean)
        .groupBy(epoch_day(F.col("timestamp")).alias("dia"), "tipo_incidente")
        .agg(F.approx_count_distinct("identificador_unico", rsd).cast("double").alias("distinct_alerts_est"))
    )
