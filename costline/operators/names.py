"""Names typed differently: worker names against the crew roster, and clients against each other."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import normalize_key
from costline.plans.labor import crew_wages
from costline.sources.schema import COMPANY_LABOR_RATE


@dataclass
class RepairedNames:
    report: DataFrame  # one row per spelling
    entries: DataFrame  # the time entries with corrected names


def repair_worker_names(time_entries: DataFrame, crew: DataFrame) -> RepairedNames:
    """Correct names that miss the roster only by case or spacing.

    A name that no crew member has exactly takes the one crew name that equals
    it after trimming, collapsing white space and lower-casing; with several
    such names it stays. The report says per spelling how it matched and by how
    much its labor was off at the company rate. Copies of an entry count once
    there, and all of them are corrected.
    """
    roster = crew_wages(crew)
    alike = (roster.groupBy(normalize_key("name").alias("_form"))
             .agg(F.count("*").alias("_names"), F.min("name").alias("_name"),
                  F.max("wage").alias("_wage")))
    spelled = (time_entries.select("entry_id", "person", "hours").dropDuplicates(["entry_id"])
               .groupBy("person")
               .agg(F.count("*").alias("entries"),
                    F.sum("hours").cast("decimal(16,2)").alias("hours")))
    joined = (spelled.withColumn("_form", normalize_key("person"))
              .join(roster.select(F.col("name").alias("_exact")),
                    F.col("person") == F.col("_exact"), "left")
              .join(alike, "_form", "left"))
    match = (F.when(F.col("_exact").isNotNull(), "Exact").when(F.col("_names") == 1, "Alike")
             .when(F.col("_names") > 1, "Ambiguous").otherwise("Unknown"))
    off = F.col("hours") * (F.col("_wage") - F.lit(Decimal(COMPANY_LABOR_RATE)))
    report = joined.withColumn("match", match).select(
        "person", "match",
        F.when(F.col("match") == "Exact", F.col("_exact"))
        .when(F.col("match") == "Alike", F.col("_name")).alias("crew_name"),
        "entries", "hours",
        F.coalesce(F.when(F.col("match") == "Alike", off), F.lit(0)).cast("decimal(25,4)")
        .alias("labor_correction"))
    # A form with one crew name turns that name into itself, so exact names need no test. Entries
    # meet only the roster, which is small: few people work many hours, and a shuffle by name
    # would gather a person's entries in one task.
    fixes = alike.filter(F.col("_names") == 1).select("_form", "_name")
    entries = (time_entries.join(fixes, normalize_key("person") == F.col("_form"), "left")
               .withColumn("person", F.coalesce("_name", "person"))
               .select(*time_entries.columns))
    return RepairedNames(report, entries)


def similar_client_names(jobs: DataFrame, estimates: DataFrame, leads: DataFrame) -> DataFrame:
    """Pairs of client names that one inserted, deleted or replaced character tells apart.

    Names are compared trimmed, with single spaces and in lower case. Two names
    that differ by a replaced character are equal once the character at that
    place is cut out of both; a name that lacks a character equals the other
    with it cut out. So both kinds are equi-joins that yield only true pairs,
    and a group holds at most one name for each character that can stand there.
    """
    every = (jobs.select(F.col("client_name").alias("name"))
             .unionByName(estimates.select(F.col("client_name").alias("name")))
             .unionByName(leads.select("name")))
    names = (every.select(normalize_key("name").alias("name")).filter(F.col("name") != "")
             .groupBy("name").agg(F.count("*").alias("records")))
    place, name = F.col("place"), F.col("name")
    cut = (names.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("name"))))
           .withColumn("rest", F.concat(F.substr(name, F.lit(1), place - 1),
                                        F.substr(name, place + 1))))
    other = cut.select("place", "rest", F.col("name").alias("name_b"),
                       F.col("records").alias("records_b"))
    replaced = (cut.join(other, ["place", "rest"]).filter(F.col("name") < F.col("name_b"))
                .select(name.alias("name_a"), "name_b", F.col("records").alias("records_a"),
                        "records_b"))
    # Cutting any of several equal characters in a row leaves the same rest: only the first counts.
    first = (place == 1) | (F.substr(name, place, F.lit(1)) != F.substr(name, place - 1, F.lit(1)))
    shorter = names.select(F.col("name").alias("rest"), F.col("records").alias("rest_records"))
    long_first = F.col("name") < F.col("rest")
    missing = (cut.filter(first).join(shorter, "rest")
               .select(F.least("name", "rest").alias("name_a"),
                       F.greatest("name", "rest").alias("name_b"),
                       F.when(long_first, F.col("records")).otherwise(F.col("rest_records"))
                       .alias("records_a"),
                       F.when(long_first, F.col("rest_records")).otherwise(F.col("records"))
                       .alias("records_b")))
    return replaced.unionByName(missing)
