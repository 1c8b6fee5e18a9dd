"""Generate business commentary explaining countries' performance relative to the member mean.

Two explanations are computed for the focus country, its nearest peers and the leaders:

* History. The gap to the member mean in the end year is decomposed exactly into the base-year
  gap and the part due to a different rate of change since then.
* Context. The other indicator on which the same countries deviate most from the mean in the same
  direction (better or worse). This is an association, and the text doesn't present it as a cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import sample_stddev, score
from peerlens.functions.text import label_by_sign, fixed, concat_text, signed
from peerlens.operators.insights import (
    LEADERS,
    LOOK_ALIKES,
    concat_codes_by_rank,
    join_members_with_focus,
    select_leaders_and_nearest,
)
from peerlens.primitives.grouping import top_per_group
from peerlens.primitives.joins import semi_join
from peerlens.schemas import SERIES_KEY
from peerlens.sources.scratch import materialise
from peerlens.star import Star

FOCUS_SUBJECT = "focus"

_SUBJECT_KEY = ["indicator_code", "subject"]


def _select_subjects(star: Star, top_n: int) -> DataFrame:
    """Select the countries to describe per indicator; only the leaders if the focus has no value."""
    candidates = join_members_with_focus(
        star.where(F.col("year") == star.study.end_year), "left"
    )
    subjects = select_leaders_and_nearest(star, candidates, top_n).select(
        *_SUBJECT_KEY, "place", "country_code"
    )
    subjects = materialise(subjects, "commentary-subjects")
    one_per_indicator = subjects.where(
        (F.col("subject") == LEADERS) & (F.col("place") == 1)
    )
    focus_cols = {
        "subject": F.lit(FOCUS_SUBJECT),
        "country_code": F.lit(star.study.focus),
    }
    return subjects.unionByName(one_per_indicator.withColumns(focus_cols))


def _compute_subject_gaps(star: Star, subjects: DataFrame) -> DataFrame:
    """Compute the subjects' base-year and end-year gaps to the member mean for every indicator."""
    member_stats = star.member_endpoints.groupBy("indicator_code").agg(
        F.avg("start_value").alias("start_mean"),
        F.avg("end_value").alias("end_mean"),
        sample_stddev(F.col("end_value")).alias("spread"),
    )
    gap = F.col("end_value") - F.col("end_mean")
    return (
        semi_join(star.endpoints(star.valued_rows), subjects, ["country_code"])
        .join(member_stats, "indicator_code")
        .join(star.directions, "indicator_code")
        .withColumns(
            {
                "start_gap": F.col("start_value") - F.col("start_mean"),
                "lead": F.try_divide(-score(gap), F.col("spread")),
            }
        )
    )


def _decompose_subject_gaps(subjects: DataFrame, subject_gaps: DataFrame) -> DataFrame:
    """Compute each subject's mean gap, and decompose it if all its countries have a base-year value."""
    gap = F.avg("end_value") - F.max("end_mean")
    inherited_gap = F.when(F.count("start_gap") == F.count("*"), F.avg("start_gap"))
    return (
        subjects.join(subject_gaps.dropna(subset="end_value"), SERIES_KEY)
        .groupBy(*_SUBJECT_KEY, "direction")
        .agg(
            concat_codes_by_rank(F.lit(True)).alias("country_codes"),
            F.avg("end_value").alias("mean_value"),
            gap.alias("gap"),
            inherited_gap.cast("decimal(17,7)").alias("inherited_gap"),
            F.avg(F.col("end_value") - F.col("start_value")).alias("own_change"),
            F.max(F.col("end_mean") - F.col("start_mean")).alias("mean_change"),
        )
        .withColumn("pace_gap", F.col("gap") - F.col("inherited_gap"))
    )


def _find_related_indicators(
    subjects: DataFrame, subject_gaps: DataFrame, history: DataFrame
) -> DataFrame:
    """Find, per subject, the other indicator with the largest z-score in the same direction."""
    related_scores = subject_gaps.select(
        "country_code", F.col("indicator_code").alias("related_indicator"), "lead"
    )
    mean_scores = (
        subjects.join(related_scores, "country_code")
        .where(F.col("related_indicator") != F.col("indicator_code"))
        .groupBy(*_SUBJECT_KEY, "related_indicator")
        .agg(
            F.round(F.avg("lead"), 2).alias("related_lead"),
            F.count("lead").alias("reporting"),
        )
    )
    same_direction = mean_scores.join(history, _SUBJECT_KEY).where(
        F.col("related_lead") * score(F.col("gap")) < 0
    )
    # Rank by coverage first, to prefer indicators that all of a subject's countries report.
    order_by = [F.desc("reporting"), F.abs("related_lead").desc(), "related_indicator"]
    strongest = top_per_group(same_direction, _SUBJECT_KEY, order_by, 1)
    return strongest.select(*_SUBJECT_KEY, "related_indicator", "related_lead")


def _format_change(col_name: str) -> Column:
    change = F.col(col_name)
    amount = F.when(change != 0, concat_text(" by ", fixed(F.abs(change))))
    return concat_text(
        label_by_sign(score(change), "improved", "stood still", "worsened"), amount
    )


def _format_commentary(star: Star) -> Column:
    study = star.study
    subject = F.col("subject")
    codes = F.col("country_codes")
    inherited_gap = F.col("inherited_gap")
    pace_gap = F.col("pace_gap")
    subject_text = (
        F.when(subject == LEADERS, concat_text("The leaders (", codes, ") average "))
        .when(
            subject == LOOK_ALIKES,
            concat_text("The closest members (", codes, ") average "),
        )
        .otherwise(concat_text(star.focus_label, " stands at "))
    )
    level_text = concat_text(
        subject_text,
        F.concat_ws(" ", fixed(F.col("mean_value")), "display_unit"),
        f" in {study.end_year}, ",
        label_by_sign(score(F.col("gap")), "better than", "level with", "worse than"),
        f" the {study.group_label} average (",
        signed(F.col("gap")),
        ").",
    )
    history_text = concat_text(
        F.when(F.abs(inherited_gap) >= F.abs(pace_gap), "The starting point").otherwise(
            "The pace"
        ),
        " weighs most: ",
        signed(inherited_gap),
        f" of the gap dates from {study.base_year} and ",
        signed(pace_gap),
        " has come since, as ",
        F.when(subject == FOCUS_SUBJECT, "it ").otherwise("they "),
        _format_change("own_change"),
        " while the average ",
        _format_change("mean_change"),
        ".",
    )
    context_text = concat_text(
        "This goes together with a position ",
        fixed(F.abs("related_lead")),
        " standard deviations ",
        F.when(F.col("related_lead") > 0, "better").otherwise("worse"),
        " than average in ",
        F.coalesce("related_name", "related_indicator"),
        ".",
    )
    return F.concat_ws(
        " ",
        level_text,
        F.when(pace_gap.isNotNull(), history_text),
        F.when(F.col("related_indicator").isNotNull(), context_text),
    )


def build_report_commentary(star: Star, top_n: int = 3) -> DataFrame:
    """Build a commentary paragraph and its supporting metrics for each indicator and subject."""
    subjects = _select_subjects(star, top_n)
    subject_gaps = materialise(
        _compute_subject_gaps(star, subjects), "commentary-positions"
    )
    history = _decompose_subject_gaps(subjects, subject_gaps)
    indicator_names = star.indicators.select(
        F.col("indicator_code").alias("related_indicator"),
        F.col("indicator_name").alias("related_name"),
    )
    context = _find_related_indicators(subjects, subject_gaps, history).join(
        indicator_names, "related_indicator"
    )
    return star.with_indicator(
        history.join(context, _SUBJECT_KEY, "left"), "display_unit"
    ).select(
        *_SUBJECT_KEY,
        "country_codes",
        "mean_value",
        "gap",
        "inherited_gap",
        "pace_gap",
        "related_indicator",
        "related_lead",
        _format_commentary(star).alias("commentary"),
    )
