"""Rankings for saved slicer selections.

A selection's indicators and years are its *scope*. Selections with equivalent indicator and year
filters share a scope, so members are ranked only once per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.numbers import score
from peerlens.functions.tallies import TALLY_COLUMNS, pooled_mean, to_tallies
from peerlens.limits import fits_broadcast, estimate_task_count
from peerlens.operators.cards import rank_fields
from peerlens.operators.insights import (
    LEADERS,
    concat_codes_by_rank,
    select_leaders_and_nearest,
)
from peerlens.operators.measures import dense_rank_of
from peerlens.operators.selections import to_lookup_keys, get_selected_indicator
from peerlens.primitives.cells import pack, running_sums, sum_between
from peerlens.primitives.grouping import alias_columns
from peerlens.primitives.joins import salt_join_sides, broadcast_if_small, salted_join
from peerlens.schemas import MEAN_TYPE, SERIES_KEY
from peerlens.sources.scratch import materialise
from peerlens.star import Star

_UNBOUNDED_YEAR_RANGE = {"year_from": -(2**31), "year_to": 2**31 - 1}

# One in this many members is sampled to compute the thresholds that prune candidates before sorting.
_PRUNING_SAMPLE_DIVISOR = 64


def _normalise_filters(selections: DataFrame) -> DataFrame:
    """Normalise each selection's ``scope`` and ``country_keys`` so equivalent filters are equal."""
    year_bounds = (
        F.coalesce(name, F.lit(bound)).alias(name)
        for name, bound in _UNBOUNDED_YEAR_RANGE.items()
    )
    return selections.select(
        "selection_id",
        F.struct(
            to_lookup_keys("indicator_codes").alias("indicator_keys"), *year_bounds
        ).alias("scope"),
        to_lookup_keys("country_codes").alias("country_keys"),
    )


def _assign_filter_ids(filters: DataFrame, key: list[str], id_column: str) -> DataFrame:
    """Deduplicate filters on ``key``, using each group's lowest ``selection_id`` as its id."""
    return materialise(
        filters.groupBy(*key).agg(F.min("selection_id").alias(id_column)), "filters"
    )


def _build_cumulative_packs(star: Star) -> DataFrame:
    """Build cumulative tallies for the members and the focus country, with the indicator as ``key``.

    Each country has an extra pack rolled up over all indicators, for scopes with no indicator filter.
    """
    sum_aggs = {name: f"sum({name})" for name in TALLY_COLUMNS}
    by_series, by_country = (
        pack(to_tallies(star.valued_rows), key, **sum_aggs)
        for key in (SERIES_KEY, SERIES_KEY[:1])
    )
    packs = star.with_membership(
        by_series.unionByName(by_country, allowMissingColumns=True)
    )
    packs = packs.where(F.col("is_member") | star.is_focus).drop("filled_slots")
    packs = materialise(
        packs.withColumns({name: running_sums(name) for name in TALLY_COLUMNS}), "packs"
    )
    # Wrap the join key in a struct so that the null wildcard (all indicators) matches in equi-joins.
    return packs.withColumn("key", F.struct("indicator_code")).drop("indicator_code")


def _build_probes(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each scope into one row per indicator ``key``, with its year range and ``columns``."""
    return df.withColumn("indicator_code", F.explode("scope.indicator_keys")).select(
        *columns,
        "scope.year_from",
        "scope.year_to",
        F.struct("indicator_code").alias("key"),
    )


def _compute_pooled_means(joined: DataFrame, *group_columns: str) -> DataFrame:
    """Compute each group's mean ``value`` from its packs, over the year ranges of its probes."""
    return (
        joined.withColumns(
            {name: sum_between(name, "year_from", "year_to") for name in TALLY_COLUMNS}
        )
        .where(F.col("count") > 0)
        .groupBy(*group_columns)
        .agg(pooled_mean().alias("value"))
    )


def _compute_scope_means(packs: DataFrame, scopes: DataFrame) -> DataFrame:
    """Compute the mean ``value`` per scope for each country in ``packs``.

    For a broadcast join, packs are first repartitioned by country so the aggregation needs no
    further shuffle. The partition count is based on the pack-probe pairs that the tasks will hold.
    """
    spark = packs.sparkSession
    probes = _build_probes(scopes, "scope_id")
    match_counts = probes.join(packs.groupBy("key").count(), "key", "left")
    probe_count, pair_count = match_counts.agg(F.count("*"), F.sum("count")).first()
    partition_count = estimate_task_count(spark, pair_count or 0)
    if fits_broadcast(spark, probe_count):
        joined = packs.repartition(partition_count, "country_code").join(
            F.broadcast(probes), "key"
        )
    else:
        packs, probes = salt_join_sides(packs, probes, "country_code")
        joined = packs.join(probes, ["key", "salt"])
    return _compute_pooled_means(joined, "scope_id", "country_code", "is_member")


def _compute_focus_values(star: Star, packs: DataFrame, scopes: DataFrame) -> DataFrame:
    """Build a ``focus_value`` lookup table for the scopes that have one, broadcast if small."""
    focus_means = _compute_scope_means(packs.where(star.is_focus), scopes)
    return broadcast_if_small(
        focus_means.select("scope_id", F.col("value").alias("focus_value"))
    )


def _compute_focus_ranks(scope_means: DataFrame, focus_values: DataFrame) -> DataFrame:
    """Compute each scope's focus rank by counting smaller values, then join the focus value back."""
    focus_value = F.col("focus_value")
    member_value = F.when(F.col("is_member"), F.col("value"))
    counts = scope_means.groupBy("scope_id").agg(
        dense_rank_of(focus_value, member_value).alias("focus_rank"),
        F.count(member_value).alias("member_count"),
    )
    ranks = counts.join(focus_values, "scope_id", "left")
    return ranks.withColumn(
        "focus_rank", F.when(focus_value.isNotNull(), F.col("focus_rank"))
    )


def selection_focus_rank(star: Star, selections: DataFrame) -> DataFrame:
    """Compute the focus country's dense rank among all members, ignoring any country filter."""
    filters = _normalise_filters(selections)
    scopes = _assign_filter_ids(filters, ["scope"], "scope_id")
    packs = _build_cumulative_packs(star)
    focus_values = _compute_focus_values(star, packs, scopes)
    scope_means = _compute_scope_means(packs, scopes).join(
        focus_values, "scope_id", "left"
    )
    scope_ranks = scopes.join(
        _compute_focus_ranks(scope_means, focus_values), "scope_id"
    )
    selection_ranks = salted_join(filters, scope_ranks, ["scope"], "left").fillna(
        {"member_count": 0}
    )
    return selection_ranks.select(
        "selection_id", "focus_value", "focus_rank", "member_count"
    )


def _get_filtered_view_candidates(packs: DataFrame, views: DataFrame) -> DataFrame:
    """Return the means of the members in each view's country filter, looked up by country."""
    candidate_key = ["view_id", "scope_id", "direction", "country_code"]
    view_countries = views.withColumn("country_code", F.explode("country_keys"))
    probes = _build_probes(view_countries.dropna(subset="country_code"), *candidate_key)
    joined = salted_join(
        probes, packs.where("is_member"), ["country_code", "key"], "inner"
    )
    return _compute_pooled_means(joined, *candidate_key)


def _get_unfiltered_view_candidates(
    star: Star,
    scope_means: DataFrame,
    sampled_means: DataFrame,
    views: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return candidate members for the top-N lists of views without a country filter.

    ``sampled_means`` can be any subset of ``scope_means``. A member ranked below ``top_n`` sampled
    members in both lists can't qualify for either, so the sample doesn't affect the final lists.
    """
    unfiltered_views = views.where(F.exists("country_keys", lambda code: code.isNull()))
    unfiltered_views = unfiltered_views.select("view_id", "scope_id", "direction")
    rank_score = score(F.col("value"))
    distance = F.abs(F.col("value") - F.col("focus_value"))
    sampled_members = sampled_means.where("is_member").join(
        broadcast_if_small(unfiltered_views), "scope_id"
    )
    cutoff_rows = select_leaders_and_nearest(
        star, sampled_members, top_n, ["view_id"]
    ).where(F.col("place") == top_n)
    thresholds = cutoff_rows.groupBy("view_id").agg(
        F.max(F.when(F.col("subject") == LEADERS, rank_score)).alias("lead_bar"),
        F.max(F.when(F.col("subject") != LEADERS, distance)).alias("distance_bar"),
    )
    view_thresholds = broadcast_if_small(
        unfiltered_views.join(thresholds, "view_id", "left")
    )
    is_leader_candidate = rank_score <= F.coalesce("lead_bar", rank_score)
    is_nearest_candidate = distance <= F.coalesce("distance_bar", distance)
    return (
        scope_means.where("is_member")
        .join(view_thresholds, "scope_id")
        .where(is_leader_candidate | is_nearest_candidate)
    )


def selection_ranking_insights(
    star: Star, selections: DataFrame, top_n: int = 3
) -> DataFrame:
    """Build the rank card, leaders, nearest peers and focus value as a percentage of the leaders' mean.

    Only the two lists apply the country filter; a scope combined with that filter is a *view*. Larger
    values rank first, unless the scope matches a single indicator for which lower is better.
    """
    filters = _normalise_filters(selections)
    view_key = ["scope", "country_keys"]
    scopes = _assign_filter_ids(filters, ["scope"], "scope_id")
    scope_selections = selections.join(
        scopes.select(F.col("scope_id").alias("selection_id")), "selection_id"
    )
    all_country_selections = scope_selections.withColumn(
        "country_codes", F.lit(None).cast("array<string>")
    )
    scope_indicators = get_selected_indicator(
        star, all_country_selections
    ).withColumnRenamed("selection_id", "scope_id")
    views = _assign_filter_ids(filters, view_key, "view_id").join(scopes, "scope")
    views = materialise(
        views.join(star.with_indicator(scope_indicators, "direction"), "scope_id"),
        "views",
    )

    packs = _build_cumulative_packs(star)
    focus_values = _compute_focus_values(star, packs, scopes)
    is_sampled = F.pmod(F.xxhash64("country_code"), F.lit(_PRUNING_SAMPLE_DIVISOR)) == 0
    scope_means, sampled_means = (
        _compute_scope_means(subset, scopes).join(focus_values, "scope_id", "left")
        for subset in (packs, packs.where(is_sampled))
    )
    filtered_candidates = _get_filtered_view_candidates(packs, views).join(
        focus_values, "scope_id", "left"
    )
    unfiltered_candidates = _get_unfiltered_view_candidates(
        star, scope_means, sampled_means, views, top_n
    ).select(*filtered_candidates.columns)
    top_members = select_leaders_and_nearest(
        star, filtered_candidates.unionByName(unfiltered_candidates), top_n, ["view_id"]
    )
    is_leader = F.col("subject") == LEADERS
    top_lists = top_members.groupBy("view_id").agg(
        concat_codes_by_rank(is_leader).alias("leader_codes"),
        F.when(F.bool_or(~is_leader), concat_codes_by_rank(~is_leader)).alias(
            "similar_codes"
        ),
        F.avg(F.when(is_leader, F.col("value")))
        .cast(MEAN_TYPE)
        .cast("double")
        .alias("leaders_mean"),
    )
    insights = views.join(
        _compute_focus_ranks(scope_means, focus_values), "scope_id", "left"
    ).join(top_lists, "view_id", "left")
    return salted_join(filters, insights, view_key, "inner").select(
        "selection_id",
        *alias_columns(rank_fields()),
        "leader_codes",
        "similar_codes",
        (F.try_divide("focus_value", "leaders_mean") * 100).alias("percent_of_leaders"),
    )
