"""Benchmarking configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Study:
    """Configuration for benchmarking one country against a peer group.

    Attributes:
        focus: Code of the country that the report is about.
        aggregate: Code of the publisher's aggregate row for the whole group.
        base_year: First year of the period, and the baseline for indices and changes.
        end_year: Last year of the period.
        member_rule: SQL predicate on the country dimension that selects the peers ("members").
        group_label: Display name of the peer group in titles and commentary.
    """

    focus: str = "PL"
    aggregate: str = "EU27_2020"
    base_year: int = 2013
    end_year: int = 2024
    member_rule: str = "is_eu27 = 1 AND is_aggregate = 0"
    group_label: str = "EU-27"

    def __post_init__(self) -> None:
        if self.base_year >= self.end_year:
            raise ValueError(
                f"base year {self.base_year} must precede end year {self.end_year}"
            )

    @property
    def ends(self) -> tuple[int, int]:
        """The first and last years of the period."""
        return self.base_year, self.end_year

    @property
    def years(self) -> range:
        """All years from ``base_year`` to ``end_year``, inclusive."""
        return range(self.base_year, self.end_year + 1)


@dataclass(frozen=True)
class SeriesSpec:
    """Maps lines of a downloaded file, keyed by ``freq,item,unit,geo``, to an indicator.

    If ``freq`` is omitted, any frequency matches.
    """

    indicator_code: str
    dataset: str
    item: str
    unit: str
    freq: str | None = None


DEFAULT_STUDY = Study()

# The two headline indicators and their source series.
EMISSIONS = SeriesSpec("GHG_PC", dataset="emissions", item="TOTX4_MEMO", unit="T_HAB")
RENEWABLES = SeriesSpec("REN_SHARE", dataset="renewables", item="REN", unit="PC")
HEADLINE_SERIES = (EMISSIONS, RENEWABLES)
HEADLINE_INDICATORS = [spec.indicator_code for spec in HEADLINE_SERIES]
STAGED_DATASETS = [spec.dataset for spec in HEADLINE_SERIES]

# Files in this dataset may contain series from any other dataset.
ARCHIVE_DATASET = "archive"
