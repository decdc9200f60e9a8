"""Campaign configuration: the dates, pricing and labels of a coupon A/B test."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from promolift.functions.dates import Period

# Experiment arm values, as stored in the assignment table.
TARGET, CONTROL = "target", "control"
ARMS = (TARGET, CONTROL)

# Segment labels, as shown in the business reports.
ACTIVE, INACTIVE = "Ativo", "Inativo"
GOLD, SILVER, BRONZE = "Ouro", "Prata", "Bronze"
TIERS = (GOLD, SILVER, BRONZE)


@dataclass(frozen=True)
class Campaign:
    """Campaign parameters shared by all analyses. Dates refer to 00:00 UTC on that day.

    Attributes:
        history_start: First day of the order history.
        start: First day of the campaign.
        end: First day after the campaign (exclusive end).
        as_of: First day after the order history; used as the current date when planning the next campaign.
        recent_days: Lookback window, in days, in which a customer must have ordered to count as active.
        silver_from: Minimum ticket, in reais, for the silver tier.
        gold_from: Minimum ticket, in reais, for the gold tier.
        coupon_value: Assumed cost of one coupon, in reais.
        margin: Share of the order value that the business keeps.
        target_share: Planned share of customers in the target arm.
    """

    history_start: date = date(2018, 10, 1)
    start: date = date(2018, 12, 1)
    end: date = date(2019, 2, 1)
    as_of: date = date(2019, 3, 1)
    recent_days: int = 30
    silver_from: float = 40.0
    gold_from: float = 70.0
    coupon_value: float = 10.0
    margin: float = 0.2
    target_share: float = 0.55

    def __post_init__(self) -> None:
        if not self.history_start <= self.start < self.end <= self.as_of:
            raise ValueError(
                "the dates must satisfy history_start <= start < end <= as_of"
            )
        if self.silver_from > self.gold_from:
            raise ValueError("silver_from must not exceed gold_from")
        if not 0 < self.target_share < 1:
            raise ValueError("target_share must lie strictly between 0 and 1")

    @property
    def before(self) -> Period:
        """The pre-campaign period, with no lower bound."""
        return Period(end=self.start)

    @property
    def during(self) -> Period:
        """The campaign period."""
        return Period(self.start, self.end)

    @property
    def after(self) -> Period:
        """The follow-up period from the campaign's end to ``as_of``."""
        return Period(self.end, self.as_of)

    @property
    def to_date(self) -> Period:
        """The period before ``as_of``, with no lower bound."""
        return Period(end=self.as_of)

    @property
    def days(self) -> int:
        """The campaign's length in days."""
        return (self.end - self.start).days

    def recent(self, cutoff: date) -> Period:
        """Return the lookback period before ``cutoff`` in which an order makes a customer active."""
        return Period(cutoff - timedelta(days=self.recent_days), cutoff)


DEFAULT_CAMPAIGN = Campaign()
