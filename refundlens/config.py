"""Fixed business parameters of refund-abuse detection.

Every threshold, weight and label that changes a result lives here, so a
job can be rerun with different settings without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# The six canonical refund reasons, in the order the ordering app lists them.
REFUND_REASONS = (
    "Late Delivery",
    "Wrong Item",
    "Missing Item",
    "Poor Quality",
    "Damaged Packaging",
    "Item Not Received",
)

# Reasons offered to ordinary customers when labels are synthesized.
NORMAL_REASONS = ("Late Delivery", "Wrong Item", "Missing Item", "Poor Quality", "Damaged Packaging")
# Reasons drawn by synthetic abusers: deliberately repetitive, five slots.
ABUSER_REASONS = ("Item Not Received", "Wrong Item", "Item Not Received", "Wrong Item", "Item Not Received")

# Signal -> weight in the fraud risk score, in the order the score adds them.
RISK_WEIGHTS = (
    ("Refund_Rate", 0.40),
    ("Reason_Repetition_Rate", 0.30),
    ("Refunds_Per_Day", 0.20),
    ("Avg_Reason_Length", 0.10),
)

# Reviewer-facing label of each signal, in the same order as RISK_WEIGHTS.
SIGNAL_LABELS = (
    ("Refund_Rate", "Refund rate (%)"),
    ("Reason_Repetition_Rate", "Reason repetition rate (%)"),
    ("Refunds_Per_Day", "Refunds per day"),
    ("Avg_Reason_Length", "Avg refund-reason length (chars)"),
)

# Score tiers: right-closed bins (-1, 40], (40, 70], (70, 100].
SCORE_TIERS = (("Low", -1.0, 40.0), ("Medium", 40.0, 70.0), ("High", 70.0, 100.0))

# Refund-rate tiers used by exploration reports: above 30 High, above 10 Medium.
RATE_TIERS = (("High Risk", 30.0), ("Medium Risk", 10.0))
RATE_TIER_DEFAULT = "Low Risk"

# Header line of an order export file.
EXPORT_HEADER = (
    "ID,Order_Date,City,Delivery_person_Age,multiple_deliveries,"
    "Restaurant_ID,Restaurant_Name,Order_Value,Time_taken_min"
)

# Text that a CSV export uses for a missing value.
MISSING_TOKENS = ("NaN", "NA", "N/A", "NULL", "None", "nan", "")

# Text that stands for a missing value in raw order files from spreadsheets and data frames.
RAW_MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "",
)


@dataclass(frozen=True)
class RiskConfig:
    """Thresholds of the flag rule and the weighting of the risk score."""

    min_orders: int = 5
    min_rate: float = 30.0
    weights: tuple = RISK_WEIGHTS
    score_tiers: tuple = SCORE_TIERS
    recovery_share: Decimal = Decimal("0.5")


@dataclass(frozen=True)
class LabelConfig:
    """Distribution of synthetic refund labels for an unlabelled order table."""

    seed: int = 42
    customers: int = 10000
    # segment -> (share of customers, refund probability, amount low, amount high)
    segments: tuple = field(
        default=(
            ("High", 0.03, 0.70, 200.0, 800.0),
            ("Medium", 0.07, 0.20, 100.0, 400.0),
            ("Low", 0.90, 0.05, 50.0, 300.0),
        )
    )


DEFAULT_RISK = RiskConfig()
DEFAULT_LABELS = LabelConfig()
