"""Business rules shared by the models, data quality checks and reports."""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from decimal import Decimal

# Countries the retailer trades in.
COUNTRIES = ("US", "CA", "MX", "BR", "UK", "DE", "FR", "JP", "AU")

# Order statuses: the normal lifecycle stages, followed by the two statuses that void an order.
LIVE_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "COMPLETED")
VOID_STATUSES = ("CANCELLED", "RETURNED")
ORDER_STATUSES = LIVE_STATUSES + VOID_STATUSES

# LIKE pattern for a valid email address: an @ with a dot somewhere after it.
EMAIL_LIKE_PATTERN = "%@%.%"

# Maximum days since the last order for a customer to be classified as Active or At Risk, respectively.
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90

# A check reports a warning on any failure, and an error when the failure count exceeds this threshold.
ERROR_THRESHOLD = 10

# A change is late when it arrives more than this long after the source update.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Number of days that bronze rows stay in the hot tier after loading.
HOT_TIER_DAYS = 90


@dataclass(frozen=True)
class Settings:
    """Thresholds configurable per run. They are not persisted, so they never affect later runs."""

    # Initial watermark for incremental extracts by update time, used when no checkpoint is stored.
    first_checkpoint: datetime = datetime(2026, 1, 1)
    active_customer_days: int = ACTIVE_DAYS
    at_risk_customer_days: int = AT_RISK_DAYS
    # Valid ranges, with inclusive bounds.
    min_order_amount: Decimal = Decimal("0.01")
    max_order_amount: Decimal = Decimal("100000")
    min_discount_rate: Decimal = Decimal("0")
    max_discount_rate: Decimal = Decimal("1")
    # A table is stale when its latest load is more than this many whole hours old.
    freshness_hours: int = 24

    def __post_init__(self):
        for lower_field, upper_field in (
            ("active_customer_days", "at_risk_customer_days"),
            ("min_order_amount", "max_order_amount"),
            ("min_discount_rate", "max_discount_rate"),
        ):
            if getattr(self, lower_field) > getattr(self, upper_field):
                raise ValueError(f"{lower_field} must not exceed {upper_field}")

    @classmethod
    def parse(cls, assignments: Iterable[str]) -> "Settings":
        """Parse overrides such as ``max_order_amount=1000``. Unspecified settings keep their defaults."""
        parsers = {
            field.name: datetime.fromisoformat if field.type is datetime else field.type
            for field in fields(cls)
        }
        overrides = {}
        for name, _, raw_value in (
            assignment.partition("=") for assignment in assignments
        ):
            if name not in parsers:
                raise ValueError(
                    f"there is no setting {name!r}; choose from {', '.join(parsers)}"
                )
            try:
                overrides[name] = parsers[name](raw_value)
            except (ArithmeticError, ValueError) as error:
                raise ValueError(f"{raw_value!r} is no value for {name}") from error
        return cls(**overrides)


DEFAULT_SETTINGS = Settings()
