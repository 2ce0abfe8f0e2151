"""Dataset specification: source names, join plan and column roles.

Every operator takes its column names from a :class:`DatasetSpec`, so the
same jobs run on any keyed set of tables with a binary outcome. The defaults
describe the telecom churn snapshot (five source sheets plus a change feed).
Names refer to *cleaned* headers (trimmed, spaces and underscores deleted,
case kept) unless a field says otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class JoinStep:
    """Join one source onto the running entity table on ``key``."""

    table: str
    key: str
    lookup: bool = False  # a small dimension: broadcast when its size allows


@dataclass(frozen=True)
class DatasetSpec:
    name: str = "telco-customer-churn"
    # Source tables, in the order their columns appear in the entity table.
    sources: tuple[str, ...] = ("demographics", "locations", "services", "population", "churn_status")
    base_table: str = "demographics"
    joins: tuple[JoinStep, ...] = (
        JoinStep("locations", "customerid"),
        JoinStep("services", "customerid"),
        JoinStep("population", "zipcode", lookup=True),
        JoinStep("churn_status", "customerid"),
    )
    key: str = "customerid"
    raw_key: str = "customer_id"
    # Columns removed from every cleaned source, and from the joined table.
    dropped_on_load: tuple[str, ...] = ("recordcount",)
    dropped_after_join: tuple[str, ...] = ("id",)
    label_source: str = "churnvalue"
    target: str = "target"
    id_columns: tuple[str, ...] = ("customerid", "id")
    # Outcome columns that reveal the label; never model features.
    leakage_columns: tuple[str, ...] = (
        "churnlabel",
        "churnvalue",
        "customerstatus",
        "churnscore",
        "churnscorecategory",
        "churncategory",
        "churnreason",
    )
    # Yes/No flag columns checked by the validation rules.
    flag_columns: tuple[str, ...] = (
        "onlinesecurity",
        "onlinebackup",
        "deviceprotectionplan",
        "premiumtechsupport",
        "seniorcitizen",
        "married",
        "dependents",
        "referredafriend",
        "phoneservice",
        "multiplelines",
        "streamingtv",
        "streamingmovies",
        "streamingmusic",
        "unlimiteddata",
        "paperlessbilling",
        "churnlabel",
    )
    # (rule, column, lowest valid, highest valid), both ends inclusive.
    range_rules: tuple[tuple[str, str, int, int], ...] = (
        ("age_range", "age", 0, 120),
        ("satisfaction_range", "satisfactionscore", 1, 5),
    )
    # (rule, column, allowed values); comparison is exact.
    domain_rules: tuple[tuple[str, str, tuple[str, ...]], ...] = (
        ("offer_domain", "offer", ("Offer A", "Offer B", "Offer C", "Offer D", "Offer E", "None", "na")),
        ("internet_type_domain", "internettype", ("Cable", "DSL", "Fiber Optic", "na")),
        ("payment_method_domain", "paymentmethod", ("Bank Withdrawal", "Credit Card", "Mailed Check", "na")),
    )
    seed: int = 42
    test_size: float = 0.2
    class_names: tuple[tuple[int, str], ...] = ((0, "Stayed"), (1, "Churned"))
    # Change feed (raw snake_case names as stored).
    feed_table: str = "service_updates"
    feed_ops: tuple[str, ...] = ("upsert", "delete")
    # The eight service columns a feed message carries, as (raw, cleaned).
    feed_columns: tuple[tuple[str, str], ...] = (
        ("contract", "contract"),
        ("tenure_in_months", "tenureinmonths"),
        ("monthly_charge", "monthlycharge"),
        ("internet_type", "internettype"),
        ("payment_method", "paymentmethod"),
        ("paperless_billing", "paperlessbilling"),
        ("offer", "offer"),
        ("unlimited_data", "unlimiteddata"),
    )
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def source_file(self, table: str) -> str:
        return f"{table}.parquet"

    @property
    def source_files(self) -> tuple[str, ...]:
        return tuple(self.source_file(t) for t in self.sources)


DEFAULT_SPEC = DatasetSpec()
