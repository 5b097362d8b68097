"""Declarations of the landing feeds.

A feed is a named CSV stream with a fixed, declared schema. Every column is
nullable; the first column is the feed's *required column*: rows where it is
NULL after typing are dropped from the raw table. The schema is applied on
read and never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

RAW_PREFIX = "brz_"


@dataclass(frozen=True)
class Feed:
    name: str
    schema: StructType
    system: str
    comment: str
    kind: str = ""  # account kind for statement feeds ('isa', 'pension', ...)
    folder: str = ""  # where the feed's files lie under a landing root

    @property
    def table(self) -> str:
        return RAW_PREFIX + self.name

    @property
    def required_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def text_schema(self) -> StructType:
        """All declared columns as text, for readers that type cells themselves."""
        return StructType([StructField(f.name, StringType(), True) for f in self.schema.fields])

    def file_name(self) -> str:
        return f"{self.name}.csv"


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

ASSET_QUOTATIONS = Feed(
    "asset_quotations",
    _schema(("quote_date_dt", S), ("isin", S), ("asset_price_GBP_amt", D)),
    "LOCAL",
    "Daily closing price per ISIN from the market data vendor",
    folder="landing/market/quotes",
)
DIM_ASSET = Feed(
    "dim_asset",
    _schema(
        ("fdasst_asset_id", I), ("isin", S), ("asset_nm", S), ("asset_short_nm", S), ("stock_market_nm", S),
        ("asset_class_nm", S), ("asset_type_nm", S), ("asset_income_treatment_nm", S), ("asset_base_currency_cd", S),
    ),
    "LOCAL",
    "Asset master snapshots: names, market, class, type and currency",
    folder="landing/reference/assets",
)
DIM_COMPANY = Feed(
    "dim_company",
    _schema(
        ("company_number_key", S), ("company_number_system_cd", S), ("company_country_cd", S),
        ("firm_register_number", S), ("company_name_txt", S), ("company_shortname_txt", S),
    ),
    "LOCAL",
    "Fund manager register",
    folder="landing/reference/companies",
)
DIM_WRAPPER = Feed(
    "dim_wrapper",
    _schema(("wrapper_key", S), ("wrapper_name_txt", S), ("wrapper_type_cd", S), ("wrapper_subtype_cd", S), ("tax_regime_uk_cd", S)),
    "LOCAL",
    "Tax wrapper codes",
    folder="landing/reference/wrappers",
)
DIM_CUSTOMER = Feed(
    "dim_customer",
    _schema(("customer_id", L), ("customer_nm", S), ("country_cd", S), ("segment_nm", S)),
    "LOCAL",
    "Portfolio owners",
    folder="landing/reference/customers",
)
SHARE_PLAN = Feed(
    "share_plan_statement",
    _schema(
        ("allocation_date", S), ("plan", S), ("instrument_type", S), ("instrument", S), ("contribution_type", S),
        ("strike_price_cost_basis", D), ("market_price", D), ("available_from", S), ("expiry_date", S),
        ("allocated_quantity", D), ("outstanding_quantity", D), ("available_quantity", D),
        ("estimated_current_outstanding_value", D), ("estimated_current_available_value", D),
    ),
    "EQUATEPLUS",
    "Share-plan allocation statement snapshots",
    kind="share_plan",
    folder="landing/statements/share_plan",
)
FUND_PLATFORM = Feed(
    "fund_platform_statement",
    _schema(
        ("trade_date", S), ("transaction_type", S), ("fund_name", S), ("value", D), ("traded_units", D),
        ("trade_price", D), ("switch_no", I),
    ),
    "ONEVIEW",
    "Fund platform trades and switches",
    kind="platform",
    folder="landing/statements/fund_platform",
)
_CASH = (("Date", S), ("Details", S), ("Amount", D), ("Balance", D))
_TRADES = (("Date", S), ("InvestmentName", S), ("TransactionDetails", S), ("Quantity", D), ("Price", D), ("Cost", D))
ISA_CASH = Feed("isa_cash_statement", _schema(*_CASH), "VANGUARD", "ISA cash movements", kind="isa", folder="landing/statements/isa_cash")
ISA_TRANSACTIONS = Feed("isa_transactions_statement", _schema(*_TRADES), "VANGUARD", "ISA trades", kind="isa", folder="landing/statements/isa_transactions")
PENSION_CASH = Feed("pension_cash_statement", _schema(*_CASH), "VANGUARD", "Pension cash movements", kind="pension", folder="landing/statements/pension_cash")
PENSION_TRANSACTIONS = Feed(
    "pension_transactions_statement", _schema(*_TRADES), "VANGUARD", "Pension trades", kind="pension", folder="landing/statements/pension_transactions"
)

# Every declared feed, in load order: market data, dimensions, statements.
FEEDS: tuple[Feed, ...] = (
    ASSET_QUOTATIONS,
    DIM_ASSET,
    DIM_COMPANY,
    DIM_WRAPPER,
    DIM_CUSTOMER,
    SHARE_PLAN,
    FUND_PLATFORM,
    ISA_CASH,
    ISA_TRANSACTIONS,
    PENSION_CASH,
    PENSION_TRANSACTIONS,
)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
SOURCE_SYSTEMS = ("LOCAL", "EQUATEPLUS", "ONEVIEW", "VANGUARD")

CASH_FEEDS = (ISA_CASH, PENSION_CASH)
TRADE_FEEDS = (ISA_TRANSACTIONS, PENSION_TRANSACTIONS)
MANIFEST = "landing_manifest"


def feed(name: str) -> Feed:
    return FEEDS_BY_NAME[name]
