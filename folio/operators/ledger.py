"""The trade ledger: statement trades of every provider in one signed shape.

An account is (kind, customer_id): the statement kind and the owner of the
delivery, taken from the manifest. Instrument names are free text; they are
resolved to ISINs through the asset master's names after lower-casing and
collapsing white space. Name lookups join against the asset master, a
reference set that Spark broadcasts when it is under the broadcast size
threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.dates import parse_uk_date
from folio.functions.numbers import clean_number, strict_int
from folio.functions.text import clean_code, norm_name, trim_ws
from folio.sources.feeds import DIM_ASSET, FUND_PLATFORM, ISA_TRANSACTIONS, PENSION_TRANSACTIONS, SHARE_PLAN, Feed
from folio.sources.landing import Landing, owner

LEDGER_COLUMNS = (
    "kind",
    "customer_id",
    "trade_date",
    "instrument_nm",
    "isin",
    "units",
    "price",
    "amount",
    "source_feed",
    "delivery_id",
)

# Column roles per statement feed: date, instrument name, units, price, amount.
TRADE_ROLES = {
    ISA_TRANSACTIONS.name: ("Date", "InvestmentName", "Quantity", "Price", "Cost"),
    PENSION_TRANSACTIONS.name: ("Date", "InvestmentName", "Quantity", "Price", "Cost"),
    FUND_PLATFORM.name: ("trade_date", "fund_name", "traded_units", "trade_price", "value"),
    SHARE_PLAN.name: ("allocation_date", "instrument", "allocated_quantity", "strike_price_cost_basis", None),
}


def statement_date() -> Column:
    """The date in the file name of a share-plan statement."""
    return F.try_to_date(F.regexp_extract("landing_file", r"statement_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1), "yyyy-MM-dd")


def latest_share_plan_statements(rows: DataFrame) -> DataFrame:
    """Rows of each customer's latest share-plan statement (by the date in its file name)."""
    tagged = rows.withColumn("_file_date", statement_date())
    latest = (
        tagged.select("customer_id", "delivery_id", "_file_date", "landed_ts")
        .distinct()
        .withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("customer_id").orderBy(
                    F.col("_file_date").desc_nulls_last(), F.col("landed_ts").desc(), F.col("delivery_id").desc()
                )
            ),
        )
        .where("_rn = 1")
        .select("delivery_id")
    )
    return tagged.join(latest, "delivery_id", "left_semi").drop("_file_date")


def statement_trades(rows: DataFrame, feed: Feed, latest_only: bool = True) -> DataFrame:
    """One feed's statement rows in ledger shape, before name resolution.

    ``rows`` carry the manifest attributes and exclude replays, or are cells
    whose trades get their ``customer_id`` later. Share-plan statements are
    snapshots, so only each customer's latest one counts unless
    ``latest_only`` is off; that needs the attributes.
    """
    d, name, u, p, a = TRADE_ROLES[feed.name]
    if feed.name == SHARE_PLAN.name and latest_only:
        rows = latest_share_plan_statements(rows)
    units = clean_number(F.col(u))
    price = clean_number(F.col(p))
    amount = units * price if a is None else clean_number(F.col(a))
    return rows.select(
        F.lit(feed.kind).alias("kind"),
        *owner(rows),
        parse_uk_date(F.col(d)).alias("trade_date"),
        trim_ws(F.col(name)).alias("instrument_nm"),
        units.alias("units"),
        price.alias("price"),
        amount.alias("amount"),
        F.lit(feed.name).alias("source_feed"),
        "delivery_id",
    ).where(F.col("trade_date").isNotNull() & F.col("units").isNotNull())


def asset_names(assets: DataFrame) -> DataFrame:
    """Normalised asset name -> number of distinct ISINs and the ISIN when unique."""
    return (
        assets.select(norm_name(F.col("asset_nm")).alias("name_key"), clean_code(F.col("isin")).alias("isin"))
        .where(F.col("isin").isNotNull() & F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.count_distinct("isin").alias("isins"), F.min("isin").alias("only_isin"))
    )


def resolve_names(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Attach the ISIN whose normalised asset name equals the instrument name, if exactly one does."""
    names = asset_names(assets)
    joined = trades.withColumn("name_key", norm_name(F.col("instrument_nm"))).join(names, "name_key", "left")
    return joined.withColumn("isin", F.when(F.col("isins") == 1, F.col("only_isin")))


def traded(landing: Landing) -> DataFrame:
    """Trades of all feeds but share plans, without replays, with ``landed_ts``.

    Cells become trades before they meet the manifest, all feeds in one join:
    a task then sorts few narrow columns once, not each feed's text.
    """
    feeds = (ISA_TRANSACTIONS, PENSION_TRANSACTIONS, FUND_PLATFORM)
    return landing.delivered(reduce(DataFrame.unionByName, [statement_trades(landing.cells(f), f) for f in feeds]), "source_feed")


def build_ledger(landing: Landing) -> DataFrame:
    """Union of the statement feeds' trades with resolved ISINs."""
    plans = statement_trades(landing.rows(SHARE_PLAN, drop_replays=True), SHARE_PLAN)
    return resolve_names(traded(landing).drop("landed_ts").unionByName(plans), landing.cells(DIM_ASSET)).select(*LEDGER_COLUMNS)


def _prefixes(assets: DataFrame) -> DataFrame:
    """Every prefix of every normalised asset name, with its ISIN (an equi-join key)."""
    names = assets.select(norm_name(F.col("asset_nm")).alias("full"), clean_code(F.col("isin")).alias("isin")).where(
        F.col("isin").isNotNull() & F.col("full").isNotNull() & (F.length("full") > 0)
    ).distinct()
    return names.select(
        "isin", F.explode(F.sequence(F.lit(1), F.length("full"))).alias("n"), "full"
    ).select("isin", F.expr("substring(full, 1, n)").alias("name_key")).distinct()


def truncated_name_matches(ledger: DataFrame, assets: DataFrame, min_length: int = 10) -> DataFrame:
    """Unresolved ledger names that are a unique prefix of one asset name."""
    unresolved = (
        ledger.where(F.col("isin").isNull())
        .groupBy("instrument_nm")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("name_key", norm_name(F.col("instrument_nm")))
    )
    cands = _prefixes(assets).groupBy("name_key").agg(F.count_distinct("isin").alias("candidates"), F.min("isin").alias("only_isin"))
    j = unresolved.join(cands, "name_key", "left")
    resolved = (F.col("candidates") == 1) & (F.length("name_key") >= min_length)
    return j.select(
        "instrument_nm",
        F.when(resolved, F.col("only_isin")).alias("isin"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def orphan_names(ledger: DataFrame, assets: DataFrame) -> DataFrame:
    """Ledger names with no ISIN, per source feed, marked 'ambiguous' or 'unknown'."""
    names = asset_names(assets)
    orphans = ledger.where(F.col("isin").isNull()).withColumn("name_key", norm_name(F.col("instrument_nm")))
    agg = orphans.groupBy("source_feed", "instrument_nm", "name_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("total_amount"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    j = agg.join(names, "name_key", "left")
    return j.select(
        "source_feed",
        "instrument_nm",
        F.when(F.col("isins") >= 2, F.lit("ambiguous")).otherwise(F.lit("unknown")).alias("reason"),
        F.col("rows").cast("bigint").alias("rows"),
        "total_amount",
        "first_date",
        "last_date",
    )


def arithmetic_breaks(rows: DataFrame, feed: Feed) -> DataFrame:
    """Trades whose stated amount differs from units x price by more than a penny (plus 1bp)."""
    d, name, u, p, a = TRADE_ROLES[feed.name]
    units, price, amount = clean_number(F.col(u)), clean_number(F.col(p)), clean_number(F.col(a))
    t = rows.select(
        F.lit(feed.name).alias("source_feed"),
        "delivery_id",
        F.col(d).alias("date_txt"),
        F.col(name).alias("instrument_nm"),
        units.alias("units"),
        price.alias("price"),
        amount.alias("amount"),
    )
    return (
        t.where(F.col("units").isNotNull() & F.col("price").isNotNull() & F.col("amount").isNotNull())
        .withColumn("difference", F.col("amount") - F.col("units") * F.col("price"))
        .where(F.abs(F.col("difference")) > F.lit(0.01) + F.lit(0.0001) * F.abs(F.col("amount")))
    )


def switch_legs(rows: DataFrame) -> DataFrame:
    """Pair the out and in legs of platform switches by customer and switch number."""
    ttype = F.lower(trim_ws(F.col("transaction_type")))
    t = rows.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        strict_int(F.col("switch_no"), trim=True).alias("switch_no"),
        ttype.alias("ttype"),
        trim_ws(F.col("fund_name")).alias("fund"),
        clean_number(F.col("value")).alias("value"),
    ).where(F.col("switch_no").isNotNull())
    is_out, is_in = F.col("ttype") == "switch out", F.col("ttype") == "switch in"
    agg = t.groupBy("customer_id", "switch_no").agg(
        F.min(F.when(is_out, F.col("fund"))).alias("out_fund"),
        F.min(F.when(is_in, F.col("fund"))).alias("in_fund"),
        F.sum(F.when(is_out, F.col("value"))).alias("out_value"),
        F.sum(F.when(is_in, F.col("value"))).alias("in_value"),
        F.count(F.lit(1)).alias("legs"),
        F.count_if(is_out).alias("_outs"),
        F.count_if(is_in).alias("_ins"),
    )
    balanced = (F.col("_outs") == 1) & (F.col("_ins") == 1) & (F.abs(F.col("out_value") + F.col("in_value")) <= 0.01)
    return agg.select(
        "customer_id", "switch_no", "out_fund", "in_fund", "out_value", "in_value",
        F.col("legs").cast("bigint").alias("legs"), F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )


def similar_names(unresolved: DataFrame, assets: DataFrame, min_score: float = 0.5, few: int = 100, most: int = 12) -> DataFrame:
    """Best asset match by word-token Jaccard similarity for names no exact or prefix rule resolves.

    Every name that an ISIN has had is compared, and its best one counts.
    Names that share a word found in up to ``few`` asset names are compared
    one by one. Other words, such as "fund", are in so many names that pairs
    would grow with the square of the names. For each set of them only the
    shortest asset name that has them all can be the best, so both sides look
    up sets of words there. A name with over ``most`` such words has too many
    sets and is compared one by one as well.
    """
    def words(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, F.explode(F.array_distinct(F.split(norm_name(F.col(keys[-1])), " "))).alias("word"))

    names = assets.select(clean_code(F.col("isin")).alias("isin"), "asset_nm").where(F.col("isin").isNotNull() & F.col("asset_nm").isNotNull())
    left, right = words(unresolved.select("instrument_nm").distinct(), "instrument_nm"), words(names.distinct(), "isin", "asset_nm")
    frequent = right.groupBy("word").agg((F.count(F.lit(1)) > few).alias("frequent")).where("frequent")

    def by_name(each: DataFrame, *keys: str) -> DataFrame:
        usual = F.array_sort(F.collect_list(F.when(F.col("frequent"), F.col("word"))))
        return each.join(frequent, "word", "left").groupBy(*keys).agg(F.collect_list("word").alias("words"), usual.alias("usual"))

    left, right = by_name(left, "instrument_nm"), by_name(right, "isin", "asset_nm")
    long, seldom = F.size("usual") > most, F.explode(F.array_except("words", "usual")).alias("word")

    def best_of(shared: Column, n_l: Column, n_r: Column, isin: Column, asset_nm: Column) -> Column:
        score = shared / (n_l + n_r - shared)
        return F.struct((-score).alias("order"), isin.alias("isin"), asset_nm.alias("asset_nm"), score.alias("score"))

    def compared(other: Column) -> Column:
        return best_of(F.size(F.array_intersect("words", other["words"])), F.size("words"), F.size(other["words"]), other["isin"], other["asset_nm"])

    asset = F.struct("isin", "asset_nm", "words").alias("asset")
    # Up to ``few`` assets have a seldom word, so they fit in one row.
    known = right.select(seldom, asset).groupBy("word").agg(F.collect_list("asset").alias("assets"))
    by_word = left.select("instrument_nm", "words", seldom).join(known, "word").select("instrument_nm", F.array_min(F.transform("assets", compared)).alias("best"))
    usual, pairs = F.explode("usual").alias("word"), []
    for some, others in ((left.where(long), right), (left.where(~long), right.where(long))):
        met = some.select("instrument_nm", "words", usual).join(others.select(usual, asset), "word")
        pairs.append(met.select("instrument_nm", compared(F.col("asset")).alias("best")))

    def word_sets(usual: Column) -> Column:
        every = F.aggregate(usual, F.array(F.lit("")), lambda sets, w: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.lit(" "), w))))
        return F.explode(F.filter(every, lambda s: s != "")).alias("word_set")

    shortest = F.min(F.struct(F.size("words").alias("n_r"), "isin", "asset_nm")).alias("shortest")
    alike = right.where(~long).groupBy("usual").agg(shortest)
    having = alike.select(word_sets(F.col("usual")), "shortest").groupBy("word_set").agg(F.min("shortest").alias("shortest"))
    asked = left.where(~long).select("instrument_nm", F.size("words").alias("n_l"), word_sets(F.col("usual")))
    shared = F.length("word_set") - F.length(F.replace("word_set", F.lit(" "), F.lit("")))
    by_set = asked.join(having, "word_set").select(
        "instrument_nm", best_of(shared, F.col("n_l"), F.col("shortest.n_r"), F.col("shortest.isin"), F.col("shortest.asset_nm")).alias("best")
    )
    return reduce(DataFrame.unionByName, [by_word, by_set, *pairs]).groupBy("instrument_nm").agg(F.min("best").alias("best")).select(
        "instrument_nm",
        F.when(F.col("best.score") >= min_score, F.col("best.isin")).alias("isin"),
        F.col("best.asset_nm").alias("matched_asset_nm"),
        F.round("best.score", 6).alias("score"),
    )
