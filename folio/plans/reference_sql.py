"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one SELECT over views named after the landing tables
(``asset_quotations``, ``landing_manifest``, ...). The tests run it next to
the Spark job on the same tables and compare the rows. The text is built
from the shared cleaning fragments below so every query spells the rules
the same way.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def collapse_ws(x: str) -> str:
    return trim_ws(f"regexp_replace({x}, '[\\s\\pZ]+', ' ', 'g')")


def norm_name(x: str) -> str:
    return f"lower({collapse_ws(x)})"


def clean_code(x: str) -> str:
    return f"nullif(upper({trim_ws(x)}), '')"


def clean_number(x: str) -> str:
    t1 = f"replace(replace({trim_ws(x)}, '£', ''), ',', '')"
    t2 = f"(CASE WHEN regexp_matches({t1}, '^\\(.*\\)$') THEN '-' || {trim_ws(f'regexp_extract({t1}, $$^\\((.*)\\)$$, 1)')} ELSE {t1} END)"
    return f"(CASE WHEN regexp_matches({t2}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST({t2} AS DOUBLE) END)"


def literal_double(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST({t} AS DOUBLE) END)"


def uk_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"


def iso_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


DELIVERIES = """
  SELECT *, row_number() OVER (PARTITION BY landing_file ORDER BY landed_ts, delivery_id) > 1 AS is_replay
  FROM landing_manifest
"""

BOUND_QUOTES = f"""
  SELECT q.delivery_id, m.landed_ts, m.landing_file, m.header_line, m.is_replay,
    CASE WHEN ok THEN (CASE WHEN h[1] = 'quote_date_dt' THEN q.quote_date_dt WHEN h[2] = 'quote_date_dt' THEN q.isin ELSE q.asset_price_GBP_amt END) ELSE q.quote_date_dt END AS quote_date_dt,
    CASE WHEN ok THEN (CASE WHEN h[1] = 'isin' THEN q.quote_date_dt WHEN h[2] = 'isin' THEN q.isin ELSE q.asset_price_GBP_amt END) ELSE q.isin END AS isin,
    CASE WHEN ok THEN (CASE WHEN h[1] = 'asset_price_GBP_amt' THEN q.quote_date_dt WHEN h[2] = 'asset_price_GBP_amt' THEN q.isin ELSE q.asset_price_GBP_amt END) ELSE q.asset_price_GBP_amt END AS asset_price_GBP_amt
  FROM asset_quotations q
  LEFT JOIN (
    SELECT *, list_transform(string_split(trim(header_line), ','), lambda x: trim(x)) AS h,
      list_sort(list_transform(string_split(trim(header_line), ','), lambda x: trim(x))) = ['asset_price_GBP_amt', 'isin', 'quote_date_dt'] AS ok
    FROM ({DELIVERIES}) d
  ) m USING (delivery_id)
"""

STD_QUOTES = f"""
  SELECT * FROM (
    SELECT {clean_code('isin')} AS isin, {iso_date('quote_date_dt')} AS quote_date,
      {clean_number('asset_price_GBP_amt')} AS price_gbp, delivery_id, landed_ts, is_replay
    FROM ({BOUND_QUOTES}) b
  ) WHERE isin IS NOT NULL AND quote_date IS NOT NULL AND price_gbp IS NOT NULL
"""

QUOTES_DAILY = f"""
  SELECT isin, quote_date, arg_max(price_gbp, (landed_ts, delivery_id, price_gbp)) AS price_gbp,
    arg_max(delivery_id, (landed_ts, delivery_id, price_gbp)) AS delivery_id
  FROM ({STD_QUOTES}) s WHERE NOT coalesce(is_replay, false)
  GROUP BY isin, quote_date
"""

# ---------------------------------------------------------------- quotes

STANDARDIZE_QUOTATIONS = f"SELECT isin, quote_date, price_gbp, delivery_id, landed_ts FROM ({STD_QUOTES}) s"

DEDUPE_QUOTATIONS = QUOTES_DAILY

ORPHAN_QUOTES = f"""
  SELECT isin, count(*) AS rows, min(quote_date) AS first_date, max(quote_date) AS last_date
  FROM ({STD_QUOTES}) s
  WHERE isin NOT IN (SELECT {clean_code('isin')} FROM dim_asset WHERE {clean_code('isin')} IS NOT NULL)
  GROUP BY isin
"""

QUARANTINE_QUOTE_DRIFT = f"""
  SELECT * FROM (
    SELECT q.delivery_id, m.landing_file, q.quote_date_dt, q.isin, q.asset_price_GBP_amt,
      CASE WHEN coalesce(trim(m.header_line) <> 'quote_date_dt,isin,asset_price_GBP_amt', true) THEN 'header_mismatch'
           WHEN q.asset_price_GBP_amt IS NOT NULL
             AND regexp_replace(q.asset_price_GBP_amt, '^\\s+|\\s+$', '', 'g') <> ''
             AND NOT regexp_matches(regexp_replace(q.asset_price_GBP_amt, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           THEN 'unparsable_price' END AS reason
    FROM asset_quotations q LEFT JOIN landing_manifest m USING (delivery_id)
  ) WHERE reason IS NOT NULL
"""

INGEST_QUOTATIONS_BY_HEADER = f"""
  SELECT nullif(quote_date_dt, '') AS quote_date_dt, nullif(isin, '') AS isin,
    {literal_double('asset_price_GBP_amt')} AS asset_price_GBP_amt,
    landing_file AS audit_source_nm_txt, 'LOCAL' AS audit_source_system_nm
  FROM ({BOUND_QUOTES}) b
  WHERE list_sort(list_transform(string_split(trim(header_line), ','), lambda x: trim(x))) = ['asset_price_GBP_amt', 'isin', 'quote_date_dt']
    AND nullif(quote_date_dt, '') IS NOT NULL
"""

# ---------------------------------------------------------------- dimensions

_ASSET_TEXT = ["asset_nm", "asset_short_nm", "stock_market_nm", "asset_class_nm", "asset_type_nm", "asset_income_treatment_nm", "asset_base_currency_cd"]

ASSET_SNAPSHOT_ROWS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, delivery_id ORDER BY asset_id NULLS LAST, asset_nm NULLS LAST,
      {', '.join(c + ' NULLS LAST' for c in _ASSET_TEXT[1:])}) AS rn
    FROM (
      SELECT {clean_code('a.isin')} AS isin,
        CASE WHEN regexp_matches({trim_ws('fdasst_asset_id')}, '^[+-]?[0-9]+$') THEN TRY_CAST({trim_ws('fdasst_asset_id')} AS INTEGER) END AS asset_id,
        {', '.join(f"nullif({collapse_ws(c)}, '') AS {c}" for c in _ASSET_TEXT)},
        a.delivery_id, m.landed_ts
      FROM dim_asset a LEFT JOIN landing_manifest m USING (delivery_id)
    ) WHERE isin IS NOT NULL
  ) WHERE rn = 1
"""

CURRENT_DIM_ASSET = f"""
  SELECT isin, asset_id, {', '.join(_ASSET_TEXT)}, delivery_id AS snapshot_delivery_id FROM (
    SELECT *, row_number() OVER (PARTITION BY isin ORDER BY landed_ts DESC, delivery_id DESC) AS r2 FROM ({ASSET_SNAPSHOT_ROWS}) s
  ) WHERE r2 = 1
"""

SCD2_DIM_ASSET = f"""
  WITH s AS (SELECT *, CAST(landed_ts AS DATE) AS snapshot_date FROM ({ASSET_SNAPSHOT_ROWS}) x),
  c AS (
    SELECT *, lag(delivery_id) OVER w IS NULL
      OR asset_nm IS DISTINCT FROM lag(asset_nm) OVER w OR asset_class_nm IS DISTINCT FROM lag(asset_class_nm) OVER w
      OR stock_market_nm IS DISTINCT FROM lag(stock_market_nm) OVER w OR asset_type_nm IS DISTINCT FROM lag(asset_type_nm) OVER w AS new_version
    FROM s WINDOW w AS (PARTITION BY isin ORDER BY landed_ts, delivery_id)
  )
  SELECT isin, asset_nm, asset_class_nm, stock_market_nm, asset_type_nm, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY isin ORDER BY landed_ts, delivery_id) AS valid_to,
    lead(snapshot_date) OVER (PARTITION BY isin ORDER BY landed_ts, delivery_id) IS NULL AS is_current
  FROM c WHERE new_version
"""

_CUSTOMER_ROWS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, delivery_id ORDER BY segment_nm DESC NULLS LAST, country_cd DESC NULLS LAST, customer_nm DESC NULLS LAST) AS rn
    FROM (
      SELECT CASE WHEN regexp_matches({cid}, '^[+-]?[0-9]+$') THEN TRY_CAST({cid} AS BIGINT) END AS customer_id,
        {nm} AS customer_nm, {cc} AS country_cd, {sg} AS segment_nm, c.delivery_id, m.landed_ts
      FROM dim_customer c LEFT JOIN landing_manifest m USING (delivery_id)
    ) WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
"""

SCD2_DIM_CUSTOMER = f"""
  WITH s AS (SELECT *, CAST(landed_ts AS DATE) AS snapshot_date FROM ({_CUSTOMER_ROWS.format(cid=trim_ws('c.customer_id'), nm='customer_nm', cc='country_cd', sg='segment_nm')}) x),
  c AS (
    SELECT *, lag(delivery_id) OVER w IS NULL OR segment_nm IS DISTINCT FROM lag(segment_nm) OVER w
      OR country_cd IS DISTINCT FROM lag(country_cd) OVER w AS new_version
    FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY landed_ts, delivery_id)
  )
  SELECT customer_id, customer_nm, country_cd, segment_nm, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY landed_ts, delivery_id) AS valid_to,
    lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY landed_ts, delivery_id) IS NULL AS is_current
  FROM c WHERE new_version
"""

UPSERT_DIM_CUSTOMER = f"""
  SELECT customer_id, customer_nm, country_cd, segment_nm, delivery_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_ts DESC, delivery_id DESC) AS r2
    FROM ({_CUSTOMER_ROWS.format(cid=trim_ws('c.customer_id'), nm=f"nullif({trim_ws('customer_nm')}, '')", cc=f"nullif({trim_ws('country_cd')}, '')", sg=f"nullif({trim_ws('segment_nm')}, '')")}) x
  ) WHERE r2 = 1
"""

# ---------------------------------------------------------------- trades


def _trades(feed: str, kind: str, d: str, name: str, u: str, p: str, a: str | None, where: str = "") -> str:
    amount = f"{clean_number(u)} * {clean_number(p)}" if a is None else clean_number(a)
    return f"""
    SELECT '{kind}' AS kind, CAST(m.customer_id AS BIGINT) AS customer_id, {uk_date(d)} AS trade_date,
      {trim_ws(name)} AS instrument_nm, {clean_number(u)} AS units, {clean_number(p)} AS price, {amount} AS amount,
      '{feed}' AS source_feed, t.delivery_id
    FROM {feed} t JOIN ({DELIVERIES}) m USING (delivery_id)
    WHERE NOT m.is_replay {where}
    """


_LATEST_SHARE_PLAN = f"""
  AND t.delivery_id IN (
    SELECT delivery_id FROM (
      SELECT delivery_id, row_number() OVER (PARTITION BY customer_id ORDER BY
        try_strptime(regexp_extract(landing_file, 'statement_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '%Y-%m-%d') DESC NULLS LAST,
        landed_ts DESC, delivery_id DESC) AS rn
      FROM ({DELIVERIES}) d WHERE feed_nm = 'share_plan_statement' AND NOT is_replay
    ) WHERE rn = 1
  )
"""

RAW_TRADES = f"""
  SELECT * FROM (
    {_trades('isa_transactions_statement', 'isa', 'Date', 'InvestmentName', 'Quantity', 'Price', 'Cost')}
    UNION ALL {_trades('pension_transactions_statement', 'pension', 'Date', 'InvestmentName', 'Quantity', 'Price', 'Cost')}
    UNION ALL {_trades('fund_platform_statement', 'platform', 'trade_date', 'fund_name', 'traded_units', 'trade_price', 'value')}
    UNION ALL {_trades('share_plan_statement', 'share_plan', 'allocation_date', 'instrument', 'allocated_quantity', 'strike_price_cost_basis', None, _LATEST_SHARE_PLAN)}
  ) WHERE trade_date IS NOT NULL AND units IS NOT NULL
"""

ASSET_NAMES = f"""
  SELECT name_key, count(DISTINCT isin) AS isins, min(isin) AS only_isin FROM (
    SELECT {norm_name('asset_nm')} AS name_key, {clean_code('isin')} AS isin FROM dim_asset
  ) WHERE isin IS NOT NULL AND name_key IS NOT NULL GROUP BY name_key
"""

LEDGER = f"""
  SELECT t.kind, t.customer_id, t.trade_date, t.instrument_nm, CASE WHEN n.isins = 1 THEN n.only_isin END AS isin,
    t.units, t.price, t.amount, t.source_feed, t.delivery_id
  FROM ({RAW_TRADES}) t LEFT JOIN ({ASSET_NAMES}) n ON n.name_key = {norm_name('t.instrument_nm')}
"""

TRADE_LEDGER = LEDGER

ORPHAN_TRADES = f"""
  SELECT l.source_feed, l.instrument_nm, CASE WHEN max(n.isins) >= 2 THEN 'ambiguous' ELSE 'unknown' END AS reason,
    count(*) AS rows, sum(l.amount) AS total_amount, min(l.trade_date) AS first_date, max(l.trade_date) AS last_date
  FROM ({LEDGER}) l LEFT JOIN ({ASSET_NAMES}) n ON n.name_key = {norm_name('l.instrument_nm')}
  WHERE l.isin IS NULL GROUP BY l.source_feed, l.instrument_nm
"""

RESOLVE_TRUNCATED_NAMES = f"""
  WITH u AS (SELECT instrument_nm, count(*) AS rows FROM ({LEDGER}) l WHERE isin IS NULL GROUP BY instrument_nm),
  a AS (SELECT DISTINCT {norm_name('asset_nm')} AS full_nm, {clean_code('isin')} AS isin FROM dim_asset WHERE {clean_code('isin')} IS NOT NULL),
  c AS (
    SELECT u.instrument_nm, u.rows, count(DISTINCT a.isin) AS candidates, min(a.isin) AS only_isin
    FROM u LEFT JOIN a ON starts_with(a.full_nm, {norm_name('u.instrument_nm')})
    GROUP BY u.instrument_nm, u.rows
  )
  SELECT instrument_nm, CASE WHEN candidates = 1 AND length({norm_name('instrument_nm')}) >= 10 THEN only_isin END AS isin, candidates, rows FROM c
"""

HOLDINGS_DAILY = f"""
  SELECT kind, customer_id, isin, trade_date, day_units, day_amount,
    sum(day_units) OVER w AS units, sum(day_amount) OVER w AS net_invested
  FROM (
    SELECT kind, customer_id, isin, trade_date, sum(units) AS day_units, sum(coalesce(amount, 0)) AS day_amount
    FROM ({LEDGER}) l WHERE isin IS NOT NULL GROUP BY ALL
  ) WINDOW w AS (PARTITION BY kind, customer_id, isin ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HOLDINGS_CURRENT = f"""
  SELECT kind, customer_id, isin, sum(units) AS units, sum(coalesce(amount, 0)) AS net_invested, count(*) AS trades,
    min(trade_date) AS first_trade, max(trade_date) AS last_trade
  FROM ({LEDGER}) l WHERE isin IS NOT NULL GROUP BY ALL
"""


def _arith(feed: str, d: str, name: str, u: str, p: str, a: str) -> str:
    return f"""
    SELECT '{feed}' AS source_feed, t.delivery_id, {d} AS date_txt, {name} AS instrument_nm,
      {clean_number(u)} AS units, {clean_number(p)} AS price, {clean_number(a)} AS amount
    FROM {feed} t JOIN ({DELIVERIES}) m USING (delivery_id) WHERE NOT m.is_replay
    """


TRADE_ARITHMETIC_CHECK = f"""
  SELECT *, amount - units * price AS difference FROM (
    {_arith('isa_transactions_statement', 'Date', 'InvestmentName', 'Quantity', 'Price', 'Cost')}
    UNION ALL {_arith('pension_transactions_statement', 'Date', 'InvestmentName', 'Quantity', 'Price', 'Cost')}
    UNION ALL {_arith('fund_platform_statement', 'trade_date', 'fund_name', 'traded_units', 'trade_price', 'value')}
  ) WHERE units IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL
    AND abs(units * price - amount) > 0.01 + 0.0001 * abs(amount)
"""

SWITCH_PAIRS = f"""
  SELECT customer_id, switch_no,
    min(fund) FILTER (WHERE tt = 'switch out') AS out_fund, min(fund) FILTER (WHERE tt = 'switch in') AS in_fund,
    sum(v) FILTER (WHERE tt = 'switch out') AS out_value, sum(v) FILTER (WHERE tt = 'switch in') AS in_value,
    count(*) AS legs,
    coalesce(count(*) FILTER (WHERE tt = 'switch out') = 1 AND count(*) FILTER (WHERE tt = 'switch in') = 1
      AND abs(sum(v) FILTER (WHERE tt = 'switch out') + sum(v) FILTER (WHERE tt = 'switch in')) <= 0.01, false) AS balanced
  FROM (
    SELECT CAST(m.customer_id AS BIGINT) AS customer_id,
      CASE WHEN regexp_matches({trim_ws('switch_no')}, '^[+-]?[0-9]+$') THEN TRY_CAST({trim_ws('switch_no')} AS INTEGER) END AS switch_no,
      lower({trim_ws('transaction_type')}) AS tt, {trim_ws('fund_name')} AS fund, {clean_number('value')} AS v
    FROM fund_platform_statement t JOIN ({DELIVERIES}) m USING (delivery_id) WHERE NOT m.is_replay
  ) WHERE switch_no IS NOT NULL GROUP BY customer_id, switch_no
"""


def _dups(feed: str, cols: list[str], desc: str, amt: str) -> str:
    c = ", ".join(f'"{x}"' for x in cols)
    return f"""
    SELECT '{feed}' AS source_feed, delivery_id, "Date" AS date_txt, "{desc}" AS description, "{amt}" AS amount_txt, count(*) AS copies
    FROM {feed} GROUP BY delivery_id, {c} HAVING count(*) >= 2
    """


_TRADE_COLS = ["Date", "InvestmentName", "TransactionDetails", "Quantity", "Price", "Cost"]
_CASH_COLS = ["Date", "Details", "Amount", "Balance"]

DUPLICATE_STATEMENT_ROWS = f"""
  {_dups('isa_transactions_statement', _TRADE_COLS, 'InvestmentName', 'Cost')}
  UNION ALL {_dups('pension_transactions_statement', _TRADE_COLS, 'InvestmentName', 'Cost')}
  UNION ALL {_dups('isa_cash_statement', _CASH_COLS, 'Details', 'Amount')}
  UNION ALL {_dups('pension_cash_statement', _CASH_COLS, 'Details', 'Amount')}
"""

# ---------------------------------------------------------------- cash


def _category(x: str) -> str:
    d = f"lower({trim_ws(x)})"
    return (
        f"CASE WHEN starts_with({d}, 'deposit') OR starts_with({d}, 'regular deposit') THEN 'deposits' "
        f"WHEN starts_with({d}, 'withdrawal') THEN 'withdrawals' WHEN starts_with({d}, 'bought') THEN 'purchases' "
        f"WHEN starts_with({d}, 'sold') THEN 'sales' WHEN starts_with({d}, 'account fee') THEN 'fees' "
        f"WHEN starts_with({d}, 'interest') THEN 'interest' WHEN starts_with({d}, 'dividend') THEN 'dividends' ELSE 'other' END"
    )


def _cash(feed: str, kind: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, CAST(m.customer_id AS BIGINT) AS customer_id, {uk_date('"Date"')} AS day,
      {trim_ws('Details')} AS details, {_category('Details')} AS category,
      {clean_number('Amount')} AS amount, {clean_number('Balance')} AS stated_balance, t.delivery_id
    FROM {feed} t JOIN ({DELIVERIES}) m USING (delivery_id) WHERE NOT m.is_replay
    """


CASH_LEDGER = f"""
  SELECT * FROM ({_cash('isa_cash_statement', 'isa')} UNION ALL {_cash('pension_cash_statement', 'pension')}) WHERE day IS NOT NULL
"""

STANDARDIZE_CASH_STATEMENTS = CASH_LEDGER

_DAILY_CASH = f"""
  SELECT *, coalesce(sum(day_amount) OVER (PARTITION BY kind, customer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS computed_balance
  FROM (
    SELECT kind, customer_id, day, count(*) AS movements, sum(amount) AS day_amount,
      coalesce(list_sort(list_distinct(list(stated_balance) FILTER (WHERE stated_balance IS NOT NULL))), []) AS stated_balances
    FROM ({CASH_LEDGER}) c GROUP BY ALL
  )
"""

CASH_RECONCILIATION = f"""
  SELECT kind, customer_id, day, day_amount, computed_balance, stated_balances,
    CASE WHEN len(stated_balances) > 0 THEN len(list_filter(stated_balances, lambda b: abs(b - computed_balance) < 0.005)) > 0 END AS matched
  FROM ({_DAILY_CASH}) d
"""

CASH_BALANCE_DAILY = f"""
  SELECT kind, customer_id, day, movements, day_amount AS net_amount, computed_balance AS closing_balance,
    CASE WHEN len(list_filter(stated_balances, lambda b: abs(b - computed_balance) < 0.005)) > 0 THEN computed_balance END AS stated_closing
  FROM ({_DAILY_CASH}) d
"""

CASH_FLOW_MONTHLY = f"""
  SELECT kind, customer_id, date_trunc('month', day) AS month,
    {', '.join(f"coalesce(sum(amount) FILTER (WHERE category = '{c}'), 0) AS {c}" for c in ['deposits', 'withdrawals', 'purchases', 'sales', 'fees', 'interest', 'dividends', 'other'])},
    sum(amount) AS net
  FROM ({CASH_LEDGER}) c GROUP BY ALL
"""

ISA_SUBSCRIPTIONS_BY_TAX_YEAR = f"""
  SELECT customer_id, CAST(CASE WHEN month(day) > 4 OR (month(day) = 4 AND day(day) >= 6) THEN year(day) ELSE year(day) - 1 END AS INTEGER) AS tax_year,
    sum(amount) AS deposits, count(*) AS deposit_rows, min(day) AS first_deposit, max(day) AS last_deposit
  FROM ({CASH_LEDGER}) c
  WHERE kind = 'isa' AND (starts_with(lower({trim_ws('details')}), 'deposit') OR lower({trim_ws('details')}) = 'regular deposit') AND amount > 0
  GROUP BY ALL
"""

CASH_TRADE_RECONCILIATION = f"""
  WITH e AS (
    SELECT kind, customer_id, day,
      CASE WHEN category = 'purchases' THEN -amount END AS cp, CASE WHEN category = 'sales' THEN amount END AS cs,
      NULL::DOUBLE AS tp, NULL::DOUBLE AS ts
    FROM ({CASH_LEDGER}) c WHERE category IN ('purchases', 'sales')
    UNION ALL
    SELECT kind, customer_id, trade_date, NULL, NULL, CASE WHEN units > 0 THEN amount END, CASE WHEN units < 0 THEN -amount END
    FROM ({LEDGER}) l WHERE kind IN ('isa', 'pension') AND amount IS NOT NULL
  ), s AS (
    SELECT kind, customer_id, day, coalesce(sum(cp), 0) AS cash_purchases, coalesce(sum(tp), 0) AS traded_purchases,
      coalesce(sum(cs), 0) AS cash_sales, coalesce(sum(ts), 0) AS traded_sales
    FROM e GROUP BY ALL
  )
  SELECT kind, customer_id, day, cash_purchases, traded_purchases, cash_purchases - traded_purchases AS purchase_diff,
    cash_sales, traded_sales, cash_sales - traded_sales AS sales_diff,
    abs(cash_purchases - traded_purchases) <= 0.01 AND abs(cash_sales - traded_sales) <= 0.01 AS matched
  FROM s
"""

# ---------------------------------------------------------------- market

PRICE_RESAMPLE_MONTHLY = f"""
  SELECT isin, date_trunc('month', quote_date) AS month, arg_min(price_gbp, quote_date) AS open, max(price_gbp) AS high,
    min(price_gbp) AS low, arg_max(price_gbp, quote_date) AS close, avg(price_gbp) AS mean, count(*) AS quotes
  FROM ({QUOTES_DAILY}) q GROUP BY ALL
"""

PRICE_RESAMPLE_WEEKLY = f"""
  SELECT isin, date_trunc('week', quote_date) AS week_start, arg_min(price_gbp, quote_date) AS open, max(price_gbp) AS high,
    min(price_gbp) AS low, arg_max(price_gbp, quote_date) AS close, count(*) AS quotes
  FROM ({QUOTES_DAILY}) q GROUP BY ALL
"""

_RETURNS = f"""
  SELECT * FROM (
    SELECT isin, quote_date, price_gbp AS price, lag(price_gbp) OVER w AS prev_price, lag(quote_date) OVER w AS prev_date
    FROM ({QUOTES_DAILY}) q WINDOW w AS (PARTITION BY isin ORDER BY quote_date)
  ) WHERE prev_date IS NOT NULL
"""

ASSET_DAILY_RETURNS = f"""
  SELECT isin, quote_date, price / prev_price - 1 AS ret, ln(price / prev_price) AS log_ret,
    CAST(quote_date - prev_date AS INTEGER) AS gap_days
  FROM ({_RETURNS}) r
"""

ROLLING_VOLATILITY = f"""
  SELECT isin, quote_date, CASE WHEN count(log_ret) OVER w >= 21 THEN stddev_samp(log_ret) OVER w * sqrt(252) END AS vol_21,
    CAST(count(log_ret) OVER w AS INTEGER) AS n
  FROM ({ASSET_DAILY_RETURNS}) r WINDOW w AS (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGES = f"""
  SELECT isin, quote_date, price, ma_20, ma_50,
    CASE WHEN ma_20 IS NOT NULL AND ma_50 IS NOT NULL AND p20 IS NOT NULL AND p50 IS NOT NULL THEN
      CASE WHEN ma_20 > ma_50 AND p20 <= p50 THEN 'up' WHEN ma_20 < ma_50 AND p20 >= p50 THEN 'down' END END AS "cross"
  FROM (
    SELECT *, lag(ma_20) OVER (PARTITION BY isin ORDER BY quote_date) AS p20, lag(ma_50) OVER (PARTITION BY isin ORDER BY quote_date) AS p50
    FROM (
      SELECT isin, quote_date, price_gbp AS price,
        CASE WHEN count(*) OVER (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20
          THEN avg(price_gbp) OVER (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
        CASE WHEN count(*) OVER (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 50
          THEN avg(price_gbp) OVER (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50
      FROM ({QUOTES_DAILY}) q
    )
  )
"""

ASSET_DRAWDOWN = f"""
  WITH d AS (
    SELECT isin, quote_date, price_gbp AS price,
      max(price_gbp) OVER (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM ({QUOTES_DAILY}) q
  ), dd AS (SELECT *, 1 - price / peak AS dd FROM d),
  w AS (SELECT isin, max(dd) AS max_drawdown FROM dd GROUP BY isin),
  t AS (
    SELECT dd.isin, min(quote_date) AS trough_date, arg_min(peak, quote_date) AS peak_price
    FROM dd JOIN w ON dd.isin = w.isin AND dd.dd = w.max_drawdown AND w.max_drawdown > 0 GROUP BY dd.isin
  )
  SELECT w.isin, greatest(w.max_drawdown, 0) AS max_drawdown,
    (SELECT min(quote_date) FROM dd WHERE dd.isin = t.isin AND dd.quote_date <= t.trough_date AND dd.price = t.peak_price) AS peak_date,
    t.trough_date,
    (SELECT min(quote_date) FROM dd WHERE dd.isin = t.isin AND dd.quote_date > t.trough_date AND dd.price >= t.peak_price) AS recovery_date
  FROM w LEFT JOIN t ON w.isin = t.isin
"""

QUOTE_GAPS = f"""
  SELECT isin, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS missing FROM (
    SELECT isin, p, unnest(generate_series(p + 1, t - 1, INTERVAL 1 DAY))::DATE AS d FROM (
      SELECT isin, lag(quote_date) OVER (PARTITION BY isin ORDER BY quote_date) AS p, quote_date AS t FROM ({QUOTES_DAILY}) q
    ) WHERE p IS NOT NULL AND t - p > 1
  ) WHERE dayofweek(d) BETWEEN 1 AND 5 GROUP BY isin, p
"""

PRICE_OUTLIERS = f"""
  SELECT isin, quote_date, price, prev_price, log_ret, log_ret / sigma AS z FROM (
    SELECT *, stddev_samp(log_ret) OVER w AS sigma, count(log_ret) OVER w AS n FROM (
      SELECT isin, quote_date, price, prev_price, ln(price / prev_price) AS log_ret FROM ({_RETURNS}) r
    ) WINDOW w AS (PARTITION BY isin ORDER BY quote_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
  ) WHERE n >= 60 AND sigma > 0 AND abs(log_ret / sigma) > 6
"""

TOP_MOVERS_MONTHLY = f"""
  WITH r AS (
    SELECT isin, month, close / pc - 1 AS ret FROM (
      SELECT isin, month, close, lag(close) OVER w AS pc, lag(month) OVER w AS pm
      FROM ({PRICE_RESAMPLE_MONTHLY}) m WINDOW w AS (PARTITION BY isin ORDER BY month)
    ) WHERE pm = month - INTERVAL 1 MONTH AND close / pc - 1 IS NOT NULL
  )
  SELECT month, side, CAST(rank AS INTEGER) AS rank, isin, ret FROM (
    SELECT month, 'best' AS side, row_number() OVER (PARTITION BY month ORDER BY ret DESC, isin) AS rank, isin, ret FROM r
    UNION ALL
    SELECT month, 'worst' AS side, row_number() OVER (PARTITION BY month ORDER BY ret ASC, isin) AS rank, isin, ret FROM r
  ) WHERE rank <= 5
"""

ASSET_RETURN_CORRELATION = f"""
  WITH r AS (SELECT isin, quote_date, log_ret FROM ({ASSET_DAILY_RETURNS}) x)
  SELECT a.isin AS isin_a, b.isin AS isin_b, count(*) AS common, corr(a.log_ret, b.log_ret) AS corr
  FROM r a JOIN r b ON a.quote_date = b.quote_date AND a.isin < b.isin
  GROUP BY a.isin, b.isin
  HAVING count(*) >= 60 AND var_samp(a.log_ret) > 0 AND var_samp(b.log_ret) > 0
"""

# ---------------------------------------------------------------- monitoring

REPLAYED_DELIVERIES = """
  WITH m AS (
    SELECT *, row_number() OVER (PARTITION BY feed_nm, landing_file ORDER BY landed_ts, delivery_id) AS rn,
      first(delivery_id) OVER (PARTITION BY feed_nm, landing_file ORDER BY landed_ts, delivery_id) AS first_delivery_id
    FROM landing_manifest
  ),
  rows_all AS (
    SELECT delivery_id, to_json(struct_pack(quote_date_dt, isin, asset_price_GBP_amt))::VARCHAR AS k FROM asset_quotations
    UNION ALL SELECT delivery_id, to_json(struct_pack("Date", InvestmentName, TransactionDetails, Quantity, Price, Cost))::VARCHAR FROM isa_transactions_statement
    UNION ALL SELECT delivery_id, to_json(struct_pack("Date", InvestmentName, TransactionDetails, Quantity, Price, Cost))::VARCHAR FROM pension_transactions_statement
    UNION ALL SELECT delivery_id, to_json(struct_pack("Date", Details, Amount, Balance))::VARCHAR FROM isa_cash_statement
    UNION ALL SELECT delivery_id, to_json(struct_pack("Date", Details, Amount, Balance))::VARCHAR FROM pension_cash_statement
    UNION ALL SELECT delivery_id, to_json(struct_pack(fdasst_asset_id, isin, asset_nm, asset_short_nm, stock_market_nm, asset_class_nm, asset_type_nm, asset_income_treatment_nm, asset_base_currency_cd))::VARCHAR FROM dim_asset
    UNION ALL SELECT delivery_id, to_json(struct_pack(company_number_key, company_number_system_cd, company_country_cd, firm_register_number, company_name_txt, company_shortname_txt))::VARCHAR FROM dim_company
    UNION ALL SELECT delivery_id, to_json(struct_pack(wrapper_key, wrapper_name_txt, wrapper_type_cd, wrapper_subtype_cd, tax_regime_uk_cd))::VARCHAR FROM dim_wrapper
    UNION ALL SELECT delivery_id, to_json(struct_pack(customer_id, customer_nm, country_cd, segment_nm))::VARCHAR FROM dim_customer
    UNION ALL SELECT delivery_id, to_json(struct_pack(trade_date, transaction_type, fund_name, "value", traded_units, trade_price, switch_no))::VARCHAR FROM fund_platform_statement
    UNION ALL SELECT delivery_id, to_json(struct_pack(allocation_date, plan, instrument_type, instrument, contribution_type, strike_price_cost_basis, market_price, available_from, expiry_date, allocated_quantity, outstanding_quantity, available_quantity, estimated_current_outstanding_value, estimated_current_available_value))::VARCHAR FROM share_plan_statement
  ),
  counts AS (SELECT delivery_id, k, count(*) AS c FROM rows_all GROUP BY ALL),
  rep AS (SELECT delivery_id, feed_nm, landing_file, first_delivery_id FROM m WHERE rn > 1),
  cmp AS (
    SELECT r.delivery_id,
      (SELECT list_sort(list(k || '#' || c)) FROM counts WHERE counts.delivery_id = r.delivery_id) AS a,
      (SELECT list_sort(list(k || '#' || c)) FROM counts WHERE counts.delivery_id = r.first_delivery_id) AS b
    FROM rep r
  )
  SELECT rep.delivery_id, feed_nm, landing_file, first_delivery_id, coalesce(a, []) = coalesce(b, []) AS identical
  FROM rep JOIN cmp USING (delivery_id)
"""

DELIVERY_COMPLETENESS = """
  WITH r AS (
    SELECT 'asset_quotations' AS feed_nm, delivery_id FROM asset_quotations
    UNION ALL SELECT 'dim_asset', delivery_id FROM dim_asset
    UNION ALL SELECT 'dim_company', delivery_id FROM dim_company
    UNION ALL SELECT 'dim_wrapper', delivery_id FROM dim_wrapper
    UNION ALL SELECT 'dim_customer', delivery_id FROM dim_customer
    UNION ALL SELECT 'share_plan_statement', delivery_id FROM share_plan_statement
    UNION ALL SELECT 'fund_platform_statement', delivery_id FROM fund_platform_statement
    UNION ALL SELECT 'isa_cash_statement', delivery_id FROM isa_cash_statement
    UNION ALL SELECT 'isa_transactions_statement', delivery_id FROM isa_transactions_statement
    UNION ALL SELECT 'pension_cash_statement', delivery_id FROM pension_cash_statement
    UNION ALL SELECT 'pension_transactions_statement', delivery_id FROM pension_transactions_statement
  ), c AS (SELECT feed_nm, delivery_id, count(*) AS n FROM r GROUP BY ALL)
  SELECT m.delivery_id, m.feed_nm, m.declared_rows, coalesce(c.n, 0) AS rows_received,
    CASE WHEN m.declared_rows IS NULL THEN 'undeclared' WHEN m.declared_rows = coalesce(c.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
  FROM landing_manifest m LEFT JOIN c ON c.feed_nm = m.feed_nm AND c.delivery_id = m.delivery_id
"""


def _dated(feed: str, date_expr: str) -> str:
    return f"""
    SELECT t.delivery_id, '{feed}' AS feed_nm, CAST(m.customer_id AS BIGINT) AS customer_id, m.landed_ts, {date_expr} AS bdate
    FROM {feed} t JOIN ({DELIVERIES}) m USING (delivery_id) WHERE NOT m.is_replay
    """


LATE_DELIVERIES = f"""
  WITH d AS (
    SELECT * FROM (
      {_dated('asset_quotations', iso_date('quote_date_dt'))}
      UNION ALL {_dated('isa_cash_statement', uk_date('"Date"'))}
      UNION ALL {_dated('isa_transactions_statement', uk_date('"Date"'))}
      UNION ALL {_dated('pension_cash_statement', uk_date('"Date"'))}
      UNION ALL {_dated('pension_transactions_statement', uk_date('"Date"'))}
    ) WHERE bdate IS NOT NULL
  ), per AS (SELECT delivery_id, feed_nm, customer_id, landed_ts, max(bdate) AS mx FROM d GROUP BY ALL),
  prior AS (
    SELECT p.delivery_id, (SELECT max(q.mx) FROM per q WHERE q.feed_nm = p.feed_nm AND q.customer_id IS NOT DISTINCT FROM p.customer_id AND q.landed_ts < p.landed_ts) AS pr
    FROM per p
  )
  SELECT d.delivery_id, d.feed_nm, d.customer_id, d.landed_ts, count(*) AS late_rows, CAST(max(pr - bdate) AS INTEGER) AS max_lag_days
  FROM d JOIN prior USING (delivery_id) WHERE bdate < pr GROUP BY ALL
"""


def _rules(feed: str, date_col: str, date_parse: str, nums: list[str]) -> str:
    bad = " OR ".join(
        f"({n} IS NOT NULL AND regexp_replace({n}, '^\\s+|\\s+$', '', 'g') <> '' AND NOT regexp_matches(regexp_replace({n}, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'))"
        for n in nums
    )
    blank = f"({date_col} IS NULL OR trim({date_col}) = '')"
    return f"""
    SELECT delivery_id, '{feed}' AS feed_nm, count(*) AS rows_seen,
      count(*) FILTER (WHERE {blank}) AS date_missing,
      count(*) FILTER (WHERE NOT {blank} AND {date_parse} IS NULL) AS date_unparsable,
      count(*) FILTER (WHERE {bad}) AS number_unparsable
    FROM {feed} GROUP BY delivery_id
    """


QUALITY_MONITOR = f"""
  WITH per AS (
    {_rules('asset_quotations', 'quote_date_dt', iso_date('quote_date_dt'), ['asset_price_GBP_amt'])}
    UNION ALL {_rules('isa_transactions_statement', '"Date"', uk_date('"Date"'), ['Quantity', 'Price', 'Cost'])}
  ), s AS (
    SELECT delivery_id, feed_nm, rows_seen, 'date_missing' AS rule, date_missing AS rows_failed FROM per
    UNION ALL SELECT delivery_id, feed_nm, rows_seen, 'date_unparsable', date_unparsable FROM per
    UNION ALL SELECT delivery_id, feed_nm, rows_seen, 'number_unparsable', number_unparsable FROM per
  )
  SELECT s.delivery_id, s.feed_nm, rule, m.landed_ts, rows_seen, rows_failed, rows_failed / rows_seen AS failure_rate,
    rows_failed / rows_seen - lag(rows_failed / rows_seen) OVER (PARTITION BY s.feed_nm, rule ORDER BY m.landed_ts, s.delivery_id) AS rate_change
  FROM s LEFT JOIN landing_manifest m USING (delivery_id)
"""

STATEMENT_COVERAGE = """
  WITH y AS (
    SELECT DISTINCT feed_nm, customer_id, CAST(regexp_extract(landing_file, '([0-9]{4})\\.csv$', 1) AS INTEGER) AS year
    FROM landing_manifest
    WHERE feed_nm IN ('isa_cash_statement', 'isa_transactions_statement', 'pension_cash_statement', 'pension_transactions_statement')
      AND regexp_extract(landing_file, '([0-9]{4})\\.csv$', 1) <> ''
  ), s AS (SELECT feed_nm, customer_id, min(year) AS lo, max(year) AS hi FROM y GROUP BY ALL)
  SELECT feed_nm, customer_id, missing_year FROM (
    SELECT feed_nm, customer_id, unnest(generate_series(lo + 1, hi - 1)) AS missing_year FROM s WHERE hi - lo > 1
  ) g WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.feed_nm = g.feed_nm AND y.customer_id IS NOT DISTINCT FROM g.customer_id AND y.year = g.missing_year)
"""

EXPECTATIONS_QUOTATIONS = None  # needs the ISIN check digit; tested against a brute-force Python version instead

SHARE_PLAN_VALUE_CHECK = f"""
  SELECT * FROM (
    SELECT t.delivery_id, allocation_date AS allocation_date_txt, plan,
      {clean_number('outstanding_quantity')} * {clean_number('market_price')} - {clean_number('estimated_current_outstanding_value')} AS outstanding_diff,
      {clean_number('available_quantity')} * {clean_number('market_price')} - {clean_number('estimated_current_available_value')} AS available_diff
    FROM share_plan_statement t JOIN ({DELIVERIES}) m USING (delivery_id) WHERE NOT m.is_replay
  ) WHERE abs(outstanding_diff) > 0.01 OR abs(available_diff) > 0.01
"""

SHARE_PLAN_VESTING_SCHEDULE = f"""
  SELECT customer_id, instrument, month, sum(q) AS units_vesting, count(*) AS allocations FROM (
    SELECT CAST(m.customer_id AS BIGINT) AS customer_id, {trim_ws('instrument')} AS instrument,
      date_trunc('month', {uk_date('available_from')}) AS month, {clean_number('outstanding_quantity')} AS q
    FROM share_plan_statement t JOIN ({DELIVERIES}) m USING (delivery_id)
    WHERE NOT m.is_replay {_LATEST_SHARE_PLAN}
  ) WHERE month IS NOT NULL AND q IS NOT NULL GROUP BY ALL
"""

# ---------------------------------------------------------------- valuation

VALUATION_MONTH_END = f"""
  WITH l AS (SELECT * FROM ({LEDGER}) x WHERE isin IS NOT NULL),
  d AS (SELECT CAST(last_day(m) AS DATE) AS valuation_date FROM generate_series(DATE '2016-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
  p AS (SELECT kind, customer_id, isin, min(trade_date) AS first_trade FROM l GROUP BY ALL),
  grid AS (SELECT p.kind, p.customer_id, p.isin, d.valuation_date FROM p JOIN d ON d.valuation_date >= p.first_trade),
  pos AS (
    SELECT g.kind, g.customer_id, g.isin, g.valuation_date,
      (SELECT sum(units) FROM l WHERE l.kind = g.kind AND l.customer_id IS NOT DISTINCT FROM g.customer_id AND l.isin = g.isin AND l.trade_date <= g.valuation_date) AS units,
      (SELECT sum(coalesce(amount, 0)) FROM l WHERE l.kind = g.kind AND l.customer_id IS NOT DISTINCT FROM g.customer_id AND l.isin = g.isin AND l.trade_date <= g.valuation_date) AS net_invested
    FROM grid g
  ),
  q AS ({QUOTES_DAILY})
  SELECT pos.kind, pos.customer_id, pos.isin, pos.valuation_date, pos.units, pos.net_invested, q.price_gbp AS price,
    CAST(pos.valuation_date - q.quote_date AS INTEGER) AS quote_age_days, pos.units * q.price_gbp AS value,
    pos.units * q.price_gbp - pos.net_invested AS gain
  FROM pos ASOF LEFT JOIN q ON pos.isin = q.isin AND pos.valuation_date >= q.quote_date
"""

ACCOUNT_VALUE_MONTHLY = f"""
  SELECT kind, customer_id, valuation_date, coalesce(sum(value), 0) AS value, sum(net_invested) AS net_invested,
    count(*) AS holdings, count(*) FILTER (WHERE price IS NULL) AS unpriced, count(*) FILTER (WHERE price IS NULL) = 0 AS complete
  FROM ({VALUATION_MONTH_END}) v GROUP BY ALL
"""

CONCENTRATION_RISK = f"""
  SELECT kind, customer_id, count(*) AS holdings, min(isin) FILTER (WHERE value = mv) AS top_isin,
    max(w) AS top_weight, sum(w * w) AS hhi
  FROM (
    SELECT *, value / sum(value) OVER (PARTITION BY kind, customer_id) AS w, max(value) OVER (PARTITION BY kind, customer_id) AS mv
    FROM ({VALUATION_MONTH_END}) v WHERE valuation_date = DATE '2025-12-31' AND value > 0
  ) GROUP BY ALL
"""

EXECUTIVE_SUMMARY = f"""
  SELECT kind, customer_id, coalesce(sum(value), 0) AS value, sum(net_invested) AS net_invested,
    coalesce(sum(value), 0) - sum(net_invested) AS gain, count(*) FILTER (WHERE price IS NULL) AS unpriced,
    coalesce(list({{'isin': isin, 'value': value}} ORDER BY value DESC, isin) FILTER (WHERE value IS NOT NULL), [])[1:5] AS top_holdings
  FROM ({VALUATION_MONTH_END}) v WHERE valuation_date = DATE '2025-12-31' GROUP BY ALL
"""

ALLOCATION_ROLLUP = f"""
  WITH v AS (
    SELECT v.kind, v.customer_id, coalesce(a.asset_class_nm, 'Unclassified') AS asset_class, v.value
    FROM ({VALUATION_MONTH_END}) v LEFT JOIN ({CURRENT_DIM_ASSET}) a ON a.isin = v.isin
    WHERE v.valuation_date = DATE '2025-12-31' AND v.value IS NOT NULL
  ), l0 AS (SELECT kind, customer_id, asset_class, sum(value) AS value FROM v GROUP BY ALL),
  l1 AS (SELECT kind, customer_id, sum(value) AS value FROM v GROUP BY ALL)
  SELECT l0.kind, l0.customer_id, l0.asset_class, 0 AS level, l0.value, l0.value / nullif(l1.value, 0) AS weight
  FROM l0 JOIN l1 ON l0.kind = l1.kind AND l0.customer_id IS NOT DISTINCT FROM l1.customer_id
  UNION ALL SELECT kind, customer_id, NULL, 1, value, 1.0 FROM l1
  UNION ALL SELECT NULL, NULL, NULL, 2, sum(value), 1.0 FROM v
"""

ACCOUNT_RETURNS_MONTHLY = f"""
  WITH a AS ({ACCOUNT_VALUE_MONTHLY}),
  f AS (SELECT kind, customer_id, trade_date, amount FROM ({LEDGER}) l WHERE amount IS NOT NULL),
  x AS (
    SELECT *, lag(valuation_date) OVER w AS p, lag(value) OVER w AS v_prev, lag(complete) OVER w AS c_prev
    FROM a WINDOW w AS (PARTITION BY kind, customer_id ORDER BY valuation_date)
  )
  SELECT kind, customer_id, valuation_date, value,
    coalesce((SELECT sum(amount) FROM f WHERE f.kind = x.kind AND f.customer_id IS NOT DISTINCT FROM x.customer_id
      AND (x.p IS NULL OR f.trade_date > x.p) AND f.trade_date <= x.valuation_date), 0) AS flows,
    CASE WHEN p IS NOT NULL AND v_prev > 0 AND complete AND c_prev THEN
      (value - coalesce((SELECT sum(amount) FROM f WHERE f.kind = x.kind AND f.customer_id IS NOT DISTINCT FROM x.customer_id
        AND f.trade_date > x.p AND f.trade_date <= x.valuation_date), 0)) / v_prev - 1 END AS r
  FROM x
"""

TIME_WEIGHTED_RETURN = f"""
  SELECT kind, customer_id, CASE WHEN count(r) > 0 THEN product(1 + r) - 1 END AS twr, count(r) AS months,
    min(valuation_date) FILTER (WHERE r IS NOT NULL) AS first_month, max(valuation_date) FILTER (WHERE r IS NOT NULL) AS last_month
  FROM ({ACCOUNT_RETURNS_MONTHLY}) r GROUP BY ALL
"""

RISK_METRICS = f"""
  WITH r AS (SELECT * FROM ({ACCOUNT_RETURNS_MONTHLY}) x WHERE r IS NOT NULL),
  i AS (
    SELECT *, product(1 + r) OVER w AS idx FROM r
    WINDOW w AS (PARTITION BY kind, customer_id ORDER BY valuation_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ), d AS (
    SELECT *, 1 - idx / greatest(1, max(idx) OVER (PARTITION BY kind, customer_id ORDER BY valuation_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS dd FROM i
  )
  SELECT kind, customer_id, count(*) AS months, stddev_samp(r) * sqrt(12) AS volatility, greatest(max(dd), 0) AS max_drawdown,
    -quantile_cont(r, 0.05) AS var_95
  FROM d GROUP BY ALL
"""

PERFORMANCE_REPORT = f"""
  WITH r AS ({ACCOUNT_RETURNS_MONTHLY}),
  y AS (
    SELECT kind, customer_id, CAST(year(valuation_date) AS INTEGER) AS year, arg_max(value, valuation_date) AS closing_value,
      sum(flows) AS net_flows, CASE WHEN count(r) > 0 THEN product(1 + r) FILTER (WHERE r IS NOT NULL) - 1 END AS linked_return
    FROM r GROUP BY ALL
  ),
  dec AS (SELECT kind, customer_id, CAST(year(valuation_date) + 1 AS INTEGER) AS year, value AS opening_value FROM r WHERE month(valuation_date) = 12)
  SELECT y.kind, y.customer_id, y.year, dec.opening_value, y.net_flows,
    y.closing_value - coalesce(dec.opening_value, 0) - y.net_flows AS gain, y.closing_value, y.linked_return
  FROM y LEFT JOIN dec ON dec.kind = y.kind AND dec.customer_id IS NOT DISTINCT FROM y.customer_id AND dec.year = y.year
"""

CUSTOMER_PORTFOLIO_SUMMARY = f"""
  WITH a AS (SELECT * FROM ({ACCOUNT_VALUE_MONTHLY}) x WHERE valuation_date = DATE '2025-12-31'),
  p AS (SELECT customer_id, count(*) AS accounts, list_sort(list_distinct(list(kind))) AS kinds, sum(value) AS value,
    sum(net_invested) AS net_invested FROM a GROUP BY customer_id),
  c AS ({UPSERT_DIM_CUSTOMER})
  SELECT p.customer_id, accounts, kinds, value, net_invested, c.customer_nm, c.segment_nm, c.country_cd
  FROM p LEFT JOIN c ON c.customer_id = p.customer_id
"""

SEGMENT_COUNTRY_CUBE = f"""
  WITH s AS (
    SELECT coalesce(segment_nm, 'Unknown') AS segment_nm, coalesce(country_cd, 'Unknown') AS country_cd, value
    FROM ({CUSTOMER_PORTFOLIO_SUMMARY}) x
  )
  SELECT segment_nm, country_cd, CAST(grouping(segment_nm, country_cd) AS INTEGER) AS "grouping", count(*) AS customers, sum(value) AS value
  FROM s GROUP BY CUBE (segment_nm, country_cd)
"""

PORTFOLIO_REBALANCE_DRIFT = f"""
  WITH v AS ({VALUATION_MONTH_END}),
  acct AS (SELECT kind, customer_id, valuation_date, count(*) FILTER (WHERE price IS NULL) = 0 AS complete FROM v GROUP BY ALL),
  w AS (
    SELECT kind, customer_id, valuation_date, isin, value / sum(value) OVER (PARTITION BY kind, customer_id, valuation_date) AS w
    FROM v WHERE value IS NOT NULL
  ),
  base_date AS (SELECT kind, customer_id, min(valuation_date) AS bd FROM acct WHERE complete GROUP BY ALL),
  base AS (SELECT w.kind, w.customer_id, w.isin, w.w FROM w JOIN base_date b ON b.kind = w.kind AND b.customer_id IS NOT DISTINCT FROM w.customer_id AND w.valuation_date = b.bd),
  later AS (SELECT a.kind, a.customer_id, a.valuation_date FROM acct a JOIN base_date b ON b.kind = a.kind AND b.customer_id IS NOT DISTINCT FROM a.customer_id WHERE a.complete AND a.valuation_date > b.bd),
  pairs AS (
    SELECT l.kind, l.customer_id, l.valuation_date, coalesce(n.isin, b.isin) AS isin, coalesce(n.w, 0) AS wn, coalesce(b.w, 0) AS wb
    FROM later l
    JOIN (SELECT * FROM w) n ON n.kind = l.kind AND n.customer_id IS NOT DISTINCT FROM l.customer_id AND n.valuation_date = l.valuation_date
    FULL OUTER JOIN base b ON b.kind = n.kind AND b.customer_id IS NOT DISTINCT FROM n.customer_id AND b.isin = n.isin
  )
  SELECT l.kind, l.customer_id, l.valuation_date,
    0.5 * (coalesce((SELECT sum(abs(n.w - coalesce(b.w, 0))) FROM w n LEFT JOIN base b ON b.kind = n.kind AND b.customer_id IS NOT DISTINCT FROM n.customer_id AND b.isin = n.isin
                      WHERE n.kind = l.kind AND n.customer_id IS NOT DISTINCT FROM l.customer_id AND n.valuation_date = l.valuation_date), 0)
         + coalesce((SELECT sum(b.w) FROM base b WHERE b.kind = l.kind AND b.customer_id IS NOT DISTINCT FROM l.customer_id
                      AND b.isin NOT IN (SELECT n.isin FROM w n WHERE n.kind = l.kind AND n.customer_id IS NOT DISTINCT FROM l.customer_id AND n.valuation_date = l.valuation_date)), 0)) AS drift
  FROM later l
"""

DAILY_ASSETS_UNDER_MANAGEMENT = f"""
  WITH l AS (SELECT * FROM ({LEDGER}) x WHERE isin IS NOT NULL),
  days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d) WHERE dayofweek(d) BETWEEN 1 AND 5),
  pos AS (SELECT kind, customer_id, isin, min(trade_date) AS first_trade FROM l GROUP BY ALL),
  iu AS (SELECT isin, trade_date, sum(units) AS u FROM l GROUP BY ALL),
  q AS ({QUOTES_DAILY}),
  per_isin AS (
    SELECT d.day, i.isin,
      (SELECT sum(u) FROM iu WHERE iu.isin = i.isin AND iu.trade_date <= d.day) AS units,
      (SELECT count(*) FROM pos WHERE pos.isin = i.isin AND pos.first_trade <= d.day) AS positions
    FROM days d, (SELECT DISTINCT isin FROM pos) i
  ),
  priced AS (SELECT p.*, q.price_gbp FROM per_isin p ASOF LEFT JOIN q ON p.isin = q.isin AND p.day >= q.quote_date WHERE p.positions > 0),
  acc AS (SELECT d.day, (SELECT count(DISTINCT (kind, customer_id)) FROM pos WHERE pos.first_trade <= d.day) AS accounts FROM days d)
  SELECT acc.day, coalesce((SELECT sum(units * price_gbp) FROM priced WHERE priced.day = acc.day AND price_gbp IS NOT NULL), 0) AS aum,
    acc.accounts, coalesce((SELECT sum(positions) FROM priced WHERE priced.day = acc.day AND price_gbp IS NULL), 0) AS unpriced
  FROM acc
"""

TRADE_LEDGER_ENRICHMENT = f"""
  SELECT l.kind, l.customer_id, l.trade_date, l.isin, l.units, l.price, l.amount, h.asset_class_nm, h.asset_type_nm,
    q.price_gbp AS quote_price, l.price - q.price_gbp AS price_diff
  FROM ({LEDGER}) l
  LEFT JOIN ({SCD2_DIM_ASSET}) h ON h.isin = l.isin AND l.trade_date >= h.valid_from AND (h.valid_to IS NULL OR l.trade_date < h.valid_to)
  LEFT JOIN ({QUOTES_DAILY}) q ON q.isin = l.isin AND q.quote_date = l.trade_date
  WHERE l.isin IS NOT NULL
"""

APPEND_QUOTE_HISTORY = f"""
  SELECT q.quote_date_dt, nullif(q.isin, '') AS isin, {literal_double('q.asset_price_GBP_amt')} AS asset_price_GBP_amt,
    m.landing_file AS load_id, m.landed_ts
  FROM asset_quotations q JOIN ({DELIVERIES}) m USING (delivery_id)
  WHERE NOT m.is_replay AND q.quote_date_dt IS NOT NULL AND q.quote_date_dt <> ''
"""


def _trade_history(feed: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, CAST(m.customer_id AS BIGINT) AS customer_id, t."Date", nullif(t.InvestmentName, '') AS InvestmentName,
      nullif(t.TransactionDetails, '') AS TransactionDetails, {literal_double('t.Quantity')} AS Quantity,
      {literal_double('t.Price')} AS Price, {literal_double('t.Cost')} AS Cost, m.landing_file AS load_id, m.landed_ts
    FROM {feed} t JOIN ({DELIVERIES}) m USING (delivery_id)
    WHERE NOT m.is_replay AND t."Date" IS NOT NULL AND t."Date" <> ''
    """


APPEND_TRADE_HISTORY = f"""
  {_trade_history('isa_transactions_statement')} UNION ALL {_trade_history('pension_transactions_statement')}
"""

# Reference SQL by job name, for the tests.
BY_JOB: dict[str, str] = {
    "standardize_quotations": STANDARDIZE_QUOTATIONS,
    "dedupe_quotations": DEDUPE_QUOTATIONS,
    "upsert_curated_quotes": DEDUPE_QUOTATIONS,
    "orphan_quotes": ORPHAN_QUOTES,
    "quarantine_quote_drift": QUARANTINE_QUOTE_DRIFT,
    "ingest_quotations_by_header": INGEST_QUOTATIONS_BY_HEADER,
    "current_dim_asset": CURRENT_DIM_ASSET,
    "scd2_dim_asset": SCD2_DIM_ASSET,
    "scd2_dim_customer": SCD2_DIM_CUSTOMER,
    "upsert_dim_customer": UPSERT_DIM_CUSTOMER,
    "trade_ledger": TRADE_LEDGER,
    "orphan_trades": ORPHAN_TRADES,
    "resolve_truncated_names": RESOLVE_TRUNCATED_NAMES,
    "holdings_daily": HOLDINGS_DAILY,
    "holdings_current": HOLDINGS_CURRENT,
    "trade_arithmetic_check": TRADE_ARITHMETIC_CHECK,
    "switch_pairs": SWITCH_PAIRS,
    "duplicate_statement_rows": DUPLICATE_STATEMENT_ROWS,
    "standardize_cash_statements": STANDARDIZE_CASH_STATEMENTS,
    "cash_reconciliation": CASH_RECONCILIATION,
    "cash_balance_daily": CASH_BALANCE_DAILY,
    "cash_flow_monthly": CASH_FLOW_MONTHLY,
    "isa_subscriptions_by_tax_year": ISA_SUBSCRIPTIONS_BY_TAX_YEAR,
    "cash_trade_reconciliation": CASH_TRADE_RECONCILIATION,
    "price_resample_monthly": PRICE_RESAMPLE_MONTHLY,
    "price_resample_weekly": PRICE_RESAMPLE_WEEKLY,
    "asset_daily_returns": ASSET_DAILY_RETURNS,
    "rolling_volatility": ROLLING_VOLATILITY,
    "moving_averages": MOVING_AVERAGES,
    "asset_drawdown": ASSET_DRAWDOWN,
    "quote_gaps": QUOTE_GAPS,
    "price_outliers": PRICE_OUTLIERS,
    "top_movers_monthly": TOP_MOVERS_MONTHLY,
    "asset_return_correlation": ASSET_RETURN_CORRELATION,
    "replayed_deliveries": REPLAYED_DELIVERIES,
    "delivery_completeness": DELIVERY_COMPLETENESS,
    "late_deliveries": LATE_DELIVERIES,
    "quality_monitor": QUALITY_MONITOR,
    "statement_coverage": STATEMENT_COVERAGE,
    "share_plan_value_check": SHARE_PLAN_VALUE_CHECK,
    "share_plan_vesting_schedule": SHARE_PLAN_VESTING_SCHEDULE,
    "valuation_month_end": VALUATION_MONTH_END,
    "account_value_monthly": ACCOUNT_VALUE_MONTHLY,
    "allocation_rollup": ALLOCATION_ROLLUP,
    "account_returns_monthly": ACCOUNT_RETURNS_MONTHLY,
    "time_weighted_return": TIME_WEIGHTED_RETURN,
    "risk_metrics": RISK_METRICS,
    "concentration_risk": CONCENTRATION_RISK,
    "executive_summary": EXECUTIVE_SUMMARY,
    "performance_report": PERFORMANCE_REPORT,
    "customer_portfolio_summary": CUSTOMER_PORTFOLIO_SUMMARY,
    "segment_country_cube": SEGMENT_COUNTRY_CUBE,
    "portfolio_rebalance_drift": PORTFOLIO_REBALANCE_DRIFT,
    "daily_assets_under_management": DAILY_ASSETS_UNDER_MANAGEMENT,
    "trade_ledger_enrichment": TRADE_LEDGER_ENRICHMENT,
    "append_quote_history": APPEND_QUOTE_HISTORY,
    "append_trade_history": APPEND_TRADE_HISTORY,
}
