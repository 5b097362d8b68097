"""Reference SQL (DuckDB) for the wealth reports, over the landing tables."""

from __future__ import annotations

from folio.plans.reference_sql import ACCOUNT_VALUE_MONTHLY, CASH_BALANCE_DAILY, CURRENT_DIM_ASSET, LEDGER, QUOTES_DAILY, VALUATION_MONTH_END, trim_ws

RETURN_ATTRIBUTION_YEARLY = f"""
  WITH v AS (
    SELECT kind, customer_id, isin, year(valuation_date) AS year, value FROM ({VALUATION_MONTH_END}) x WHERE month(valuation_date) = 12
  ), f AS (
    SELECT kind, customer_id, isin, year(trade_date) AS year, sum(coalesce(amount, 0)) AS flows, sum(greatest(coalesce(amount, 0), 0)) AS paid_in
    FROM ({LEDGER}) l WHERE isin IS NOT NULL GROUP BY ALL
  ), r AS (
    SELECT v.kind, v.customer_id, v.isin, v.year, v.value AS closing, CASE WHEN o.isin IS NULL THEN 0 ELSE o.value END AS opening,
      coalesce(f.flows, 0) AS flows, coalesce(f.paid_in, 0) AS paid_in
    FROM v LEFT JOIN v o ON o.kind = v.kind AND o.customer_id IS NOT DISTINCT FROM v.customer_id AND o.isin = v.isin AND o.year = v.year - 1
    LEFT JOIN f ON f.kind = v.kind AND f.customer_id IS NOT DISTINCT FROM v.customer_id AND f.isin = v.isin AND f.year = v.year
  ), g AS (SELECT *, closing - opening - flows AS gain FROM r),
  t AS (
    SELECT *, sum(opening + paid_in) OVER w AS capital, count(*) FILTER (WHERE gain IS NULL) OVER w AS unknown
    FROM g WINDOW w AS (PARTITION BY kind, customer_id, year)
  )
  SELECT t.kind, t.customer_id, t.isin, t.year, a.asset_class_nm AS asset_class, round(opening, 2) AS opening_value, round(flows, 2) AS flows,
    round(closing, 2) AS closing_value, round(gain, 2) AS gain, CASE WHEN capital >= 0.01 AND unknown = 0 THEN round(gain / capital, 6) END AS contribution
  FROM t LEFT JOIN ({CURRENT_DIM_ASSET}) a ON a.isin = t.isin
"""

CURRENT_HOLDINGS_RISK = f"""
  WITH q AS (SELECT * FROM ({QUOTES_DAILY}) x),
  d AS (SELECT quote_date AS day, lag(quote_date) OVER (ORDER BY quote_date) AS before
    FROM (SELECT DISTINCT quote_date FROM q WHERE quote_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31') y),
  h AS (SELECT kind, customer_id, isin, value FROM ({VALUATION_MONTH_END}) v WHERE valuation_date = DATE '2025-12-31' AND value IS NOT NULL),
  m AS (SELECT i.isin, d.day, d.before FROM (SELECT DISTINCT isin FROM h) i CROSS JOIN d WHERE d.before IS NOT NULL),
  p AS (SELECT m.isin, m.day, m.before, q.price_gbp AS price FROM m ASOF LEFT JOIN q ON q.isin = m.isin AND q.quote_date <= m.day),
  b AS (SELECT p.*, q.price_gbp AS earlier FROM p ASOF LEFT JOIN q ON q.isin = p.isin AND q.quote_date <= p.before),
  r AS (
    SELECT h.kind, h.customer_id, b.day, sum(h.value * CASE WHEN b.earlier > 0 THEN b.price / b.earlier - 1 ELSE 0 END) AS result
    FROM h JOIN b ON b.isin = h.isin GROUP BY ALL
  ), k AS (SELECT *, row_number() OVER (PARTITION BY kind, customer_id ORDER BY result) AS rank, count(*) OVER (PARTITION BY kind, customer_id) AS n FROM r),
  s AS (
    SELECT kind, customer_id, count(*) AS scenarios, -quantile_cont(result, 0.05) AS var_95, -quantile_cont(result, 0.01) AS var_99,
      -avg(result) FILTER (WHERE rank <= ceil(n / 20)) AS shortfall_95, -min(result) AS worst_loss
    FROM k GROUP BY ALL
  )
  SELECT t.kind, t.customer_id, round(t.value, 2) AS value, coalesce(scenarios, 0) AS scenarios, round(var_95, 2) AS var_95, round(var_99, 2) AS var_99,
    round(shortfall_95, 2) AS shortfall_95, round(worst_loss, 2) AS worst_loss
  FROM (SELECT kind, customer_id, sum(value) AS value FROM h GROUP BY ALL) t LEFT JOIN s ON s.kind = t.kind AND s.customer_id IS NOT DISTINCT FROM t.customer_id
"""

VALUE_BY_TAX_REGIME = f"""
  WITH d AS (SELECT CAST(last_day(m) AS DATE) AS day FROM generate_series(DATE '2016-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
  c AS (
    SELECT d.day, b.kind, b.customer_id, arg_max(b.closing_balance, b.day) AS cash
    FROM d JOIN ({CASH_BALANCE_DAILY}) b ON b.day <= d.day GROUP BY ALL
  ), v AS (SELECT valuation_date AS day, kind, customer_id, value, unpriced FROM ({ACCOUNT_VALUE_MONTHLY}) x),
  a AS (
    SELECT day, kind, customer_id, sum(held) AS held, sum(cash) AS cash, sum(unpriced) AS unpriced FROM (
      SELECT day, kind, customer_id, value AS held, 0 AS cash, unpriced FROM v UNION ALL SELECT day, kind, customer_id, 0, cash, 0 FROM c
    ) u GROUP BY ALL
  ), s AS (
    SELECT day, CASE kind WHEN 'isa' THEN 'ISA' WHEN 'pension' THEN 'SIPP' END AS wrapper_type, count(*) AS accounts,
      sum(held) AS held, sum(cash) AS cash, sum(unpriced) AS unpriced FROM a GROUP BY ALL
  ), w AS (SELECT upper({trim_ws('wrapper_type_cd')}) AS t, min(nullif(upper({trim_ws('tax_regime_uk_cd')}), '')) AS regime FROM dim_wrapper GROUP BY ALL),
  x AS (SELECT *, sum(held + cash) OVER (PARTITION BY day) AS everything FROM s)
  SELECT day AS valuation_date, wrapper_type, regime AS tax_regime, accounts, round(held, 2) AS holdings_value, round(cash, 2) AS cash_value,
    round(held + cash, 2) AS total_value, CAST(unpriced AS BIGINT) AS unpriced, (held + cash) / nullif(everything, 0) AS weight
  FROM x LEFT JOIN w ON w.t = x.wrapper_type
"""
