"""What the report queries return, stated as plain SQL (DuckDB dialect).

These statements are an independent statement of each query's result over
the input tables registered as views under their table names. The test suite
runs them next to the Spark jobs and compares the rows. They use the default
parameters: report date 2025-12-31, preset core, selection 'All Portfolios'.
"""

from __future__ import annotations

from tranchebook.config import NULL_TOKENS, RATING_SCALE

_D = "DATE '2025-12-31'"
_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM_RE = r"^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_ATTR_COLS = ("attribute_id", "manager", "issuer_name", "sp_rating", "moody_rating", "fitch_rating",
              "kbra_rating", "dbrs_rating", "wal", "implied_dm", "vintage", "collateral_type",
              "market_price", "issue_date", "par_sub", "next_payment_date", "non_call_date")


def _num(x: str) -> str:
    t = f"regexp_replace({x}, '{_TRIM_RE}', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({x}, '%Y-%m-%d')"
            f" WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({x}, '%m/%d/%Y')"
            f" WHEN regexp_matches({x}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN TRY_STRPTIME({x}, '%m-%d-%Y')"
            f" END)::DATE")


def _nan_null(x: str) -> str:
    # NaN read from Parquet does not satisfy isnan() in DuckDB; its text form does.
    return f"(CASE WHEN CAST({x} AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE {x} END)"


def _grade(x: str) -> str:
    whens = " ".join(
        "WHEN {x} IN ({toks}) THEN '{g}'".format(x=x, g=g, toks=", ".join(f"'{t}'" for t in tokens))
        for g, tokens in RATING_SCALE)
    return f"(CASE {whens} ELSE 'NR' END)"


_TOKENIZED = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _ATTR_COLS)

SCAN_ATTRIBUTES_CTE = f"""
tok AS (SELECT {_TOKENIZED} FROM sec_attributes),
scan AS (
  SELECT attribute_id, manager, issuer_name, sp_rating, moody_rating, fitch_rating, kbra_rating,
         dbrs_rating, wal, {_num('implied_dm')} AS implied_dm, vintage, collateral_type,
         {_num('market_price')} AS market_price, issue_date, {_num('par_sub')} AS par_sub,
         {_date('next_payment_date')} AS next_payment_date, {_date('non_call_date')} AS non_call_date
  FROM tok)"""


def _resolved_cte(trim: bool = False) -> str:
    def r(c):
        inner = f"regexp_replace({c}, '{_TRIM_RE}', '', 'g')" if trim else c
        return f"coalesce({inner}, 'NR') AS {c}"
    filled = ", ".join(r(c) for c in ("sp_rating", "moody_rating", "fitch_rating", "kbra_rating", "dbrs_rating"))
    return f"""
am0 AS (
  SELECT attribute_id, coalesce(manager, 'Unknown') AS manager, issuer_name, {filled},
         wal, implied_dm, vintage, collateral_type, market_price, issue_date, par_sub,
         next_payment_date, non_call_date
  FROM scan WHERE attribute_id IS NOT NULL),
am1 AS (
  SELECT *, CASE WHEN sp_rating <> 'NR' THEN sp_rating WHEN moody_rating <> 'NR' THEN moody_rating
                 WHEN fitch_rating <> 'NR' THEN fitch_rating WHEN kbra_rating <> 'NR' THEN kbra_rating
                 WHEN dbrs_rating <> 'NR' THEN dbrs_rating ELSE 'NR' END AS nrsro_rating,
            CASE WHEN sp_rating <> 'NR' THEN 'SP' WHEN moody_rating <> 'NR' THEN 'Moody''s'
                 WHEN fitch_rating <> 'NR' THEN 'Fitch' WHEN kbra_rating <> 'NR' THEN 'KBRA'
                 WHEN dbrs_rating <> 'NR' THEN 'DBRS' ELSE 'NR' END AS nrsro_agency
  FROM am0),
am AS (SELECT *, {_grade('nrsro_rating')} AS tranche_rating FROM am1)"""


def _scope_cte(preset: str = "core", all_dates: bool = False) -> str:
    date_filter = "TRUE" if all_dates else f"as_of_date = {_D}"
    return f"""
pm AS (SELECT DISTINCT portfolio_code, portfolio_label FROM portfolio_map WHERE preset = '{preset}'),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_num ORDER BY last_update_ts DESC) AS rn
    FROM security_txns WHERE txn_num IS NOT NULL)
  WHERE rn = 1 AND NOT is_canceled),
rtx AS (
  SELECT c.txn_num, c.portfolio_code, c.security_id, c.description, c.coupon_rate, c.trade_date,
         c.settle_date, c.maturity_date, c.quantity, c.price, c.cost_proceeds, pm.portfolio_label,
         CASE c.tran_type WHEN 'MBS PMT' THEN 'Paydown' WHEN 'CALL' THEN 'Call' WHEN 'SELL' THEN 'SELL'
                          WHEN 'BUY' THEN 'BUY' ELSE 'Other' END AS type
  FROM cur c JOIN pm ON c.portfolio_code = pm.portfolio_code),
held AS (
  SELECT * FROM holdings
  WHERE {date_filter} AND portfolio_code IN (SELECT portfolio_code FROM pm)
    AND (market_value IS NULL OR market_value <> 0))"""


def _master_cte() -> str:
    return """
uni AS (SELECT DISTINCT security_id FROM (
    SELECT security_id FROM rtx UNION ALL SELECT security_id FROM held
    UNION ALL SELECT attribute_id FROM scan) WHERE security_id IS NOT NULL),
master AS (
  SELECT DISTINCT u.security_id, am.attribute_id, am.manager, am.issuer_name,
         coalesce(am.sp_rating, 'NR') AS sp_rating, coalesce(am.moody_rating, 'NR') AS moody_rating,
         coalesce(am.fitch_rating, 'NR') AS fitch_rating, coalesce(am.kbra_rating, 'NR') AS kbra_rating,
         coalesce(am.dbrs_rating, 'NR') AS dbrs_rating, am.wal, am.implied_dm, am.vintage,
         am.collateral_type, am.market_price, am.issue_date, am.par_sub, am.next_payment_date,
         am.non_call_date, coalesce(am.nrsro_rating, 'NR') AS nrsro_rating,
         coalesce(am.nrsro_agency, 'NR') AS nrsro_agency, coalesce(am.tranche_rating, 'NR') AS tranche_rating
  FROM uni u LEFT JOIN am ON u.security_id = am.attribute_id)"""


def _bucket(x: str, breaks, labels, missing) -> str:
    whens = " ".join(f"WHEN {x} < {b} THEN '{lab}'" for b, lab in zip(breaks, labels))
    return f"(CASE WHEN {x} IS NULL THEN '{missing}' {whens} ELSE '{labels[-1]}' END)"


_POS_CTE = f"""
pos0 AS (
  SELECT h.as_of_date, h.portfolio_code, h.security_id, h.current_face, h.market_value, h.original_cost,
         h.issuer_name, {_num('h.coupon_rate')} AS coupon_rate, h.description, h.maturity_date,
         {_nan_null('h.spread')} AS spread,
         {_nan_null('h.factor')} AS factor,
         {_nan_null('h.yield_pct')} AS yield_pct,
         pm.portfolio_label, m.attribute_id, m.manager, {_num('m.wal')} AS wal, m.implied_dm, m.vintage,
         m.collateral_type, m.tranche_rating
  FROM held h JOIN pm ON h.portfolio_code = pm.portfolio_code
  LEFT JOIN (SELECT DISTINCT attribute_id, manager, wal, implied_dm, vintage, collateral_type, tranche_rating
             FROM master) m ON h.security_id = m.attribute_id),
pos AS (
  SELECT *, {_bucket('wal', (2, 4, 6, 8, 10), ('0<2', '2<4', '4<6', '6<8', '8<10', '10+'), 'unknown')} AS wal_range,
            {_bucket('coupon_rate', (3, 4, 5, 6, 7), ('0<3', '3<4', '4<5', '5<6', '6<7', '7+'), '0')} AS coupon_range
  FROM pos0)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


_REPORT_CTES = (SCAN_ATTRIBUTES_CTE, _resolved_cte(), _scope_cte(), _master_cte(), _POS_CTE)

_SETTLE = ("CASE WHEN count(settle_date) = 0 THEN NULL ELSE array_to_string(list_transform(list_sort(list_distinct("
           "list(settle_date) FILTER (WHERE settle_date IS NOT NULL))), lambda x: strftime(x, '%m-%d-%Y')), ', ') END")

_TXN_MEASURES = """
meas AS (
  SELECT security_id,
         -sum(CASE WHEN type = 'Paydown' THEN quantity END) AS paydown_face,
         sum(CASE WHEN type = 'SELL' THEN quantity END) AS sale_face,
         sum(CASE WHEN type = 'BUY' THEN quantity END) AS purchase_face
  FROM rtx WHERE security_id IS NOT NULL GROUP BY security_id)"""

SCAN_ATTRIBUTES_SQL = _with(SCAN_ATTRIBUTES_CTE) + "SELECT * FROM scan"

RESOLVE_RATINGS_SQL = _with(SCAN_ATTRIBUTES_CTE, _resolved_cte()) + """
SELECT DISTINCT attribute_id, sp_rating, moody_rating, fitch_rating, kbra_rating, dbrs_rating,
       nrsro_rating, nrsro_agency, tranche_rating FROM am"""

CURRENT_TRANSACTIONS_SQL = _with(_scope_cte()) + """
SELECT txn_num, portfolio_code, security_id, tran_type, description, coupon_rate, trade_date, settle_date,
       maturity_date, quantity, price, cost_proceeds, is_canceled, last_update_ts FROM cur"""

REPORT_TRANSACTIONS_SQL = _with(_scope_cte()) + "SELECT * FROM rtx"

SECURITY_MASTER_SQL = _with(*_REPORT_CTES[:4]) + "SELECT * FROM master"

REPORT_POSITIONS_SQL = _with(*_REPORT_CTES) + "SELECT * EXCLUDE (yield_pct), yield_pct FROM pos"

MANAGER_REPORT_SQL = _with(*_REPORT_CTES[:4]) + \
    "SELECT DISTINCT manager AS manager_name FROM master WHERE manager IS NOT NULL"

PAYDOWN_REPORT_SQL = _with(*_REPORT_CTES[:4], _TXN_MEASURES) + f"""
SELECT g.type, g.security_id, g.description, g.settle_dates, m.issuer AS issuer, m.tranche_rating,
       coalesce(x.paydown_face, 0) AS face_value
FROM (SELECT type, security_id, description, {_SETTLE} AS settle_dates FROM rtx
      WHERE type NOT IN ('SELL', 'BUY') AND security_id IS NOT NULL AND description IS NOT NULL
      GROUP BY type, security_id, description) g
LEFT JOIN (SELECT DISTINCT security_id, issuer_name AS issuer, tranche_rating FROM master) m
  ON g.security_id = m.security_id
LEFT JOIN meas x ON g.security_id = x.security_id"""


def _trade_sql(side: str, price: str, measure: str, placeholder: bool) -> str:
    body = f"""
SELECT g.security_id, g.description, g.trade_date, g.maturity_date, g.{price}, g.settle_dates,
       m.issuer, m.tranche_rating, m.market_price, coalesce(x.{measure}, 0) AS face_value
FROM (SELECT security_id, description, trade_date, maturity_date, price AS {price}, {_SETTLE} AS settle_dates
      FROM rtx WHERE type = '{side}' AND security_id IS NOT NULL AND description IS NOT NULL
        AND trade_date IS NOT NULL AND maturity_date IS NOT NULL AND price IS NOT NULL
      GROUP BY security_id, description, trade_date, maturity_date, price) g
LEFT JOIN (SELECT DISTINCT security_id, issuer_name AS issuer, tranche_rating, market_price FROM master) m
  ON g.security_id = m.security_id
LEFT JOIN meas x ON g.security_id = x.security_id"""
    if not placeholder:
        return _with(*_REPORT_CTES[:4], _TXN_MEASURES) + body
    return _with(*_REPORT_CTES[:4], _TXN_MEASURES, f"rows AS ({body})") + """
SELECT *, false AS is_placeholder FROM rows
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true WHERE NOT EXISTS (SELECT 1 FROM rows)"""


SALE_REPORT_SQL = _trade_sql("SELL", "sale_price", "sale_face", True)
PURCHASE_REPORT_SQL = _trade_sql("BUY", "purchase_price", "purchase_face", False)

HOLDINGS_BY_TRANCHE_SQL = _with(*_REPORT_CTES, """
sums AS (SELECT security_id, sum(current_face) AS cf, sum(market_value) AS mv FROM pos GROUP BY security_id)""",
                                """
rows AS (
  SELECT m.tranche_rating AS section, d.security_id, d.issuer, d.coupon, d.description, d.maturity_date,
         d.spread, d.factor, m.tranche_rating,
         TRY_STRPTIME(regexp_replace(m.issue_date, '\\.0$', ''), '%Y%m%d')::DATE AS issue_date,
         m.market_price, m.nrsro_rating, m.nrsro_agency, m.wal, m.par_sub / 100 AS par_sub, m.implied_dm,
         m.next_payment_date, m.non_call_date, coalesce(s.cf, 0) AS current_face,
         coalesce(s.mv, 0) AS market_value, false AS is_placeholder
  FROM (SELECT DISTINCT security_id, issuer_name AS issuer, coupon_rate AS coupon, description, maturity_date,
               spread, factor FROM pos) d
  JOIN (SELECT DISTINCT security_id, tranche_rating, issue_date, market_price, nrsro_rating, nrsro_agency, wal,
               par_sub, implied_dm, next_payment_date, non_call_date FROM master) m
    ON d.security_id = m.security_id
  LEFT JOIN sums s ON d.security_id = s.security_id)""") + """
SELECT * FROM rows
UNION ALL
SELECT g.grade, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, true
FROM (SELECT unnest(['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC', 'NR']) AS grade) g
WHERE g.grade NOT IN (SELECT section FROM rows)"""

PORTFOLIO_TOTALS_SQL = _with(*_REPORT_CTES, """
u AS (
  SELECT security_id, portfolio_label, current_face AS cf, market_value AS mv, NULL::DECIMAL(20,4) AS pd,
         NULL::DECIMAL(20,4) AS sl, NULL::DECIMAL(20,4) AS pu FROM pos WHERE security_id IS NOT NULL
  UNION ALL
  SELECT security_id, portfolio_label, NULL, NULL, CASE WHEN type = 'Paydown' THEN quantity END,
         CASE WHEN type = 'SELL' THEN quantity END, CASE WHEN type = 'BUY' THEN quantity END
  FROM rtx WHERE security_id IS NOT NULL)""", """
sel AS (SELECT *, portfolio_label AS selection FROM u UNION ALL SELECT *, 'All Portfolios' FROM u)""") + """
SELECT security_id, selection, coalesce(sum(cf), 0) AS current_face, coalesce(sum(mv), 0) AS market_value,
       coalesce(-sum(pd), 0) AS paydown_face, coalesce(sum(sl), 0) AS sale_face,
       coalesce(sum(pu), 0) AS purchase_face
FROM sel GROUP BY security_id, selection"""

_MV0 = "coalesce(sum(market_value), 0)"

LOOKBACK_TRANSACTIONS_SQL = _with(_scope_cte()) + \
    "SELECT * FROM rtx WHERE trade_date BETWEEN DATE '2025-10-31' AND DATE '2025-12-31'"

MONTHLY_ACTIVITY_SQL = _with(_scope_cte()) + """
SELECT date_trunc('month', trade_date)::DATE AS month, portfolio_label, type, count(*) AS transactions,
       sum(quantity) AS quantity, sum(cost_proceeds) AS cost_proceeds
FROM rtx GROUP BY ALL"""

SECURITY_PAYDOWNS_SQL = _with(_scope_cte()) + """
SELECT security_id, date_trunc('month', trade_date)::DATE AS month, -sum(quantity) AS paydown_face,
       count(*) AS paydowns
FROM rtx WHERE type = 'Paydown' AND security_id IS NOT NULL GROUP BY ALL"""

LATE_BOOKINGS_SQL = """
WITH t AS (
  SELECT *, date_trunc('month', trade_date)::DATE AS report_month,
         ((date_trunc('month', trade_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC') AS run_at
  FROM security_txns WHERE trade_date IS NOT NULL)
SELECT txn_num, portfolio_code, security_id, tran_type, trade_date, last_update_ts, is_canceled, report_month,
       floor(epoch_us(last_update_ts) / 86400000000.0 - epoch_us(run_at) / 86400000000.0)::INT AS days_late
FROM t WHERE last_update_ts >= run_at"""

WEIGHTED_COUPON_SQL = _with(_scope_cte()) + """
SELECT type, security_id, description,
       CASE WHEN sum(CASE WHEN coupon_rate IS NOT NULL AND quantity IS NOT NULL THEN quantity END) <> 0
            THEN sum(CASE WHEN coupon_rate IS NOT NULL AND quantity IS NOT NULL THEN coupon_rate * quantity::DOUBLE END)
                 / sum(CASE WHEN coupon_rate IS NOT NULL AND quantity IS NOT NULL THEN quantity END)::DOUBLE END
         AS weighted_coupon
FROM rtx WHERE type NOT IN ('SELL', 'BUY') AND security_id IS NOT NULL AND description IS NOT NULL
GROUP BY ALL"""

TRADE_PROCEEDS_SQL = _with(_scope_cte(), """
u AS (SELECT security_id, portfolio_label AS selection, type, cost_proceeds FROM rtx
      WHERE security_id IS NOT NULL AND type IN ('SELL', 'BUY')
      UNION ALL
      SELECT security_id, 'All Portfolios', type, cost_proceeds FROM rtx
      WHERE security_id IS NOT NULL AND type IN ('SELL', 'BUY'))""") + """
SELECT security_id, selection,
       coalesce(sum(CASE WHEN type = 'SELL' THEN cost_proceeds END), 0) AS sale_proceeds,
       coalesce(sum(CASE WHEN type = 'BUY' THEN cost_proceeds END), 0) AS purchase_proceeds
FROM u GROUP BY ALL"""

AGENCY_USAGE_SQL = _with(*_REPORT_CTES[:4]) + """
SELECT nrsro_agency, tranche_rating, count(DISTINCT security_id) AS securities, count(*) AS rows
FROM master GROUP BY ALL"""

UNMATCHED_SECURITIES_SQL = _with(*_REPORT_CTES[:4]) + """
SELECT u.security_id,
       u.security_id IN (SELECT security_id FROM held WHERE security_id IS NOT NULL) AS in_holdings,
       u.security_id IN (SELECT security_id FROM rtx WHERE security_id IS NOT NULL) AS in_transactions
FROM uni u WHERE u.security_id NOT IN (SELECT attribute_id FROM scan WHERE attribute_id IS NOT NULL)"""

CONCENTRATION_BY_ISSUER_SQL = _with(*_REPORT_CTES) + f"""
SELECT portfolio_label, issuer_name, {_MV0} AS market_value,
       CASE WHEN coalesce(sum(sum(market_value)) OVER (PARTITION BY portfolio_label), 0) <> 0
            THEN {_MV0}::DOUBLE / (sum(sum(market_value)) OVER (PARTITION BY portfolio_label))::DOUBLE END AS share
FROM pos WHERE issuer_name IS NOT NULL GROUP BY portfolio_label, issuer_name"""

TOP_POSITIONS_SQL = _with(*_REPORT_CTES) + f"""
SELECT * FROM (
  SELECT portfolio_label,
         row_number() OVER (PARTITION BY portfolio_label ORDER BY {_MV0} DESC, security_id) AS rank,
         security_id, {_MV0} AS market_value, sum(current_face) AS current_face
  FROM pos WHERE security_id IS NOT NULL GROUP BY portfolio_label, security_id)
WHERE rank <= 10"""

MATURITY_LADDER_SQL = _with(*_REPORT_CTES) + f"""
SELECT portfolio_label, year(maturity_date) AS maturity_year, sum(current_face) AS current_face,
       {_MV0} AS market_value, count(*) AS positions
FROM pos GROUP BY ALL"""


def _upcoming_sql(date_col: str, days_col: str, horizon: int) -> str:
    return _with(*_REPORT_CTES) + f"""
SELECT m.security_id, m.issuer_name, m.tranche_rating, m.{date_col},
       datediff('day', {_D}, m.{date_col}) AS {days_col}, s.current_face
FROM (SELECT DISTINCT security_id, issuer_name, tranche_rating, {date_col} FROM master
      WHERE {date_col} > {_D} AND {date_col} <= {_D} + INTERVAL {horizon} DAY) m
JOIN (SELECT security_id, sum(current_face) AS current_face FROM pos GROUP BY security_id) s
  ON m.security_id = s.security_id"""


CALL_SCHEDULE_SQL = _upcoming_sql("non_call_date", "days_to_call", 90)
PAYMENT_CALENDAR_SQL = _upcoming_sql("next_payment_date", "days_to_payment", 31)

_DIMS = ("wal_range", "coupon_range", "vintage", "collateral_type", "manager", "tranche_rating")
EXPOSURE_SUMMARY_SQL = _with(*_REPORT_CTES, "long AS (" + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, portfolio_label, {d}::VARCHAR AS value, current_face, market_value FROM pos"
    for d in _DIMS) + ")") + f"""
SELECT dimension, portfolio_label, value, sum(current_face) AS current_face, {_MV0} AS market_value,
       count(*) AS positions FROM long GROUP BY ALL
UNION ALL
SELECT dimension, 'All Portfolios', value, sum(current_face), {_MV0}, count(*) FROM long
GROUP BY dimension, value"""


def _wa(m: str) -> str:
    ok = f"{m} IS NOT NULL AND current_face IS NOT NULL"
    return (f"CASE WHEN sum(CASE WHEN {ok} THEN current_face END) <> 0 THEN "
            f"sum(CASE WHEN {ok} THEN {m} * current_face::DOUBLE END) / "
            f"sum(CASE WHEN {ok} THEN current_face END)::DOUBLE END AS wa_{m}")


_WAS = ", ".join(_wa(m) for m in ("coupon_rate", "spread", "wal", "factor"))
WEIGHTED_AVERAGES_SQL = _with(*_REPORT_CTES) + f"""
SELECT portfolio_label, sum(current_face) AS total_face, {_WAS} FROM pos GROUP BY portfolio_label
UNION ALL
SELECT 'All Portfolios', sum(current_face), {_WAS} FROM pos"""

POSITION_CHANGES_SQL = """
WITH r AS (SELECT * FROM holdings WHERE as_of_date IN (DATE '2025-11-30', DATE '2025-12-31')
           AND security_id IS NOT NULL),
g AS (SELECT portfolio_code, security_id,
             coalesce(sum(CASE WHEN as_of_date = DATE '2025-11-30' THEN current_face END), 0) AS face_start,
             coalesce(sum(CASE WHEN as_of_date = DATE '2025-12-31' THEN current_face END), 0) AS face_end,
             bool_or(as_of_date = DATE '2025-11-30') AS on_start, bool_or(as_of_date = DATE '2025-12-31') AS on_end
      FROM r GROUP BY ALL)
SELECT portfolio_code, security_id, face_start, face_end, face_end - face_start AS face_change,
       CASE WHEN NOT on_start THEN 'new' WHEN NOT on_end THEN 'closed' ELSE 'held' END AS status FROM g"""

FEED_EXTRACT_RECONCILIATION_SQL = """
WITH e AS (SELECT portfolio_code, security_id, coalesce(sum(current_face), 0) AS extract_face,
                  coalesce(sum(market_value), 0) AS extract_value
           FROM holdings WHERE as_of_date = DATE '2025-12-31' AND security_id IS NOT NULL GROUP BY ALL),
f AS (SELECT portfolio AS portfolio_code, securityId AS security_id, coalesce(sum(currentFace), 0) AS feed_face,
             coalesce(sum(marketValue), 0) AS feed_value
      FROM position_feed WHERE as_of_date = DATE '2025-12-31' AND securityId IS NOT NULL GROUP BY ALL)
SELECT coalesce(e.portfolio_code, f.portfolio_code) AS portfolio_code,
       coalesce(e.security_id, f.security_id) AS security_id, e.extract_face, e.extract_value, f.feed_face,
       f.feed_value, e.extract_face::DOUBLE - f.feed_face AS face_diff,
       CASE WHEN e.security_id IS NOT NULL AND f.security_id IS NOT NULL THEN 'both'
            WHEN e.security_id IS NOT NULL THEN 'extract_only' ELSE 'feed_only' END AS status
FROM e FULL OUTER JOIN f ON e.portfolio_code = f.portfolio_code AND e.security_id = f.security_id"""

UNMATCHED_REQUESTS_SQL = """
SELECT security_id, count(*) AS requests FROM data_requests
WHERE security_id IS NULL OR security_id NOT IN (
  SELECT securityId FROM position_feed WHERE as_of_date = DATE '2025-12-31' AND securityId IS NOT NULL)
GROUP BY security_id"""

ENRICH_REQUESTS_SQL = """
WITH f AS (SELECT DISTINCT securityId, wal, nextPaymentDate, nextCallDate, dm, marketPrice, portfolioManager,
                  issueDate, sp, moody, fitch, kbra, issuerName
           FROM position_feed WHERE as_of_date = DATE '2025-12-31')
SELECT r.security_id, r.desk, r.request_note, r.requested_on, f.securityId AS feed_security_id, f.wal,
       f.nextPaymentDate AS next_payment_date, f.nextCallDate AS non_call_date,
       CASE WHEN f.securityId IS NOT NULL THEN 0.0 END AS par_sub, f.dm AS implied_dm,
       f.marketPrice AS market_price, upper(coalesce(f.portfolioManager, 'Unknown')) AS manager,
       f.issueDate AS issue_date, coalesce(f.sp, 'NR') AS sp_rating, coalesce(f.moody, 'NR') AS moody_rating,
       coalesce(f.fitch, 'NR') AS fitch_rating, coalesce(f.kbra, 'NR') AS kbra_rating, f.issuerName AS issuer_name
FROM data_requests r LEFT JOIN f ON r.security_id = f.securityId"""

_FEED_GRADE = _grade("CASE WHEN coalesce(sp, 'NR') <> 'NR' THEN sp WHEN coalesce(moody, 'NR') <> 'NR' THEN moody "
                     "WHEN coalesce(fitch, 'NR') <> 'NR' THEN fitch WHEN coalesce(kbra, 'NR') <> 'NR' THEN kbra "
                     "ELSE 'NR' END")
RATING_MIGRATION_SQL = f"""
WITH g AS (SELECT DISTINCT as_of_date, securityId, {_FEED_GRADE} AS grade FROM position_feed
           WHERE as_of_date IN (DATE '2025-06-30', DATE '2025-12-31') AND securityId IS NOT NULL)
SELECT a.grade AS from_grade, b.grade AS to_grade, count(DISTINCT a.securityId) AS securities
FROM g a JOIN g b ON a.securityId = b.securityId
WHERE a.as_of_date = DATE '2025-06-30' AND b.as_of_date = DATE '2025-12-31'
GROUP BY ALL"""


def _reasons(checks: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{code}' END" for code, cond in sorted(checks.items()))
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_HOLDING_COLS = ("as_of_date", "portfolio_code", "security_id", "current_face", "market_value", "original_cost",
                 "issuer_name", "coupon_rate", "description", "maturity_date", "spread", "factor", "yield_pct",
                 "investment_type", "loaded_at")
_TXN_COLS = ("txn_num", "portfolio_code", "security_id", "tran_type", "description", "coupon_rate", "trade_date",
             "settle_date", "maturity_date", "quantity", "price", "cost_proceeds", "is_canceled", "last_update_ts")


def _num_ok(x: str) -> str:
    return f"regexp_matches(regexp_replace({x}, '{_TRIM_RE}', '', 'g'), '{_NUM_RE}')"


VALIDATE_HOLDINGS_SQL = f"""
WITH h AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(_HOLDING_COLS)}) AS copies FROM holdings),
r AS (SELECT {', '.join(_HOLDING_COLS)}, {_reasons({
    'null_security': 'security_id IS NULL',
    'unknown_portfolio': 'portfolio_code IS NULL OR portfolio_code NOT IN (SELECT portfolio_code FROM portfolio_map)',
    'bad_coupon': 'coupon_rate IS NOT NULL AND NOT ' + _num_ok('coupon_rate'),
    'null_value': 'market_value IS NULL',
    'negative_value': 'market_value < 0',
    'late': "epoch_us(loaded_at) - epoch_us(as_of_date::TIMESTAMP AT TIME ZONE 'UTC') > 2 * 86400000000",
    'repeated': 'copies > 1'})} AS reasons FROM h)
SELECT * FROM r WHERE len(reasons) > 0"""

VALIDATE_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(_TXN_COLS)}) AS copies,
                  max(last_update_ts) OVER (PARTITION BY txn_num) AS latest FROM security_txns),
r AS (SELECT {', '.join(_TXN_COLS)}, {_reasons({
    'null_security': 'security_id IS NULL',
    'unknown_type': "tran_type IS NULL OR tran_type NOT IN ('MBS PMT', 'CALL', 'SELL', 'BUY', 'INT', 'FEE', 'MAT')",
    'missing_price': "tran_type IN ('BUY', 'SELL') AND price IS NULL",
    'null_settle': 'settle_date IS NULL',
    'settle_before_trade': 'settle_date < trade_date',
    'unknown_portfolio': 'portfolio_code IS NULL OR portfolio_code NOT IN (SELECT portfolio_code FROM portfolio_map)',
    'superseded': 'last_update_ts < latest',
    'repeated': 'copies > 1'})} AS reasons FROM t)
SELECT * FROM r WHERE len(reasons) > 0"""

_SCALE_TOKENS = ", ".join(f"'{t}'" for grade, ts in RATING_SCALE if grade != "NR" for t in ts)
_T = {c: f"t_{c}" for c in _ATTR_COLS}
_BAD_RATING = " OR ".join(f"({_T[c]} IS NOT NULL AND {_T[c]} <> 'NR' AND {_T[c]} NOT IN ({_SCALE_TOKENS}))"
                          for c in ("sp_rating", "moody_rating", "fitch_rating", "kbra_rating", "dbrs_rating"))
_TOK_COLS = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS t_{c}" for c in _ATTR_COLS)
_ALL_T = ", ".join(_T[c] for c in _ATTR_COLS)
_ALL_T_A = ", ".join("a." + _T[c] for c in _ATTR_COLS)

VALIDATE_ATTRIBUTES_SQL = f"""
WITH a AS (SELECT *, {_TOK_COLS} FROM sec_attributes),
v AS (SELECT t_attribute_id, count(*) AS versions FROM (SELECT DISTINCT {_ALL_T} FROM a
      WHERE t_attribute_id IS NOT NULL) GROUP BY t_attribute_id),
c AS (SELECT a.*, count(*) OVER (PARTITION BY {_ALL_T_A}) AS copies, v.versions
      FROM a LEFT JOIN v ON a.t_attribute_id = v.t_attribute_id),
r AS (SELECT {', '.join(_ATTR_COLS)}, {_reasons({
    'null_id': 't_attribute_id IS NULL',
    'bad_wal': 't_wal IS NOT NULL AND NOT ' + _num_ok('t_wal'),
    'unknown_rating': _BAD_RATING,
    'bad_issue_date': "t_issue_date IS NOT NULL AND NOT (regexp_matches(t_issue_date, '^[0-9]{8}(\\.0)?$') "
                      "AND TRY_STRPTIME(left(t_issue_date, 8), '%Y%m%d') IS NOT NULL)",
    'bad_date': f"(t_next_payment_date IS NOT NULL AND {_date('t_next_payment_date')} IS NULL) OR "
                f"(t_non_call_date IS NOT NULL AND {_date('t_non_call_date')} IS NULL)",
    'conflict': 'versions > 1',
    'repeated': 'copies > 1'})} AS reasons FROM c)
SELECT * FROM r WHERE len(reasons) > 0"""

_ATTR_GRADE = _grade("CASE WHEN coalesce(sp_rating, 'NR') <> 'NR' THEN sp_rating "
                     "WHEN coalesce(moody_rating, 'NR') <> 'NR' THEN moody_rating "
                     "WHEN coalesce(fitch_rating, 'NR') <> 'NR' THEN fitch_rating "
                     "WHEN coalesce(kbra_rating, 'NR') <> 'NR' THEN kbra_rating ELSE 'NR' END")
RATING_BREAKS_SQL = _with(SCAN_ATTRIBUTES_CTE) + f"""
, a AS (SELECT DISTINCT attribute_id AS security_id, {_ATTR_GRADE} AS attribute_grade FROM scan
        WHERE attribute_id IS NOT NULL),
f AS (SELECT DISTINCT securityId AS security_id, {_FEED_GRADE} AS feed_grade FROM position_feed
      WHERE as_of_date = {_D} AND securityId IS NOT NULL)
SELECT a.security_id, a.attribute_grade, f.feed_grade FROM a JOIN f ON a.security_id = f.security_id
WHERE a.attribute_grade <> f.feed_grade"""


def _trade_body(side: str, price: str, measure: str) -> str:
    return f"""
SELECT g.security_id, g.description, g.trade_date, g.maturity_date, g.{price}, g.settle_dates,
       m.issuer, m.tranche_rating, m.market_price, coalesce(x.{measure}, 0) AS face_value
FROM (SELECT security_id, description, trade_date, maturity_date, price AS {price}, {_SETTLE} AS settle_dates
      FROM rtx WHERE type = '{side}' AND security_id IS NOT NULL AND description IS NOT NULL
        AND trade_date IS NOT NULL AND maturity_date IS NOT NULL AND price IS NOT NULL
      GROUP BY security_id, description, trade_date, maturity_date, price) g
LEFT JOIN (SELECT DISTINCT security_id, issuer_name AS issuer, tranche_rating, market_price FROM master) m
  ON g.security_id = m.security_id
LEFT JOIN meas x ON g.security_id = x.security_id"""


_STACK_COLUMNS = (
    "section", "section_order", "title", "is_placeholder", "manager_name", "type", "security_id", "description",
    "settle_dates", "trade_date", "maturity_date", "sale_price", "purchase_price", "issuer", "tranche_rating",
    "market_price", "face_value", "coupon", "spread", "factor", "issue_date", "nrsro_rating", "nrsro_agency", "wal",
    "par_sub", "implied_dm", "next_payment_date", "non_call_date", "current_face", "market_value")
_GRADE_ORDER = " ".join(f"WHEN '{g}' THEN {i + 5}" for i, (g, _) in enumerate(RATING_SCALE))


def _stacked_sql(paydown_filter: str, sale_placeholder: bool, preset: str = "core", trim: bool = False,
                 scan_cte: str = SCAN_ATTRIBUTES_CTE) -> str:
    sale = ("SELECT *, false AS is_placeholder FROM sale_rows UNION ALL BY NAME "
            "SELECT true AS is_placeholder WHERE NOT EXISTS (SELECT 1 FROM sale_rows)"
            if sale_placeholder else "SELECT *, false AS is_placeholder FROM sale_rows")
    ctes = (scan_cte, _resolved_cte(trim), _scope_cte(preset), _master_cte(), _POS_CTE)
    return _with(*ctes, _TXN_MEASURES, """
sums AS (SELECT security_id, sum(current_face) AS cf, sum(market_value) AS mv FROM pos GROUP BY security_id)""", f"""
mgr AS (SELECT DISTINCT manager AS manager_name FROM master WHERE manager IS NOT NULL),
pd AS (
  SELECT g.type, g.security_id, g.description, g.settle_dates, m.issuer, m.tranche_rating,
         coalesce(x.paydown_face, 0) AS face_value
  FROM (SELECT type, security_id, description, {_SETTLE} AS settle_dates FROM rtx
        WHERE {paydown_filter} AND security_id IS NOT NULL AND description IS NOT NULL
        GROUP BY type, security_id, description) g
  LEFT JOIN (SELECT DISTINCT security_id, issuer_name AS issuer, tranche_rating FROM master) m
    ON g.security_id = m.security_id
  LEFT JOIN meas x ON g.security_id = x.security_id),
sale_rows AS ({_trade_body('SELL', 'sale_price', 'sale_face')}),
sale AS ({sale}),
buy AS ({_trade_body('BUY', 'purchase_price', 'purchase_face')}),
hrows AS (
  SELECT m.tranche_rating AS section, d.security_id, d.issuer, d.coupon, d.description, d.maturity_date,
         d.spread, d.factor, m.tranche_rating,
         TRY_STRPTIME(regexp_replace(m.issue_date, '\\.0$', ''), '%Y%m%d')::DATE AS issue_date,
         m.market_price, m.nrsro_rating, m.nrsro_agency, m.wal, m.par_sub / 100 AS par_sub, m.implied_dm,
         m.next_payment_date, m.non_call_date, coalesce(s.cf, 0) AS current_face,
         coalesce(s.mv, 0) AS market_value, false AS is_placeholder
  FROM (SELECT DISTINCT security_id, issuer_name AS issuer, coupon_rate AS coupon, description, maturity_date,
               spread, factor FROM pos) d
  JOIN (SELECT DISTINCT security_id, tranche_rating, issue_date, market_price, nrsro_rating, nrsro_agency, wal,
               par_sub, implied_dm, next_payment_date, non_call_date FROM master) m
    ON d.security_id = m.security_id
  LEFT JOIN sums s ON d.security_id = s.security_id),
hold AS (
  SELECT * FROM hrows
  UNION ALL BY NAME
  SELECT g.grade AS section, true AS is_placeholder
  FROM (SELECT unnest(['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC', 'NR']) AS grade) g
  WHERE g.grade NOT IN (SELECT section FROM hrows)),
stacked AS (
  SELECT 'manager' AS section, 1 AS section_order, NULL AS title, false AS is_placeholder, * FROM mgr
  UNION ALL BY NAME
  SELECT 'paydown' AS section, 2 AS section_order, 'Maturity/Paydown/Redemption/Call Report' AS title,
         false AS is_placeholder, * FROM pd
  UNION ALL BY NAME
  SELECT 'sale' AS section, 3 AS section_order, 'Sale Transactions' AS title, * FROM sale
  UNION ALL BY NAME
  SELECT 'purchase' AS section, 4 AS section_order, 'Purchase Transaction Report' AS title,
         false AS is_placeholder, * FROM buy
  UNION ALL BY NAME
  SELECT CASE section {_GRADE_ORDER} END AS section_order, 'CLO/ABS Debt - ' || section AS title, *
  FROM hold)""") + f"SELECT {', '.join(_STACK_COLUMNS)} FROM stacked"


PORTFOLIO_REPORT_CORE_SQL = _stacked_sql("type NOT IN ('SELL', 'BUY')", True)
PORTFOLIO_REPORT_WIDE_SQL = _stacked_sql("type NOT IN ('SELL', 'BUY')", True, preset="wide")
PORTFOLIO_REPORT_DATED_SQL = _stacked_sql("type IN ('Paydown', 'Call')", False, preset="dated", trim=True)

_FEED_SCAN_CTE = f"""
enriched AS ({ENRICH_REQUESTS_SQL.strip()}),
scan AS (
  SELECT security_id AS attribute_id, manager, issuer_name, sp_rating, moody_rating, fitch_rating, kbra_rating,
         NULL::VARCHAR AS dbrs_rating, CAST(wal AS VARCHAR) AS wal, implied_dm, NULL::VARCHAR AS vintage,
         NULL::VARCHAR AS collateral_type, market_price, issue_date, par_sub,
         TRY_CAST(left(next_payment_date, 10) AS DATE) AS next_payment_date,
         TRY_CAST(left(non_call_date, 10) AS DATE) AS non_call_date
  FROM enriched)"""
REPORT_FROM_FEED_SQL = _stacked_sql("type NOT IN ('SELL', 'BUY')", True, scan_cte=_FEED_SCAN_CTE)

_HISTORY_CTES = (SCAN_ATTRIBUTES_CTE, _resolved_cte(), _scope_cte(all_dates=True), _master_cte(), _POS_CTE)
BACKFILL_POSITIONS_SQL = _with(*_HISTORY_CTES) + "SELECT * EXCLUDE (yield_pct), yield_pct FROM pos"
HOLDINGS_HISTORY_SQL = _with(*_HISTORY_CTES) + f"""
SELECT as_of_date, portfolio_label, tranche_rating, sum(current_face) AS current_face, {_MV0} AS market_value,
       count(*) AS positions, count(DISTINCT security_id) AS securities
FROM pos GROUP BY ALL"""

_PAYLOAD_REASON = """CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
            WHEN NOT json_valid(body) THEN 'parse'
            WHEN json_type(body) <> 'OBJECT'
              OR coalesce(json_type(body, CASE endpoint WHEN 'Positions' THEN '$.positions'
                                                        WHEN 'BasisTransactions' THEN '$.basisTransactions' END),
                          '') <> 'ARRAY' THEN 'missing_key' END"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT payload_id, endpoint, request_to, http_status, reason FROM (
  SELECT *, {_PAYLOAD_REASON} AS reason FROM feed_payloads) WHERE reason IS NOT NULL"""


def _records_sql(endpoint: str, key: str, keep: str, fields: str) -> str:
    kept = ", ".join(k.split(" AS ")[-1] for k in keep.split(", "))
    return f"""
WITH usable AS (SELECT * FROM feed_payloads WHERE endpoint = '{endpoint}' AND ({_PAYLOAD_REASON}) IS NULL),
recs AS (SELECT {keep}, unnest(CAST(json_extract(body, '$.{key}') AS JSON[])) AS rec FROM usable)
SELECT {kept}, {fields} FROM recs"""


def _jtext(name: str) -> str:
    return f"rec ->> '{name}' AS {name}"


def _jnum(name: str, kind: str = "DOUBLE") -> str:
    return f"CAST(rec ->> '{name}' AS {kind}) AS {name}"


def _jdate(name: str) -> str:
    return f"CAST(left(rec ->> '{name}', 10) AS DATE) AS {name}"


SCAN_POSITION_PAYLOADS_SQL = _records_sql(
    "Positions", "positions", "payload_id, request_to AS as_of_date",
    ", ".join([_jtext("portfolio"), _jtext("securityId"), _jnum("currentFace"), _jnum("marketValue"), _jnum("wal"),
               _jtext("nextPaymentDate"), _jtext("nextCallDate"), _jnum("dm"), _jnum("marketPrice"),
               _jtext("portfolioManager"), _jtext("issueDate"), _jtext("sp"), _jtext("moody"), _jtext("fitch"),
               _jtext("kbra"), _jtext("issuerName")]))

SCAN_TXN_PAYLOADS_SQL = _records_sql(
    "BasisTransactions", "basisTransactions", "payload_id, request_from, request_to",
    ", ".join([_jnum("txnNum", "BIGINT"), _jtext("profitCenterCode"), _jtext("transactionType"),
               _jtext("securityId"), _jtext("securityDesc"), _jdate("tradeDate"), _jdate("settleDate"),
               _jdate("maturityDate"), _jnum("quantity"), _jnum("tradePrice"), _jnum("costProceeds"),
               _jnum("couponRate"), _jnum("isCanceled", "BOOLEAN"),
               "CAST(rec ->> 'lastUpdateDateTime' AS TIMESTAMP) AS lastUpdateDateTime",
               _jtext("currType"), _jtext("custodianAbbr"), _jtext("lotName")]))

API_TRANSACTIONS_SQL = f"""
WITH t AS ({SCAN_TXN_PAYLOADS_SQL.strip()}),
pm AS (SELECT DISTINCT portfolio_code, portfolio_label FROM portfolio_map WHERE preset = 'core')
SELECT profitCenterCode AS portfolio_code, transactionType AS tran_type, securityId AS security_id,
       securityDesc AS description, tradeDate AS trade_date, settleDate AS settle_date,
       maturityDate AS maturity_date, CAST(quantity AS DECIMAL(20,4)) AS quantity, tradePrice AS price,
       CAST(costProceeds AS DECIMAL(20,4)) AS cost_proceeds, couponRate AS coupon_rate, pm.portfolio_label
FROM t JOIN pm ON t.profitCenterCode = pm.portfolio_code
WHERE t.request_to = {_D} AND t.tradeDate BETWEEN DATE '2025-10-31' AND {_D}"""


def _differs(c: str) -> str:
    return (f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
            f"THEN '{c}' END")


ATTRIBUTE_CONFLICTS_SQL = _with(SCAN_ATTRIBUTES_CTE) + f"""
, v AS (SELECT *, count(*) AS n FROM scan WHERE attribute_id IS NOT NULL GROUP BY ALL)
SELECT attribute_id, sum(n) AS rows, count(*) AS versions,
       list_filter([{', '.join(_differs(c) for c in _ATTR_COLS)}], lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY attribute_id HAVING count(*) > 1"""

# Streams end in the same tables as their batch counterparts.
STREAM_CURRENT_TRANSACTIONS_SQL = CURRENT_TRANSACTIONS_SQL
STREAM_POSITION_RECORDS_SQL = SCAN_POSITION_PAYLOADS_SQL
STREAM_TXN_RECORDS_SQL = SCAN_TXN_PAYLOADS_SQL
STREAM_LATE_BOOKINGS_SQL = LATE_BOOKINGS_SQL
STREAM_HOLDINGS_LOAD_SQL = f"""
SELECT as_of_date, portfolio_code, security_id, current_face, market_value, original_cost, issuer_name,
       coupon_rate, description, maturity_date, {_nan_null('spread')} AS spread, {_nan_null('factor')} AS factor,
       {_nan_null('yield_pct')} AS yield_pct, investment_type, loaded_at
FROM holdings"""
STREAM_SECURITY_ACTIVITY_SQL = _with(_scope_cte()) + """
SELECT security_id, coalesce(-sum(CASE WHEN type = 'Paydown' THEN quantity END), 0) AS paydown_face,
       coalesce(sum(CASE WHEN type = 'SELL' THEN quantity END), 0) AS sale_face,
       coalesce(sum(CASE WHEN type = 'BUY' THEN quantity END), 0) AS purchase_face
FROM rtx WHERE security_id IS NOT NULL GROUP BY security_id"""


def _stacked_by_date_sql() -> str:
    ctes = (SCAN_ATTRIBUTES_CTE, _resolved_cte(), _scope_cte(all_dates=True), _master_cte(), _POS_CTE)
    single = _stacked_sql("type NOT IN ('SELL', 'BUY')", True)
    activity = single[single.index("mgr AS ("):single.index("hrows AS (")]
    return _with(*ctes, _TXN_MEASURES, """
dates AS (SELECT DISTINCT as_of_date FROM holdings),
sums AS (SELECT as_of_date, security_id, sum(current_face) AS cf, sum(market_value) AS mv FROM pos
         GROUP BY as_of_date, security_id)""", activity + f"""
hrows AS (
  SELECT d.as_of_date, m.tranche_rating AS section, d.security_id, d.issuer, d.coupon, d.description,
         d.maturity_date, d.spread, d.factor, m.tranche_rating,
         TRY_STRPTIME(regexp_replace(m.issue_date, '\\.0$', ''), '%Y%m%d')::DATE AS issue_date,
         m.market_price, m.nrsro_rating, m.nrsro_agency, m.wal, m.par_sub / 100 AS par_sub, m.implied_dm,
         m.next_payment_date, m.non_call_date, coalesce(s.cf, 0) AS current_face,
         coalesce(s.mv, 0) AS market_value, false AS is_placeholder
  FROM (SELECT DISTINCT as_of_date, security_id, issuer_name AS issuer, coupon_rate AS coupon, description,
               maturity_date, spread, factor FROM pos) d
  JOIN (SELECT DISTINCT security_id, tranche_rating, issue_date, market_price, nrsro_rating, nrsro_agency, wal,
               par_sub, implied_dm, next_payment_date, non_call_date FROM master) m
    ON d.security_id = m.security_id
  LEFT JOIN sums s ON d.as_of_date = s.as_of_date AND d.security_id = s.security_id),
hold AS (
  SELECT * FROM hrows
  UNION ALL BY NAME
  SELECT dt.as_of_date, g.grade AS section, true AS is_placeholder
  FROM dates dt CROSS JOIN (SELECT unnest(['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC', 'NR']) AS grade) g
  WHERE NOT EXISTS (SELECT 1 FROM hrows h WHERE h.as_of_date = dt.as_of_date AND h.section = g.grade)),
activity AS (
  SELECT 'manager' AS section, 1 AS section_order, NULL AS title, false AS is_placeholder, * FROM mgr
  UNION ALL BY NAME
  SELECT 'paydown' AS section, 2 AS section_order, 'Maturity/Paydown/Redemption/Call Report' AS title,
         false AS is_placeholder, * FROM pd
  UNION ALL BY NAME
  SELECT 'sale' AS section, 3 AS section_order, 'Sale Transactions' AS title, * FROM sale
  UNION ALL BY NAME
  SELECT 'purchase' AS section, 4 AS section_order, 'Purchase Transaction Report' AS title,
         false AS is_placeholder, * FROM buy),
stacked AS (
  SELECT dt.as_of_date, a.* FROM dates dt CROSS JOIN activity a
  UNION ALL BY NAME
  SELECT CASE section {_GRADE_ORDER} END AS section_order, 'CLO/ABS Debt - ' || section AS title, *
  FROM hold)""") + f"SELECT as_of_date, {', '.join(_STACK_COLUMNS)} FROM stacked"


BACKFILL_REPORTS_SQL = _stacked_by_date_sql()

PAYDOWN_SPEEDS_SQL = _with(*_HISTORY_CTES, """
face AS (SELECT security_id, date_trunc('month', as_of_date + INTERVAL 1 MONTH)::DATE AS month,
                sum(current_face) AS face_start
         FROM held WHERE security_id IS NOT NULL GROUP BY ALL)""", """
paid AS (SELECT security_id, date_trunc('month', trade_date)::DATE AS month, -sum(quantity) AS paydown_face
         FROM rtx WHERE type = 'Paydown' AND security_id IS NOT NULL GROUP BY ALL)""") + """
SELECT h.security_id, h.month, h.face_start, coalesce(p.paydown_face, 0) AS paydown_face,
       CASE WHEN h.face_start <> 0 THEN coalesce(p.paydown_face, 0)::DOUBLE / h.face_start::DOUBLE END AS smm,
       CASE WHEN coalesce(p.paydown_face, 0)::DOUBLE / nullif(h.face_start, 0)::DOUBLE <= 1
            THEN 1 - pow(1 - coalesce(p.paydown_face, 0)::DOUBLE / h.face_start::DOUBLE, 12) END AS cpr
FROM face h LEFT JOIN paid p ON h.security_id = p.security_id AND h.month = p.month"""

_REPORT_COLS = ("section", "section_order", "title", "is_placeholder", "manager_name", "type", "security_id",
                "description", "settle_dates", "trade_date", "maturity_date", "sale_price", "purchase_price", "issuer",
                "tranche_rating", "market_price", "face_value", "coupon", "spread", "factor", "issue_date",
                "nrsro_rating", "nrsro_agency", "wal", "par_sub", "implied_dm", "next_payment_date", "non_call_date",
                "current_face", "market_value")

REPORT_SECTIONS_ORDERED_SQL = f"""
WITH r AS (SELECT {', '.join(_REPORT_COLS)} FROM ({PORTFOLIO_REPORT_CORE_SQL}))
SELECT row_number() OVER (ORDER BY section_order NULLS LAST,
         CASE section WHEN 'manager' THEN manager_name WHEN 'paydown' THEN type WHEN 'purchase' THEN security_id
                      ELSE description END NULLS LAST,
         CASE section WHEN 'paydown' THEN security_id WHEN 'purchase' THEN description END NULLS LAST,
         CASE section WHEN 'paydown' THEN description END NULLS LAST,
         CASE section WHEN 'purchase' THEN trade_date END NULLS LAST,
         CASE section WHEN 'purchase' THEN maturity_date END NULLS LAST,
         CASE section WHEN 'purchase' THEN purchase_price END NULLS LAST,
         {', '.join(f'{c} NULLS LAST' for c in _REPORT_COLS)}) AS display_rank, *
FROM r"""

REPORT_BY_SELECTION_SQL = f"""
WITH r AS (SELECT {', '.join(_REPORT_COLS)} FROM ({PORTFOLIO_REPORT_CORE_SQL})),
totals AS ({PORTFOLIO_TOTALS_SQL}),
selections AS (SELECT 'All Portfolios' AS selection
               UNION SELECT portfolio_label FROM portfolio_map WHERE preset = 'core')
SELECT s.selection, r.* REPLACE (
  CASE WHEN r.face_value IS NOT NULL THEN coalesce(
    CASE r.section WHEN 'paydown' THEN t.paydown_face WHEN 'sale' THEN t.sale_face ELSE t.purchase_face END, 0) END AS face_value,
  CASE WHEN r.current_face IS NOT NULL THEN coalesce(t.current_face, 0) END AS current_face,
  CASE WHEN r.market_value IS NOT NULL THEN coalesce(t.market_value, 0) END AS market_value)
FROM r CROSS JOIN selections s LEFT JOIN totals t ON t.security_id = r.security_id AND t.selection = s.selection"""

CONFORM_TO_LAYOUT_SQL = f"""
SELECT security_id, issuer, description, NULL AS analyst_note, coupon, maturity_date, tranche_rating, market_value,
       current_face
FROM ({HOLDINGS_BY_TRANCHE_SQL})"""

LATEST_FEED_SNAPSHOT_SQL = f"""
WITH usable AS (SELECT * FROM feed_payloads WHERE endpoint = 'Positions' AND ({_PAYLOAD_REASON}) IS NULL),
won AS (SELECT payload_id FROM usable
        QUALIFY row_number() OVER (PARTITION BY request_to ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT * FROM ({SCAN_POSITION_PAYLOADS_SQL}) WHERE payload_id IN (SELECT payload_id FROM won)"""


def _faces_sql(known: str) -> str:
    return f"""
  SELECT security_id, coalesce(-sum(quantity) FILTER (tran_type = 'MBS PMT'), 0) AS paydown_face,
         coalesce(sum(quantity) FILTER (tran_type = 'SELL'), 0) AS sale_face,
         coalesce(sum(quantity) FILTER (tran_type = 'BUY'), 0) AS purchase_face
  FROM (SELECT * FROM security_txns WHERE {known}
        QUALIFY row_number() OVER (PARTITION BY txn_num ORDER BY last_update_ts DESC) = 1)
  WHERE NOT is_canceled AND trade_date <= {_D} AND security_id IS NOT NULL
    AND portfolio_code IN (SELECT portfolio_code FROM portfolio_map WHERE preset = 'core')
  GROUP BY security_id"""


REPORT_RESTATEMENTS_SQL = f"""
WITH old AS ({_faces_sql("last_update_ts < TIMESTAMP '2026-01-02 00:00:00'")}), new AS ({_faces_sql("true")}),
both_states AS (
  SELECT coalesce(old.security_id, new.security_id) AS security_id,
         coalesce(old.paydown_face, 0) AS reported_paydown_face, coalesce(new.paydown_face, 0) AS current_paydown_face,
         coalesce(old.sale_face, 0) AS reported_sale_face, coalesce(new.sale_face, 0) AS current_sale_face,
         coalesce(old.purchase_face, 0) AS reported_purchase_face, coalesce(new.purchase_face, 0) AS current_purchase_face
  FROM old FULL JOIN new ON old.security_id = new.security_id)
SELECT * FROM both_states
WHERE reported_paydown_face <> current_paydown_face OR reported_sale_face <> current_sale_face
   OR reported_purchase_face <> current_purchase_face"""

POSITION_ROLLFORWARD_SQL = f"""
WITH txns AS ({CURRENT_TRANSACTIONS_SQL}),
lines AS (
  SELECT portfolio_code, security_id, CASE WHEN as_of_date < {_D} THEN 's' ELSE 'e' END AS kind, current_face AS face
  FROM holdings WHERE as_of_date IN (DATE '2025-11-30', {_D})
  UNION ALL
  SELECT portfolio_code, security_id, tran_type, quantity FROM txns
  WHERE tran_type IN ('BUY', 'SELL', 'MBS PMT', 'CALL') AND trade_date > DATE '2025-11-30' AND trade_date <= {_D}),
sums AS (
  SELECT portfolio_code, security_id, coalesce(sum(face) FILTER (kind = 's'), 0) AS start_face,
         coalesce(sum(face) FILTER (kind = 'BUY'), 0) AS purchases, coalesce(sum(face) FILTER (kind = 'SELL'), 0) AS sales,
         coalesce(-sum(face) FILTER (kind IN ('MBS PMT', 'CALL')), 0) AS paydowns,
         coalesce(sum(face) FILTER (kind = 'e'), 0) AS end_face
  FROM lines WHERE portfolio_code IS NOT NULL AND security_id IS NOT NULL GROUP BY ALL)
SELECT *, start_face + purchases - sales - paydowns AS expected_face,
       end_face - (start_face + purchases - sales - paydowns) AS unexplained FROM sums"""
