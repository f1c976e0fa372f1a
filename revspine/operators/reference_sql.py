"""Reference SQL (DuckDB) stating what each query returns.

Written the simple way, one row per subscription and day joined by ranges,
so it is independent of the interval form the Spark operators use. Each
statement runs over the raw tables registered as views under their names
(``raw_subscriptions``, ``raw_plans``, ...), with the default as-of day
2025-12-31 and reporting period 2025.
"""



def _cents_ratio(num_cents: str, den: str) -> str:
    """SQL for num_cents / den rounded half away from zero to whole cents, as DECIMAL(18,2) euros.

    Integer arithmetic only: DuckDB divides decimals in floating point, which
    can turn an exact half-cent tie into the cent below.
    """
    return (f"CAST(sign({num_cents}) * ((2 * abs({num_cents}) + ({den})) // (2 * ({den}))) / 100.0 "
            f"AS DECIMAL(18,2))")


_CTES = """
WITH
S AS (
  SELECT subscription_id, customer_id, plan_id, status,
         (start_at AT TIME ZONE 'UTC') AS started_at,
         (canceled_at AT TIME ZONE 'UTC') AS canceled_at_ntz,
         CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS start_date,
         CAST(canceled_at AT TIME ZONE 'UTC' AS DATE) AS cancel_date,
         current_period_start, current_period_end, auto_renew
  FROM raw_subscriptions),
B AS (
  SELECT coalesce(min(start_date), DATE '2025-12-31') AS lo,
         coalesce(max(coalesce(current_period_end, cancel_date, start_date)), DATE '2025-12-31') AS hi
  FROM S),
SPINE AS (
  SELECT CAST(g.generate_series AS DATE) AS date_day
  FROM B, generate_series(CAST(B.lo AS TIMESTAMP), CAST(B.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g
  WHERE B.lo <= B.hi),
COV AS (
  SELECT subscription_id, customer_id, plan_id, status, auto_renew, start_date, cancel_date,
         start_date AS active_from_date,
         coalesce(cancel_date, current_period_end, DATE '2025-12-31') AS active_to_date,
         current_period_start, current_period_end
  FROM S WHERE start_date IS NOT NULL),
EV AS (
  SELECT DISTINCT event_id, (occurred_at AT TIME ZONE 'UTC') AS occurred_at, effective_date, subscription_id,
         customer_id, event_type, old_plan_id, new_plan_id, reason,
         coalesce(effective_date, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS d
  FROM raw_subscription_events),
SP AS (
  SELECT subscription_id, d,
         CASE WHEN event_type IN ('canceled', 'churned') THEN 'canceled' WHEN event_type = 'paused' THEN 'paused'
              WHEN event_type = 'payment_failed' THEN 'delinquent' ELSE 'active' END AS status,
         event_id, 1 AS is_event
  FROM EV WHERE d IS NOT NULL
  UNION ALL
  SELECT subscription_id, start_date, status, NULL, 0 FROM S WHERE start_date IS NOT NULL),
SK AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id, d
                                              ORDER BY is_event DESC, event_id DESC NULLS LAST) AS rn FROM SP)
  WHERE rn = 1),
SSEG AS (
  SELECT k.subscription_id,
         CASE WHEN lead(k.d) OVER w IS NULL AND s.status IS NOT NULL THEN s.status ELSE k.status END AS status,
         k.d AS status_start_date, lead(k.d) OVER w AS status_end_date, k.event_id AS status_event_id
  FROM SK k LEFT JOIN S s ON s.subscription_id = k.subscription_id
  WINDOW w AS (PARTITION BY k.subscription_id ORDER BY k.d)),
SD0 AS (
  SELECT sp.date_day, c.subscription_id, c.customer_id, c.plan_id, g.status,
         row_number() OVER (PARTITION BY c.subscription_id, sp.date_day
                            ORDER BY g.status_event_id DESC NULLS LAST) AS rn
  FROM COV c JOIN SPINE sp ON sp.date_day BETWEEN c.active_from_date AND c.active_to_date
  LEFT JOIN SSEG g ON g.subscription_id = c.subscription_id AND g.status_start_date <= sp.date_day
                  AND (g.status_end_date IS NULL OR sp.date_day < g.status_end_date)),
SD AS (
  SELECT date_day, subscription_id, customer_id, plan_id, coalesce(status, 'active') AS daily_status,
         coalesce(status, 'active') = 'active' AS is_active_day,
         coalesce(status, 'active') = 'active' AS is_billable_day
  FROM SD0 WHERE rn = 1),
PP AS (
  SELECT subscription_id, customer_id, new_plan_id AS plan_id, d, event_type AS change_type,
         event_id AS plan_event_id, CASE WHEN event_type = 'plan_changed' THEN 0 ELSE 1 END AS prio, occurred_at
  FROM EV WHERE event_type IN ('plan_changed', 'created') AND new_plan_id IS NOT NULL AND d IS NOT NULL
  UNION ALL
  SELECT subscription_id, customer_id, plan_id, start_date, 'created', NULL, 2, NULL
  FROM S WHERE start_date IS NOT NULL AND plan_id IS NOT NULL),
PK AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id, d
                 ORDER BY prio, occurred_at ASC NULLS LAST, plan_event_id DESC NULLS LAST) AS rn FROM PP)
  WHERE rn = 1),
PSEG AS (
  SELECT subscription_id, customer_id, plan_id, d AS plan_start_date,
         lead(d) OVER (PARTITION BY subscription_id ORDER BY d) AS plan_end_date, change_type, plan_event_id
  FROM PK),
PD AS (
  SELECT sp.date_day, c.subscription_id, c.customer_id, max(g.plan_id) AS plan_id
  FROM COV c JOIN SPINE sp ON sp.date_day BETWEEN c.active_from_date AND c.active_to_date
  JOIN PSEG g ON g.subscription_id = c.subscription_id AND g.plan_start_date <= sp.date_day
             AND (g.plan_end_date IS NULL OR sp.date_day < g.plan_end_date)
  GROUP BY 1, 2, 3),
PL AS (
  SELECT plan_id, plan_name, currency, billing_period_months, price_per_period, mrr_equivalent, is_active,
         CASE WHEN billing_period_months = 1 THEN 'monthly' WHEN billing_period_months = 12 THEN 'annual'
              ELSE 'other' END AS billing_frequency
  FROM raw_plans),
CMD AS (
  SELECT s.date_day, s.subscription_id, s.customer_id, p.plan_id, pl.plan_name, pl.billing_frequency,
         s.daily_status, s.is_active_day,
         CAST(CASE WHEN s.daily_status = 'active' THEN coalesce(pl.mrr_equivalent, 0) ELSE 0 END AS DECIMAL(18,2)) AS mrr
  FROM SD s JOIN PD p ON p.subscription_id = s.subscription_id AND p.date_day = s.date_day
  LEFT JOIN PL pl ON pl.plan_id = p.plan_id),
FACT AS (SELECT * FROM CMD WHERE mrr >= 0),
CMRR AS (
  SELECT date_day, customer_id, CAST(sum(mrr) AS DECIMAL(18,2)) AS customer_mrr,
         count(DISTINCT subscription_id) AS subscription_count
  FROM FACT GROUP BY 1, 2),
LASTDAY AS (SELECT max(date_day) AS L FROM FACT),
MONTHLY AS (
  SELECT customer_id, CAST(date_trunc('month', date_day) AS DATE) AS month,
         arg_min(customer_mrr, date_day) AS mrr_start, arg_max(customer_mrr, date_day) AS mrr_end
  FROM CMRR GROUP BY 1, 2),
MOV AS (
  SELECT customer_id, month, mrr_start, mrr_end, CAST(mrr_end - mrr_start AS DECIMAL(18,2)) AS mrr_delta,
         CASE WHEN mrr_start = 0 AND mrr_end > 0 THEN 'new' WHEN mrr_start > 0 AND mrr_end = 0 THEN 'churn'
              WHEN mrr_start > 0 AND mrr_end > 0 AND mrr_end > mrr_start THEN 'expansion'
              WHEN mrr_start > 0 AND mrr_end > 0 AND mrr_end < mrr_start THEN 'contraction'
              WHEN mrr_start > 0 AND mrr_end > 0 THEN 'retained' ELSE 'no_mrr' END AS movement_type
  FROM MONTHLY),
CLOSING AS (
  SELECT c.customer_id, CAST(date_trunc('month', c.date_day) AS DATE) AS month, c.customer_mrr AS closing
  FROM CMRR c, LASTDAY
  WHERE c.date_day = least(last_day(c.date_day), LASTDAY.L)),
CSPAN AS (
  SELECT customer_id, CAST(date_trunc('month', min(date_day)) AS DATE) AS m0,
         CAST(date_trunc('month', max(date_day)) AS DATE) AS m1 FROM CMRR GROUP BY 1),
PCGRID AS (
  SELECT s.customer_id, CAST(g.generate_series AS DATE) AS month
  FROM CSPAN s, LASTDAY,
       generate_series(CAST(s.m0 AS TIMESTAMP),
                       CAST(least(s.m1 + INTERVAL 1 MONTH, date_trunc('month', LASTDAY.L)) AS TIMESTAMP),
                       INTERVAL 1 MONTH) AS g),
PCEND AS (
  SELECT g.customer_id, g.month, CAST(coalesce(c.closing, 0) AS DECIMAL(18,2)) AS mrr_end
  FROM PCGRID g LEFT JOIN CLOSING c ON c.customer_id = g.customer_id AND c.month = g.month),
PCMOV0 AS (
  SELECT customer_id, month,
         CAST(coalesce(lag(mrr_end) OVER (PARTITION BY customer_id ORDER BY month), 0) AS DECIMAL(18,2)) AS mrr_start,
         mrr_end
  FROM PCEND),
PCMOV AS (
  SELECT customer_id, month, mrr_start, mrr_end, CAST(mrr_end - mrr_start AS DECIMAL(18,2)) AS mrr_delta,
         CASE WHEN mrr_start = 0 AND mrr_end > 0 THEN 'new' WHEN mrr_start > 0 AND mrr_end = 0 THEN 'churn'
              WHEN mrr_start > 0 AND mrr_end > 0 AND mrr_end > mrr_start THEN 'expansion'
              WHEN mrr_start > 0 AND mrr_end > 0 AND mrr_end < mrr_start THEN 'contraction'
              WHEN mrr_start > 0 AND mrr_end > 0 THEN 'retained' ELSE 'no_mrr' END AS movement_type
  FROM PCMOV0),
INV AS (
  SELECT invoice_id, (issued_at AT TIME ZONE 'UTC') AS issued_at, (paid_at AT TIME ZONE 'UTC') AS paid_at,
         subscription_id, customer_id, status AS invoice_status, currency, invoice_period_start,
         invoice_period_end, total_amount,
         coalesce(status = 'paid', false) AS is_paid, coalesce(status = 'uncollectible', false) AS is_uncollectible,
         CAST(CAST(paid_at AT TIME ZONE 'UTC' AS DATE) - CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
           AS days_to_payment
  FROM raw_invoices),
LINES AS (
  SELECT DISTINCT invoice_line_id, invoice_id, subscription_id, customer_id, plan_id, line_type, amount,
         service_period_start, service_period_end, quantity, description,
         coalesce(line_type = 'recurring_charge', false) AS is_recurring,
         coalesce(line_type IN ('proration_credit', 'proration_charge'), false) AS is_proration,
         coalesce(line_type = 'adjustment', false) AS is_adjustment,
         coalesce(amount < 0, false) AS is_credit
  FROM raw_invoice_lines),
CUST AS (
  SELECT DISTINCT customer_id, customer_name, customer_segment, country,
         (created_at AT TIME ZONE 'UTC') AS created_at, is_test_account
  FROM raw_customers),
FP AS (
  SELECT customer_id, min(paid_at) AS first_paid_at, CAST(min(paid_at) AS DATE) AS first_paid_date,
         CAST(date_trunc('month', CAST(min(paid_at) AS DATE)) AS DATE) AS first_paid_month
  FROM INV WHERE invoice_status = 'paid' AND paid_at IS NOT NULL GROUP BY 1),
DIMC AS (
  SELECT c.*, f.first_paid_date, f.first_paid_month FROM CUST c LEFT JOIN FP f ON f.customer_id = c.customer_id),
TERMLEN AS (
  SELECT plan_id, billing_period_months, price_per_period, mrr_equivalent, plan_name,
         CAST(CASE WHEN billing_period_months = 1 THEN 30 WHEN billing_period_months = 12 THEN 360
              ELSE 30 * billing_period_months END AS INTEGER) AS term_len
  FROM raw_plans),
CHAINS0 AS (
  SELECT c.subscription_id, c.start_date AS chain_start FROM COV c
  UNION
  SELECT c.subscription_id, e.d FROM COV c JOIN EV e ON e.subscription_id = c.subscription_id
  WHERE e.event_type = 'reactivated' AND e.d > c.start_date),
CHAINS AS (
  SELECT h.subscription_id, h.chain_start,
         lead(h.chain_start) OVER (PARTITION BY h.subscription_id ORDER BY h.chain_start) AS next_start,
         c.active_to_date, t.term_len
  FROM CHAINS0 h JOIN COV c ON c.subscription_id = h.subscription_id JOIN TERMLEN t ON t.plan_id = c.plan_id),
TERMS0 AS (
  SELECT subscription_id, CAST(chain_start + CAST(k * term_len AS INTEGER) AS DATE) AS term_start,
         term_len, next_start, active_to_date
  FROM CHAINS, (SELECT unnest(range(0, 2000)) AS k) ks
  WHERE chain_start + CAST(k * term_len AS INTEGER) < active_to_date
    AND (next_start IS NULL OR chain_start + CAST(k * term_len AS INTEGER) < next_start)),
TERMS AS (
  SELECT subscription_id,
         CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY term_start) - 1 AS INTEGER) AS term_index,
         term_start,
         CASE WHEN next_start IS NOT NULL AND next_start < term_start + term_len THEN next_start
              ELSE CAST(term_start + term_len AS DATE) END AS term_end
  FROM TERMS0),
CHANGES AS (
  SELECT e.event_id, e.subscription_id, e.old_plan_id, e.new_plan_id,
         CASE WHEN n.mrr_equivalent > o.mrr_equivalent THEN 'upgrade'
              WHEN n.mrr_equivalent < o.mrr_equivalent THEN 'downgrade' ELSE 'lateral' END AS change_kind,
         CAST(e.occurred_at AS DATE) AS requested_date
  FROM EV e JOIN raw_plans o ON o.plan_id = e.old_plan_id JOIN raw_plans n ON n.plan_id = e.new_plan_id
  WHERE e.event_type = 'plan_changed' AND e.occurred_at IS NOT NULL),
SCHED AS (
  SELECT c.event_id, c.subscription_id, c.old_plan_id, c.new_plan_id, c.change_kind, c.requested_date,
         CASE WHEN c.change_kind = 'downgrade' THEN
           (SELECT t.term_end FROM TERMS t WHERE t.subscription_id = c.subscription_id
             AND t.term_start <= c.requested_date AND c.requested_date < t.term_end)
         ELSE c.requested_date END AS applies_date
  FROM CHANGES c)
"""

STAGE_CUSTOMERS = _CTES + "SELECT * FROM CUST"

STAGE_PLANS = _CTES + "SELECT * FROM PL"

STAGE_SUBSCRIPTIONS = _CTES + """
SELECT subscription_id, customer_id, plan_id, status, (start_at AT TIME ZONE 'UTC') AS started_at,
       (canceled_at AT TIME ZONE 'UTC') AS canceled_at, (pause_start_at AT TIME ZONE 'UTC') AS paused_at,
       (pause_end_at AT TIME ZONE 'UTC') AS resumed_at, current_period_start, current_period_end, auto_renew,
       (created_at AT TIME ZONE 'UTC') AS created_at, coalesce(status = 'canceled', false) AS is_canceled,
       coalesce(status = 'active' AND auto_renew, false) AS is_active_recurring
FROM raw_subscriptions"""

STAGE_EVENTS = _CTES + """
SELECT event_id, occurred_at, effective_date, subscription_id, customer_id, event_type, old_plan_id,
       new_plan_id, reason,
       coalesce(event_type = 'plan_changed' AND new_plan_id IS NOT NULL, false) AS is_plan_change,
       coalesce(event_type IN ('canceled', 'churned'), false) AS is_churn_event,
       coalesce(event_type = 'created', false) AS is_activation_event
FROM EV"""

STAGE_INVOICES = _CTES + "SELECT * FROM INV"

STAGE_INVOICE_LINES = _CTES + "SELECT * FROM LINES"

DATE_SPINE = _CTES + """
SELECT date_day, CAST(date_trunc('month', date_day) AS DATE) AS month_start, last_day(date_day) AS month_end,
       CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month
FROM SPINE"""

COVERAGE_PERIODS = _CTES + "SELECT * FROM COV"

STATUS_SEGMENTS = _CTES + "SELECT * FROM SSEG"

STATUS_DAILY = _CTES + "SELECT * FROM SD"

PLAN_SEGMENTS = _CTES + "SELECT * FROM PSEG"

PLAN_DAILY = _CTES + "SELECT date_day, subscription_id, customer_id, plan_id FROM PD"

CONTRACT_MRR_DAILY = _CTES + "SELECT * FROM FACT"

CUSTOMER_MRR_DAILY = _CTES + """
SELECT date_day, customer_id, customer_mrr, subscription_count, customer_mrr > 0 AS has_positive_mrr FROM CMRR"""

CUSTOMER_MRR_MONTHLY = _CTES + "SELECT * FROM MONTHLY"

MRR_MOVEMENTS = _CTES + "SELECT * FROM MOV"

MRR_MOVEMENTS_PRIOR_CLOSE = _CTES + "SELECT * FROM PCMOV"

FIRST_PAID = _CTES + "SELECT * FROM FP"

ENRICH_INVOICE_LINES = _CTES + """
SELECT l.*, i.invoice_status, i.currency, i.total_amount AS invoice_total_amount, i.issued_at, i.paid_at,
       i.is_paid AS is_paid_invoice, i.is_uncollectible, i.days_to_payment,
       p.plan_name, p.billing_frequency, p.billing_period_months,
       coalesce(l.line_type = 'proration_credit', false) AS is_proration_credit,
       coalesce(l.line_type = 'proration_charge', false) AS is_proration_charge,
       CAST(l.service_period_end - l.service_period_start AS INTEGER) AS service_days,
       l.amount AS net_amount
FROM LINES l LEFT JOIN INV i ON i.invoice_id = l.invoice_id LEFT JOIN PL p ON p.plan_id = l.plan_id"""

DIM_DATE = _CTES + """
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       last_day(date_day) AS month_end_date, CAST(year(date_day) * 100 + month(date_day) AS INTEGER) AS year_month_int,
       strftime(date_day, '%Y-%m') AS month_key
FROM SPINE"""

DIM_CUSTOMER = _CTES + "SELECT * FROM DIMC"

DIM_PLAN = _CTES + "SELECT * FROM PL"

DIM_SUBSCRIPTION = _CTES + """
SELECT subscription_id, customer_id, start_date, cancel_date, auto_renew, plan_id AS current_plan_id,
       current_period_start, current_period_end, status AS current_status
FROM COV"""

FCT_MRR_DAILY = _CTES + """
SELECT date_day, subscription_id, customer_id, plan_id, daily_status, mrr FROM FACT"""

FCT_SUBSCRIPTION_EVENTS = _CTES + """
SELECT event_id, occurred_at, effective_date, subscription_id, customer_id, event_type, old_plan_id,
       new_plan_id, reason FROM EV"""

FCT_INVOICE_LINES = _CTES + """
SELECT l.invoice_line_id, l.invoice_id, l.subscription_id, l.customer_id, l.plan_id, i.issued_at, i.paid_at,
       i.invoice_status, l.line_type, l.amount, l.service_period_start, l.service_period_end,
       i.is_paid AS is_paid_invoice, l.is_proration
FROM LINES l LEFT JOIN INV i ON i.invoice_id = l.invoice_id"""

NORMALIZE_CONTRACT_VALUE = _CTES + """
SELECT s.subscription_id, s.plan_id, p.billing_period_months, p.price_per_period,
       CASE WHEN p.billing_period_months <> 0 THEN """ + _cents_ratio(
    "CAST(p.price_per_period * 100 AS BIGINT)", "p.billing_period_months") + """ END AS monthly_value
FROM raw_subscriptions s LEFT JOIN raw_plans p ON p.plan_id = s.plan_id"""

BILLING_PERIODS = _CTES + "SELECT * FROM TERMS"

UPGRADE_OPTIONS = _CTES + """
SELECT s.subscription_id, s.plan_id AS current_plan_id, o.plan_id AS option_plan_id,
       CAST(o.price_per_period - c.price_per_period AS DECIMAL(18,2)) AS price_delta
FROM raw_subscriptions s JOIN raw_plans c ON c.plan_id = s.plan_id
JOIN raw_plans o ON o.billing_period_months = c.billing_period_months AND o.price_per_period > c.price_per_period"""

SCHEDULE_PLAN_CHANGES = _CTES + "SELECT * FROM SCHED"

PRORATION_LINES = _CTES + """,
UP AS (
  SELECT s.event_id, s.subscription_id, s.old_plan_id, s.new_plan_id, s.applies_date, t.term_end,
         o.price_per_period AS old_price, n.price_per_period AS new_price, o.term_len,
         CAST(t.term_end - s.applies_date AS INTEGER) AS remaining
  FROM SCHED s JOIN TERMLEN o ON o.plan_id = s.old_plan_id JOIN TERMLEN n ON n.plan_id = s.new_plan_id
  JOIN TERMS t ON t.subscription_id = s.subscription_id AND t.term_start <= s.applies_date
              AND s.applies_date < t.term_end
  WHERE s.change_kind = 'upgrade' AND o.billing_period_months = n.billing_period_months)
SELECT event_id, subscription_id, 'proration_credit' AS line_type, old_plan_id AS plan_id,
       -""" + _cents_ratio("CAST(old_price * 100 AS BIGINT) * remaining", "term_len") + """ AS amount,
       applies_date AS service_period_start, term_end AS service_period_end FROM UP
UNION ALL
SELECT event_id, subscription_id, 'proration_charge', new_plan_id,
       """ + _cents_ratio("CAST(new_price * 100 AS BIGINT) * remaining", "term_len") + """,
       applies_date, term_end FROM UP"""

RECURRING_CHARGE_LINES = _CTES + """
SELECT t.subscription_id, t.term_index, g.plan_id, p.price_per_period AS amount, 1 AS quantity,
       t.term_start AS service_period_start, t.term_end AS service_period_end,
       p.plan_name || ' - Recurring' AS description
FROM TERMS t JOIN PSEG g ON g.subscription_id = t.subscription_id AND g.plan_start_date <= t.term_start
                         AND (g.plan_end_date IS NULL OR t.term_start < g.plan_end_date)
JOIN raw_plans p ON p.plan_id = g.plan_id"""

INVOICE_TOTALS = _CTES + """
SELECT invoice_id, count(*) AS line_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
       min(service_period_start) AS invoice_period_start, max(service_period_end) AS invoice_period_end
FROM LINES GROUP BY invoice_id"""

CURRENT_STATE = _CTES + """,
E AS (SELECT * FROM EV WHERE d <= DATE '2025-12-31'),
ST AS (
  SELECT subscription_id,
         CASE WHEN event_type IN ('created', 'resumed', 'reactivated') THEN 'active'
              WHEN event_type = 'paused' THEN 'paused'
              WHEN event_type IN ('canceled', 'churned') THEN 'canceled' END AS status,
         occurred_at,
         row_number() OVER (PARTITION BY subscription_id ORDER BY d DESC, occurred_at DESC NULLS LAST, event_id DESC) AS rn
  FROM E WHERE event_type IN ('created', 'resumed', 'reactivated', 'paused', 'canceled', 'churned')),
PLN AS (
  SELECT subscription_id, new_plan_id AS plan_id,
         row_number() OVER (PARTITION BY subscription_id ORDER BY d DESC, occurred_at DESC NULLS LAST, event_id DESC) AS rn
  FROM E WHERE event_type IN ('created', 'plan_changed') AND new_plan_id IS NOT NULL),
CAN AS (
  SELECT subscription_id, occurred_at,
         row_number() OVER (PARTITION BY subscription_id ORDER BY d DESC, occurred_at DESC NULLS LAST, event_id DESC) AS rn
  FROM E WHERE event_type IN ('canceled', 'churned')),
SUBS AS (SELECT DISTINCT subscription_id FROM E)
SELECT u.subscription_id, st.status, pl.plan_id,
       (SELECT min(occurred_at) FROM E x WHERE x.subscription_id = u.subscription_id AND x.event_type = 'created') AS started_at,
       CASE WHEN st.status = 'canceled' THEN ca.occurred_at END AS canceled_at
FROM SUBS u LEFT JOIN ST st ON st.subscription_id = u.subscription_id AND st.rn = 1
LEFT JOIN PLN pl ON pl.subscription_id = u.subscription_id AND pl.rn = 1
LEFT JOIN CAN ca ON ca.subscription_id = u.subscription_id AND ca.rn = 1"""

MRR_TREND = _CTES + """
SELECT s.date_day, CAST(coalesce(sum(f.mrr), 0) AS DECIMAL(18,2)) AS total_mrr,
       count(DISTINCT CASE WHEN f.daily_status = 'active' THEN f.subscription_id END) AS active_subscriptions,
       count(DISTINCT CASE WHEN f.mrr > 0 THEN f.customer_id END) AS paying_customers
FROM SPINE s LEFT JOIN FACT f ON f.date_day = s.date_day GROUP BY s.date_day"""

MRR_AS_OF = _CTES + """
SELECT c.customer_segment, c.country, CAST(sum(f.mrr) AS DECIMAL(18,2)) AS mrr,
       count(*) FILTER (WHERE f.daily_status = 'active') AS active_subscriptions,
       count(DISTINCT CASE WHEN f.mrr > 0 THEN f.customer_id END) AS paying_customers
FROM FACT f LEFT JOIN DIMC c ON c.customer_id = f.customer_id
WHERE f.date_day = DATE '2025-12-31' GROUP BY 1, 2"""

ACTIVE_DAYS = _CTES + """
SELECT subscription_id, daily_status, count(*) AS days FROM FACT
WHERE date_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2"""

_BRIDGE = """
SELECT month, CAST(sum(mrr_start) AS DECIMAL(18,2)) AS opening_mrr,
       CAST(coalesce(sum(mrr_delta) FILTER (WHERE movement_type = 'new'), 0) AS DECIMAL(18,2)) AS new_mrr,
       CAST(coalesce(sum(mrr_delta) FILTER (WHERE movement_type = 'expansion'), 0) AS DECIMAL(18,2)) AS expansion_mrr,
       CAST(coalesce(sum(mrr_delta) FILTER (WHERE movement_type = 'contraction'), 0) AS DECIMAL(18,2)) AS contraction_mrr,
       CAST(coalesce(sum(mrr_delta) FILTER (WHERE movement_type = 'churn'), 0) AS DECIMAL(18,2)) AS churn_mrr,
       CAST(sum(mrr_end) AS DECIMAL(18,2)) AS closing_mrr
FROM {src} GROUP BY month"""

MRR_BRIDGE = _CTES + _BRIDGE.format(src="MOV")

MRR_BRIDGE_PRIOR_CLOSE = _CTES + _BRIDGE.format(src="PCMOV")

NET_REVENUE_RETENTION = _CTES + """
SELECT month, count(*) FILTER (WHERE mrr_start > 0) AS cohort_customers,
       CAST(coalesce(sum(mrr_start) FILTER (WHERE mrr_start > 0), 0) AS DECIMAL(18,2)) AS start_mrr,
       CAST(coalesce(sum(mrr_end) FILTER (WHERE mrr_start > 0), 0) AS DECIMAL(18,2)) AS end_mrr,
       CAST(sum(mrr_end) FILTER (WHERE mrr_start > 0) AS DOUBLE)
         / nullif(CAST(sum(mrr_start) FILTER (WHERE mrr_start > 0) AS DOUBLE), 0) AS nrr
FROM MOV GROUP BY month"""

CHURN_RATES = _CTES + """
SELECT month, count(*) FILTER (WHERE mrr_start > 0) AS opening_customers,
       count(*) FILTER (WHERE movement_type = 'churn') AS churned_customers,
       CAST(count(*) FILTER (WHERE movement_type = 'churn') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE mrr_start > 0), 0) AS logo_churn_rate,
       CAST(coalesce(sum(mrr_start) FILTER (WHERE mrr_start > 0), 0) AS DECIMAL(18,2)) AS opening_mrr,
       CAST(coalesce(sum(mrr_start) FILTER (WHERE movement_type = 'churn'), 0) AS DECIMAL(18,2)) AS churned_mrr,
       CAST(coalesce(sum(mrr_start) FILTER (WHERE movement_type = 'churn'), 0) AS DOUBLE)
         / nullif(CAST(coalesce(sum(mrr_start) FILTER (WHERE mrr_start > 0), 0) AS DOUBLE), 0) AS revenue_churn_rate
FROM MOV GROUP BY month"""

MONTHLY_SAAS_KPIS = _CTES + """,
BR AS (""" + _BRIDGE.format(src="MOV") + """),
NR AS (SELECT month, CAST(sum(mrr_end) FILTER (WHERE mrr_start > 0) AS DOUBLE)
         / nullif(CAST(sum(mrr_start) FILTER (WHERE mrr_start > 0) AS DOUBLE), 0) AS nrr,
         CAST(count(*) FILTER (WHERE movement_type = 'churn') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE mrr_start > 0), 0) AS logo_churn_rate,
         CAST(coalesce(sum(mrr_start) FILTER (WHERE movement_type = 'churn'), 0) AS DOUBLE)
           / nullif(CAST(coalesce(sum(mrr_start) FILTER (WHERE mrr_start > 0), 0) AS DOUBLE), 0) AS revenue_churn_rate,
         count(*) FILTER (WHERE mrr_end > 0) AS paying_customers
       FROM MOV GROUP BY month)
SELECT BR.*, NR.nrr, NR.logo_churn_rate, NR.revenue_churn_rate, NR.paying_customers
FROM BR JOIN NR ON NR.month = BR.month"""

MRR_BY_SEGMENT_MONTHLY = _CTES + """
SELECT c.month, d.customer_segment, CAST(sum(c.closing) AS DECIMAL(18,2)) AS closing_mrr,
       count(*) FILTER (WHERE c.closing > 0) AS paying_customers
FROM CLOSING c LEFT JOIN DIMC d ON d.customer_id = c.customer_id GROUP BY 1, 2"""

PLAN_MIX = _CTES + """,
PM AS (
  SELECT CAST(date_trunc('month', f.date_day) AS DATE) AS month, f.plan_id, CAST(sum(f.mrr) AS DECIMAL(18,2)) AS closing_mrr
  FROM FACT f, LASTDAY WHERE f.date_day = least(last_day(f.date_day), LASTDAY.L) GROUP BY 1, 2)
SELECT pm.month, pm.plan_id, pl.billing_frequency, pm.closing_mrr,
       CAST(pm.closing_mrr AS DOUBLE) / nullif(CAST(sum(pm.closing_mrr) OVER (PARTITION BY pm.month) AS DOUBLE), 0) AS mrr_share
FROM PM pm LEFT JOIN PL pl ON pl.plan_id = pm.plan_id"""

_COHORT = """,
MEM AS (SELECT f.customer_id, f.first_paid_month AS cohort_month FROM FP f, LASTDAY
        WHERE f.first_paid_month <= date_trunc('month', LASTDAY.L)),
SIZES AS (SELECT cohort_month, count(*) AS cohort_customers FROM MEM GROUP BY 1),
GRID AS (
  SELECT s.cohort_month, CAST(k.k AS INTEGER) AS months_since, s.cohort_customers
  FROM SIZES s, LASTDAY, (SELECT unnest(range(0, 1000)) AS k) k
  WHERE s.cohort_month + to_months(CAST(k.k AS INTEGER)) <= date_trunc('month', LASTDAY.L)),
AGES AS (
  SELECT m.cohort_month,
         CAST(date_diff('month', m.cohort_month, c.month) AS INTEGER) AS months_since,
         count(*) FILTER (WHERE c.closing > 0) AS retained_customers, sum(c.closing) AS closing_mrr
  FROM CLOSING c JOIN MEM m ON m.customer_id = c.customer_id WHERE c.month >= m.cohort_month GROUP BY 1, 2),
CG AS (
  SELECT g.cohort_month, g.months_since, g.cohort_customers, coalesce(a.retained_customers, 0) AS retained_customers,
         CAST(coalesce(a.closing_mrr, 0) AS DECIMAL(18,2)) AS closing_mrr
  FROM GRID g LEFT JOIN AGES a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since)
"""

COHORT_LOGO_RETENTION = _CTES + _COHORT + """
SELECT cohort_month, months_since, cohort_customers, retained_customers,
       CAST(retained_customers AS DOUBLE) / nullif(cohort_customers, 0) AS retention_rate FROM CG"""

COHORT_REVENUE_RETENTION = _CTES + _COHORT + """,
BASE AS (SELECT cohort_month, closing_mrr AS base_mrr FROM CG WHERE months_since = 0)
SELECT g.cohort_month, g.months_since, g.closing_mrr, b.base_mrr,
       CAST(g.closing_mrr AS DOUBLE) / nullif(CAST(b.base_mrr AS DOUBLE), 0) AS revenue_retention
FROM CG g JOIN BASE b ON b.cohort_month = g.cohort_month"""

PRORATION_IMPACT = _CTES + """
SELECT CAST(date_trunc('month', i.issued_at) AS DATE) AS month,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.line_type = 'recurring_charge'), 0) AS DECIMAL(18,2)) AS recurring_amount,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.line_type = 'proration_credit'), 0) AS DECIMAL(18,2)) AS proration_credit_amount,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.line_type = 'proration_charge'), 0) AS DECIMAL(18,2)) AS proration_charge_amount,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.line_type = 'adjustment'), 0) AS DECIMAL(18,2)) AS adjustment_amount,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(18,2)) AS net_amount
FROM LINES l JOIN INV i ON i.invoice_id = l.invoice_id GROUP BY 1"""

BILLING_GAPS = _CTES + """,
GD AS (
  SELECT f.subscription_id, f.date_day FROM FACT f JOIN COV c ON c.subscription_id = f.subscription_id
  WHERE f.daily_status = 'active' AND f.date_day < c.active_to_date
    AND NOT EXISTS (SELECT 1 FROM LINES l WHERE l.subscription_id = f.subscription_id
                    AND l.line_type = 'recurring_charge' AND l.service_period_start <= f.date_day
                    AND f.date_day < l.service_period_end)),
GR AS (SELECT subscription_id, date_day,
              date_day - CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY date_day) AS INTEGER) AS grp
       FROM GD)
SELECT subscription_id, min(date_day) AS gap_start, max(date_day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM GR GROUP BY subscription_id, grp"""

PAYMENT_TIMING = _CTES + """
SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, count(*) AS invoices,
       CAST(coalesce(sum(total_amount) FILTER (WHERE invoice_status = 'paid'), 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(coalesce(sum(total_amount) FILTER (WHERE invoice_status = 'uncollectible'), 0) AS DECIMAL(18,2)) AS uncollectible_amount,
       avg(days_to_payment) FILTER (WHERE invoice_status = 'paid' AND paid_at IS NOT NULL) AS avg_days_to_payment
FROM INV GROUP BY 1"""

PLAN_CHANGE_FLOWS = _CTES + """
SELECT CAST(date_trunc('month', e.d) AS DATE) AS month, e.old_plan_id, e.new_plan_id, count(*) AS changes,
       CAST(sum(n.mrr_equivalent - o.mrr_equivalent) AS DECIMAL(18,2)) AS mrr_effect
FROM EV e LEFT JOIN raw_plans o ON o.plan_id = e.old_plan_id LEFT JOIN raw_plans n ON n.plan_id = e.new_plan_id
WHERE e.event_type = 'plan_changed' AND e.old_plan_id IS NOT NULL AND e.new_plan_id IS NOT NULL AND e.d IS NOT NULL
GROUP BY 1, 2, 3"""

CUSTOMER_REVENUE_SNAPSHOT = _CTES + """
SELECT c.customer_id, c.customer_segment, c.country,
       CAST(coalesce(m.customer_mrr, 0) AS DECIMAL(18,2)) AS current_mrr, coalesce(m.subscription_count, 0) AS subscriptions,
       c.first_paid_date,
       CAST(coalesce((SELECT sum(total_amount) FROM INV i WHERE i.customer_id = c.customer_id AND i.invoice_status = 'paid'), 0) AS DECIMAL(18,2)) AS paid_total,
       CAST(coalesce((SELECT sum(total_amount) FROM INV i WHERE i.customer_id = c.customer_id AND i.invoice_status = 'uncollectible'), 0) AS DECIMAL(18,2)) AS uncollectible_total
FROM DIMC c LEFT JOIN CMRR m ON m.customer_id = c.customer_id AND m.date_day = DATE '2025-12-31'"""

QUICK_RATIO_MONTHLY = _CTES + """,
BR AS (""" + _BRIDGE.format(src="PCMOV") + """)
SELECT month, CAST(new_mrr + expansion_mrr AS DECIMAL(18,2)) AS gained_mrr,
       CAST(-(contraction_mrr + churn_mrr) AS DECIMAL(18,2)) AS lost_mrr,
       CAST(new_mrr + expansion_mrr AS DOUBLE) / nullif(CAST(-(contraction_mrr + churn_mrr) AS DOUBLE), 0) AS quick_ratio
FROM BR"""

DUNNING_RECOVERY = _CTES + """,
FAILS AS (SELECT DISTINCT event_id, subscription_id, d FROM EV WHERE event_type = 'payment_failed' AND d IS NOT NULL),
REC AS (
  SELECT f.event_id, f.d AS fail_day,
         (SELECT min(r.d) FROM EV r WHERE r.subscription_id = f.subscription_id AND r.event_type = 'payment_recovered'
            AND r.d IS NOT NULL AND r.d >= f.d) AS recovered_on
  FROM FAILS f)
SELECT CAST(date_trunc('month', fail_day) AS DATE) AS month, count(*) AS failures, count(recovered_on) AS recovered,
       CAST(count(recovered_on) AS DOUBLE) / count(*) AS recovery_rate,
       avg(CAST(recovered_on - fail_day AS DOUBLE)) AS avg_days_to_recovery
FROM REC GROUP BY 1"""

ARR_BY_FREQUENCY = _CTES + """,
CL AS (SELECT f.date_day, f.mrr, pl.billing_frequency FROM FACT f LEFT JOIN PL pl ON pl.plan_id = f.plan_id, LASTDAY
       WHERE f.date_day = least(last_day(f.date_day), LASTDAY.L))
SELECT CAST(date_trunc('month', date_day) AS DATE) AS month, billing_frequency,
       CAST(sum(mrr) AS DECIMAL(18,2)) AS closing_mrr, CAST(12 * sum(mrr) AS DECIMAL(18,2)) AS arr
FROM CL GROUP BY 1, 2"""

REVENUE_LEAKAGE = _CTES + """,
GD AS (
  SELECT f.subscription_id, f.date_day, f.mrr FROM FACT f JOIN COV c ON c.subscription_id = f.subscription_id
  WHERE f.daily_status = 'active' AND f.date_day < c.active_to_date
    AND NOT EXISTS (SELECT 1 FROM LINES l WHERE l.subscription_id = f.subscription_id
                    AND l.line_type = 'recurring_charge' AND l.service_period_start <= f.date_day
                    AND f.date_day < l.service_period_end))
SELECT subscription_id, CAST(date_trunc('month', date_day) AS DATE) AS month, count(*) AS uncovered_days,
       CAST(((CAST(sum(mrr) * 100 AS BIGINT) * 2 + 30) // 60) / 100.0 AS DECIMAL(18,2)) AS leaked_amount
FROM GD GROUP BY 1, 2"""

MRR_BRIDGE_BY_SEGMENT = _CTES + """
SELECT m.month, c.customer_segment, c.country,
       CAST(sum(m.mrr_start) AS DECIMAL(18,2)) AS opening_mrr,
       CAST(coalesce(sum(m.mrr_delta) FILTER (WHERE m.movement_type = 'new'), 0) AS DECIMAL(18,2)) AS new_mrr,
       CAST(coalesce(sum(m.mrr_delta) FILTER (WHERE m.movement_type = 'expansion'), 0) AS DECIMAL(18,2)) AS expansion_mrr,
       CAST(coalesce(sum(m.mrr_delta) FILTER (WHERE m.movement_type = 'contraction'), 0) AS DECIMAL(18,2)) AS contraction_mrr,
       CAST(coalesce(sum(m.mrr_delta) FILTER (WHERE m.movement_type = 'churn'), 0) AS DECIMAL(18,2)) AS churn_mrr,
       CAST(sum(m.mrr_end) AS DECIMAL(18,2)) AS closing_mrr
FROM PCMOV m LEFT JOIN DIMC c ON c.customer_id = m.customer_id GROUP BY 1, 2, 3"""

SUBSCRIPTION_LIFETIME = _CTES + """
SELECT c.subscription_id, c.customer_id, c.start_date,
       (SELECT count(*) FROM FACT f WHERE f.subscription_id = c.subscription_id AND f.daily_status = 'active') AS active_days,
       (SELECT count(*) FROM FACT f WHERE f.subscription_id = c.subscription_id AND f.daily_status = 'paused') AS paused_days,
       (SELECT count(*) FROM FACT f WHERE f.subscription_id = c.subscription_id AND f.daily_status = 'delinquent') AS delinquent_days,
       (SELECT count(*) FROM FACT f WHERE f.subscription_id = c.subscription_id AND f.daily_status = 'canceled') AS canceled_days,
       CAST(coalesce((SELECT sum(total_amount) FROM INV i WHERE i.subscription_id = c.subscription_id
                      AND i.invoice_status = 'paid'), 0) AS DECIMAL(18,2)) AS paid_total,
       CAST(coalesce((SELECT sum(total_amount) FROM INV i WHERE i.subscription_id = c.subscription_id
                      AND i.invoice_status = 'uncollectible'), 0) AS DECIMAL(18,2)) AS uncollectible_total
FROM COV c"""

CHECK_NOT_NULL = "SELECT * FROM raw_subscriptions WHERE start_at IS NULL"

CHECK_UNIQUE = """
SELECT customer_id AS value, count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

CHECK_UNIQUE_COMBINATION = """
SELECT invoice_id, line_type, count(*) AS n FROM raw_invoice_lines GROUP BY 1, 2 HAVING count(*) > 1"""

_ACCEPTED = "('created', 'canceled', 'paused', 'resumed', 'plan_changed', 'payment_failed', 'payment_recovered', 'reactivated')"

CHECK_ACCEPTED_VALUES = f"""
SELECT event_type AS value, count(*) AS n FROM raw_subscription_events
WHERE event_type IS NOT NULL AND event_type NOT IN {_ACCEPTED} GROUP BY 1"""

CHECK_RELATIONSHIP = """
SELECT e.subscription_id AS value, count(*) AS n FROM raw_subscription_events e
WHERE e.subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_subscriptions s WHERE s.subscription_id = e.subscription_id)
GROUP BY 1"""

CHECK_EXPRESSION = "SELECT * FROM raw_invoices WHERE status = 'paid' AND NOT (paid_at >= issued_at)"

QUALITY_REPORT = f"""
WITH R AS (
  SELECT 'subs_start_not_null' AS rule_id, 'error' AS sev, (SELECT count(*) FROM raw_subscriptions WHERE start_at IS NULL) AS failures
  UNION ALL SELECT 'customers_id_unique', 'error', (SELECT count(*) FROM ({CHECK_UNIQUE}))
  UNION ALL SELECT 'event_type_accepted', 'error', (SELECT count(*) FROM ({CHECK_ACCEPTED_VALUES}))
  UNION ALL SELECT 'events_sub_fk', 'error', (SELECT count(*) FROM ({CHECK_RELATIONSHIP}))
  UNION ALL SELECT 'lines_invoice_fk', 'error', (SELECT count(DISTINCT l.invoice_id) FROM raw_invoice_lines l
      WHERE l.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_invoices i WHERE i.invoice_id = l.invoice_id))
  UNION ALL SELECT 'invoice_status_accepted', 'error', (SELECT count(DISTINCT status) FROM raw_invoices
      WHERE status IS NOT NULL AND status NOT IN ('paid', 'uncollectible'))
  UNION ALL SELECT 'paid_after_issue', 'warn', (SELECT count(*) FROM ({CHECK_EXPRESSION}))
  UNION ALL SELECT 'segment_not_null', 'warn', (SELECT count(*) FROM raw_customers WHERE customer_segment IS NULL))
SELECT rule_id, failures, CASE WHEN failures = 0 THEN 'pass' ELSE sev END AS status FROM R"""

AUDIT_INVOICE_TOTALS = _CTES + """,
T AS (SELECT i.invoice_id, i.total_amount AS invoice_total,
             CAST(coalesce((SELECT sum(amount) FROM LINES l WHERE l.invoice_id = i.invoice_id), 0) AS DECIMAL(18,2)) AS lines_total
      FROM INV i WHERE i.total_amount IS NOT NULL)
SELECT invoice_id, invoice_total, lines_total, CAST(invoice_total - lines_total AS DECIMAL(18,2)) AS diff
FROM T WHERE abs(invoice_total - lines_total) > 0.01"""

AUDIT_NEGATIVE_MRR = _CTES + """
SELECT date_day, subscription_id, customer_id, plan_id, daily_status, mrr FROM FACT WHERE mrr < 0"""

AUDIT_PLAN_CHANGE_IDS = _CTES + """
SELECT event_id, subscription_id, customer_id, occurred_at, effective_date, old_plan_id, new_plan_id
FROM EV WHERE event_type = 'plan_changed' AND (old_plan_id IS NULL OR new_plan_id IS NULL)"""

AUDIT_MRR_PRICE = _CTES + """
SELECT f.date_day, f.subscription_id, f.plan_id, f.mrr,
       """ + _cents_ratio("CAST(p.price_per_period * 100 AS BIGINT)", "p.billing_period_months") + """ AS expected_mrr
FROM FACT f JOIN raw_plans p ON p.plan_id = f.plan_id
WHERE f.daily_status = 'active' AND p.billing_period_months IN (1, 12)
  AND abs(CAST(f.mrr * 100 AS BIGINT) * p.billing_period_months - CAST(p.price_per_period * 100 AS BIGINT))
      > p.billing_period_months"""

AUDIT_CANCEL_STOPS_MRR = _CTES + """
SELECT f.date_day, f.subscription_id, s.cancel_date, f.daily_status, f.mrr
FROM FACT f JOIN S s ON s.subscription_id = f.subscription_id
WHERE s.cancel_date IS NOT NULL AND f.mrr > 0 AND f.date_day >= s.cancel_date"""

AUDIT_PRORATION_PAIRS = _CTES + """,
UPG AS (SELECT DISTINCT subscription_id FROM SCHED WHERE change_kind = 'upgrade'),
ST AS (
  SELECT u.subscription_id,
         count(*) FILTER (WHERE l.line_type = 'proration_credit') AS credit_lines,
         count(*) FILTER (WHERE l.line_type = 'proration_charge') AS charge_lines,
         count(*) FILTER (WHERE l.line_type = 'proration_credit' AND l.amount > 0) AS pos_credit,
         count(*) FILTER (WHERE l.line_type = 'proration_charge' AND l.amount < 0) AS neg_charge
  FROM UPG u LEFT JOIN LINES l ON l.subscription_id = u.subscription_id GROUP BY 1),
R AS (
  SELECT subscription_id, credit_lines, charge_lines,
         CASE WHEN credit_lines = 0 THEN 'missing_credit' WHEN charge_lines = 0 THEN 'missing_charge'
              WHEN pos_credit > 0 THEN 'positive_credit' WHEN neg_charge > 0 THEN 'negative_charge' END AS failure_reason
  FROM ST)
SELECT * FROM R WHERE failure_reason IS NOT NULL"""

AUDIT_DOWNGRADE_TIMING = _CTES + """
SELECT s.event_id, f.date_day, f.subscription_id, f.mrr, p.mrr_equivalent AS expected_mrr
FROM SCHED s JOIN raw_plans p ON p.plan_id = s.old_plan_id
JOIN FACT f ON f.subscription_id = s.subscription_id AND f.date_day >= s.requested_date AND f.date_day < s.applies_date
WHERE s.change_kind = 'downgrade' AND s.applies_date IS NOT NULL AND f.daily_status = 'active'
  AND f.mrr <> p.mrr_equivalent"""

_WINDOWS = """,
W AS (
  SELECT o.subscription_id, o.d AS open_day,
         (SELECT min(c.d) FROM EV c WHERE c.subscription_id = o.subscription_id AND c.event_type = '{close}'
            AND c.d IS NOT NULL AND c.d >= o.d) AS close_day
  FROM EV o WHERE o.event_type = '{open}' AND o.d IS NOT NULL)
"""

AUDIT_PAUSE_MRR = _CTES + _WINDOWS.format(open="paused", close="resumed") + """
SELECT DISTINCT f.date_day, f.subscription_id, 'mrr_during_pause' AS failure_reason, f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND f.date_day >= w.open_day
  AND (w.close_day IS NULL OR f.date_day < w.close_day)
WHERE f.mrr > 0
UNION
SELECT f.date_day, f.subscription_id, 'no_mrr_before_pause', f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND f.date_day < w.open_day
WHERE f.daily_status = 'active' AND f.mrr <= 0"""

AUDIT_REACTIVATION_MRR = _CTES + _WINDOWS.format(open="canceled", close="reactivated") + """
SELECT f.date_day, f.subscription_id, 'mrr_while_canceled' AS failure_reason, f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND f.date_day >= w.open_day
  AND (w.close_day IS NULL OR f.date_day < w.close_day)
WHERE f.mrr > 0
UNION
SELECT f.date_day, f.subscription_id, 'no_mrr_before_cancel', f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND f.date_day < w.open_day
WHERE f.daily_status = 'active' AND f.mrr <= 0
UNION
SELECT f.date_day, f.subscription_id, 'no_mrr_after_reactivation', f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND w.close_day IS NOT NULL AND f.date_day >= w.close_day
WHERE f.daily_status = 'active' AND f.mrr <= 0"""

AUDIT_DELINQUENT_MRR = _CTES + _WINDOWS.format(open="payment_failed", close="payment_recovered") + """
SELECT DISTINCT f.date_day, f.subscription_id, f.daily_status, f.mrr
FROM FACT f JOIN W w ON w.subscription_id = f.subscription_id AND f.date_day >= w.open_day
  AND (w.close_day IS NULL OR f.date_day < w.close_day)
WHERE f.mrr > 0"""

RECEIVABLES_AGING = """
WITH I AS (
  SELECT customer_id, total_amount, CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS issued,
         CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS paid
  FROM raw_invoices WHERE status <> 'uncollectible' AND NOT (status = 'paid' AND paid_at IS NULL)),
M AS (
  SELECT CAST(g.generate_series AS DATE) AS month, least(last_day(g.generate_series), DATE '2025-12-31') AS closing
  FROM (SELECT date_trunc('month', min(issued)) AS lo FROM I), generate_series(CAST(lo AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH) AS g),
D AS (
  SELECT month, customer_id, total_amount AS a, closing - issued AS age
  FROM M JOIN I ON issued <= closing AND (paid IS NULL OR paid > closing))
SELECT month, customer_id, count(*) AS unpaid_invoices,
       coalesce(sum(a) FILTER (age <= 30), 0) AS due_0_30, coalesce(sum(a) FILTER (age BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(a) FILTER (age BETWEEN 61 AND 90), 0) AS due_61_90, coalesce(sum(a) FILTER (age > 90), 0) AS due_over_90,
       sum(a) AS total_due
FROM D GROUP BY 1, 2"""

SUBSCRIPTION_SURVIVAL = _CTES + """,
L AS (
  SELECT g.plan_id, c.start_date,
         (SELECT min(x.d) FROM (SELECT subscription_id, d FROM EV WHERE event_type IN ('canceled', 'churned')
                                UNION ALL SELECT subscription_id, cancel_date FROM COV) x
          WHERE x.subscription_id = c.subscription_id AND x.d BETWEEN c.start_date AND DATE '2025-12-31') AS ended_on
  FROM COV c LEFT JOIN PSEG g ON g.subscription_id = c.subscription_id AND g.plan_start_date <= c.start_date
    AND (g.plan_end_date IS NULL OR c.start_date < g.plan_end_date)
  WHERE c.start_date <= DATE '2025-12-31'),
A AS (SELECT plan_id, coalesce(ended_on, DATE '2025-12-31') - start_date AS age_days, ended_on IS NOT NULL AS has_ended FROM L),
K AS (
  SELECT plan_id, age_days, count(*) AS ended,
         (SELECT count(*) FROM A b WHERE b.plan_id IS NOT DISTINCT FROM a.plan_id AND b.age_days >= a.age_days) AS at_risk
  FROM A a WHERE has_ended GROUP BY 1, 2)
SELECT plan_id, age_days, at_risk, ended,
       (SELECT product(1 - j.ended / j.at_risk) FROM K j
        WHERE j.plan_id IS NOT DISTINCT FROM k.plan_id AND j.age_days <= k.age_days) AS survival
FROM K k"""

COMMITTED_MRR_OUTLOOK = _CTES + """,
H AS (
  SELECT f.subscription_id, f.mrr, greatest(DATE '2026-01-01', least(
           coalesce(c.cancel_date, DATE '9999-01-01'), CASE WHEN c.auto_renew THEN DATE '9999-01-01'
           ELSE coalesce(c.current_period_end, DATE '9999-01-01') END)) AS end_day
  FROM FACT f JOIN COV c ON c.subscription_id = f.subscription_id WHERE f.date_day = DATE '2025-12-31' AND f.mrr > 0),
MS AS (
  SELECT CAST(g.generate_series AS DATE) AS month, last_day(g.generate_series) AS closing
  FROM generate_series(TIMESTAMP '2025-12-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g),
V AS (
  SELECT m.month, h.subscription_id, h.end_day <= m.closing AS is_over,
         CASE WHEN h.end_day <= m.closing THEN 0 WHEN count(g.plan_start_date) = 0 THEN h.mrr
              ELSE greatest(coalesce(arg_max(coalesce(p.mrr_equivalent, 0), g.plan_start_date), 0), 0) END AS mrr
  FROM MS m CROSS JOIN H h
  LEFT JOIN PSEG g ON g.subscription_id = h.subscription_id AND g.plan_start_date > DATE '2025-12-31' AND g.plan_start_date <= m.closing
  LEFT JOIN PL p ON p.plan_id = g.plan_id
  GROUP BY m.month, h.subscription_id, h.end_day, m.closing, h.mrr),
C AS (
  SELECT month, is_over, mrr, lag(mrr) OVER (PARTITION BY subscription_id ORDER BY month) AS opening FROM V)
SELECT m.month, coalesce(sum(opening), 0) AS opening_mrr, coalesce(-sum(opening) FILTER (is_over), 0) AS ended_mrr,
       coalesce(sum(mrr - opening) FILTER (NOT is_over), 0) AS plan_change_mrr, coalesce(sum(mrr), 0) AS committed_mrr
FROM MS m LEFT JOIN C c ON c.month = m.month WHERE m.month > DATE '2025-12-31' GROUP BY 1"""

CLOSE_MONTHS = _CTES + """,
X AS (SELECT *, coalesce(CAST(occurred_at AS DATE), effective_date) AS recorded FROM EV WHERE d IS NOT NULL),
MS AS (
  SELECT CAST(g.generate_series AS DATE) AS month, last_day(g.generate_series) AS closing
  FROM (SELECT date_trunc('month', min(d)) AS lo FROM X), generate_series(CAST(lo AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH) AS g),
BOOKS AS (SELECT unnest(['closed', 'restated']) AS book),
SEEN AS (
  SELECT m.month, b.book, x.* FROM MS m CROSS JOIN BOOKS b JOIN X x ON x.d <= m.closing AND (b.book = 'restated' OR x.recorded <= m.closing)),
LS AS (
  SELECT month, book, subscription_id, event_type FROM SEEN
  QUALIFY row_number() OVER (PARTITION BY month, book, subscription_id ORDER BY d DESC, event_id DESC) = 1),
LP AS (
  SELECT month, book, subscription_id, new_plan_id FROM SEEN WHERE event_type IN ('created', 'plan_changed') AND new_plan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, book, subscription_id ORDER BY d DESC, occurred_at DESC NULLS LAST, event_id DESC) = 1),
W AS (
  SELECT s.month, s.subscription_id, s.book,
         CASE WHEN s.event_type IN ('canceled', 'churned', 'paused', 'payment_failed') THEN 0
              ELSE greatest(coalesce(pl.mrr_equivalent, 0), 0) END AS mrr
  FROM LS s LEFT JOIN LP p USING (month, book, subscription_id) LEFT JOIN PL pl ON pl.plan_id = p.new_plan_id),
Y AS (
  SELECT month, subscription_id, coalesce(sum(mrr) FILTER (book = 'closed'), 0) AS c, coalesce(sum(mrr) FILTER (book = 'restated'), 0) AS r
  FROM W GROUP BY 1, 2)
SELECT m.month, coalesce(sum(c), 0) AS closed_mrr, coalesce(sum(r), 0) AS restated_mrr, coalesce(sum(r - c), 0) AS restatement,
       count(*) FILTER (c <> r) AS restated_subscriptions
FROM MS m LEFT JOIN Y y ON y.month = m.month GROUP BY 1"""

ORACLE_SQL: dict[str, str] = {
    "stage_customers": STAGE_CUSTOMERS,
    "stage_plans": STAGE_PLANS,
    "stage_subscriptions": STAGE_SUBSCRIPTIONS,
    "stage_events": STAGE_EVENTS,
    "stage_invoices": STAGE_INVOICES,
    "stage_invoice_lines": STAGE_INVOICE_LINES,
    "date_spine": DATE_SPINE,
    "coverage_periods": COVERAGE_PERIODS,
    "status_segments": STATUS_SEGMENTS,
    "status_daily": STATUS_DAILY,
    "plan_segments": PLAN_SEGMENTS,
    "plan_daily": PLAN_DAILY,
    "contract_mrr_daily": CONTRACT_MRR_DAILY,
    "customer_mrr_daily": CUSTOMER_MRR_DAILY,
    "customer_mrr_monthly": CUSTOMER_MRR_MONTHLY,
    "mrr_movements": MRR_MOVEMENTS,
    "mrr_movements_prior_close": MRR_MOVEMENTS_PRIOR_CLOSE,
    "first_paid": FIRST_PAID,
    "enrich_invoice_lines": ENRICH_INVOICE_LINES,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_plan": DIM_PLAN,
    "dim_subscription": DIM_SUBSCRIPTION,
    "fct_mrr_daily": FCT_MRR_DAILY,
    "fct_subscription_events": FCT_SUBSCRIPTION_EVENTS,
    "fct_invoice_lines": FCT_INVOICE_LINES,
    "normalize_contract_value": NORMALIZE_CONTRACT_VALUE,
    "billing_periods": BILLING_PERIODS,
    "upgrade_options": UPGRADE_OPTIONS,
    "schedule_plan_changes": SCHEDULE_PLAN_CHANGES,
    "proration_lines": PRORATION_LINES,
    "recurring_charge_lines": RECURRING_CHARGE_LINES,
    "invoice_totals": INVOICE_TOTALS,
    "current_state": CURRENT_STATE,
    "mrr_trend": MRR_TREND,
    "mrr_as_of": MRR_AS_OF,
    "active_days": ACTIVE_DAYS,
    "mrr_bridge": MRR_BRIDGE,
    "mrr_bridge_prior_close": MRR_BRIDGE_PRIOR_CLOSE,
    "net_revenue_retention": NET_REVENUE_RETENTION,
    "churn_rates": CHURN_RATES,
    "monthly_saas_kpis": MONTHLY_SAAS_KPIS,
    "mrr_by_segment_monthly": MRR_BY_SEGMENT_MONTHLY,
    "plan_mix": PLAN_MIX,
    "cohort_logo_retention": COHORT_LOGO_RETENTION,
    "cohort_revenue_retention": COHORT_REVENUE_RETENTION,
    "proration_impact": PRORATION_IMPACT,
    "billing_gaps": BILLING_GAPS,
    "payment_timing": PAYMENT_TIMING,
    "plan_change_flows": PLAN_CHANGE_FLOWS,
    "customer_revenue_snapshot": CUSTOMER_REVENUE_SNAPSHOT,
    "quick_ratio_monthly": QUICK_RATIO_MONTHLY,
    "dunning_recovery": DUNNING_RECOVERY,
    "arr_by_frequency": ARR_BY_FREQUENCY,
    "revenue_leakage": REVENUE_LEAKAGE,
    "mrr_bridge_by_segment": MRR_BRIDGE_BY_SEGMENT,
    "subscription_lifetime": SUBSCRIPTION_LIFETIME,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationship": CHECK_RELATIONSHIP,
    "check_expression": CHECK_EXPRESSION,
    "quality_report": QUALITY_REPORT,
    "audit_invoice_totals": AUDIT_INVOICE_TOTALS,
    "audit_negative_mrr": AUDIT_NEGATIVE_MRR,
    "audit_plan_change_ids": AUDIT_PLAN_CHANGE_IDS,
    "audit_mrr_price": AUDIT_MRR_PRICE,
    "audit_cancel_stops_mrr": AUDIT_CANCEL_STOPS_MRR,
    "audit_proration_pairs": AUDIT_PRORATION_PAIRS,
    "audit_downgrade_timing": AUDIT_DOWNGRADE_TIMING,
    "audit_pause_mrr": AUDIT_PAUSE_MRR,
    "audit_reactivation_mrr": AUDIT_REACTIVATION_MRR,
    "audit_delinquent_mrr": AUDIT_DELINQUENT_MRR,
    "build_mrr_daily_fact": FCT_MRR_DAILY,
    "merge_late_events": FCT_MRR_DAILY,
    "stream_event_ingest": STAGE_EVENTS,
    "stream_current_state": CURRENT_STATE,
    "receivables_aging": RECEIVABLES_AGING,
    "subscription_survival": SUBSCRIPTION_SURVIVAL,
    "committed_mrr_outlook": COMMITTED_MRR_OUTLOOK,
    "close_months": CLOSE_MONTHS,
}
