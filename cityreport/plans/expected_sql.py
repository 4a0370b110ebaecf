"""Independent SQL statements of what the report's queries return.

Each constant is a DuckDB statement over the operational tables registered as
views under their own names (rides, bikes, trades, plan_purchases, plans,
riders, ride_payments, cities). They restate each query's definition in
plain SQL for the default run time, 2024-06-30 22:00:00 UTC (epoch
1719784800), and the tests compare the Spark jobs with them row for row.

Conventions that keep DuckDB's answers comparable with Spark's: UTC days
come from epoch arithmetic, NULL days sort first in running totals,
divisions by zero go through NULLIF, and half-up rounding of a quotient of
non-negative integers n/d to k places is computed exactly as
(2 * n * 10^k + d) // (2 * d).
"""

# --- shared building blocks (CTE bodies) ------------------------------------

_RUN = """
run AS (SELECT DATE '2024-06-30' AS d, 1719784800 AS as_of_epoch,
               1719705600 AS d_start, 1719792000 AS d_end)"""

_RIDE_DAILY = """
ride_base AS (
  SELECT DATE '1970-01-01' + CAST(floor(r.start_epoch / 86400) AS INTEGER) AS day,
         b.city_id, r.amount, r.discount, r.duration_s, r.user_id
  FROM rides r LEFT JOIN bikes b ON r.bike_id = b.bike_id
  WHERE r.status <> 5),
ride_agg AS (
  SELECT day, city_id, count(amount) AS rides,
         CAST(sum(amount) AS DECIMAL(38,2)) AS gross,
         CAST(sum(discount) AS DECIMAL(38,2)) AS bonus,
         CAST(sum(duration_s) AS DOUBLE) / 60 AS minutes
  FROM ride_base GROUP BY day, city_id),
ride_daily AS (
  SELECT day, city_id, rides, gross,
         CAST(sum(gross) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS gross_cum,
         bonus,
         CAST(sum(bonus) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS bonus_cum,
         minutes
  FROM ride_agg)"""

_RIDE_SHARE = """
ride_share AS (
  SELECT day, city_id, rides,
         CASE WHEN day_rides = 0 THEN NULL ELSE
           CAST(CAST((2 * rides * 10000 + day_rides) // (2 * day_rides) AS DECIMAL(6,0))
                * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(5,4)) END AS share
  FROM (SELECT *, sum(rides) OVER (PARTITION BY day) AS day_rides FROM ride_agg))"""

_DAY_TOTALS = """
subscription_day AS (
  SELECT CAST(traded_at AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS day_total,
         count(*) AS trades
  FROM trades WHERE trade_type = 6 AND status = 1 GROUP BY 1),
plan_day AS (
  SELECT CAST(pp.started_at AS DATE) AS day, CAST(sum(p.price) AS DECIMAL(38,2)) AS day_total,
         count(*) AS purchases
  FROM plan_purchases pp LEFT JOIN plans p ON pp.plan_id = p.plan_id GROUP BY 1)"""

_ALLOCATIONS = """
subscription_allocation AS (
  SELECT s.day, s.city_id, s.share, t.day_total,
         CAST(t.day_total * s.share AS DECIMAL(38,6)) AS subscriptions
  FROM ride_share s LEFT JOIN subscription_day t ON s.day = t.day),
plan_allocation AS (
  SELECT s.day, s.city_id, s.share, t.day_total,
         CAST(t.day_total * s.share AS DECIMAL(38,6)) AS plan_value
  FROM ride_share s LEFT JOIN plan_day t ON s.day = t.day),
subscription_alloc AS (
  SELECT *, CAST(sum(subscriptions) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS subscriptions_cum
  FROM subscription_allocation),
plan_alloc AS (
  SELECT *, CAST(sum(plan_value) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS plan_value_cum
  FROM plan_allocation)"""

# The report's GPS test as written: format the fix with the month where the
# minute belongs, read the text back as a time, compare with the run time.
_GPS_AS_WRITTEN = """
(epoch(CAST(strftime(make_timestamp(gps_epoch * 1000000), '%Y-%m-%d %H:%m:%S') AS TIMESTAMP))
  - 1719784800 < 900)"""

_FLEET = f"""
fleet AS (
  SELECT DATE '2024-06-30' AS day, city_id, count(bike_id) AS active_bikes
  FROM bikes
  WHERE error_status IN (0, 7) AND heartbeat_epoch >= 1719705600 AND heartbeat_epoch < 1719792000
    AND {_GPS_AS_WRITTEN}
  GROUP BY city_id HAVING count(bike_id) > 10)"""


def _flow(name: str, where: str, value: str, cum_input: str) -> str:
    return f"""
{name}_agg AS (
  SELECT CAST(traded_at AS DATE) AS day, city_id, {value} AS v
  FROM trades WHERE {where} GROUP BY 1, 2),
{name} AS (
  SELECT day, city_id, v AS {name},
         CAST(sum({cum_input}) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS {name}_cum
  FROM {name}_agg)"""


_GATEWAYS = ",".join(
    [
        _flow(
            "paytabs_sales",
            "status = 1 AND gateway = 26 AND trade_type IN (1, 2, 6, 7)",
            "CAST(sum(paid_amount) AS DECIMAL(38,2))",
            "v",
        ),
        _flow(
            "paytabs_refunds",
            "status = 4 AND gateway = 26",
            "CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,2))",
            "v",
        ),
        _flow("stripe_sales", "status = 1 AND gateway = 6", "CAST(sum(paid_amount) AS DECIMAL(38,2))", "coalesce(v, 0)"),
        _flow("stripe_refunds", "status = 4 AND gateway = 6", "CAST(sum(paid_amount) AS DECIMAL(38,2))", "coalesce(v, 0)"),
    ]
)

_REGISTRATIONS = """
registrations AS (
  SELECT day, city_id, new_users,
         CAST(sum(new_users) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS users_cum
  FROM (SELECT CAST(registered_at AS DATE) AS day, city_id, count(*) AS new_users
        FROM riders GROUP BY 1, 2))"""

_ACTIVATION = """
activation AS (
  SELECT day, city_id, count(DISTINCT user_id) AS activated_users, count(amount) AS activated_rides
  FROM (SELECT DATE '1970-01-01' + CAST(floor(r.start_epoch / 86400) AS INTEGER) AS day,
               u.city_id, r.user_id, r.amount
        FROM rides r JOIN riders u ON r.user_id = u.user_id
        WHERE r.status <> 5
          AND DATE '1970-01-01' + CAST(floor(r.start_epoch / 86400) AS INTEGER)
              = CAST(u.registered_at AS DATE))
  GROUP BY day, city_id)"""

_DEBT = """
unpaid AS (
  SELECT r.ride_id, r.user_id, r.bike_id, r.amount, b.city_id
  FROM rides r LEFT JOIN bikes b ON r.bike_id = b.bike_id WHERE r.status = 2),
ride_debt AS (
  SELECT day, city_id, debt,
         CAST(sum(debt) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS debt_cum
  FROM (SELECT CAST(p.created_at AS DATE) AS day, u.city_id, CAST(sum(p.debit) AS DECIMAL(38,2)) AS debt
        FROM unpaid u LEFT JOIN ride_payments p ON p.ride_id = u.ride_id AND p.user_id = u.user_id
        GROUP BY 1, 2))"""

_GRID = """
report_cities AS (
  SELECT DISTINCT city_id, city_name
  FROM (SELECT city_id, city_name FROM cities UNION ALL SELECT 0, 'Unknown')),
grid AS (
  SELECT CAST(g.range AS DATE) AS day, c.city_id, c.city_name
  FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) g, report_cities c)"""

_ALIGNED = """
aligned AS (
  SELECT g.day, g.city_id, g.city_name,
         rd.rides, rd.gross, rd.gross_cum, rd.bonus, rd.bonus_cum, rd.minutes,
         sa.subscriptions, sa.subscriptions_cum, pa.plan_value, pa.plan_value_cum,
         f.active_bikes,
         ps.paytabs_sales, ps.paytabs_sales_cum, pr.paytabs_refunds, pr.paytabs_refunds_cum,
         ss.stripe_sales, ss.stripe_sales_cum, sr.stripe_refunds, sr.stripe_refunds_cum,
         rg.new_users, rg.users_cum, a.activated_users, a.activated_rides,
         dt.debt, dt.debt_cum
  FROM grid g
  LEFT JOIN ride_daily rd ON rd.day = g.day AND rd.city_id = g.city_id
  LEFT JOIN subscription_alloc sa ON sa.day = g.day AND sa.city_id = g.city_id
  LEFT JOIN plan_alloc pa ON pa.day = g.day AND pa.city_id = g.city_id
  LEFT JOIN fleet f ON f.day = g.day AND f.city_id = g.city_id
  LEFT JOIN paytabs_sales ps ON ps.day = g.day AND ps.city_id = g.city_id
  LEFT JOIN paytabs_refunds pr ON pr.day = g.day AND pr.city_id = g.city_id
  LEFT JOIN stripe_sales ss ON ss.day = g.day AND ss.city_id = g.city_id
  LEFT JOIN stripe_refunds sr ON sr.day = g.day AND sr.city_id = g.city_id
  LEFT JOIN registrations rg ON rg.day = g.day AND rg.city_id = g.city_id
  LEFT JOIN activation a ON a.day = g.day AND a.city_id = g.city_id
  LEFT JOIN ride_debt dt ON dt.day = g.day AND dt.city_id = g.city_id)"""

_FLEET_FRESH = """
fleet AS (
  SELECT DATE '2024-06-30' AS day, city_id, count(bike_id) AS active_bikes
  FROM bikes
  WHERE error_status IN (0, 7) AND heartbeat_epoch >= 1719705600 AND heartbeat_epoch < 1719792000
    AND 1719784800 - gps_epoch >= 0 AND 1719784800 - gps_epoch < 900
  GROUP BY city_id HAVING count(bike_id) > 10)"""


def _series(fleet: str) -> str:
    return ",".join(
        [_RIDE_DAILY, _RIDE_SHARE, _DAY_TOTALS, _ALLOCATIONS, fleet, _GATEWAYS, _REGISTRATIONS,
         _ACTIVATION, _DEBT, _GRID, _ALIGNED]
    )


_ALL_SERIES = _series(_FLEET)


def _z(col: str) -> str:
    return f"CAST(coalesce({col}, 0) AS DECIMAL(38,6))"


def _report_select(source: str, day_filter: str) -> str:
    g, b, s, m, d = _z("gross"), _z("bonus"), _z("subscriptions"), _z("plan_value"), _z("debt")
    gc, bc, sc, mc, dc = (
        _z("gross_cum"), _z("bonus_cum"), _z("subscriptions_cum"), _z("plan_value_cum"), _z("debt_cum")
    )
    p, pr, x, xr = _z("paytabs_sales"), _z("paytabs_refunds"), _z("stripe_sales"), _z("stripe_refunds")
    pc, prc, xc, xrc = (
        _z("paytabs_sales_cum"), _z("paytabs_refunds_cum"), _z("stripe_sales_cum"), _z("stripe_refunds_cum")
    )
    net = f"({g} - {m} - {b} + {s})"
    n, k = "coalesce(rides, 0)", "coalesce(active_bikes, 0)"
    return f"""
SELECT TIMESTAMP '2024-06-30 22:00:00' AS generated_at, day, city_id, city_name,
  {n} AS rides,
  CAST({n} AS DOUBLE) / NULLIF(CAST({k} AS DOUBLE), 0) AS rides_per_bike,
  CAST({net} AS DOUBLE) / NULLIF(CAST({k} AS DOUBLE), 0) AS revenue_per_bike,
  CAST({net} AS DOUBLE) / NULLIF(CAST({n} AS DOUBLE), 0) AS avg_ride_price,
  {b} AS bonus_paid,
  {g} - {d} - ({s} - {m}) AS revenue,
  {g} - {d} - ({s} - {m}) - {b} AS revenue_ex_bonus,
  {s} AS subscription_revenue,
  {g} - {m} - {d} - {b} + {s} AS revenue_ex_bonus_with_subs,
  {gc} - {dc} - ({sc} - {mc}) AS revenue_cum,
  {gc} - {dc} - ({sc} - {mc}) - {bc} + {sc} AS revenue_ex_bonus_cum,
  {p} - {pr} AS paytabs_net,
  {pc} - {prc} AS paytabs_net_cum,
  {x} - {xr} AS stripe_net,
  {xc} - {xrc} AS stripe_net_cum,
  {pc} - {prc} + {xc} - {xrc} AS gateways_net_cum,
  {k} AS active_bikes,
  coalesce(new_users, 0) AS new_users,
  coalesce(users_cum, 0) AS users_cum,
  coalesce(minutes, 0.0) AS ride_minutes,
  coalesce(minutes, 0.0) / NULLIF(CAST({n} AS DOUBLE), 0) AS avg_ride_minutes,
  coalesce(activated_users, 0) AS activated_users,
  coalesce(activated_rides, 0) AS activated_rides,
  CAST((2 * activated_users * 100 * 100 + new_users) // (2 * new_users) AS DOUBLE) / 100
    AS activation_pct,
  CAST((2 * activated_rides * 100 + activated_users) // (2 * activated_users) AS DOUBLE) / 100
    AS rides_per_activated_user
FROM {source} {day_filter}"""


# Carry-forward: each running total at a grid row is the series' total over
# the city's rows dated that day or earlier, or NULL-dated.
_CARRIED = """
carried AS (
  SELECT g.day, g.city_id, g.city_name,
    a.rides, a.gross, a.bonus, a.minutes, a.subscriptions, a.plan_value, a.active_bikes,
    a.paytabs_sales, a.paytabs_refunds, a.stripe_sales, a.stripe_refunds, a.new_users,
    a.activated_users, a.activated_rides, a.debt,
    (SELECT sum(x.gross) FROM ride_daily x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS gross_cum,
    (SELECT sum(x.bonus) FROM ride_daily x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS bonus_cum,
    (SELECT sum(x.subscriptions) FROM subscription_alloc x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS subscriptions_cum,
    (SELECT sum(x.plan_value) FROM plan_alloc x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS plan_value_cum,
    (SELECT sum(x.debt) FROM ride_debt x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS debt_cum,
    (SELECT sum(x.paytabs_sales) FROM paytabs_sales x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS paytabs_sales_cum,
    (SELECT sum(x.paytabs_refunds) FROM paytabs_refunds x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS paytabs_refunds_cum,
    (SELECT sum(x.stripe_sales) FROM stripe_sales x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS stripe_sales_cum,
    (SELECT sum(x.stripe_refunds) FROM stripe_refunds x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS stripe_refunds_cum,
    (SELECT CAST(sum(x.new_users) AS BIGINT) FROM registrations x WHERE x.city_id = g.city_id AND (x.day <= g.day OR x.day IS NULL)) AS users_cum
  FROM grid g JOIN aligned a ON a.day = g.day AND a.city_id = g.city_id AND a.city_name = g.city_name)"""

CITY_DAILY_REPORT_SQL = "WITH " + _RUN + "," + _ALL_SERIES + _report_select(
    "aligned", "WHERE day = DATE '2024-06-30'"
)

# Allocations by exact ride shares: day_total x rides / day_rides, rounded
# half up to six decimals, computed in integers (cents x 10^4).
_EXACT_ALLOCATIONS = """
exact_share AS (
  SELECT day, city_id, rides, sum(rides) OVER (PARTITION BY day) AS day_rides FROM ride_agg),
subscription_allocation AS (
  SELECT s.day, s.city_id, t.day_total,
         CASE WHEN s.day_rides = 0 THEN NULL ELSE
           CAST((2 * CAST(t.day_total * 100 AS HUGEINT) * s.rides * 10000 + s.day_rides)
                // (2 * s.day_rides) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS subscriptions
  FROM exact_share s LEFT JOIN subscription_day t ON s.day = t.day),
plan_allocation AS (
  SELECT s.day, s.city_id, t.day_total,
         CASE WHEN s.day_rides = 0 THEN NULL ELSE
           CAST((2 * CAST(t.day_total * 100 AS HUGEINT) * s.rides * 10000 + s.day_rides)
                // (2 * s.day_rides) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS plan_value
  FROM exact_share s LEFT JOIN plan_day t ON s.day = t.day),
subscription_alloc AS (
  SELECT *, CAST(sum(subscriptions) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS subscriptions_cum
  FROM subscription_allocation),
plan_alloc AS (
  SELECT *, CAST(sum(plan_value) OVER (PARTITION BY city_id ORDER BY day ASC NULLS FIRST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS plan_value_cum
  FROM plan_allocation)"""

CITY_DAILY_REPORT_UNROUNDED_SHARES_SQL = "WITH " + _RUN + "," + ",".join(
    [_RIDE_DAILY, _DAY_TOTALS, _EXACT_ALLOCATIONS, _FLEET, _GATEWAYS, _REGISTRATIONS, _ACTIVATION,
     _DEBT, _GRID, _ALIGNED]
) + _report_select("aligned", "WHERE day = DATE '2024-06-30'")

CITY_DAILY_REPORT_FRESH_GPS_SQL = "WITH " + _RUN + "," + _series(_FLEET_FRESH) + _report_select(
    "aligned", "WHERE day = DATE '2024-06-30'"
)

CITY_REPORT_HISTORY_SQL = "WITH " + _RUN + "," + _ALL_SERIES + _report_select("aligned", "")

CITY_DAILY_REPORT_CARRY_FORWARD_SQL = (
    "WITH " + _RUN + "," + _ALL_SERIES + "," + _CARRIED
    + _report_select("carried", "WHERE day = DATE '2024-06-30'")
)

CITY_REPORT_HISTORY_CARRY_FORWARD_SQL = (
    "WITH " + _RUN + "," + _ALL_SERIES + "," + _CARRIED + _report_select("carried", "")
)

JOIN_LEFT_MULTIWAY_SQL = "WITH " + _ALL_SERIES + " SELECT * FROM aligned"


def _grid_columns(columns: str) -> str:
    return (
        "WITH " + _RUN + "," + _ALL_SERIES + ", report AS ("
        + _report_select("aligned", "") + f") SELECT day, city_id, {columns} FROM report"
    )


REVENUE_DAILY_SQL = _grid_columns(
    "bonus_paid, revenue, revenue_ex_bonus, subscription_revenue, revenue_ex_bonus_with_subs"
)
REVENUE_CUMULATIVE_SQL = _grid_columns("revenue_cum, revenue_ex_bonus_cum")
GATEWAY_NET_SQL = _grid_columns(
    "paytabs_net, paytabs_net_cum, stripe_net, stripe_net_cum, gateways_net_cum"
)
UNIT_ECONOMICS_SQL = _grid_columns(
    "rides, rides_per_bike, revenue_per_bike, avg_ride_price, active_bikes, ride_minutes, avg_ride_minutes"
)
ACTIVATION_FUNNEL_SQL = _grid_columns(
    "new_users, users_cum, activated_users, activated_rides, activation_pct, rides_per_activated_user"
)

# --- series ------------------------------------------------------------------

RIDE_DAILY_SQL = "WITH " + _RIDE_DAILY + " SELECT * FROM ride_daily"

SORT_DESC_SQL = (
    "WITH " + _RIDE_DAILY
    + " SELECT * FROM ride_daily ORDER BY day DESC NULLS LAST, city_id DESC NULLS LAST"
)

RIDE_SHARE_SQL = "WITH " + _RIDE_DAILY + "," + _RIDE_SHARE + " SELECT * FROM ride_share"

RIDE_SHARE_UNROUNDED_SQL = "WITH " + _RIDE_DAILY + """
SELECT day, city_id, rides,
       CAST(rides AS DOUBLE) / NULLIF(CAST(sum(rides) OVER (PARTITION BY day) AS DOUBLE), 0) AS share
FROM ride_agg"""

SUBSCRIPTION_DAY_TOTALS_SQL = "WITH " + _DAY_TOTALS + " SELECT * FROM subscription_day"

PLAN_DAY_TOTALS_SQL = "WITH " + _DAY_TOTALS + " SELECT * FROM plan_day"

JOIN_LEFT_DAY_TOTAL_SQL = (
    "WITH " + _RIDE_DAILY + "," + _RIDE_SHARE + "," + _DAY_TOTALS + ","
    + _ALLOCATIONS + " SELECT day, city_id, share, day_total FROM subscription_allocation"
)

SUBSCRIPTION_ALLOCATION_SQL = (
    "WITH " + _RIDE_DAILY + "," + _RIDE_SHARE + "," + _DAY_TOTALS + "," + _ALLOCATIONS
    + " SELECT day, city_id, share, day_total, subscriptions, subscriptions_cum FROM subscription_alloc"
)

PLAN_ALLOCATION_SQL = (
    "WITH " + _RIDE_DAILY + "," + _RIDE_SHARE + "," + _DAY_TOTALS + "," + _ALLOCATIONS
    + " SELECT day, city_id, share, day_total, plan_value, plan_value_cum FROM plan_alloc"
)

ACTIVE_FLEET_SQL = "WITH " + _FLEET + " SELECT * FROM fleet"

ACTIVE_FLEET_UNTHRESHOLDED_SQL = f"""
SELECT DATE '2024-06-30' AS day, city_id, count(bike_id) AS active_bikes
FROM bikes
WHERE error_status IN (0, 7) AND heartbeat_epoch >= 1719705600 AND heartbeat_epoch < 1719792000
  AND {_GPS_AS_WRITTEN}
GROUP BY city_id"""

ACTIVE_FLEET_FRESH_GPS_SQL = """
SELECT DATE '2024-06-30' AS day, city_id, count(bike_id) AS active_bikes
FROM bikes
WHERE error_status IN (0, 7) AND heartbeat_epoch >= 1719705600 AND heartbeat_epoch < 1719792000
  AND 1719784800 - gps_epoch >= 0 AND 1719784800 - gps_epoch < 900
GROUP BY city_id HAVING count(bike_id) > 10"""

PAYTABS_SALES_SQL = (
    "WITH " + _GATEWAYS
    + " SELECT day, city_id, paytabs_sales AS sales, paytabs_sales_cum AS sales_cum FROM paytabs_sales"
)
PAYTABS_REFUNDS_SQL = (
    "WITH " + _GATEWAYS
    + " SELECT day, city_id, paytabs_refunds AS refunds, paytabs_refunds_cum AS refunds_cum FROM paytabs_refunds"
)
STRIPE_SALES_SQL = (
    "WITH " + _GATEWAYS
    + " SELECT day, city_id, stripe_sales AS sales, stripe_sales_cum AS sales_cum FROM stripe_sales"
)
STRIPE_REFUNDS_SQL = (
    "WITH " + _GATEWAYS
    + " SELECT day, city_id, stripe_refunds AS refunds, stripe_refunds_cum AS refunds_cum FROM stripe_refunds"
)

GATEWAY_FLOWS_DAILY_SQL = "WITH " + _GATEWAYS + """,
pairs AS (
  SELECT day, city_id FROM paytabs_sales UNION SELECT day, city_id FROM paytabs_refunds
  UNION SELECT day, city_id FROM stripe_sales UNION SELECT day, city_id FROM stripe_refunds)
SELECT k.day, k.city_id,
       ps.paytabs_sales, ps.paytabs_sales_cum, pr.paytabs_refunds, pr.paytabs_refunds_cum,
       ss.stripe_sales, ss.stripe_sales_cum, sr.stripe_refunds, sr.stripe_refunds_cum
FROM pairs k
LEFT JOIN paytabs_sales ps ON ps.day IS NOT DISTINCT FROM k.day AND ps.city_id IS NOT DISTINCT FROM k.city_id
LEFT JOIN paytabs_refunds pr ON pr.day IS NOT DISTINCT FROM k.day AND pr.city_id IS NOT DISTINCT FROM k.city_id
LEFT JOIN stripe_sales ss ON ss.day IS NOT DISTINCT FROM k.day AND ss.city_id IS NOT DISTINCT FROM k.city_id
LEFT JOIN stripe_refunds sr ON sr.day IS NOT DISTINCT FROM k.day AND sr.city_id IS NOT DISTINCT FROM k.city_id"""

REGISTRATIONS_SQL = "WITH " + _REGISTRATIONS + " SELECT * FROM registrations"

SAME_DAY_ACTIVATION_SQL = "WITH " + _ACTIVATION + " SELECT * FROM activation"

RIDE_DEBT_SQL = "WITH " + _DEBT + " SELECT * FROM ride_debt"

UNPAID_DEBT_RIDES_SQL = "WITH " + _DEBT + """
SELECT city_id, count(*) AS unpaid_rides, CAST(sum(amount) AS DECIMAL(38,2)) AS unpaid_amount
FROM unpaid u
WHERE NOT EXISTS (SELECT 1 FROM ride_payments p WHERE p.ride_id = u.ride_id AND p.user_id = u.user_id)
GROUP BY city_id"""

JOIN_RIGHT_COMPOSITE_SQL = "WITH " + _DEBT + """
SELECT u.ride_id, u.user_id, u.bike_id, u.city_id, p.payment_id, p.created_at, p.debit
FROM unpaid u LEFT JOIN ride_payments p ON p.ride_id = u.ride_id AND p.user_id = u.user_id"""

DAILY_DISTINCT_RIDERS_SQL = "WITH " + _RIDE_DAILY + """
SELECT day, city_id, count(DISTINCT user_id) AS riders, count(*) AS valid_rides
FROM ride_base GROUP BY day, city_id"""

CITY_DAY_GRID_SQL = "WITH " + _GRID + " SELECT * FROM grid"

CITIES_WITH_UNKNOWN_SQL = "WITH " + _GRID + " SELECT * FROM report_cities"

RUN_STAMP_AS_WRITTEN_SQL = """
SELECT DISTINCT city_id, '2024-06-30 22:06:00' AS stamp
FROM (SELECT city_id FROM cities UNION ALL SELECT 0)"""

DATE_SPINE_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS day
              FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)),
counts AS (SELECT DATE '1970-01-01' + CAST(floor(start_epoch / 86400) AS INTEGER) AS day, count(*) AS n
           FROM rides WHERE start_epoch IS NOT NULL GROUP BY 1)
SELECT d.day, coalesce(c.n, 0) AS rides FROM days d LEFT JOIN counts c ON c.day = d.day"""

BIKE_SIGNAL_TIMES_SQL = """
SELECT bike_id, city_id,
       to_timestamp(heartbeat_epoch) AT TIME ZONE 'UTC' AS heartbeat_at,
       DATE '1970-01-01' + CAST(floor(heartbeat_epoch / 86400) AS INTEGER) AS heartbeat_day,
       to_timestamp(gps_epoch) AT TIME ZONE 'UTC' AS gps_at,
       1719784800 - heartbeat_epoch AS heartbeat_age_s,
       1719784800 - gps_epoch AS gps_age_s
FROM bikes"""

# --- plain operators -------------------------------------------------------------

PROJECT_ALIAS_SQL = """
SELECT ride_id, user_id, bike_id, to_timestamp(start_epoch) AT TIME ZONE 'UTC' AS started_at,
       DATE '1970-01-01' + CAST(floor(start_epoch / 86400) AS INTEGER) AS day,
       status, amount, discount, CAST(duration_s AS DOUBLE) / 60 AS minutes
FROM rides"""

FILTER_NOT_EQUAL_SQL = "SELECT * FROM rides WHERE status IS NOT NULL AND status <> 5"

FILTER_EQUAL_AND_SQL = "SELECT * FROM trades WHERE trade_type = 6 AND status = 1"

FILTER_IN_LIST_SQL = "SELECT * FROM bikes WHERE error_status IN (0, 7)"

FILTER_DATE_BETWEEN_SQL = """
SELECT * FROM rides
WHERE DATE '1970-01-01' + CAST(floor(start_epoch / 86400) AS INTEGER)
      BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""

FILTER_AS_OF_DAY_SQL = """
SELECT * FROM bikes
WHERE DATE '1970-01-01' + CAST(floor(heartbeat_epoch / 86400) AS INTEGER) = DATE '2024-06-30'"""

FILTER_TIME_THRESHOLD_SQL = f"""
SELECT *, strftime(make_timestamp(gps_epoch * 1000000), '%Y-%m-%d %H:%m:%S') AS gps_text
FROM bikes WHERE {_GPS_AS_WRITTEN}"""

FILTER_HAVING_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(heartbeat_epoch / 86400) AS INTEGER) AS day, city_id,
       count(bike_id) AS bikes
FROM bikes WHERE error_status IN (0, 7) AND {_GPS_AS_WRITTEN}
GROUP BY 1, 2 HAVING count(bike_id) > 10"""

JOIN_LEFT_LOOKUP_SQL = """
SELECT r.ride_id, r.bike_id, b.city_id FROM rides r LEFT JOIN bikes b ON r.bike_id = b.bike_id"""

JOIN_SAME_DAY_SQL = """
SELECT r.ride_id, r.user_id,
       DATE '1970-01-01' + CAST(floor(r.start_epoch / 86400) AS INTEGER) AS day,
       u.city_id, r.amount
FROM rides r JOIN riders u ON r.user_id = u.user_id
WHERE r.status <> 5
  AND DATE '1970-01-01' + CAST(floor(r.start_epoch / 86400) AS INTEGER) = CAST(u.registered_at AS DATE)"""

SCAN_TABLES_SQL = """
SELECT 'rides' AS table_name, count(*) AS row_count FROM rides
UNION ALL SELECT 'bikes', count(*) FROM bikes
UNION ALL SELECT 'trades', count(*) FROM trades
UNION ALL SELECT 'plan_purchases', count(*) FROM plan_purchases
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'riders', count(*) FROM riders
UNION ALL SELECT 'ride_payments', count(*) FROM ride_payments
UNION ALL SELECT 'cities', count(*) FROM cities"""

# --- streams: after the whole table has arrived, the batch values ------------------

RIDE_DAILY_STREAM_SQL = (
    "WITH " + _RIDE_DAILY + " SELECT day, city_id, rides, gross, bonus, minutes FROM ride_daily"
)

GATEWAY_FLOWS_STREAM_SQL = (
    "WITH flows AS (" + GATEWAY_FLOWS_DAILY_SQL + ") "
    "SELECT day, city_id, paytabs_sales, paytabs_refunds, stripe_sales, stripe_refunds FROM flows"
)

REGISTRATIONS_STREAM_SQL = "WITH " + _REGISTRATIONS + " SELECT day, city_id, new_users FROM registrations"

REPORT_RECONCILIATION_SQL = "WITH history AS (" + CITY_REPORT_HISTORY_SQL + ")," + _DAY_TOTALS + "," + _DEBT + """,
facts AS (
  SELECT DATE '1970-01-01' + CAST(floor(start_epoch / 86400) AS INTEGER) AS day,
         unnest(['rides', 'bonus_paid', 'revenue']) AS figure,
         unnest([CAST(CASE WHEN amount IS NULL THEN 0 ELSE 1 END AS DECIMAL(38,6)), discount, amount]) AS v
  FROM rides WHERE status <> 5
  UNION ALL SELECT day, 'revenue', -debt FROM ride_debt
  UNION ALL SELECT day, 'revenue', -day_total FROM subscription_day
  UNION ALL SELECT day, 'revenue', day_total FROM plan_day
  UNION ALL SELECT day, 'subscription_revenue', day_total FROM subscription_day
  UNION ALL SELECT CAST(traded_at AS DATE), CASE gateway WHEN 26 THEN 'paytabs_net' ELSE 'stripe_net' END,
         CASE status WHEN 4 THEN -paid_amount ELSE paid_amount END
  FROM trades WHERE gateway IN (6, 26) AND (status = 4 OR status = 1 AND (gateway = 6 OR trade_type IN (1, 2, 6, 7)))
  UNION ALL SELECT CAST(registered_at AS DATE), 'new_users', 1 FROM riders),
shown AS (
  SELECT day, unnest(['rides', 'bonus_paid', 'revenue', 'subscription_revenue', 'paytabs_net', 'stripe_net', 'new_users']) AS figure,
         unnest([CAST(rides AS DECIMAL(38,6)), bonus_paid, revenue, subscription_revenue, paytabs_net, stripe_net, new_users]) AS v
  FROM history),
both_sides AS (
  SELECT day, figure, v AS total, 0 AS reported FROM facts
  UNION ALL SELECT day, figure, 0, v FROM shown
  UNION ALL SELECT NULL, figure, 0, 0 FROM shown)
SELECT day, figure, CAST(coalesce(sum(total), 0) AS DECIMAL(38,6)) AS total,
       CAST(coalesce(sum(reported), 0) AS DECIMAL(38,6)) AS reported,
       CAST(coalesce(sum(total), 0) - coalesce(sum(reported), 0) AS DECIMAL(38,6)) AS unreported
FROM both_sides WHERE day IS NULL OR day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY day, figure"""


# --- bikes as they were each day -------------------------------------------------

_RIDE_CITY = """
  FROM rides r LEFT JOIN bikes b ON r.bike_id = b.bike_id"""

_RIDE_CITY_THAT_DAY = """
  FROM rides r LEFT JOIN (
    SELECT s.bike_id, s.start_epoch,
           CASE WHEN d.bike_id IS NULL THEN b.city_id ELSE d.city_id END AS city_id
    FROM (SELECT DISTINCT bike_id, start_epoch FROM rides WHERE bike_id IS NOT NULL) s
    LEFT JOIN bike_days d ON d.bike_id = s.bike_id
          AND d.day = DATE '1970-01-01' + CAST(floor(s.start_epoch / 86400) AS INTEGER)
    LEFT JOIN bikes b ON b.bike_id = s.bike_id) b
  ON r.bike_id = b.bike_id AND r.start_epoch IS NOT DISTINCT FROM b.start_epoch"""

_DATED_FLEET = """
bike_states AS (
  SELECT g.day, b.bike_id,
         CASE WHEN d.bike_id IS NULL THEN b.city_id ELSE d.city_id END AS city_id,
         CASE WHEN d.bike_id IS NULL THEN b.error_status ELSE d.error_status END AS error_status,
         CASE WHEN d.bike_id IS NULL THEN b.heartbeat_epoch ELSE d.heartbeat_epoch END AS heartbeat_epoch,
         CASE WHEN d.bike_id IS NULL THEN b.gps_epoch ELSE d.gps_epoch END AS gps_epoch
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day) g
  CROSS JOIN (SELECT bike_id FROM bikes UNION SELECT bike_id FROM bike_days) k
  LEFT JOIN bikes b ON b.bike_id = k.bike_id
  LEFT JOIN bike_days d ON d.bike_id = k.bike_id AND d.day = g.day
  WHERE b.bike_id IS NOT NULL OR d.bike_id IS NOT NULL),
fleet AS (
  SELECT day, city_id, count(*) AS active_bikes
  FROM bike_states
  WHERE error_status IN (0, 7)
    AND DATE '1970-01-01' + CAST(floor(heartbeat_epoch / 86400) AS INTEGER) = day
    AND epoch(CAST(strftime(make_timestamp(gps_epoch * 1000000), '%Y-%m-%d %H:%m:%S') AS TIMESTAMP))
        - (epoch(CAST(day AS TIMESTAMP)) + 79200) < 900
  GROUP BY day, city_id HAVING count(*) > 10)"""

CITY_REPORT_HISTORY_DATED_BIKES_SQL = "WITH " + _RUN + "," + _series(_DATED_FLEET).replace(
    _RIDE_CITY, _RIDE_CITY_THAT_DAY
) + _report_select("aligned", "")

_DAILY_FIGURES = (
    "rides", "bonus_paid", "revenue", "subscription_revenue", "paytabs_net", "stripe_net",
    "new_users", "activated_users", "activated_rides",
)

REPORT_RESTATEMENT_SQL = (
    "WITH fresh AS (" + CITY_REPORT_HISTORY_DATED_BIKES_SQL + "), kept AS ("
    "SELECT DISTINCT * FROM city_reports QUALIFY rank() OVER (PARTITION BY day, city_id ORDER BY generated_at DESC) = 1) "
    "SELECT k.day, k.city_id, k.generated_at, "
    + ", ".join(f"f.{c} - coalesce(k.{c}, 0) AS {c}_change" for c in _DAILY_FIGURES)
    + " FROM kept k JOIN fresh f ON f.day = k.day AND f.city_id = k.city_id WHERE "
    + " OR ".join(f"f.{c} <> coalesce(k.{c}, 0)" for c in _DAILY_FIGURES)
)

# --- riders and bikes over time ---------------------------------------------------

RIDER_RETENTION_SQL = """
WITH signed AS (
  SELECT user_id, city_id, CAST(registered_at AS DATE) AS signed_up,
         (DATE '2024-06-30' - CAST(registered_at AS DATE) + 1) // 7 AS weeks
  FROM riders WHERE CAST(registered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
due AS (SELECT *, unnest(range(weeks)) AS week FROM signed),
rode AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(start_epoch / 86400) AS INTEGER) AS day
  FROM rides WHERE status <> 5)
SELECT CAST(date_trunc('month', signed_up) AS DATE) AS month, city_id, CAST(week AS INTEGER) AS week,
       count(*) AS riders,
       count(*) FILTER (EXISTS (SELECT 1 FROM rode r WHERE r.user_id = due.user_id
         AND r.day BETWEEN signed_up + CAST(7 * week AS INTEGER) AND signed_up + CAST(7 * week + 6 AS INTEGER))) AS active_riders,
       active_riders / riders AS retention
FROM due GROUP BY 1, 2, 3"""

BIKE_OVERLAPPING_RIDES_SQL = """
WITH r AS (
  SELECT *, start_epoch + duration_s AS ends FROM rides
  WHERE status <> 5 AND bike_id IS NOT NULL AND start_epoch IS NOT NULL AND duration_s > 0)
SELECT a.ride_id, a.bike_id, b.ride_id AS other_ride_id,
       least(a.ends, b.ends) - a.start_epoch AS overlap_s, a.user_id = b.user_id AS same_rider
FROM r a JOIN r b ON a.bike_id = b.bike_id AND b.ends > a.start_epoch
  AND (b.start_epoch < a.start_epoch OR b.start_epoch = a.start_epoch AND b.ride_id < a.ride_id)
QUALIFY row_number() OVER (PARTITION BY a.ride_id ORDER BY b.ends DESC, b.ride_id) = 1"""

BIKE_OUTAGES_SQL = """
WITH states AS (
  SELECT bike_id, day, city_id, error_status FROM bike_days WHERE day < DATE '2024-06-30'
  UNION ALL SELECT bike_id, DATE '2024-06-30', city_id, error_status FROM bikes),
out_of_service AS (
  SELECT s.*, (SELECT max(i.day) FROM states i WHERE i.bike_id = s.bike_id AND i.day < s.day
               AND i.error_status IN (0, 7)) AS since
  FROM states s WHERE error_status IS NULL OR error_status NOT IN (0, 7))
SELECT bike_id, min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
       (arg_max(struct_pack(c := city_id), day)).c AS city_id,
       (arg_max(struct_pack(e := error_status), day)).e AS error_status, max(day) = DATE '2024-06-30' AS ongoing
FROM out_of_service GROUP BY bike_id, since"""

PLAN_USAGE_SQL = """
WITH bought AS (
  SELECT DISTINCT ON (purchase_id) p.purchase_id, p.user_id, p.plan_id, p.started_at, p.ends_at, l.price, l.ride_limit
  FROM plan_purchases p LEFT JOIN plans l ON l.plan_id = p.plan_id),
covered AS (
  SELECT b.purchase_id, r.amount
  FROM rides r JOIN bought b ON b.user_id = r.user_id
    AND make_timestamp(r.start_epoch * 1000000) >= b.started_at AND make_timestamp(r.start_epoch * 1000000) < b.ends_at
  WHERE r.status <> 5
  QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY b.started_at DESC, b.purchase_id DESC) = 1),
used AS (
  SELECT b.*, count(c.purchase_id) AS n, coalesce(sum(c.amount), 0) AS worth
  FROM bought b LEFT JOIN covered c ON c.purchase_id = b.purchase_id GROUP BY ALL)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, plan_id, count(*) AS purchases,
       sum(price) AS list_value, sum(n) AS rides, sum(worth) AS ride_value, count(*) FILTER (n = 0) AS unused,
       count(*) FILTER (n > ride_limit) AS over_limit, count(*) FILTER (worth >= price) AS paid_off
FROM used GROUP BY 1, 2"""
