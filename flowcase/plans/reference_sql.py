"""Reference SQL (DuckDB dialect) stating what each query returns.

The tests run these over the same tables, registered as views under their
names, and compare with the Spark plans.  They are written independently of
the plans: lines are decoded with a regular expression rather than a CSV
parser, and per-user order comes from plain window functions.
"""

from __future__ import annotations

# An order date is year/month/day with four-digit year and one- or two-digit month and day.
_ORDER_DAY = ("(CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') "
              "THEN try_strptime(order_date, '%Y/%m/%d')::DATE END)")

# Tag pieces per order row: split on ":" with trailing empty pieces dropped.
_TAGS = """
tagged AS (
  SELECT o.*, CASE
      WHEN coalesce(tags, '') = '' THEN ['']
      WHEN regexp_full_match(tags, ':+') THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(tags, ':+$', ''), ':') END AS tag_list
  FROM sales_orders o),
pieces AS (SELECT customer, quantity, rate, unnest(tag_list) AS tag FROM tagged)
"""

_F = '("[^"]*"|[^,"]*)'
_AUDIT_PATTERN = "^" + ",".join([_F] * 7) + "$"
_BROWSER_PATTERN = "^" + ",".join([_F] * 4) + "$"


def _unq(expr: str) -> str:
    return f"(CASE WHEN starts_with({expr}, '\"') THEN {expr}[2:-2] ELSE {expr} END)"


def _txt(expr: str) -> str:
    return f"nullif({_unq(expr)}, '')"


def _int(expr: str, typ: str) -> str:
    u = _unq(expr)
    return f"(CASE WHEN regexp_full_match({u}, '-?[0-9]+') THEN try_cast({u} AS {typ}) END)"


_AUDIT_ROWS = f"""
audit_split AS (
  SELECT msg_no, arrival, channel, line,
         regexp_full_match(coalesce(line, ''), '{_AUDIT_PATTERN}') AS shaped,
         regexp_extract(line, '{_AUDIT_PATTERN}', ['a','b','c','d','e','f','g']) AS s
  FROM audit_feed),
audit_typed AS (
  SELECT msg_no, arrival, channel, line, shaped,
         {_int('s.a', 'BIGINT')} AS id, {_txt('s.b')} AS user_name, {_txt('s.c')} AS entity,
         {_txt('s.d')} AS operation, {_int('s.e', 'BIGINT')} AS ts_ms,
         {_int('s.f', 'INTEGER')} AS duration, {_int('s.g', 'INTEGER')} AS change_count
  FROM audit_split),
audit_checked AS (
  SELECT *, coalesce(shaped AND id IS NOT NULL AND ts_ms IS NOT NULL AND duration IS NOT NULL
                     AND change_count IS NOT NULL, false) AS ok
  FROM audit_typed),
audit AS (
  SELECT msg_no, timezone('UTC', arrival) AS arrival, channel, id, user_name, entity, operation, ts_ms,
         duration, change_count
  FROM audit_checked WHERE ok),
file_rows AS (SELECT * FROM audit WHERE channel = 'file'),
topic_rows AS (SELECT * FROM audit WHERE channel = 'topic')
"""

_BROWSER_ROWS = f"""
browser_split AS (
  SELECT msg_no, arrival, line,
         regexp_full_match(coalesce(line, ''), '{_BROWSER_PATTERN}') AS shaped,
         regexp_extract(line, '{_BROWSER_PATTERN}', ['a','b','c','d']) AS s
  FROM browser_feed),
browser_typed AS (
  SELECT msg_no, timezone('UTC', arrival) AS arrival, line, shaped,
         {_int('s.a', 'BIGINT')} AS id, {_txt('s.b')} AS user_name, {_txt('s.c')} AS action,
         {_int('s.d', 'BIGINT')} AS ts_ms
  FROM browser_split),
browser AS (
  SELECT msg_no, arrival, id, user_name, action, ts_ms FROM browser_typed
  WHERE shaped AND id IS NOT NULL AND ts_ms IS NOT NULL)
"""


def _bucket(ts: str, seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {step}))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_VALUE = "(quantity * rate)"
_DEC = "DOUBLE"


def _sum_exact(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS {_DEC})) AS DOUBLE)"


def _mean_exact(expr: str) -> str:
    return f"(CAST(SUM(CAST({expr} AS {_DEC})) AS DOUBLE) / COUNT({expr}))"


def _late(window_ms: int, step_s: int) -> str:
    end = f"(ts_ms - (ts_ms % {window_ms}) + {window_ms})"
    floor_us = f"(epoch_us(arrival) - (epoch_us(arrival) % {step_s * 1_000_000}))"
    return f"({end} * 1000 <= {floor_us} - 2000000)"


_AUDIT_WITH = _with(_AUDIT_ROWS)
_BROWSER_WITH = _with(_BROWSER_ROWS)

_DURATIONS = _BROWSER_ROWS + """,
ordered AS (
  SELECT msg_no, user_name, action, ts_ms,
         lag(action) OVER w AS prev_action_raw, lag(ts_ms) OVER w AS prev_ts,
         row_number() OVER w AS rn
  FROM browser WHERE user_name IS NOT NULL AND action IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival, msg_no)),
durations AS (
  SELECT msg_no, user_name,
         CASE WHEN rn = 1 OR prev_action_raw = 'Logout' OR action = 'Login' THEN 'None'
              ELSE prev_action_raw END AS prev_action,
         CASE WHEN rn = 1 OR prev_action_raw = 'Logout' OR action = 'Login' THEN 0
              ELSE ts_ms - prev_ts END::BIGINT AS duration_ms
  FROM ordered)
"""

_ALERTS = _AUDIT_ROWS + """,
deletes AS (
  SELECT msg_no, user_name, ts_ms,
         ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY arrival, msg_no) AS gap_ms
  FROM file_rows WHERE operation = 'Delete' AND user_name IS NOT NULL),
alerts AS (SELECT msg_no, user_name, gap_ms FROM deletes WHERE gap_ms < 10000)
"""

_REFERENCE_SQL = {
    "load_sales_orders": f"""
SELECT o.*, {_ORDER_DAY} AS order_day,
       CASE WHEN coalesce(tags, '') = '' THEN ['']
            WHEN regexp_full_match(tags, ':+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(tags, ':+$', ''), ':') END AS tag_list,
       coalesce(customer IS NOT NULL AND product IS NOT NULL AND {_ORDER_DAY} IS NOT NULL
                AND quantity IS NOT NULL AND rate IS NOT NULL AND quantity >= 0, false) AS valid
FROM sales_orders o""",
    "order_value": f"SELECT id, customer, product, quantity, rate, {_VALUE}::DOUBLE AS order_value FROM sales_orders",
    "explode_tags": _with(_TAGS) + "SELECT customer, tag FROM pieces",
    "filter_date_range": f"""
SELECT * FROM sales_orders
WHERE {_ORDER_DAY} >= DATE '2025-11-01' AND {_ORDER_DAY} < DATE '2025-11-11'""",
    "order_count_in_range": f"""
SELECT COUNT(*)::BIGINT AS n_orders,
       COUNT(*) FILTER (WHERE {_ORDER_DAY} >= DATE '2025-11-01' AND {_ORDER_DAY} < DATE '2025-11-11')::BIGINT
         AS n_in_range
FROM sales_orders""",
    "order_totals": f"""
SELECT SUM(quantity)::BIGINT AS total_quantity, {_sum_exact(_VALUE)} AS total_value,
       AVG(quantity)::DOUBLE AS mean_items
FROM sales_orders""",
    "order_transform_report": f"""
SELECT product, COUNT(*)::BIGINT AS order_count, {_sum_exact(_VALUE)} AS total_value,
       {_mean_exact(_VALUE)} AS avg_value
FROM sales_orders GROUP BY product""",
    "customer_product_report": f"""
SELECT customer, product, SUM(quantity)::BIGINT AS total_quantity, {_mean_exact('rate')} AS avg_rate,
       MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM sales_orders GROUP BY customer, product""",
    "aggregate_sort_limit": f"""
SELECT customer, product, SUM(quantity)::BIGINT AS total_quantity, {_mean_exact('rate')} AS avg_rate,
       MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM sales_orders GROUP BY customer, product
ORDER BY customer ASC NULLS LAST, total_quantity DESC NULLS LAST, product ASC NULLS LAST
LIMIT 5""",
    "quantity_rate_summary": f"""
SELECT customer, SUM(quantity)::BIGINT AS total_quantity, {_mean_exact('rate')} AS avg_rate
FROM sales_orders GROUP BY customer""",
    "tag_order_value": _with(_TAGS) + f"""
SELECT tag, COUNT(*)::BIGINT AS order_count, {_sum_exact(_VALUE)} AS total_value
FROM pieces GROUP BY tag""",
    "customer_tag_counts": _with(_TAGS) + """
SELECT customer, tag, COUNT(*)::BIGINT AS tag_count FROM pieces GROUP BY customer, tag""",
    "daily_order_value": f"""
SELECT {_ORDER_DAY} AS order_day, COUNT(*)::BIGINT AS order_count, SUM(quantity)::BIGINT AS total_quantity,
       {_sum_exact(_VALUE)} AS total_value
FROM sales_orders WHERE {_ORDER_DAY} IS NOT NULL GROUP BY 1""",
    "mouse_orders_export": """
SELECT customer, product, quantity, rate FROM sales_orders
WHERE contains(product, 'Mouse') AND quantity > 3""",
    "product_names_text_export": "SELECT product AS value FROM product_discounts",
    "order_vendor_pairs": """
SELECT o.id, v.vendor, o.quantity FROM sales_orders o JOIN product_vendor v ON o.product = v.product""",
    "vendor_item_total": """
SELECT v.vendor, SUM(o.quantity)::BIGINT AS total_quantity
FROM sales_orders o JOIN product_vendor v ON o.product = v.product GROUP BY v.vendor""",
    "vendor_product_count": "SELECT vendor, COUNT(*)::BIGINT AS product_count FROM product_vendor GROUP BY vendor",
    "product_vendor_totals": """
SELECT o.product, v.vendor, SUM(o.quantity)::BIGINT AS total_quantity
FROM sales_orders o JOIN product_vendor v ON o.product = v.product GROUP BY o.product, v.vendor""",
    "order_discount_net": """
SELECT o.id, (o.quantity * o.rate * (1 - d.discount))::DOUBLE AS net_value
FROM sales_orders o LEFT JOIN product_discounts d ON o.product = d.product""",
    "vendor_net_value": f"""
SELECT v.vendor, COUNT(*)::BIGINT AS order_count,
       {_sum_exact('o.quantity * o.rate * (1 - d.discount)')} AS net_value
FROM sales_orders o JOIN product_discounts d ON o.product = d.product
JOIN product_vendor v ON o.product = v.product GROUP BY v.vendor""",
    "products_bought_together": """
WITH bought AS (SELECT DISTINCT lower(trim(customer, ' ')) AS customer, product FROM sales_orders
                WHERE customer IS NOT NULL AND product IS NOT NULL AND quantity > 0),
buyers AS (SELECT product, COUNT(*) AS n FROM bought GROUP BY product),
pairs AS (SELECT a.product AS pa, b.product AS pb, COUNT(*) AS both_n FROM bought a
          JOIN bought b ON a.customer = b.customer AND a.product < b.product GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, x.n::BIGINT AS customers_a, y.n::BIGINT AS customers_b, both_n::BIGINT AS customers_both,
       both_n * (SELECT COUNT(DISTINCT customer) FROM bought) / (x.n * y.n)::DOUBLE AS lift
FROM pairs JOIN buyers x ON x.product = pa JOIN buyers y ON y.product = pb""",
    "student_subject_ranks": """
WITH totals AS (SELECT DISTINCT student, subject, round(class_score + test_score, 2) AS total_score FROM student_scores
                WHERE class_score IS NOT NULL AND test_score IS NOT NULL)
SELECT *, RANK() OVER (PARTITION BY subject ORDER BY total_score DESC)::BIGINT AS subject_rank,
       COUNT(*) OVER (PARTITION BY subject)::BIGINT AS student_count FROM totals""",
    "vendor_daily_value": f"""
SELECT v.vendor, {_ORDER_DAY.replace('order_date', 'o.order_date')} AS order_day, COUNT(*)::BIGINT AS order_count,
       {_sum_exact('o.quantity * o.rate')} AS total_value
FROM sales_orders o JOIN product_vendor v ON o.product = v.product
WHERE {_ORDER_DAY.replace('order_date', 'o.order_date')} IS NOT NULL
GROUP BY 1, 2""",
    "customer_tag_value_by_month": _with(_TAGS.replace(
        "pieces AS (SELECT customer, quantity, rate, unnest(tag_list) AS tag FROM tagged)",
        "pieces AS (SELECT customer, order_date, quantity, rate, unnest(tag_list) AS tag FROM tagged)")) + f"""
SELECT customer, tag, date_trunc('month', {_ORDER_DAY})::DATE AS order_month, COUNT(*)::BIGINT AS order_count,
       {_sum_exact(_VALUE)} AS total_value
FROM pieces WHERE {_ORDER_DAY} IS NOT NULL GROUP BY 1, 2, 3""",
    "customer_value_to_db": f"""
SELECT customer, {_sum_exact(_VALUE)} AS total_value FROM sales_orders GROUP BY customer""",
    "total_score": "SELECT student, subject, class_score + test_score AS total_score FROM student_scores",
    "scores_for_subject": """
SELECT student, class_score + test_score AS total_score FROM student_scores WHERE subject = 'Physics'""",
    "scores_for_student": """
SELECT subject, class_score + test_score AS total_score FROM student_scores
WHERE student = (SELECT MIN(student) FROM student_scores)""",
    "student_avg_score": f"""
SELECT student, {_mean_exact('class_score + test_score')} AS avg_score FROM student_scores GROUP BY student""",
    "student_score_report": """
SELECT subject, arg_max(student, (class_score + test_score, student)) AS student,
       MAX(class_score + test_score) AS total_score
FROM student_scores WHERE class_score + test_score IS NOT NULL GROUP BY subject""",
    "subject_score_report": f"""
SELECT subject, {_mean_exact('class_score + test_score')} AS avg_total,
       MIN(class_score + test_score) AS min_total, MAX(class_score + test_score) AS max_total
FROM student_scores GROUP BY subject""",
    "decode_audit": _AUDIT_WITH + "SELECT * FROM audit",
    "bad_audit_lines": _AUDIT_WITH + """
SELECT msg_no, timezone('UTC', arrival) AS arrival, channel, line FROM audit_checked WHERE NOT ok""",
    "tumble_count_labelled": _AUDIT_WITH + f"""
SELECT 'audit' AS label, {_bucket('arrival', 5)} AS window_start,
       {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end, COUNT(*)::BIGINT AS event_count
FROM file_rows GROUP BY 2, 3""",
    "audit_window_counts_to_files": _AUDIT_WITH + f"""
SELECT {_bucket('arrival', 5)} AS window_start, {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       (MIN(epoch_us(arrival)) // 1000)::BIGINT AS first_arrival_ms, COUNT(*)::BIGINT AS event_count
FROM file_rows GROUP BY 1, 2""",
    "tumble_user_sum": _AUDIT_WITH + f"""
SELECT {_bucket('arrival', 5)} AS window_start, {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       user_name, SUM(change_count)::BIGINT AS change_sum
FROM topic_rows GROUP BY 1, 2, 3""",
    "audit_user_window_counts": _AUDIT_WITH + f"""
SELECT {_bucket('arrival', 5)} AS window_start, {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       user_name, COUNT(*)::BIGINT AS event_count
FROM topic_rows GROUP BY 1, 2, 3""",
    "audit_sliding_summary": _with(_AUDIT_ROWS, f"""
slid AS (SELECT unnest([{_bucket('arrival', 5)} - INTERVAL 5 SECOND, {_bucket('arrival', 5)}]) AS window_start,
                ts_ms FROM topic_rows)""") + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, COUNT(*)::BIGINT AS event_count,
       MIN(ts_ms) AS min_ts_ms, MAX(ts_ms) AS max_ts_ms
FROM slid GROUP BY 1, 2""",
    "audit_window_sums_to_topic": _with(_AUDIT_ROWS, f"""
slid AS (SELECT unnest([{_bucket('arrival', 5)} - INTERVAL 5 SECOND, {_bucket('arrival', 5)}]) AS window_start,
                user_name, change_count FROM topic_rows)""") + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, user_name,
       SUM(change_count)::BIGINT AS change_sum
FROM slid GROUP BY 1, 2, 3""",
    "audit_user_sessions": _with(_AUDIT_ROWS, """
gaps AS (
  SELECT user_name, arrival, msg_no, ts_ms,
         CASE WHEN lag(arrival) OVER w IS NULL OR arrival - lag(arrival) OVER w > INTERVAL 5 SECOND
              THEN 1 ELSE 0 END AS starts
  FROM topic_rows WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival, msg_no)),
sess AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_name ORDER BY arrival, msg_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps)""") + """
SELECT user_name, MIN(arrival) AS window_start, MAX(arrival) + INTERVAL 5 SECOND AS window_end,
       COUNT(*)::BIGINT AS event_count, MIN(ts_ms) AS min_ts_ms, MAX(ts_ms) AS max_ts_ms
FROM sess GROUP BY user_name, sid""",
    "split_window_counts": _with(_AUDIT_ROWS, f"""
labelled AS (
  SELECT 'all' AS label, arrival FROM file_rows
  UNION ALL SELECT CASE WHEN entity = 'Customer' THEN 'customer' ELSE 'other' END, arrival FROM file_rows)""") + f"""
SELECT label, {_bucket('arrival', 5)} AS window_start, {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       COUNT(*)::BIGINT AS event_count
FROM labelled GROUP BY 1, 2, 3""",
    "split_customer_audit": _AUDIT_WITH + "SELECT * FROM file_rows WHERE entity = 'Customer'",
    "audit_split_merge": _AUDIT_WITH + """
SELECT CASE WHEN entity = 'Customer' THEN 'Stream-1' ELSE 'Stream-2' END AS source, user_name, 1 AS marker
FROM file_rows""",
    "audit_stream_window_join": _AUDIT_WITH + f"""
SELECT {_bucket('f.arrival', 5)} AS window_start, {_bucket('f.arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       f.user_name, f.msg_no AS file_msg_no, t.msg_no AS topic_msg_no
FROM file_rows f JOIN topic_rows t
  ON f.user_name = t.user_name AND {_bucket('f.arrival', 5)} = {_bucket('t.arrival', 5)}""",
    "audit_window_join_counts": _AUDIT_WITH + f"""
SELECT {_bucket('arrival', 5)} AS window_start, {_bucket('arrival', 5)} + INTERVAL 5 SECOND AS window_end,
       user_name, COUNT(*) FILTER (WHERE channel = 'file')::BIGINT AS file_count,
       COUNT(*) FILTER (WHERE channel = 'topic')::BIGINT AS topic_count,
       (COUNT(*) FILTER (WHERE channel = 'file') * COUNT(*) FILTER (WHERE channel = 'topic'))::BIGINT AS pair_count
FROM audit WHERE user_name IS NOT NULL GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (WHERE channel = 'file') > 0 AND COUNT(*) FILTER (WHERE channel = 'topic') > 0""",
    "late_audit_events": _AUDIT_WITH + f"""
SELECT msg_no, user_name, ts_ms, arrival, make_timestamp((ts_ms - (ts_ms % 1000) + 1000) * 1000) AS window_end
FROM file_rows WHERE {_late(1000, 10)}""",
    "late_audit_counts_by_user": _AUDIT_WITH + f"""
SELECT user_name, COUNT(*)::BIGINT AS event_count, COUNT(*) FILTER (WHERE {_late(1000, 10)})::BIGINT AS late_count
FROM file_rows GROUP BY user_name""",
    "audit_event_time_counts_to_topic": _AUDIT_WITH + f"""
SELECT make_timestamp((ts_ms - (ts_ms % 1000)) * 1000) AS window_start,
       make_timestamp((ts_ms - (ts_ms % 1000) + 1000) * 1000) AS window_end,
       arg_min(ts_ms, (arrival, msg_no)) AS first_ts_ms, COUNT(*)::BIGINT AS event_count
FROM file_rows WHERE NOT {_late(1000, 10)} GROUP BY 1, 2""",
    "audit_event_time_user_counts": _AUDIT_WITH + f"""
SELECT make_timestamp((ts_ms - (ts_ms % 5000)) * 1000) AS window_start,
       make_timestamp((ts_ms - (ts_ms % 5000) + 5000) * 1000) AS window_end,
       user_name, COUNT(*)::BIGINT AS event_count
FROM topic_rows WHERE NOT {_late(5000, 5)} GROUP BY 1, 2, 3""",
    "audit_trail_table": _AUDIT_WITH + """
SELECT id, user_name, entity, operation, ts_ms, duration, change_count, MIN(arrival) AS first_arrival,
       MAX(arrival) AS last_arrival, COUNT(DISTINCT msg_no)::BIGINT AS receipt_count
FROM audit GROUP BY ALL""",
    # A window [w, w + 5 s) closes at w + 10 s, the first multiple of 5 s at least 2 s after its end.
    "audit_window_revisions": _with(_AUDIT_ROWS, """
records AS (
  SELECT DISTINCT msg_no, arrival, user_name, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS w
  FROM topic_rows WHERE ts_ms BETWEEN -62135596800000 AND 253370764799999)""", """
ticks AS (
  SELECT w, user_name, greatest(w + 10000, (epoch_us(arrival) // 5000000 + 1) * 5000) AS tick, COUNT(*) AS added
  FROM records GROUP BY ALL)""") + """
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end, user_name,
       (ROW_NUMBER() OVER win - 1)::BIGINT AS revision, make_timestamp(tick * 1000) AS published_at,
       added::BIGINT AS added_count, (SUM(added) OVER win)::BIGINT AS event_count
FROM ticks WINDOW win AS (PARTITION BY w, user_name ORDER BY tick)""",
    "audit_running_duration": _AUDIT_WITH + """
SELECT msg_no, user_name, duration,
       SUM(duration) OVER (PARTITION BY user_name ORDER BY arrival, msg_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_duration
FROM file_rows WHERE user_name IS NOT NULL""",
    "customer_audit_totals": _AUDIT_WITH + """
SELECT user_name, COUNT(*)::BIGINT AS event_count, SUM(duration)::BIGINT AS total_duration
FROM topic_rows WHERE entity = 'Customer' GROUP BY user_name""",
    "customer_audit_changelog": _with(_AUDIT_ROWS, """
run AS (
  SELECT msg_no, user_name, duration,
         row_number() OVER w AS n,
         SUM(duration) OVER w AS total
  FROM topic_rows WHERE entity = 'Customer'
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival, msg_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""") + """
SELECT msg_no AS seq, 1 AS step, true AS keep, user_name, n::BIGINT AS event_count, total::BIGINT AS total_duration
FROM run
UNION ALL
SELECT msg_no, 0, false, user_name, (n - 1)::BIGINT, (total - duration)::BIGINT FROM run WHERE n > 1""",
    "delete_repeat_alerts": _with(_ALERTS) + "SELECT * FROM alerts",
    "delete_alert_counts_by_user": _with(_ALERTS) + """
SELECT user_name, COUNT(*)::BIGINT AS alert_count, MIN(gap_ms) AS min_gap_ms FROM alerts GROUP BY user_name""",
    "audit_user_activity_summary": _AUDIT_WITH + """
SELECT user_name, COUNT(*)::BIGINT AS event_count,
       COUNT(*) FILTER (WHERE operation = 'Delete')::BIGINT AS delete_count,
       SUM(duration)::BIGINT AS total_duration, SUM(change_count)::BIGINT AS total_changes,
       MIN(ts_ms) AS first_ts_ms, MAX(ts_ms) AS last_ts_ms
FROM audit GROUP BY user_name""",
    "hourly_active_users": _AUDIT_WITH + """
SELECT make_timestamp((ts_ms - (ts_ms % 3600000)) * 1000) AS window_start,
       make_timestamp((ts_ms - (ts_ms % 3600000) + 3600000) * 1000) AS window_end,
       COUNT(DISTINCT user_name)::BIGINT AS active_users, COUNT(*)::BIGINT AS event_count
FROM audit GROUP BY 1, 2""",
    "audit_session_length_by_user": _with(_AUDIT_ROWS, """
gaps AS (
  SELECT user_name, arrival, msg_no,
         CASE WHEN lag(arrival) OVER w IS NULL OR arrival - lag(arrival) OVER w > INTERVAL 5 SECOND
              THEN 1 ELSE 0 END AS starts
  FROM topic_rows WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival, msg_no)),
sess AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_name ORDER BY arrival, msg_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gaps),
per AS (
  SELECT user_name, sid, COUNT(*) AS n,
         (epoch_us(MAX(arrival)) - epoch_us(MIN(arrival))) // 1000 AS len_ms
  FROM sess GROUP BY user_name, sid)""") + """
SELECT user_name, COUNT(*)::BIGINT AS session_count, MAX(len_ms)::BIGINT AS longest_session_ms,
       MAX(n)::BIGINT AS largest_session_events
FROM per GROUP BY user_name""",
    "late_audit_share_by_hour": _AUDIT_WITH + f"""
SELECT {_bucket('arrival', 3600)} AS window_start, {_bucket('arrival', 3600)} + INTERVAL 1 HOUR AS window_end,
       COUNT(*)::BIGINT AS event_count, COUNT(*) FILTER (WHERE {_late(1000, 10)})::BIGINT AS late_count,
       COUNT(*) FILTER (WHERE {_late(1000, 10)}) / COUNT(*) AS late_share
FROM file_rows GROUP BY 1, 2""",
    "decode_browser": _BROWSER_WITH + "SELECT * FROM browser",
    "bad_browser_lines": _BROWSER_WITH + """
SELECT msg_no, arrival, line FROM browser_typed
WHERE NOT coalesce(shaped AND id IS NOT NULL AND ts_ms IS NOT NULL, false)""",
    "browser_user_action_counts": _BROWSER_WITH + f"""
SELECT {_bucket('arrival', 10)} AS window_start, {_bucket('arrival', 10)} + INTERVAL 10 SECOND AS window_end,
       user_name, action, COUNT(*)::BIGINT AS event_count
FROM browser GROUP BY 1, 2, 3, 4""",
    "browser_action_durations": _with(_DURATIONS) + "SELECT * FROM durations",
    "browser_visit_summary": _with(_BROWSER_ROWS, """
flagged AS (
  SELECT *, CASE WHEN lag(action) OVER w IS NULL OR lag(action) OVER w = 'Logout' OR action = 'Login'
                 THEN 1 ELSE 0 END AS starts
  FROM browser WHERE user_name IS NOT NULL AND action IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival, msg_no)),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_name ORDER BY arrival, msg_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM flagged)""") + """
SELECT user_name, visit_no::BIGINT AS visit_no, MIN(arrival) AS visit_start, MAX(arrival) AS visit_end,
       COUNT(*)::BIGINT AS event_count, MAX(ts_ms) - MIN(ts_ms) AS span_ms,
       arg_max(action = 'Logout', (arrival, msg_no)) AS ended_by_logout
FROM numbered GROUP BY user_name, visit_no""",
    "browser_time_by_user_action": _with(_DURATIONS) + """
SELECT user_name, prev_action, COUNT(*)::BIGINT AS action_count, SUM(duration_ms)::BIGINT AS total_ms,
       MAX(duration_ms) AS max_ms
FROM durations WHERE prev_action <> 'None' GROUP BY user_name, prev_action""",
}


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return dict(_REFERENCE_SQL)
