"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is one self-contained query over the input tables registered
as views under their table names (``contract_spec``, ``closeout_feed``,
``statement_files``). The tests run them in DuckDB and compare the rows
with the Spark jobs. The small helpers below only assemble the repeated
column rules into the constants' text.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace() defines it.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    v = f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _letter(m: str) -> str:
    return f"(CASE WHEN ({m}) BETWEEN 1 AND 12 THEN substr('FGHJKMNQUVXZ', CAST({m} AS INTEGER), 1) ELSE '' END)"


def _product_root(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN {s} IS NULL THEN NULL "
            f"WHEN length({s}) <= 3 OR contains({s}, '.') OR contains({s}, ' ') THEN {s} "
            f"WHEN regexp_matches({s}, '[0-9][0-9]$') THEN substr({s}, 1, length({s}) - 3) "
            f"WHEN regexp_matches({s}, '[0-9]$') THEN substr({s}, 1, length({s}) - 2) "
            f"ELSE {s} END)")


def _date_code(d: str) -> str:
    return f"({_letter(f'month({d})')} || CAST(year({d}) AS VARCHAR))"


def _month_code(x: str) -> str:
    s = _strip(x)
    int_part = f"regexp_extract({s}, '^[0-9]*')"
    serial = f"(CASE WHEN {int_part} = '' THEN 0 ELSE TRY_CAST({int_part} AS BIGINT) END)"
    serial_day = f"(DATE '1899-12-30' + CAST({serial} AS INTEGER))"
    names = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
    name_letter = "(CASE " + " ".join(
        f"WHEN contains(upper({s}), '{n}') THEN '{'FGHJKMNQUVXZ'[i]}'" for i, n in enumerate(names)) + " END)"
    run = f"regexp_extract({s}, '[0-9]{{2,4}}')"
    t = f"regexp_replace({s}, '[ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]*)?)?$', '')"

    def ymd(pattern, y, m, d):
        def g(i):
            return f"CAST(regexp_extract({t}, '^{pattern}$', {i}) AS INTEGER)"
        day = g(d) if d else "1"
        return (f"(CASE WHEN regexp_full_match({t}, '{pattern}') "
                f"THEN try(make_date({g(y)}, {g(m)}, {day})) END)")

    parsed = "coalesce(" + ", ".join([
        ymd(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3),
        ymd(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3),
        ymd(r"([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2})", 1, 2, 3),
        ymd(r"([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3),
        ymd(r"([0-9]{4})-([0-9]{1,2})", 1, 2, None),
        ymd(r"([0-9]{4})/([0-9]{1,2})", 1, 2, None),
        ymd(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2),
        ymd(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 2, 1),
        ymd(r"([0-9]{1,2})/([0-9]{4})", 2, 1, None),
    ]) + ")"
    return (f"(CASE WHEN {s} IS NULL THEN NULL "
            f"WHEN regexp_full_match({s}, '[A-Z][0-9]{{4}}') THEN {s} "
            f"WHEN length({s}) >= 5 AND regexp_full_match({s}, '[0-9]*\\.?[0-9]*') "
            f"AND regexp_matches({s}, '[0-9]') AND {serial} <= 106751 THEN {_date_code(serial_day)} "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}') "
            f"THEN {_letter(f'CAST(substr({s}, 3, 2) AS INTEGER)')} || '20' || substr({s}, 1, 2) "
            f"WHEN regexp_full_match({s}, '[0-9]{{6}}') "
            f"THEN {_letter(f'CAST(substr({s}, 5, 2) AS INTEGER)')} || substr({s}, 1, 4) "
            f"WHEN {name_letter} IS NOT NULL AND {run} <> '' "
            f"THEN {name_letter} || CASE WHEN length({run}) = 4 THEN {run} ELSE '20' || {run} END "
            f"WHEN {parsed} IS NOT NULL THEN {_date_code(parsed)} "
            f"END)")


_SPEC_COLUMNS = ["cq_exchange", "cq_code", "product_name", "es_exchange", "es_code", "ex_exchange",
                 "ex_code", "sp_exchange", "sp_code", "sp_code_1", "sp_code_2", "sp_code_3"]

_CLEAN_SPEC = (
    "SELECT * FROM (SELECT CAST(spec_row AS BIGINT) AS spec_row, "
    + ", ".join(f"coalesce({_strip(c)}, '') AS {c}" for c in _SPEC_COLUMNS)
    + " FROM contract_spec) WHERE cq_exchange <> '' AND cq_code <> ''"
)

_ALIASES = f"""
WITH spec AS ({_CLEAN_SPEC})
SELECT spec_row, slot, alias_exchange, alias_code, cq_exchange, cq_code, product_name, slot_rank FROM (
  SELECT spec_row, 'cq' AS slot, 0 AS slot_rank, cq_exchange AS alias_exchange, cq_code AS alias_code,
         cq_exchange, cq_code, product_name, TRUE AS keep FROM spec
  UNION ALL SELECT spec_row, 'es', 1, es_exchange, es_code, cq_exchange, cq_code, product_name,
         es_exchange <> '' AND es_code <> '' FROM spec
  UNION ALL SELECT spec_row, 'ex', 2, ex_exchange, ex_code, cq_exchange, cq_code, product_name,
         ex_exchange <> '' AND ex_code <> '' FROM spec
  UNION ALL SELECT spec_row, 'sp', 3, sp_exchange, sp_code, cq_exchange, cq_code, product_name,
         sp_exchange <> '' AND sp_code <> '' AND sp_code <> '-' FROM spec
  UNION ALL SELECT spec_row, 'sp1', 4, sp_exchange, sp_code_1, cq_exchange, cq_code, product_name,
         sp_exchange <> '' AND sp_code_1 <> '' AND sp_code_1 <> '-' FROM spec
  UNION ALL SELECT spec_row, 'sp2', 5, sp_exchange, sp_code_2, cq_exchange, cq_code, product_name,
         sp_exchange <> '' AND sp_code_2 <> '' AND sp_code_2 <> '-' FROM spec
  UNION ALL SELECT spec_row, 'sp3', 6, sp_exchange, sp_code_3, cq_exchange, cq_code, product_name,
         sp_exchange <> '' AND sp_code_3 <> '' AND sp_code_3 <> '-' FROM spec
) WHERE keep
"""

_LATEST_ALIAS = f"""
SELECT alias_exchange, alias_code, cq_exchange, cq_code, product_name, spec_row AS winning_spec_row FROM (
  SELECT *, row_number() OVER (PARTITION BY alias_exchange, alias_code
                               ORDER BY spec_row DESC, slot_rank DESC) AS rn
  FROM ({_ALIASES})
) WHERE rn = 1
"""

_CURRENT_FEED = """
SELECT DISTINCT ON (f.feed_file, f.line_no, f.received_at) f.*
FROM closeout_feed f
JOIN (SELECT feed_file, max(received_at) AS received_at FROM closeout_feed GROUP BY feed_file) l
  ON f.feed_file = l.feed_file AND f.received_at = l.received_at
"""


def _clean_feed(lines: str) -> str:
    """Cleaned and enriched feed lines of the ``lines`` query."""
    probe_ex = f"upper(coalesce({_strip('c.exch_cd')}, ''))"
    probe_code = f"upper(coalesce({_strip('c.com_cd')}, ''))"
    return f"""
WITH lines AS ({lines}),
kept AS (
  SELECT *, {_num('closeout_qty')} AS qty FROM lines
  WHERE com_cd IS NOT NULL OR closeout_qty IS NOT NULL
),
c AS (
  SELECT feed_file, line_no, received_at, business_date,
         regexp_extract(feed_file, '[^/]*$') AS source_file,
         client_no,
         CASE WHEN contains(com_cd, '.') THEN 'O' ELSE 'F' END AS com_type,
         CASE WHEN exch_cd = 'SIMEX' THEN 'SGX' ELSE exch_cd END AS exch_cd,
         {_product_root('com_cd')} AS com_cd,
         CASE WHEN contains(com_cd, '.') THEN contract_date ELSE {_month_code('contract_date')} END AS contract_date,
         'PSC0000' AS counter_party, traded_strike_price, call_put, qty AS closeout_qty
  FROM kept WHERE qty IS NOT NULL
),
latest AS ({_LATEST_ALIAS})
SELECT c.feed_file, c.line_no, c.received_at, c.business_date, c.source_file,
       a.product_name, a.cq_code AS after_map_com_cd, c.client_no, c.com_type, c.exch_cd, c.com_cd,
       c.contract_date, c.counter_party, c.traded_strike_price, c.call_put, c.closeout_qty
FROM c LEFT JOIN latest a
  ON {probe_ex} <> '' AND {probe_code} <> ''
 AND a.alias_exchange = {probe_ex} AND a.alias_code = {probe_code}
"""


_FEED_RESULT_COLUMNS = (
    "feed_file, line_no, source_file, product_name, after_map_com_cd, client_no, com_type, exch_cd, "
    "com_cd, contract_date, counter_party, traded_strike_price, call_put, closeout_qty"
)

SCAN_STATEMENT_FILES_SQL = r"""
SELECT file_id, path AS source_path,
       regexp_extract(path, '^(.*/[^/]+/[0-9]{8})/([^/]+)$', 2) AS source_file,
       regexp_extract(path, '^(.*/[^/]+/[0-9]{8})/([^/]+)$', 1) AS batch,
       lower(regexp_extract(path, '\.([A-Za-z]+)$', 1)) AS format
FROM statement_files
WHERE regexp_full_match(path, '.*/[^/]+/[0-9]{8}/[^/]+')
  AND (suffix(path, '.csv') OR suffix(path, '.xls') OR suffix(path, '.xlsx')
       OR suffix(path, '.pdf') OR suffix(path, '.PDF'))
"""

SCAN_CONTRACT_SPEC_SQL = _CLEAN_SPEC

UNPIVOT_ALIASES_SQL = (
    f"SELECT spec_row, slot, alias_exchange, alias_code, cq_exchange, cq_code, product_name FROM ({_ALIASES})")

LATEST_ALIAS_SQL = _LATEST_ALIAS

SPEC_ALIAS_CONFLICTS_SQL = f"""
WITH a AS ({_ALIASES}),
w AS ({_LATEST_ALIAS})
SELECT a.alias_exchange, a.alias_code, count(*) AS entries,
       count(DISTINCT (a.cq_exchange, a.cq_code, a.product_name)) AS targets,
       any_value(w.winning_spec_row) AS winning_spec_row
FROM a JOIN w USING (alias_exchange, alias_code)
GROUP BY a.alias_exchange, a.alias_code
HAVING count(DISTINCT (a.cq_exchange, a.cq_code, a.product_name)) >= 2
"""

CONTRACT_MONTH_CODE_SQL = f"""
SELECT contract_date, {_month_code('contract_date')} AS code
FROM (SELECT DISTINCT contract_date FROM closeout_feed)
"""

CONSOLIDATE_STANDARD_FEED_SQL = f"SELECT {_FEED_RESULT_COLUMNS} FROM ({_clean_feed(_CURRENT_FEED)})"

UPSERT_FEED_DELIVERIES_SQL = (
    "SELECT feed_file, line_no, received_at, source_file, product_name, after_map_com_cd, client_no, "
    "com_type, exch_cd, com_cd, contract_date, counter_party, traded_strike_price, call_put, closeout_qty "
    f"FROM ({_clean_feed(_CURRENT_FEED)})")

STREAM_FEED_CLOSEOUTS_SQL = CONSOLIDATE_STANDARD_FEED_SQL

QUARANTINE_FEED_ROWS_SQL = f"""
SELECT feed_file, line_no,
       CASE WHEN com_cd IS NULL AND closeout_qty IS NULL THEN 'blank' ELSE 'bad_quantity' END AS reason,
       closeout_qty AS raw_qty
FROM ({_CURRENT_FEED})
WHERE (com_cd IS NULL AND closeout_qty IS NULL) OR {_num('closeout_qty')} IS NULL
"""

_ON_TIME_FEED = """
SELECT DISTINCT ON (f.feed_file, f.line_no, f.received_at) f.*
FROM closeout_feed f
JOIN (SELECT feed_file, max(received_at) AS received_at FROM closeout_feed
      WHERE epoch_us(received_at) < (CAST(business_date - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000
      GROUP BY feed_file) l
  ON f.feed_file = l.feed_file AND f.received_at = l.received_at
"""

STREAM_FEED_DAILY_TOTALS_SQL = f"""
SELECT business_date, exch_cd, after_map_com_cd, count(*) AS lines, sum(closeout_qty) AS total_qty
FROM ({_clean_feed(_ON_TIME_FEED)})
GROUP BY business_date, exch_cd, after_map_com_cd
"""

STREAM_FEED_DEDUPE_SQL = """
SELECT DISTINCT ON (feed_file, line_no, received_at)
       feed_file, line_no, business_date, received_at, client_no, com_type, exch_cd, com_cd,
       contract_date, counter_party, traded_strike_price, call_put, closeout_qty
FROM closeout_feed
"""

LATE_FEED_DELIVERIES_SQL = """
WITH d AS (
  SELECT feed_file, received_at, max(business_date) AS business_date, count(DISTINCT line_no) AS lines
  FROM closeout_feed GROUP BY feed_file, received_at
),
r AS (SELECT *, received_at > min(received_at) OVER (PARTITION BY feed_file) AS redelivery FROM d)
SELECT feed_file, received_at, business_date,
       CAST(CAST(epoch_us(received_at) // 86400000000 AS INTEGER)
            - CAST(business_date - DATE '1970-01-01' AS INTEGER) AS INTEGER) AS days_late,
       lines, redelivery
FROM r
WHERE CAST(epoch_us(received_at) // 86400000000 AS INTEGER) > CAST(business_date - DATE '1970-01-01' AS INTEGER)
"""

FEED_DELIVERY_DIFFS_SQL = """
WITH lines AS (SELECT DISTINCT ON (feed_file, line_no, received_at) * FROM closeout_feed),
d AS (
  SELECT feed_file, received_at,
         lag(received_at) OVER (PARTITION BY feed_file ORDER BY received_at) AS prev_received
  FROM (SELECT DISTINCT feed_file, received_at FROM closeout_feed)
),
pairs AS (SELECT * FROM d WHERE prev_received IS NOT NULL),
cur AS (SELECT p.feed_file, p.received_at, l.* EXCLUDE (feed_file, received_at)
        FROM pairs p JOIN lines l ON l.feed_file = p.feed_file AND l.received_at = p.received_at),
prev AS (SELECT p.feed_file, p.received_at, l.* EXCLUDE (feed_file, received_at)
         FROM pairs p JOIN lines l ON l.feed_file = p.feed_file AND l.received_at = p.prev_received),
j AS (
  SELECT coalesce(c.feed_file, v.feed_file) AS feed_file, coalesce(c.received_at, v.received_at) AS received_at,
         c.line_no IS NOT NULL AS in_cur, v.line_no IS NOT NULL AS in_prev,
         (c.client_no IS NOT DISTINCT FROM v.client_no AND c.com_type IS NOT DISTINCT FROM v.com_type
          AND c.exch_cd IS NOT DISTINCT FROM v.exch_cd AND c.com_cd IS NOT DISTINCT FROM v.com_cd
          AND c.contract_date IS NOT DISTINCT FROM v.contract_date
          AND c.counter_party IS NOT DISTINCT FROM v.counter_party
          AND c.traded_strike_price IS NOT DISTINCT FROM v.traded_strike_price
          AND c.call_put IS NOT DISTINCT FROM v.call_put
          AND c.closeout_qty IS NOT DISTINCT FROM v.closeout_qty) AS same
  FROM cur c FULL OUTER JOIN prev v
    ON c.feed_file = v.feed_file AND c.received_at = v.received_at AND c.line_no = v.line_no
)
SELECT feed_file, received_at,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS added,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS removed,
       count(*) FILTER (WHERE in_cur AND in_prev AND NOT same) AS changed,
       count(*) FILTER (WHERE in_cur AND in_prev AND same) AS unchanged
FROM j GROUP BY feed_file, received_at
"""

UNREACHABLE_SPEC_KEYS_SQL = f"""
SELECT alias_exchange, alias_code, cq_code, product_name, winning_spec_row,
       'lower_case' AS reason
FROM ({_LATEST_ALIAS})
WHERE alias_exchange <> upper(alias_exchange) OR alias_code <> upper(alias_code)
"""

# Reference SQL by job name.
REFERENCE_SQL = {
    "scan_statement_files": SCAN_STATEMENT_FILES_SQL,
    "scan_contract_spec": SCAN_CONTRACT_SPEC_SQL,
    "unpivot_aliases": UNPIVOT_ALIASES_SQL,
    "latest_alias": LATEST_ALIAS_SQL,
    "spec_alias_conflicts": SPEC_ALIAS_CONFLICTS_SQL,
    "contract_month_code": CONTRACT_MONTH_CODE_SQL,
    "consolidate_standard_feed": CONSOLIDATE_STANDARD_FEED_SQL,
    "upsert_feed_deliveries": UPSERT_FEED_DELIVERIES_SQL,
    "stream_feed_closeouts": STREAM_FEED_CLOSEOUTS_SQL,
    "quarantine_feed_rows": QUARANTINE_FEED_ROWS_SQL,
    "stream_feed_daily_totals": STREAM_FEED_DAILY_TOTALS_SQL,
    "stream_feed_dedupe": STREAM_FEED_DEDUPE_SQL,
    "late_feed_deliveries": LATE_FEED_DELIVERIES_SQL,
    "feed_delivery_diffs": FEED_DELIVERY_DIFFS_SQL,
    "unreachable_spec_keys": UNREACHABLE_SPEC_KEYS_SQL,
}
