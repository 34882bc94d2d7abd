"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states what one report returns, as plain SQL over the raw
tables registered as views under their own names (``sku_snapshot``,
``shop_snapshot``, ``category_snapshot``, ``sku_export``), for the default
period 2015-07-12 to 2015-07-19.  The SQL enumerates the delta rows
literally, so it checks the weighted aggregation the Spark plans use.
Tests run both and compare.
"""

# Clean snapshots and the row-level delta tables, shared by the reports.
CLEAN_SKU = """
sku AS (
  SELECT kid,
         CASE WHEN date BETWEEN 10000101 AND 99991231
                   AND strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
         gid, gname, sales, likes, price, tid2, tid3, type2, type3, sid, sname, date AS raw_date
  FROM sku_snapshot)"""

CLEAN_SHOP = """
shop AS (
  SELECT kid,
         CASE WHEN date BETWEEN 10000101 AND 99991231
                   AND strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
         sid, sname, grade, ngoods, sales, likes, date AS raw_date
  FROM shop_snapshot)"""

CLEAN_CATEGORY = """
category AS (
  SELECT kid,
         CASE WHEN date BETWEEN 10000101 AND 99991231
                   AND strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
         type1 AS tid1, tid2, tid3, type2, type3
  FROM category_snapshot)"""

SKU_DELTA_CTES = "WITH" + CLEAN_SKU + """,
cur AS (SELECT * FROM sku WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM sku WHERE date = DATE '2015-07-12'),
delta AS (
  SELECT c.date, c.gid, c.sales, c.likes, c.price, c.tid2, c.tid3, c.sid,
         CASE WHEN p.hit THEN 'classical' ELSE 'new' END AS status,
         CASE WHEN p.hit THEN p.sales ELSE 0 END AS sales_prev,
         CASE WHEN p.hit THEN p.likes ELSE 0 END AS likes_prev,
         CASE WHEN p.hit THEN p.price ELSE 0 END AS price_prev,
         c.sales - CASE WHEN p.hit THEN p.sales ELSE 0 END AS newsales,
         c.likes - CASE WHEN p.hit THEN p.likes ELSE 0 END AS newlikes
  FROM cur c LEFT JOIN (SELECT gid, sales, likes, price, TRUE AS hit FROM prev) p
    ON c.gid IS NOT DISTINCT FROM p.gid)"""

SHOP_DELTA_CTES = "WITH" + CLEAN_SHOP + """,
cur AS (SELECT * FROM shop WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM shop WHERE date = DATE '2015-07-12'),
delta AS (
  SELECT c.kid, c.date, c.sid, c.sname, c.grade, c.ngoods, c.sales, c.likes,
         CASE WHEN p.hit THEN 'classical' ELSE 'new' END AS status,
         CASE WHEN p.hit THEN p.ngoods ELSE 0 END AS ngoods_prev,
         CASE WHEN p.hit THEN p.sales ELSE 0 END AS sales_prev,
         CASE WHEN p.hit THEN p.likes ELSE 0 END AS likes_prev,
         c.ngoods - CASE WHEN p.hit THEN p.ngoods ELSE 0 END AS newgoods,
         c.sales - CASE WHEN p.hit THEN p.sales ELSE 0 END AS newsales,
         c.likes - CASE WHEN p.hit THEN p.likes ELSE 0 END AS newlikes
  FROM cur c LEFT JOIN (SELECT sid, ngoods, sales, likes, TRUE AS hit FROM prev) p
    ON c.sid IS NOT DISTINCT FROM p.sid)"""


def _strict(x: str) -> str:
    return f"CASE WHEN count({x}) = count(*) THEN CAST(coalesce(sum({x}), 0) AS BIGINT) END"


def _uniq(x: str) -> str:
    return f"(count(DISTINCT {x}) + coalesce(max(CASE WHEN {x} IS NULL THEN 1 END), 0))"


_PRODUCT_MEASURES = f"""
    count(*) AS ngoods,
    {_strict('sales')} AS totdeals,
    {_strict('newsales')} AS newdeals,
    CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) / 100.0 AS mprice,
    CAST({_strict('newsales * price')} AS DOUBLE) / 100.0 AS gmv,
    {_strict('likes')} AS totlikes,
    {_strict('newlikes')} AS newlikes,
    {_uniq('sid')} AS nstore"""


def _product_summary(key: str) -> str:
    """CTEs ``groups``, ``whole`` and ``summary`` for a per-``key`` report with a total row."""
    return f""",
groups AS (
  SELECT {key} AS k, FALSE AS is_total, {_PRODUCT_MEASURES} FROM delta GROUP BY {key}
  UNION ALL
  SELECT NULL AS k, TRUE AS is_total, {_PRODUCT_MEASURES} FROM delta HAVING count(*) > 0),
whole AS (SELECT ngoods AS w_n, newdeals AS w_d, gmv AS w_g FROM groups WHERE is_total),
summary AS (
  SELECT k AS {key}, DATE '2015-07-19' AS date, ngoods,
         CAST(ngoods AS DOUBLE) / NULLIF(w_n, 0) AS goodsratio,
         totdeals, newdeals, CAST(newdeals AS DOUBLE) / NULLIF(w_d, 0) AS dealratio,
         mprice, gmv, gmv / NULLIF(w_g, 0) AS gmvratio,
         totlikes, newlikes, nstore, is_total
  FROM groups, whole)"""


SKU_DELTA = SKU_DELTA_CTES + "\nSELECT * FROM delta"

SKU_LIFECYCLE = "WITH" + CLEAN_SKU + """,
cur AS (SELECT * FROM sku WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM sku WHERE date = DATE '2015-07-12')
SELECT 'current' AS side, kid, date, gid,
       CASE WHEN EXISTS (SELECT 1 FROM prev p WHERE p.gid IS NOT DISTINCT FROM c.gid)
            THEN 'classical' ELSE 'new' END AS status
FROM cur c
UNION ALL
SELECT 'previous' AS side, kid, date, gid,
       CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.gid IS NOT DISTINCT FROM p.gid)
            THEN 'classical' ELSE 'offshelf' END AS status
FROM prev p"""

SKU_OVERVIEW = SKU_DELTA_CTES + f""",
gone AS (SELECT count(*) AS offshelf FROM prev p
         WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.gid IS NOT DISTINCT FROM p.gid))
SELECT DATE '2015-07-19' AS date, count(*) AS ngoods,
       {_strict('sales')} AS totdeals, {_strict('newsales')} AS newdeals,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) / 100.0 AS mprice,
       CAST({_strict('newsales * price')} AS DOUBLE) / 100.0 AS gmv,
       {_strict('likes')} AS totlikes, {_strict('newlikes')} AS newlikes,
       {_uniq('tid2')} AS nmtype, {_uniq('tid3')} AS nstype, {_uniq('sid')} AS nstore,
       count(*) FILTER (WHERE status = 'classical') AS classical,
       count(*) FILTER (WHERE status = 'new') AS newgoods,
       (SELECT offshelf FROM gone) AS offshelf
FROM delta"""

SKU_BY_STATUS = SKU_DELTA_CTES + _product_summary("status") + "\nSELECT * FROM summary"

SKU_BY_CATEGORY = SKU_DELTA_CTES + _product_summary("tid2") + """,
labels AS (SELECT DISTINCT tid2, type2 FROM cur)
SELECT s.tid2, s.date, s.ngoods, s.goodsratio, s.totdeals, s.newdeals, s.dealratio, s.mprice,
       s.gmv, s.gmvratio, s.totlikes, s.newlikes, s.nstore, l.type2, s.is_total
FROM summary s LEFT JOIN labels l ON NOT s.is_total AND s.tid2 IS NOT DISTINCT FROM l.tid2"""

SKU_OFFSHELF_SUMMARY = "WITH" + CLEAN_SKU + """,
cur AS (SELECT * FROM sku WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM sku WHERE date = DATE '2015-07-12')
SELECT DATE '2015-07-12' AS date, count(*) AS n_prev,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.gid IS NOT DISTINCT FROM p.gid)) AS offshelf,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.gid IS NOT DISTINCT FROM p.gid)) AS DOUBLE)
         / NULLIF(count(*), 0) AS offshelf_ratio
FROM prev p"""


_ORDER_DEALS = "newsales DESC NULLS LAST, gid ASC NULLS LAST, price ASC NULLS LAST, newlikes ASC NULLS LAST"


def _top_with_names(where: str) -> str:
    return SKU_DELTA_CTES + f""",
top AS (SELECT * FROM delta {where} ORDER BY {_ORDER_DEALS} LIMIT 10)
SELECT t.date, t.gid, t.newsales, t.price, t.newlikes, t.status, c.gname, c.type2, c.type3, c.sname
FROM top t LEFT JOIN cur c ON t.gid IS NOT DISTINCT FROM c.gid"""


SKU_TOP_DEALS = _top_with_names("")
SKU_TOP_CLASSICAL = _top_with_names("WHERE status = 'classical'")
SKU_TOP_NEW = _top_with_names("WHERE status = 'new'")

SKU_TOP_DEALS_PER_STATUS = SKU_DELTA_CTES + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY status ORDER BY {_ORDER_DEALS}) AS rank FROM delta)
SELECT status, CAST(rank AS INTEGER) AS rank, date, gid, newsales, price, newlikes FROM ranked WHERE rank <= 10"""

CATEGORY_TOP_DEALS = SKU_DELTA_CTES + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY tid2 ORDER BY {_ORDER_DEALS}) AS rank FROM delta)
SELECT tid2, CAST(rank AS INTEGER) AS rank, gid, newsales, price, newlikes, status FROM ranked WHERE rank <= 10"""

SKU_BY_LARGE_CATEGORY = SKU_DELTA_CTES + "," + CLEAN_CATEGORY + f""",
tree AS (SELECT DISTINCT tid3, tid1 FROM category WHERE date = DATE '2015-07-19' AND tid3 IS NOT NULL),
labelled AS (SELECT d.*, t.tid1 FROM delta d LEFT JOIN tree t ON d.tid3 = t.tid3),
groups AS (
  SELECT tid1 AS k, FALSE AS is_total, {_PRODUCT_MEASURES} FROM labelled GROUP BY tid1
  UNION ALL
  SELECT NULL AS k, TRUE AS is_total, {_PRODUCT_MEASURES} FROM delta HAVING count(*) > 0),
whole AS (SELECT ngoods AS w_n, newdeals AS w_d, gmv AS w_g FROM groups WHERE is_total)
SELECT k AS tid1, DATE '2015-07-19' AS date, ngoods,
       CAST(ngoods AS DOUBLE) / NULLIF(w_n, 0) AS goodsratio,
       totdeals, newdeals, CAST(newdeals AS DOUBLE) / NULLIF(w_d, 0) AS dealratio,
       mprice, gmv, gmv / NULLIF(w_g, 0) AS gmvratio, totlikes, newlikes, nstore, is_total
FROM groups, whole"""

# -- stores --------------------------------------------------------------------

_STORE_SETS = """,
cur_s AS (SELECT DISTINCT sid FROM cur),
prev_s AS (SELECT DISTINCT sid FROM prev),
store_lc AS (
  SELECT 'current' AS side, sid,
         CASE WHEN EXISTS (SELECT 1 FROM prev_s p WHERE p.sid IS NOT DISTINCT FROM c.sid)
              THEN 'classical' ELSE 'new' END AS status FROM cur_s c
  UNION ALL
  SELECT 'previous' AS side, sid,
         CASE WHEN EXISTS (SELECT 1 FROM cur_s c WHERE c.sid IS NOT DISTINCT FROM p.sid)
              THEN 'classical' ELSE 'offshelf' END AS status FROM prev_s p)"""

STORE_LIFECYCLE = SKU_DELTA_CTES + _STORE_SETS + "\nSELECT side, sid, status FROM store_lc"

_STORE_METRICS_CTE = f""",
per_store AS (
  SELECT sid, count(*) AS ngoods, {_strict('sales')} AS totdeals, {_strict('newsales')} AS newdeals,
         CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) / 100.0 AS mprice,
         {_strict('newsales * price')} AS gmv_cents,
         {_strict('likes')} AS totlikes, {_strict('newlikes')} AS newlikes
  FROM delta GROUP BY sid),
tot AS (SELECT count(*) AS w_n, {_strict('newsales')} AS w_d, {_strict('newsales * price')} AS w_g FROM delta),
store_metrics AS (
  SELECT sid, DATE '2015-07-19' AS date, ngoods, CAST(ngoods AS DOUBLE) / NULLIF(w_n, 0) AS goodsratio,
         totdeals, newdeals, CAST(newdeals AS DOUBLE) / NULLIF(ngoods, 0) AS meannewdeals,
         CAST(newdeals AS DOUBLE) / NULLIF(w_d, 0) AS dealratio, mprice,
         CAST(gmv_cents AS DOUBLE) / 100.0 AS gmv,
         (CAST(gmv_cents AS DOUBLE) / 100.0) / NULLIF(ngoods, 0) AS meangmv,
         (CAST(gmv_cents AS DOUBLE) / 100.0) / NULLIF(CAST(w_g AS DOUBLE) / 100.0, 0) AS gmvratio,
         totlikes, newlikes, CAST(newlikes AS DOUBLE) / NULLIF(ngoods, 0) AS meannewlikes, gmv_cents
  FROM per_store, tot)"""

STORE_METRICS = SKU_DELTA_CTES + _STORE_METRICS_CTE + """
SELECT sid, date, ngoods, goodsratio, totdeals, newdeals, meannewdeals, dealratio, mprice, gmv, meangmv,
       gmvratio, totlikes, newlikes, meannewlikes FROM store_metrics"""

STORE_TOP_GMV = STORE_METRICS + "\nORDER BY gmv DESC NULLS LAST, sid ASC NULLS LAST LIMIT 10"

_STORE_STATUS_MEASURES = f"""count(*) AS nstore, sum(ngoods) AS ngoods, {_strict('totdeals')} AS totdeals,
         {_strict('newdeals')} AS newdeals, {_strict('gmv_cents')} AS gmv_cents,
         {_strict('totlikes')} AS totlikes, {_strict('newlikes')} AS newlikes"""

STORE_BY_STATUS = SKU_DELTA_CTES + _STORE_SETS + _STORE_METRICS_CTE + f""",
rows AS (SELECT m.*, l.status FROM store_metrics m
         LEFT JOIN (SELECT * FROM store_lc WHERE side = 'current') l ON m.sid IS NOT DISTINCT FROM l.sid),
groups AS (
  SELECT status AS k, FALSE AS is_total, {_STORE_STATUS_MEASURES},
         CAST({_strict('newdeals')} AS DOUBLE) / NULLIF(count(*), 0) AS m_d,
         CAST({_strict('gmv_cents')} AS DOUBLE) / NULLIF(count(*), 0) / 100.0 AS m_g,
         CAST({_strict('newlikes')} AS DOUBLE) / NULLIF(count(*), 0) AS m_l
  FROM rows GROUP BY status
  UNION ALL
  SELECT NULL, TRUE, {_STORE_STATUS_MEASURES},
         CAST(sum(newdeals) AS DOUBLE) / NULLIF(count(newdeals), 0),
         CAST(sum(gmv_cents) AS DOUBLE) / NULLIF(count(gmv_cents), 0) / 100.0,
         CAST(sum(newlikes) AS DOUBLE) / NULLIF(count(newlikes), 0)
  FROM rows HAVING count(*) > 0),
whole AS (SELECT nstore AS w_s, ngoods AS w_n, newdeals AS w_d, gmv_cents AS w_g FROM groups WHERE is_total)
SELECT k AS status, DATE '2015-07-19' AS date, nstore, CAST(nstore AS DOUBLE) / NULLIF(w_s, 0) AS storeratio,
       CAST(ngoods AS BIGINT) AS ngoods, CAST(ngoods AS DOUBLE) / NULLIF(w_n, 0) AS goodsratio, totdeals, newdeals,
       m_d AS meanndpstore, CAST(newdeals AS DOUBLE) / NULLIF(w_d, 0) AS dealratio,
       CAST(gmv_cents AS DOUBLE) / 100.0 AS gmv, m_g AS meangmv,
       (CAST(gmv_cents AS DOUBLE) / 100.0) / NULLIF(CAST(w_g AS DOUBLE) / 100.0, 0) AS gmvratio,
       totlikes, newlikes, m_l AS meannewlikes, is_total
FROM groups, whole"""


def _levels(side_filter: str, source: str, count: str = "count(*)") -> str:
    return f""",
levels AS (SELECT * FROM (VALUES ('classical'), ('new'), ('offshelf')) AS t(status)),
counts AS (SELECT status, {count} AS freq FROM {source} {side_filter} GROUP BY status)
SELECT l.status, CAST(coalesce(c.freq, 0) AS BIGINT) AS freq FROM levels l LEFT JOIN counts c ON l.status = c.status"""


STORE_NEW_DISTRIBUTION = SKU_DELTA_CTES + _STORE_SETS + _levels("WHERE side = 'current'", "store_lc")
STORE_ABANDONED_DISTRIBUTION = SKU_DELTA_CTES + _STORE_SETS + _levels("WHERE side = 'previous'", "store_lc")

CATEGORY_BREADTH = SKU_DELTA_CTES + f"""
SELECT sid, {_uniq('tid2')} AS nmtype, {_uniq('tid3')} AS nstype FROM delta GROUP BY sid"""

STATUS_CROSSTAB = SKU_DELTA_CTES + _STORE_SETS + """,
grid AS (SELECT * FROM (VALUES ('classical', 'classical'), ('classical', 'new'), ('new', 'classical'), ('new', 'new'))
         AS t(product_status, store_status)),
counts AS (SELECT d.status AS product_status, l.status AS store_status, count(*) AS n
           FROM delta d LEFT JOIN (SELECT * FROM store_lc WHERE side = 'current') l ON d.sid IS NOT DISTINCT FROM l.sid
           GROUP BY ALL)
SELECT g.product_status, g.store_status, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c USING (product_status, store_status)"""

# -- shops ---------------------------------------------------------------------

SHOP_DELTA = SHOP_DELTA_CTES + "\nSELECT * FROM delta"

SHOP_LIFECYCLE = "WITH" + CLEAN_SHOP + """,
cur AS (SELECT * FROM shop WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM shop WHERE date = DATE '2015-07-12')
SELECT 'current' AS side, kid, sid,
       CASE WHEN EXISTS (SELECT 1 FROM prev p WHERE p.sid IS NOT DISTINCT FROM c.sid) THEN 'classical' ELSE 'new' END AS status
FROM cur c
UNION ALL
SELECT 'previous' AS side, kid, sid,
       CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.sid IS NOT DISTINCT FROM p.sid) THEN 'classical' ELSE 'offshelf' END
FROM prev p"""

_SHOP_MEASURES = f"""count(*) AS n, {_strict('ngoods')} AS totgoods, {_strict('newgoods')} AS newgoods,
    {_strict('sales')} AS totdeals, {_strict('newsales')} AS newdeals,
    {_strict('likes')} AS totlikes, {_strict('newlikes')} AS newlikes"""


def _shop_summary(key: str, source: str = "delta") -> str:
    return f""",
groups AS (
  SELECT {key} AS k, FALSE AS is_total, {_SHOP_MEASURES},
         CAST({_strict('ngoods')} AS DOUBLE) / count(*) AS m1, CAST({_strict('newgoods')} AS DOUBLE) / count(*) AS m2,
         CAST({_strict('newsales')} AS DOUBLE) / count(*) AS m3, CAST({_strict('newlikes')} AS DOUBLE) / count(*) AS m4
  FROM {source} GROUP BY {key}
  UNION ALL
  SELECT NULL, TRUE, {_SHOP_MEASURES},
         CAST(sum(ngoods) AS DOUBLE) / NULLIF(count(ngoods), 0), CAST(sum(newgoods) AS DOUBLE) / NULLIF(count(newgoods), 0),
         CAST(sum(newsales) AS DOUBLE) / NULLIF(count(newsales), 0), CAST(sum(newlikes) AS DOUBLE) / NULLIF(count(newlikes), 0)
  FROM {source} HAVING count(*) > 0),
whole AS (SELECT n AS w_n, totgoods AS w_tg, newgoods AS w_ng, newdeals AS w_nd, newlikes AS w_nl FROM groups WHERE is_total)
SELECT k AS {key}, DATE '2015-07-19' AS date, n AS nstore, CAST(n AS DOUBLE) / NULLIF(w_n, 0) AS nstoreratio,
       totgoods, m1 AS mtotgoods, CAST(totgoods AS DOUBLE) / NULLIF(w_tg, 0) AS totgoodsratio,
       newgoods, m2 AS mnewgoods, CAST(newgoods AS DOUBLE) / NULLIF(w_ng, 0) AS newgoodsratio,
       totdeals, newdeals, m3 AS meandeals, CAST(newdeals AS DOUBLE) / NULLIF(w_nd, 0) AS dealratio,
       totlikes, newlikes, m4 AS meanlikes, CAST(newlikes AS DOUBLE) / NULLIF(w_nl, 0) AS likeratio, is_total
FROM groups, whole"""


_BAND_CASE = """CASE WHEN grade > -1 AND grade <= 1 THEN '(-1,1]' WHEN grade > 1 AND grade <= 400 THEN '(1,400]'
     WHEN grade > 400 AND grade <= 450 THEN '(400,450]' WHEN grade > 450 AND grade <= 460 THEN '(450,460]'
     WHEN grade > 460 AND grade <= 470 THEN '(460,470]' WHEN grade > 470 AND grade <= 480 THEN '(470,480]'
     WHEN grade > 480 AND grade <= 490 THEN '(480,490]' WHEN grade > 490 AND grade <= 500 THEN '(490,500]' END"""

_BANDS = """(VALUES (0, '(-1,1]'), (1, '(1,400]'), (2, '(400,450]'), (3, '(450,460]'), (4, '(460,470]'),
         (5, '(470,480]'), (6, '(480,490]'), (7, '(490,500]')) AS b(pos, band)"""

SHOP_BY_STATUS = SHOP_DELTA_CTES + _shop_summary("status")
SHOP_BY_GRADE = SHOP_DELTA_CTES + _shop_summary("grade")
SHOP_BY_GRADE_BAND = SHOP_DELTA_CTES + f""",
banded AS (SELECT *, {_BAND_CASE} AS band FROM delta)""" + _shop_summary("band", "banded")

_SHOP_ORDER_SALES = ("newsales DESC NULLS LAST, sid ASC NULLS LAST, kid ASC NULLS LAST, ngoods_prev ASC NULLS LAST, "
                     "likes_prev ASC NULLS LAST, sales_prev ASC NULLS LAST")
_SHOP_ORDER_GRADE = ("grade DESC NULLS LAST, sid ASC NULLS LAST, kid ASC NULLS LAST, ngoods_prev ASC NULLS LAST, "
                     "sales_prev ASC NULLS LAST, likes_prev ASC NULLS LAST")

SHOP_TOP_CLASSICAL = SHOP_DELTA_CTES + f"\nSELECT * FROM delta WHERE status = 'classical' ORDER BY {_SHOP_ORDER_SALES} LIMIT 10"
SHOP_TOP_NEW = SHOP_DELTA_CTES + f"\nSELECT * FROM delta WHERE status = 'new' ORDER BY {_SHOP_ORDER_SALES} LIMIT 10"
SHOP_TOP_GRADE = SHOP_DELTA_CTES + f"\nSELECT * FROM delta ORDER BY {_SHOP_ORDER_GRADE} LIMIT 10"

SHOP_NEW_DISTRIBUTION = SHOP_DELTA_CTES + _levels("", "delta")
SHOP_ABANDONED_DISTRIBUTION = "WITH" + CLEAN_SHOP + """,
cur AS (SELECT * FROM shop WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM shop WHERE date = DATE '2015-07-12'),
prev_lc AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.sid IS NOT DISTINCT FROM p.sid)
                        THEN 'classical' ELSE 'offshelf' END AS status FROM prev p)""" + _levels("", "prev_lc")

GRADE_PROFILE = SHOP_DELTA_CTES + """
SELECT grade, count(*) AS n, (SELECT min(grade) FROM delta) AS min_grade, (SELECT max(grade) FROM delta) AS max_grade
FROM delta GROUP BY grade"""

GRADE_HISTOGRAM = SHOP_DELTA_CTES + f""",
counts AS (SELECT {_BAND_CASE} AS band, count(*) AS n FROM delta GROUP BY 1)
SELECT b.band, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM {_BANDS} LEFT JOIN counts c ON b.band = c.band"""

SHOP_GRADE_TRANSITIONS = "WITH" + CLEAN_SHOP + """,
cur AS (SELECT * FROM shop WHERE date = DATE '2015-07-19'),
prev AS (SELECT * FROM shop WHERE date = DATE '2015-07-12')
SELECT p.grade AS prev_grade, c.grade, count(*) AS n
FROM cur c JOIN prev p ON c.sid IS NOT DISTINCT FROM p.sid GROUP BY p.grade, c.grade"""

# -- categories ----------------------------------------------------------------

CATEGORY_LIST = SKU_DELTA_CTES + """
SELECT tid2, arg_min({'t2': type2, 't3': type3}, kid).t2 AS type2, tid3,
       arg_min({'t2': type2, 't3': type3}, kid).t3 AS type3
FROM cur GROUP BY tid2, tid3"""

CATEGORY_LIFECYCLE = "WITH" + CLEAN_CATEGORY + """,
p AS (SELECT DISTINCT tid3, tid1, tid2, type2, type3 FROM category WHERE date = DATE '2015-07-12'),
c AS (SELECT DISTINCT tid3, tid1, tid2, type2, type3 FROM category WHERE date = DATE '2015-07-19'),
ids AS (SELECT DISTINCT tid3, (SELECT count(*) FROM p WHERE p.tid3 IS NOT DISTINCT FROM x.tid3) > 0 AS on_p,
               (SELECT count(*) FROM c WHERE c.tid3 IS NOT DISTINCT FROM x.tid3) > 0 AS on_c
        FROM (SELECT tid3 FROM p UNION ALL SELECT tid3 FROM c) x),
diff AS (SELECT tid3, count(*) AS n FROM ((SELECT * FROM p EXCEPT SELECT * FROM c) UNION ALL
                                          (SELECT * FROM c EXCEPT SELECT * FROM p)) GROUP BY tid3)
SELECT i.tid3, CASE WHEN on_p AND on_c THEN 'classical' WHEN on_c THEN 'new' ELSE 'offshelf' END AS status,
       (on_p AND on_c AND EXISTS (SELECT 1 FROM diff d WHERE d.tid3 IS NOT DISTINCT FROM i.tid3)) AS relabelled
FROM ids i"""

CATEGORY_LABEL_CONFLICTS = SKU_DELTA_CTES + f"""
SELECT tid2, {_uniq('type2')} AS n_labels,
       list_sort(coalesce(list(DISTINCT type2) FILTER (WHERE type2 IS NOT NULL), [])) AS labels,
       bool_or(type2 IS NULL) AS has_null
FROM cur WHERE tid2 IS NOT NULL GROUP BY tid2 HAVING {_uniq('type2')} >= 2"""

NEGATIVE_DELTA_AUDIT = SKU_DELTA_CTES + """
SELECT tid2, count(*) AS n_rows, count(*) FILTER (WHERE newsales < 0) AS n_neg_sales,
       count(*) FILTER (WHERE newlikes < 0) AS n_neg_likes
FROM delta WHERE status = 'classical' GROUP BY tid2"""

PRICE_CHANGE_BY_CATEGORY = SKU_DELTA_CTES + """
SELECT tid2, count(*) FILTER (WHERE price > price_prev) AS n_up, count(*) FILTER (WHERE price < price_prev) AS n_down,
       count(*) FILTER (WHERE price = price_prev) AS n_same
FROM delta WHERE status = 'classical' AND price IS NOT NULL AND price_prev IS NOT NULL GROUP BY tid2"""

# -- history and reconciliation ------------------------------------------------

RELISTED_PRODUCTS = "WITH" + CLEAN_SKU + """,
per AS (SELECT gid, bool_or(date = DATE '2015-07-19') AS on_c, bool_or(date = DATE '2015-07-12') AS on_p,
               max(date) FILTER (WHERE date < DATE '2015-07-12') AS last_seen,
               count(DISTINCT date) FILTER (WHERE date < DATE '2015-07-12') AS n_prior_dates
        FROM sku WHERE gid IS NOT NULL AND date IS NOT NULL GROUP BY gid)
SELECT gid, last_seen, n_prior_dates FROM per WHERE on_c AND NOT on_p AND last_seen IS NOT NULL"""

PRODUCT_STORE_MOVES = "WITH" + CLEAN_SKU + """,
sets AS (SELECT gid, date, coalesce(list_sort(list(DISTINCT sid) FILTER (WHERE sid IS NOT NULL)), []::BIGINT[]) ||
                CASE WHEN bool_or(sid IS NULL) THEN [NULL::BIGINT] ELSE []::BIGINT[] END AS sids
         FROM sku WHERE gid IS NOT NULL AND date IN (DATE '2015-07-12', DATE '2015-07-19') GROUP BY gid, date)
SELECT p.gid, p.sids AS prev_sids, c.sids AS cur_sids
FROM sets p JOIN sets c ON p.gid = c.gid AND p.date = DATE '2015-07-12' AND c.date = DATE '2015-07-19'
WHERE p.sids IS DISTINCT FROM c.sids"""

STORE_COVERAGE = "WITH" + CLEAN_SKU + f"""
SELECT (SELECT {_uniq('sid')} FROM shop_snapshot) AS n_shops_all,
       (SELECT {_uniq('sid')} FROM sku WHERE date = DATE '2015-07-19') AS n_stores_current"""

SHOP_STORE_RECONCILIATION = SKU_DELTA_CTES + "," + CLEAN_SHOP + f""",
prod AS (SELECT sid, count(*) AS n_products FROM cur WHERE sid IS NOT NULL GROUP BY sid),
deals AS (SELECT sid, {_strict('newsales')} AS newsales_sum FROM delta WHERE sid IS NOT NULL GROUP BY sid),
shops AS (SELECT sid, max(grade) AS grade FROM shop WHERE date = DATE '2015-07-19' AND sid IS NOT NULL GROUP BY sid),
ids AS (SELECT sid FROM prod UNION SELECT sid FROM shops)
SELECT i.sid, p.sid IS NOT NULL AS in_products, s.sid IS NOT NULL AS in_shops,
       CAST(coalesce(p.n_products, 0) AS BIGINT) AS n_products, s.grade,
       CASE WHEN p.sid IS NULL THEN 0 ELSE d.newsales_sum END AS newsales_sum
FROM ids i LEFT JOIN prod p ON i.sid = p.sid LEFT JOIN shops s ON i.sid = s.sid LEFT JOIN deals d ON i.sid = d.sid"""

GMV_BY_SHOP_GRADE = SKU_DELTA_CTES + "," + CLEAN_SHOP + f""",
grades AS (SELECT sid, max(grade) AS grade FROM shop WHERE date = DATE '2015-07-19' AND sid IS NOT NULL GROUP BY sid),
banded AS (SELECT d.*, {_BAND_CASE.replace('grade', 'g.grade')} AS band FROM delta d LEFT JOIN grades g ON d.sid = g.sid)
SELECT band, count(*) AS ngoods, {_uniq('sid')} AS nstore, {_strict('newsales')} AS newdeals,
       CAST({_strict('newsales * price')} AS DOUBLE) / 100.0 AS gmv
FROM banded GROUP BY band"""

SHOP_GRADE_VS_DEALS = SKU_DELTA_CTES + "," + CLEAN_SHOP + f""",
per_store AS (SELECT sid, {_strict('newsales')} AS newdeals FROM delta GROUP BY sid),
grades AS (SELECT sid, max(grade) AS grade FROM shop WHERE date = DATE '2015-07-19' AND sid IS NOT NULL GROUP BY sid),
banded AS (
  SELECT {_BAND_CASE.replace('grade', 'g.grade')} AS band, s.newdeals
  FROM per_store s JOIN grades g ON s.sid = g.sid WHERE s.newdeals IS NOT NULL),
stats AS (
  SELECT band, count(*) AS n, avg(newdeals) AS m, quantile_cont(newdeals, 0.25) AS q1,
         quantile_cont(newdeals, 0.5) AS q2, quantile_cont(newdeals, 0.75) AS q3
  FROM banded WHERE band IS NOT NULL GROUP BY band)
SELECT b.band, CAST(coalesce(s.n, 0) AS BIGINT) AS n_stores, s.m AS mean_newdeals, s.q1 AS p25_newdeals,
       s.q2 AS median_newdeals, s.q3 AS p75_newdeals, s.q3 - s.q1 AS iqr_newdeals
FROM {_BANDS} LEFT JOIN stats s ON b.band = s.band
ORDER BY b.pos"""

# -- weekly series -------------------------------------------------------------

_WEEKS = "WITH" + CLEAN_SKU + """,
weeks AS (SELECT DISTINCT date FROM sku WHERE date IS NOT NULL AND isodow(date) = 7),
pairs AS (SELECT date - 7 AS previous, date FROM weeks WHERE date > (SELECT min(date) FROM weeks)),
wdelta AS (
  SELECT pr.previous, pr.date AS pair, c.gid, c.sales, c.likes, c.price, c.tid2, c.tid3, c.sid,
         CASE WHEN p.hit THEN 'classical' ELSE 'new' END AS status,
         c.sales - CASE WHEN p.hit THEN p.sales ELSE 0 END AS newsales,
         c.likes - CASE WHEN p.hit THEN p.likes ELSE 0 END AS newlikes
  FROM pairs pr JOIN sku c ON c.date = pr.date
  LEFT JOIN (SELECT date, gid, sales, likes, TRUE AS hit FROM sku) p
    ON p.date = pr.previous AND c.gid IS NOT DISTINCT FROM p.gid)"""

WEEKLY_TREND_SERIES = _WEEKS + f""",
gone AS (SELECT pr.date AS pair, count(*) AS offshelf FROM pairs pr JOIN sku p ON p.date = pr.previous
         WHERE NOT EXISTS (SELECT 1 FROM sku c WHERE c.date = pr.date AND c.gid IS NOT DISTINCT FROM p.gid)
         GROUP BY pr.date),
per AS (SELECT pair, count(*) AS ngoods, {_strict('sales')} AS totdeals, {_strict('newsales')} AS newdeals,
               CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) / 100.0 AS mprice,
               CAST({_strict('newsales * price')} AS DOUBLE) / 100.0 AS gmv,
               {_strict('likes')} AS totlikes, {_strict('newlikes')} AS newlikes,
               {_uniq('tid2')} AS nmtype, {_uniq('tid3')} AS nstype, {_uniq('sid')} AS nstore,
               count(*) FILTER (WHERE status = 'classical') AS classical,
               count(*) FILTER (WHERE status = 'new') AS newgoods
        FROM wdelta GROUP BY pair)
SELECT pr.previous, pr.date, per.ngoods, totdeals, newdeals, mprice, gmv, totlikes, newlikes, nmtype, nstype, nstore,
       classical, newgoods, CAST(coalesce(g.offshelf, 0) AS BIGINT) AS offshelf
FROM pairs pr JOIN per ON per.pair = pr.date LEFT JOIN gone g ON g.pair = pr.date"""

STORE_WEEKLY_CHURN = _WEEKS + """,
cs AS (SELECT DISTINCT pr.date AS pair, c.sid FROM pairs pr JOIN sku c ON c.date = pr.date),
ps AS (SELECT DISTINCT pr.date AS pair, p.sid FROM pairs pr JOIN sku p ON p.date = pr.previous),
counts AS (
  SELECT pr.previous, pr.date,
         (SELECT count(*) FROM cs WHERE cs.pair = pr.date AND EXISTS
            (SELECT 1 FROM ps WHERE ps.pair = cs.pair AND ps.sid IS NOT DISTINCT FROM cs.sid)) AS classical,
         (SELECT count(*) FROM cs WHERE cs.pair = pr.date AND NOT EXISTS
            (SELECT 1 FROM ps WHERE ps.pair = cs.pair AND ps.sid IS NOT DISTINCT FROM cs.sid)) AS new,
         (SELECT count(*) FROM ps WHERE ps.pair = pr.date AND NOT EXISTS
            (SELECT 1 FROM cs WHERE cs.pair = ps.pair AND cs.sid IS NOT DISTINCT FROM ps.sid)) AS offshelf
  FROM pairs pr)
SELECT previous, date, classical, new, offshelf FROM counts"""

CATEGORY_WEEKLY_GMV = _WEEKS + f"""
SELECT pair AS date, tid2, count(*) AS ngoods, {_strict('newsales')} AS newdeals,
       CAST({_strict('newsales * price')} AS DOUBLE) / 100.0 AS gmv
FROM wdelta GROUP BY pair, tid2"""

LISTING_SURVIVAL_COHORTS = "WITH" + CLEAN_SKU + """,
weeks AS (SELECT DISTINCT date FROM sku WHERE date IS NOT NULL AND isodow(date) = 7),
listed AS (SELECT DISTINCT s.gid, s.date FROM sku s JOIN weeks w ON s.date = w.date WHERE s.gid IS NOT NULL),
cohort AS (SELECT gid, min(date) AS cohort FROM listed GROUP BY gid),
sizes AS (SELECT cohort, count(*) AS n_cohort FROM cohort GROUP BY cohort)
SELECT s.cohort, w.date AS week, s.n_cohort,
       (SELECT count(*) FROM cohort c JOIN listed l ON c.gid = l.gid WHERE c.cohort = s.cohort AND l.date = w.date) AS n_listed
FROM sizes s JOIN weeks w ON w.date >= s.cohort"""

# -- load checks ---------------------------------------------------------------

CLEANED_SKU = "WITH" + CLEAN_SKU + """
SELECT kid, date, gid, gname, sales, likes, price, tid2, tid3, type2, type3, sid, sname FROM sku"""
CLEANED_SHOP = "WITH" + CLEAN_SHOP + "\nSELECT kid, date, sid, sname, grade, ngoods, sales, likes FROM shop"
CLEANED_CATEGORY = "WITH" + CLEAN_CATEGORY + "\nSELECT kid, date, tid1, tid2, tid3, type2, type3 FROM category"

DATE_RANGE_SCAN = "SELECT * FROM sku_snapshot WHERE date BETWEEN 20150712 AND 20150725"
DEDUPE_SNAPSHOT_ROWS = "SELECT DISTINCT * FROM sku_snapshot"

SNAPSHOT_COUNTS = "WITH" + CLEAN_SKU + "," + CLEAN_SHOP + """
SELECT 'sku' AS "table", date, count(*) AS n_rows FROM sku GROUP BY date
UNION ALL SELECT 'shop', date, count(*) FROM shop GROUP BY date"""

KEY_AUDIT = "WITH" + CLEAN_SKU + "," + CLEAN_SHOP + f"""
SELECT 'sku' AS "table", date, count(*) AS n_rows, {_uniq('gid')} AS n_keys, count(*) - {_uniq('gid')} AS n_extra
FROM sku GROUP BY date
UNION ALL
SELECT 'shop', date, count(*), {_uniq('sid')}, count(*) - {_uniq('sid')} FROM shop GROUP BY date"""

_RAW_SKU_COLUMNS = ["kid", "type2", "gid", "gname", "likes", "sales", "promotion", "price", "sid", "sname",
                    "type3", "tid2", "tid3"]

SNAPSHOT_NULL_PROFILE = "WITH" + CLEAN_SKU.replace("date AS raw_date", "date AS raw_date, promotion") + "\n" + \
    "\nUNION ALL\n".join(
        f"SELECT date, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
        f"FROM sku GROUP BY date" for c in _RAW_SKU_COLUMNS)

OUT_OF_WINDOW_ROWS = """
SELECT date AS date_code, count(*) AS n_rows FROM sku_snapshot
WHERE date BETWEEN 20150712 AND 20150725 AND date NOT IN (20150712, 20150719) GROUP BY date"""

SNAPSHOT_QUALITY_CHECKS = "WITH" + CLEAN_SKU + "," + CLEAN_SHOP + f""",
grid AS (SELECT * FROM (VALUES (0, 'sku', DATE '2015-07-12'), (1, 'sku', DATE '2015-07-19'),
                               (2, 'shop', DATE '2015-07-12'), (3, 'shop', DATE '2015-07-19')) AS t(pos, tbl, d)),
m AS (
  SELECT 'sku' AS tbl, date AS d, count(*) AS n_rows, {_uniq('gid')} AS n_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_snapshot x
                                           WHERE x.date = CAST(strftime(s.date, '%Y%m%d') AS INTEGER))) AS n_repeats,
         count(*) FILTER (WHERE gid IS NULL) AS n_null_key, count(*) FILTER (WHERE sales IS NULL) AS n_null_sales,
         count(*) FILTER (WHERE likes IS NULL) AS n_null_likes
  FROM sku s WHERE date IN (DATE '2015-07-12', DATE '2015-07-19') GROUP BY date
  UNION ALL
  SELECT 'shop', date, count(*), {_uniq('sid')},
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_snapshot x
                                           WHERE x.date = CAST(strftime(s.date, '%Y%m%d') AS INTEGER))),
         count(*) FILTER (WHERE sid IS NULL), count(*) FILTER (WHERE sales IS NULL), count(*) FILTER (WHERE likes IS NULL)
  FROM shop s WHERE date IN (DATE '2015-07-12', DATE '2015-07-19') GROUP BY date)
SELECT g.tbl AS "table", g.d AS date, coalesce(n_rows, 0) AS n_rows, coalesce(n_keys, 0) AS n_keys,
       CAST(coalesce(n_repeats, 0) AS BIGINT) AS n_repeats, coalesce(n_null_key, 0) AS n_null_key,
       coalesce(n_null_sales, 0) AS n_null_sales, coalesce(n_null_likes, 0) AS n_null_likes
FROM grid g LEFT JOIN m ON g.tbl = m.tbl AND g.d = m.d"""


# -- jobs that write tables ------------------------------------------------------

INVALID_DATE_QUARANTINE = "WITH" + CLEAN_SKU + "," + CLEAN_SHOP + """
SELECT 'sku' AS "table", kid, raw_date, CASE WHEN raw_date IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM sku WHERE date IS NULL
UNION ALL
SELECT 'shop', kid, raw_date, CASE WHEN raw_date IS NULL THEN 'missing' ELSE 'invalid' END FROM shop WHERE date IS NULL"""

SNAPSHOT_EXTRACT = "WITH" + CLEAN_SKU + "," + CLEAN_SHOP + "," + CLEAN_CATEGORY.replace(
    "type1 AS tid1, tid2, tid3, type2, type3", "type1 AS tid1, tid2, tid3, type2, type3, date AS raw_date") + """
SELECT 'sku' AS "table", date, count(*) AS n_rows FROM sku WHERE raw_date BETWEEN 20150712 AND 20150725 GROUP BY date
UNION ALL
SELECT 'shop', date, count(*) FROM shop WHERE raw_date BETWEEN 20150712 AND 20150725 GROUP BY date
UNION ALL
SELECT 'category', date, count(*) FROM category WHERE raw_date BETWEEN 20150712 AND 20150725 GROUP BY date"""

SNAPSHOT_DATE_RELOAD = CLEANED_SKU

STORE_METRICS_MATERIALIZE = STORE_METRICS


def _export_number(c: str) -> str:
    s = f"replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END AS {c}"


def _export_text(c: str) -> str:
    return f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}"


_EXPORT_DATE = r"""CASE
  WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(d, '\d{4}/\d{1,2}/\d{1,2}') THEN
    CAST(try_strptime(split_part(d, '/', 1) || '-' || lpad(split_part(d, '/', 2), 2, '0') || '-' ||
                      lpad(split_part(d, '/', 3), 2, '0'), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(d, '\d{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END"""

CSV_EXPORT_INGEST = f"""
WITH t AS (SELECT *, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS d FROM sku_export),
typed AS (
  SELECT {_export_number('kid')}, {_EXPORT_DATE} AS date, {_export_number('gid')}, {_export_text('gname')},
         {_export_number('sales')}, {_export_number('likes')}, {_export_number('price')}, {_export_number('tid2')},
         {_export_number('tid3')}, {_export_text('type2')}, {_export_text('type3')}, {_export_number('sid')},
         {_export_text('sname')}
  FROM t)
SELECT * FROM typed WHERE date IS NOT NULL"""


# -- streaming -------------------------------------------------------------------

SNAPSHOT_STREAM_INGEST = CLEANED_SKU

STREAMING_SNAPSHOT_COUNTS = "SELECT date AS date_code, count(*) AS n_rows FROM sku_snapshot GROUP BY date"

LATEST_PRODUCT_STATE = "WITH" + CLEAN_SKU + """,
v AS (SELECT * FROM sku WHERE date IS NOT NULL AND date <= DATE '2015-07-19'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gid ORDER BY date DESC, kid DESC) AS rn FROM v),
spans AS (SELECT gid, min(date) AS first_date, count(DISTINCT date) AS n_dates FROM v GROUP BY gid)
SELECT r.gid, r.date AS last_date, r.kid, r.sales, r.likes, r.price, r.sid, r.tid2, r.tid3, s.first_date, s.n_dates
FROM ranked r JOIN spans s ON r.gid IS NOT DISTINCT FROM s.gid WHERE r.rn = 1"""


# -- added reports ---------------------------------------------------------------

CATEGORY_SHARE_SHIFT = "WITH" + CLEAN_SKU + """,
two AS (SELECT * FROM sku WHERE date IN (DATE '2015-07-12', DATE '2015-07-19')),
per AS (
  SELECT tid2,
         count(*) FILTER (WHERE date = DATE '2015-07-12') AS n_prev,
         count(*) FILTER (WHERE date = DATE '2015-07-19') AS n_cur,
         coalesce(sum(sales) FILTER (WHERE date = DATE '2015-07-12'), 0) AS deals_prev,
         coalesce(sum(sales) FILTER (WHERE date = DATE '2015-07-19'), 0) AS deals_cur,
         coalesce(sum(sales * price) FILTER (WHERE date = DATE '2015-07-12'), 0) AS v_prev,
         coalesce(sum(sales * price) FILTER (WHERE date = DATE '2015-07-19'), 0) AS v_cur
  FROM two GROUP BY tid2),
whole AS (
  SELECT sum(n_prev) AS wn_prev, sum(n_cur) AS wn_cur, sum(deals_prev) AS wd_prev, sum(deals_cur) AS wd_cur,
         sum(v_prev) AS wv_prev, sum(v_cur) AS wv_cur FROM per),
shares AS (
  SELECT per.*,
         CAST(n_prev AS DOUBLE) / NULLIF(wn_prev, 0) AS lp, CAST(n_cur AS DOUBLE) / NULLIF(wn_cur, 0) AS lc,
         CAST(deals_prev AS DOUBLE) / NULLIF(wd_prev, 0) AS dp, CAST(deals_cur AS DOUBLE) / NULLIF(wd_cur, 0) AS dc,
         CAST(v_prev AS DOUBLE) / NULLIF(wv_prev, 0) AS vp, CAST(v_cur AS DOUBLE) / NULLIF(wv_cur, 0) AS vc
  FROM per, whole)
SELECT tid2, n_prev, n_cur, deals_prev, deals_cur,
       CAST(v_prev AS DOUBLE) / 100.0 AS value_prev, CAST(v_cur AS DOUBLE) / 100.0 AS value_cur,
       lp AS listing_share_prev, lc AS listing_share_cur, lc - lp AS listing_shift,
       dp AS deal_share_prev, dc AS deal_share_cur, dc - dp AS deal_shift,
       vp AS value_share_prev, vc AS value_share_cur, vc - vp AS value_shift
FROM shares"""

STORE_SIZE_CHURN = "WITH" + CLEAN_SKU + """,
cur_n AS (SELECT sid, count(*) AS n FROM sku WHERE date = DATE '2015-07-19' GROUP BY sid),
prev_n AS (SELECT sid, count(*) AS n FROM sku WHERE date = DATE '2015-07-12' GROUP BY sid),
stores AS (
  SELECT p.n AS n_prev, c.n AS n_cur FROM cur_n c FULL OUTER JOIN prev_n p ON c.sid IS NOT DISTINCT FROM p.sid),
banded AS (
  SELECT n_prev, n_cur,
         CASE WHEN x > 500 THEN '(500,inf)' WHEN x > 100 THEN '(100,500]' WHEN x > 20 THEN '(20,100]'
              WHEN x > 5 THEN '(5,20]' WHEN x > 1 THEN '(1,5]' WHEN x > 0 THEN '(0,1]' END AS band
  FROM (SELECT *, coalesce(n_prev, n_cur) AS x FROM stores)),
bands AS (SELECT * FROM (VALUES (0, '(0,1]'), (1, '(1,5]'), (2, '(5,20]'), (3, '(20,100]'), (4, '(100,500]'),
                                (5, '(500,inf)')) v(pos, band)),
counts AS (
  SELECT band,
         count(*) FILTER (WHERE n_prev IS NOT NULL AND n_cur IS NOT NULL) AS retained,
         count(*) FILTER (WHERE n_prev IS NOT NULL AND n_cur IS NULL) AS abandoned,
         count(*) FILTER (WHERE n_prev IS NULL) AS new
  FROM banded GROUP BY band)
SELECT b.band, coalesce(retained, 0) AS retained, coalesce(abandoned, 0) AS abandoned,
       CAST(coalesce(abandoned, 0) AS DOUBLE) / NULLIF(coalesce(retained, 0) + coalesce(abandoned, 0), 0) AS abandon_rate,
       coalesce(new, 0) AS new
FROM bands b LEFT JOIN counts c ON b.band = c.band
ORDER BY b.pos"""


# -- price, sales and title trends ---------------------------------------------

CATEGORY_PRICE_INDEX = SKU_DELTA_CTES + """,
ratios AS (
  SELECT tid2, CAST(price AS DOUBLE) / CAST(price_prev AS DOUBLE) AS ratio, price <> price_prev AS changed
  FROM delta WHERE status = 'classical' AND gid IS NOT NULL AND price IS NOT NULL AND price_prev > 0)
SELECT tid2, count(*) AS n, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.5) AS median, quantile_cont(ratio, 0.75) AS q3,
       count(*) FILTER (WHERE changed) AS n_changed, quantile_cont(ratio, 0.25) FILTER (WHERE changed) AS q1_changed,
       quantile_cont(ratio, 0.5) FILTER (WHERE changed) AS median_changed, quantile_cont(ratio, 0.75) FILTER (WHERE changed) AS q3_changed
FROM ratios GROUP BY tid2"""

NEW_PRODUCT_SALES_RAMP = "WITH" + CLEAN_SKU + """,
rows AS (SELECT * FROM sku WHERE dayofweek(date) = 0),
weeks AS (SELECT DISTINCT date AS week FROM rows),
latest AS (SELECT DISTINCT gid, date, sales, price FROM rows r
           WHERE gid IS NOT NULL AND kid = (SELECT max(kid) FROM rows x WHERE x.gid = r.gid AND x.date = r.date)),
firsts AS (SELECT gid, min(date) AS cohort FROM latest GROUP BY gid HAVING min(date) > (SELECT min(week) FROM weeks)),
deals AS (
  SELECT f.cohort, l.date AS week, l.price, CASE WHEN l.date = f.cohort THEN l.sales ELSE l.sales - b.sales END AS deals
  FROM firsts f JOIN latest l ON l.gid = f.gid LEFT JOIN latest b ON b.gid = l.gid AND b.date = l.date - 7)
SELECT c.cohort, w.week, count(d.deals) AS n_products, CAST(coalesce(sum(d.deals), 0) AS BIGINT) AS newdeals,
       CAST(coalesce(sum(CAST(d.deals AS HUGEINT) * d.price), 0) AS DOUBLE) / 100 AS gmv
FROM (SELECT DISTINCT cohort FROM firsts) c JOIN weeks w ON w.week >= c.cohort
LEFT JOIN deals d ON d.cohort = c.cohort AND d.week = w.week GROUP BY c.cohort, w.week"""

TITLE_TERM_TRENDS = "WITH" + CLEAN_SKU + """,
latest AS (SELECT date, gid, arg_max({'gname': gname, 'sales': sales}, kid) AS r FROM sku
           WHERE gid IS NOT NULL AND date IN (DATE '2015-07-12', DATE '2015-07-19') GROUP BY date, gid),
pairs AS (SELECT date, gid, r.sales AS sales, unnest(list_distinct(list_transform(range(1, length(r.gname)), lambda i: substring(r.gname, i, 2)))) AS term
          FROM latest),
terms AS (SELECT * FROM pairs WHERE unicode(term[1]) BETWEEN 19968 AND 40959 AND unicode(term[2]) BETWEEN 19968 AND 40959)
SELECT t.term, count(*) FILTER (WHERE t.date = DATE '2015-07-12') AS n_prev, count(*) FILTER (WHERE t.date = DATE '2015-07-19') AS n_cur,
       CAST(coalesce(sum(t.sales - p.r.sales) FILTER (WHERE t.date = DATE '2015-07-19'), 0) AS BIGINT) AS newdeals
FROM terms t LEFT JOIN latest p ON p.gid = t.gid AND p.date = DATE '2015-07-12' GROUP BY t.term"""


# -- saved history ---------------------------------------------------------------

PRODUCT_HISTORY = "WITH" + CLEAN_SKU + """,
weeks AS (SELECT DISTINCT date AS week FROM sku WHERE dayofweek(date) = 0),
latest AS (SELECT DISTINCT gid, date, price, sid, tid2, tid3 FROM sku r
           WHERE gid IS NOT NULL AND date IS NOT NULL AND kid = (SELECT max(kid) FROM sku x WHERE x.gid = r.gid AND x.date = r.date)),
pairs AS (SELECT *, lag(date) OVER w AS d, lag(price) OVER w AS p, lag(sid) OVER w AS s, lag(tid2) OVER w AS t2, lag(tid3) OVER w AS t3
          FROM latest WINDOW w AS (PARTITION BY gid ORDER BY date)),
starts AS (SELECT *, d IS NULL OR price IS DISTINCT FROM p OR sid IS DISTINCT FROM s OR tid2 IS DISTINCT FROM t2 OR tid3 IS DISTINCT FROM t3
                  OR EXISTS (SELECT 1 FROM weeks WHERE week > d AND week < date) AS start FROM pairs),
numbered AS (SELECT *, sum(CAST(start AS INT)) OVER (PARTITION BY gid ORDER BY date) AS period FROM starts)
SELECT gid, min(date) AS valid_from, max(date) AS valid_to, any_value(price) AS price, any_value(sid) AS sid, any_value(tid2) AS tid2, any_value(tid3) AS tid3
FROM numbered GROUP BY gid, period"""


# -- text export -------------------------------------------------------------------

EXPORT_RECONCILIATION = "WITH" + CLEAN_SKU + """,
text AS (SELECT *, regexp_replace(date, '^\\s+|\\s+$', '', 'g') AS d FROM sku_export),
export AS (
  SELECT CASE WHEN regexp_full_match(d, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(d, '\\d{4}/\\d{1,2}/\\d{1,2}') THEN CAST(try_strptime(d, '%Y/%m/%d') AS DATE)
              WHEN regexp_full_match(d, '\\d{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS date,
         TRY_CAST(replace(trim(gid), ',', '') AS BIGINT) AS gid, TRY_CAST(replace(trim(price), ',', '') AS BIGINT) AS price,
         TRY_CAST(replace(trim(sales), ',', '') AS BIGINT) AS sales, TRY_CAST(replace(trim(likes), ',', '') AS BIGINT) AS likes,
         TRY_CAST(replace(trim(sid), ',', '') AS BIGINT) AS sid FROM text),
e AS (SELECT date, gid, list(DISTINCT {'v': price}) AS price, list(DISTINCT {'v': sales}) AS sales, list(DISTINCT {'v': likes}) AS likes,
             list(DISTINCT {'v': sid}) AS sid FROM export WHERE date IS NOT NULL AND gid IS NOT NULL GROUP BY date, gid),
c AS (SELECT date, gid, list(DISTINCT {'v': price}) AS price, list(DISTINCT {'v': sales}) AS sales, list(DISTINCT {'v': likes}) AS likes,
             list(DISTINCT {'v': sid}) AS sid FROM sku WHERE date IS NOT NULL AND gid IS NOT NULL GROUP BY date, gid)
SELECT coalesce(e.date, c.date) AS date, count(e.gid) AS n_export, count(c.gid) AS n_crawl, count(e.gid + c.gid) AS n_both,
       count(*) FILTER (WHERE NOT list_has_any(e.price, c.price)) AS n_price_diff, count(*) FILTER (WHERE NOT list_has_any(e.sales, c.sales)) AS n_sales_diff,
       count(*) FILTER (WHERE NOT list_has_any(e.likes, c.likes)) AS n_likes_diff, count(*) FILTER (WHERE NOT list_has_any(e.sid, c.sid)) AS n_sid_diff
FROM e FULL JOIN c ON e.date = c.date AND e.gid = c.gid GROUP BY 1"""


# -- codes ---------------------------------------------------------------------------

ENCODED_PRODUCTS = "WITH" + CLEAN_SKU + " SELECT kid, date, sales, likes, price, " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (ORDER BY {c} NULLS LAST) END AS {c}_code"
    for c in ("gid", "gname", "tid2", "tid3", "type2", "type3", "sid", "sname")) + " FROM sku"


# -- repairs, groups, effects and suggestions ------------------------------------------

_FILLED = ("sales", "likes", "price", "sid", "tid2", "tid3")

REPAIRED_PRODUCT_WEEKS = "WITH" + CLEAN_SKU + """,
weeks AS (SELECT DISTINCT date FROM sku WHERE dayofweek(date) = 0),
latest AS (SELECT DISTINCT gid, date, sales, likes, price, sid, tid2, tid3 FROM sku r
           WHERE gid IS NOT NULL AND date IS NOT NULL AND kid = (SELECT max(kid) FROM sku x WHERE x.gid = r.gid AND x.date = r.date)),
spans AS (SELECT gid, min(date) AS low, max(date) AS high FROM latest JOIN weeks USING (date) GROUP BY gid),
grid AS (SELECT gid, date FROM spans JOIN weeks ON date BETWEEN low AND high),
filled AS (SELECT g.gid, g.date, l.gid IS NOT NULL AS listed, """ + ", ".join(
    f"""l.{c} AS own_{c}, coalesce(l.{c}, (SELECT arg_max(x.{c}, x.date) FROM latest x WHERE x.gid = g.gid AND x.date < g.date AND x.{c} IS NOT NULL),
       (SELECT arg_min(x.{c}, x.date) FROM latest x WHERE x.gid = g.gid AND x.date > g.date AND x.{c} IS NOT NULL)) AS {c}""" for c in _FILLED) + """
  FROM grid g LEFT JOIN latest l ON l.gid = g.gid AND l.date = g.date)
SELECT gid, date, listed, sales, likes, price, sid, tid2, tid3, """ + " + ".join(
    f"CAST(own_{c} IS NULL AND {c} IS NOT NULL AS INT)" for c in _FILLED) + " AS n_filled FROM filled"

SELLER_GROUPS = "WITH RECURSIVE" + CLEAN_SKU + """,
rows AS (SELECT DISTINCT gid, sid, date FROM sku WHERE gid IS NOT NULL AND sid IS NOT NULL AND date IS NOT NULL),
links AS (SELECT DISTINCT a.sid AS a, b.sid AS b FROM rows a JOIN rows b USING (gid)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS sid, min(b) AS group_sid, count(*) AS n_stores FROM reached GROUP BY a)
SELECT sid, any_value(group_sid) AS group_sid, any_value(n_stores) AS n_stores, min(date) AS first_date, max(date) AS last_date
FROM rows JOIN groups USING (sid) GROUP BY sid"""

PRICE_CHANGE_EFFECT = "WITH" + CLEAN_SKU + """,
latest AS (SELECT date, gid, arg_max({'sales': sales, 'price': price, 'tid2': tid2}, kid) AS r FROM sku
           WHERE gid IS NOT NULL AND dayofweek(date) = 0 GROUP BY date, gid),
cases AS (SELECT c.r.tid2 AS tid2, CASE WHEN c.r.price < b.r.price THEN 'cut' WHEN c.r.price > b.r.price THEN 'rise' ELSE 'same' END AS direction,
                 b.r.sales - a.r.sales AS before, d.r.sales - c.r.sales AS after
          FROM latest a JOIN latest b ON b.gid = a.gid AND b.date = a.date + 7 JOIN latest c ON c.gid = a.gid AND c.date = a.date + 14
          JOIN latest d ON d.gid = a.gid AND d.date = a.date + 21
          WHERE (b.r.sales - a.r.sales) + (d.r.sales - c.r.sales) + b.r.price + c.r.price IS NOT NULL),
means AS (SELECT tid2, direction, count(*) AS n_cases, avg(before) AS mean_before, avg(after) AS mean_after FROM cases GROUP BY ALL)
SELECT m.*, (m.mean_after - m.mean_before) - (s.mean_after - s.mean_before) AS effect
FROM means m LEFT JOIN means s ON s.tid2 IS NOT DISTINCT FROM m.tid2 AND s.direction = 'same'"""

STORE_CATEGORY_SUGGESTIONS = "WITH" + CLEAN_SKU + """,
carried AS (SELECT DISTINCT sid, tid3 FROM sku WHERE date = DATE '2015-07-19' AND sid IS NOT NULL AND tid3 IS NOT NULL),
size AS (SELECT tid3, count(*) AS n FROM carried GROUP BY tid3),
likeness AS (SELECT a.tid3 AS x, b.tid3 AS y, count(*) / sqrt(any_value(s.n) * any_value(t.n)) AS likeness
             FROM carried a JOIN carried b USING (sid) JOIN size s ON s.tid3 = a.tid3 JOIN size t ON t.tid3 = b.tid3 GROUP BY a.tid3, b.tid3),
scores AS (SELECT sid, y AS tid3, round(sum(likeness), 8) AS score FROM carried JOIN likeness ON x = tid3 GROUP BY sid, y),
ranked AS (SELECT sid, CAST(row_number() OVER (PARTITION BY sid ORDER BY score DESC, tid3) AS INT) AS rank, tid3, score
           FROM scores ANTI JOIN carried USING (sid, tid3) WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 5"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name (the lower-case constant name)."""
    renamed = {"cleaned_sku": "clean_sku", "cleaned_shop": "clean_shop",
               "cleaned_category": "clean_category"}
    return {renamed.get(name.lower(), name.lower()): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and not name.startswith(("CLEAN_", "_"))
            and not name.endswith("_CTES")}
