WITH l1 AS (
    SELECT sale_year || sale_month AS year_month, category_name, location, buyer_sex, buyer_age, receipt_id, quantity, line_total
    FROM pos_lines
), g1 AS (
    SELECT year_month, category_name, location, buyer_sex, buyer_age, count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units, sum(line_total) AS amount
    FROM l1 GROUP BY ALL
    HAVING count(DISTINCT receipt_id) >= 10
), l2 AS (
    SELECT l1.* FROM l1 ANTI JOIN g1
      ON l1.year_month IS NOT DISTINCT FROM g1.year_month AND l1.category_name IS NOT DISTINCT FROM g1.category_name AND l1.location IS NOT DISTINCT FROM g1.location AND l1.buyer_sex IS NOT DISTINCT FROM g1.buyer_sex AND l1.buyer_age IS NOT DISTINCT FROM g1.buyer_age
), g2 AS (
    SELECT year_month, category_name, location, buyer_sex, count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units, sum(line_total) AS amount
    FROM l2 GROUP BY ALL
    HAVING count(DISTINCT receipt_id) >= 10
), l3 AS (
    SELECT l2.* FROM l2 ANTI JOIN g2
      ON l2.year_month IS NOT DISTINCT FROM g2.year_month AND l2.category_name IS NOT DISTINCT FROM g2.category_name AND l2.location IS NOT DISTINCT FROM g2.location AND l2.buyer_sex IS NOT DISTINCT FROM g2.buyer_sex
), g3 AS (
    SELECT year_month, category_name, location, count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units, sum(line_total) AS amount
    FROM l3 GROUP BY ALL
    HAVING count(DISTINCT receipt_id) >= 10
), l4 AS (
    SELECT l3.* FROM l3 ANTI JOIN g3
      ON l3.year_month IS NOT DISTINCT FROM g3.year_month AND l3.category_name IS NOT DISTINCT FROM g3.category_name AND l3.location IS NOT DISTINCT FROM g3.location
), g4 AS (
    SELECT year_month, category_name, count(DISTINCT receipt_id) AS receipts, sum(quantity) AS units, sum(line_total) AS amount
    FROM l4 GROUP BY ALL
    HAVING count(DISTINCT receipt_id) >= 10
)
SELECT 1 AS level, year_month, category_name, location, buyer_sex, buyer_age, receipts, units, amount FROM g1
UNION ALL
SELECT 2 AS level, year_month, category_name, location, buyer_sex, NULL AS buyer_age, receipts, units, amount FROM g2
UNION ALL
SELECT 3 AS level, year_month, category_name, location, NULL AS buyer_sex, NULL AS buyer_age, receipts, units, amount FROM g3
UNION ALL
SELECT 4 AS level, year_month, category_name, NULL AS location, NULL AS buyer_sex, NULL AS buyer_age, receipts, units, amount FROM g4
