WITH span AS (
    SELECT max(sale_date) AS last_date, max(sale_date) - min(sale_date) + 1 AS days FROM priced_sales
),
sold AS (
    SELECT * FROM priced_sales WHERE quantity > 0
),
rates AS (
    SELECT store_code, item_name, category_name, count(*) AS sales, sum(quantity) AS units, min(sale_date) AS first_sale
    FROM sold GROUP BY ALL
),
empty_days AS (
    SELECT r.*, day::date AS day
    FROM rates r, span, generate_series(r.first_sale, span.last_date, INTERVAL 1 DAY) AS d(day)
    WHERE NOT EXISTS (
        SELECT 1 FROM sold s
        WHERE s.store_code = r.store_code AND s.item_name = r.item_name AND s.category_name = r.category_name AND s.sale_date = day::date
    )
),
numbered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY store_code, item_name, category_name ORDER BY day) AS integer) AS gap
    FROM empty_days
),
gaps AS (
    SELECT store_code, item_name, category_name, sales, units, min(day) AS first_day, max(day) AS last_day, count(*) AS days
    FROM numbered GROUP BY store_code, item_name, category_name, sales, units, gap
)
SELECT store_code, item_name, category_name, first_day, last_day, g.days, CAST(units * g.days AS double) / span.days AS missed_units
FROM gaps g, span
WHERE sales * g.days >= 7 * span.days
