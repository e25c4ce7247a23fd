-- The commonest spelling of each customer city, for every spelling.
WITH persons AS (
  SELECT DISTINCT customer_id, customer_city, customer_state, regexp_replace(customer_city, '^\s+|\s+$', '', 'g') AS spelling
  FROM shop_customers WHERE customer_city IS NOT NULL
), spellings AS (
  SELECT customer_state, spelling, strip_accents(lower(spelling)) AS city, count(*) AS n FROM persons GROUP BY 1, 2, 3
), standard AS (
  SELECT customer_state, city, spelling AS standard_city FROM spellings
  QUALIFY row_number() OVER (PARTITION BY customer_state, city ORDER BY n DESC, spelling) = 1
)
SELECT p.customer_city, p.customer_state, s.standard_city, count(*) AS customers
FROM persons p JOIN standard s
  ON s.customer_state IS NOT DISTINCT FROM p.customer_state AND s.city = strip_accents(lower(p.spelling))
GROUP BY 1, 2, 3
