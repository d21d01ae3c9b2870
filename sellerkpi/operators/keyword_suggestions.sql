-- Every product paired with its twins and their phrases, less its own; the ten best are kept.
WITH tracks AS (SELECT DISTINCT product_id, asin, phrase_id FROM tracked_keywords JOIN tracked_products USING (product_id)
                WHERE phrase_id IS NOT NULL),
everywhere AS (SELECT phrase_id, count(*) AS all_products FROM tracks GROUP BY phrase_id),
candidates AS (
  SELECT p.product_id, t.phrase_id, count(*) AS twin_products
  FROM tracked_products p JOIN tracks t ON t.asin = p.asin AND t.product_id <> p.product_id
  WHERE NOT EXISTS (FROM tracks o WHERE o.product_id = p.product_id AND o.phrase_id = t.phrase_id)
  GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id
                                      ORDER BY twin_products DESC, all_products DESC, phrase_id) AS rank,
       phrase_id, twin_products, all_products
FROM candidates JOIN everywhere USING (phrase_id) QUALIFY rank <= 10
