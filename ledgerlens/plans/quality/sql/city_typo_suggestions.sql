WITH cities AS (
    SELECT country, city, count(*) AS n FROM clean_addresses WHERE city <> 'Inconnu' GROUP BY ALL
)
SELECT country, rare.city, rare.n AS address_count, common.city AS suggested_city,
       common.n AS suggested_count
FROM cities rare
JOIN cities common USING (country)
WHERE common.n >= 5 * rare.n
  AND abs(length(common.city) - length(rare.city)) <= 1
  -- After a shared start of i - 1 code points, the rest agrees once one code point is skipped.
  AND list_bool_or(list_transform(range(1, length(rare.city) + 2), lambda i:
          left(rare.city, i - 1) = left(common.city, i - 1)
          AND (substr(rare.city, i + 1) IN (substr(common.city, i), substr(common.city, i + 1))
               OR substr(rare.city, i) = substr(common.city, i + 1))))
QUALIFY row_number() OVER (PARTITION BY country, rare.city ORDER BY common.n DESC, common.city) = 1
