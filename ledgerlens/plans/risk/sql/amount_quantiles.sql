WITH ranked AS (
    SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS place
    FROM clean_transactions WHERE amount IS NOT NULL
), levels AS (
    SELECT percent_level, (SELECT max(place) FROM ranked) * percent_level AS hundredths
    FROM (VALUES (50), (75), (90), (95), (99)) AS v(percent_level)
), limits AS (
    SELECT percent_level, below.amount AS below,
           below.amount::DOUBLE + (above.amount - below.amount)::DOUBLE * (hundredths % 100) / 100
               AS amount_limit
    FROM levels
    LEFT JOIN ranked below ON below.place = hundredths // 100
    LEFT JOIN ranked above ON above.place = (hundredths + 99) // 100
)
-- No amount lies strictly between the two neighbours, so above the limit means above the lower.
SELECT percent_level, amount_limit,
       (SELECT count(*) FROM clean_transactions WHERE amount > below) AS rows_above,
       (SELECT count(*) FROM clean_transactions WHERE amount > below AND is_night)
           AS night_rows_above
FROM limits
