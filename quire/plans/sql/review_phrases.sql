-- The 1,000 pairs of neighbouring words with the highest log-likelihood ratio.
WITH tokens AS (
    SELECT regexp_extract_all(coalesce(review_text, ''), '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS t
    FROM historical_reviews
    WHERE id IS NOT NULL AND asin IS NOT NULL AND review_rating IS NOT NULL
), places AS (
    SELECT t, unnest(range(1, len(t))) AS i FROM tokens
), pairs AS (
    SELECT t[i] AS first_word, t[i + 1] AS second_word, count(*)::DOUBLE AS o FROM places GROUP BY ALL
), sums AS (
    SELECT *, sum(o) OVER (PARTITION BY first_word) AS f, sum(o) OVER (PARTITION BY second_word) AS s, sum(o) OVER () AS n FROM pairs
), scored AS (
    SELECT first_word, second_word, o::BIGINT AS occurrences, round(2 * (
        o * ln(o * n / (f * s))
        + CASE WHEN f > o THEN (f - o) * ln((f - o) * n / (f * (n - s))) ELSE 0 END
        + CASE WHEN s > o THEN (s - o) * ln((s - o) * n / ((n - f) * s)) ELSE 0 END
        + CASE WHEN n - f - s + o > 0 THEN (n - f - s + o) * ln((n - f - s + o) * n / ((n - f) * (n - s))) ELSE 0 END), 4) AS score
    FROM sums WHERE o * n > f * s
)
SELECT row_number() OVER (ORDER BY score DESC, first_word, second_word)::INTEGER AS rank, first_word, second_word, occurrences, score
FROM scored QUALIFY rank <= 1000
