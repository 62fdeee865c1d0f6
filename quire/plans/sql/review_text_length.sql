-- Code-point length of every review text.
SELECT id, asin, CAST(length(review_text) AS INTEGER) AS text_length FROM historical_reviews
