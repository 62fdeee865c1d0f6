-- Each distinct review row once.
SELECT DISTINCT * FROM historical_reviews
