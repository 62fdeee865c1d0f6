"""Review analytics on Spark.

Batch and streaming jobs over a book-store review table and its product
metadata: TF-IDF features of every review, the correlation of review length
with price, rating histograms, sentiment from ratings, and search over the
scored reviews.  Everything is written with DataFrame expressions so that
Catalyst plans it and the work spreads over the cluster.
"""
